SELECT * FROM tm
