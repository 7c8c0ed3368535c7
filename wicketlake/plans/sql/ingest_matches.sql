SELECT * FROM m
