import re

from corpus import documents, prose, with_odd_columns

from wicketlake.llm.decontamination import find_benchmark


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, theirs in items:
        theirs = words(theirs)
        length = min(10, len(theirs))
        windows = {tuple(theirs[i:i + length]) for i in range(len(theirs) - length + 1)} if theirs else set()
        for i in range(len(own) - length + 1):
            if tuple(own[i:i + length]) in windows:
                found.add(str(item))
                hit.update(range(i, i + length))
    return len(own), len(hit), sorted(found)


def test_hits_match_brute_force(spark):
    items = [(i, prose(100 + i, 12 + i)) for i in range(12)]
    items += [(12, "two Words"), (13, "Éa"), (14, None), (15, " .. "), (16, items[0][1]), (17, "a a a a a a a a a a a a")]
    texts = [prose(i, 40) + ", " + items[i % 12][1].upper().replace(" ", "--") + ". " + prose(i + 50, 9) for i in range(12)]
    texts += [" ".join(items[3][1].split()[2:11]), " ".join(items[3][1].split()[1:11]), "TWO words two words", "éa éA", None, "",
              "a " * 30, prose(1, 20_000) + " " + items[5][1], items[2][1] + " " + items[2][1]]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 300):  # in one pass, and in several
        got = find_benchmark(with_odd_columns(documents(spark, texts)), bench, slice_bytes=size).collect()
        assert len(got) == len(texts)
        for r in got:
            n, hit, found = brute_force(texts[r.doc_id], items)
            assert (r.found.n_words, sum(b - a for a, b in r.found.spans), r.found["items"]) == (n, hit, found), r.doc_id


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(documents(spark, []), none).count() == 0
    assert find_benchmark(documents(spark, ["a b"]), none).first().found.spans == []
