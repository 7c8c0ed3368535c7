import random

from wicketlake.llm.language_id import identify_languages, learn_languages

# Made-up languages with their own letters.
LETTERS = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "abcdijkl"}


def text(lang, seed, words):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(3, 7))) for _ in range(words))


def test_evidence_is_combined(spark):
    docs = spark.createDataFrame([(i, text(x, i, 80), x) for i, x in enumerate(["aa", "bb", "cc"] * 30)], "doc_id long, text string, lang string")
    rows = []
    for i in range(300):
        lang = ["aa", "bb", "cc"][i % 3]
        says = lang if i % 10 else "aa"  # a tenth may declare the wrong language
        rows.append((i, f"http://h{i % 6}.{lang}.example.{lang}/x", f"<html lang='{says}'><script>aaaa</script><p>{text(lang, 900 + i, 40)}</p>"))
    rows += [(300, "http://h1.bb.example.bb/y", "<html><p></p></html>"), (301, None, None), (302, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in identify_languages(pages, docs).collect()}
    assert len(got) == 303
    assert sum(got[i].lang == ["aa", "bb", "cc"][i % 3] for i in range(300)) >= 297
    assert got[300].lang == "bb"  # no text: its host decides
    assert got[301].lang is not None and 0 < got[301].probability <= 1


def test_without_known_languages_or_pages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, "u", "<p>x</p>")], "page_id long, url string, html string")
    assert identify_languages(pages, docs).first().lang is None
    known = spark.createDataFrame([(1, "abc", "aa")], docs.schema)
    assert identify_languages(pages.limit(0), known).count() == 0


def test_rare_languages_are_learned(spark):
    rare = [f"r{n}" for n in range(12)]
    docs = spark.createDataFrame([(i, text("aa", i, 20), x) for i, x in enumerate(["aa"] * 300 + rare)], "doc_id long, text string, lang string")
    assert learn_languages(docs, sample=10)[0] == sorted(["aa", *rare])
