import numpy as np
from corpus import documents, prose, with_odd_columns

from wicketlake.llm.boosting import fit_trees
from wicketlake.llm.quality import fit_quality, score_quality


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_one_label_gives_a_constant_score():
    model = fit_trees(np.random.default_rng(1).random((30, 4)), np.ones(30))
    assert len(set(model.score(np.zeros((3, 4))))) == 1 and model.score(np.zeros((1, 4)))[0] > 0.9
    assert fit_trees(np.zeros((0, 0)), np.zeros(0)).score(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_held_out_documents_are_told_apart(spark):
    good = [prose(i, 60) for i in range(150)]
    bad = [" ".join(w + "#$%" for w in prose(1000 + i, 6).split()) + " !!" for i in range(150)]
    docs = with_odd_columns(documents(spark, [t for pair in zip(good, bad) for t in pair] + [None, "", "z" * 500_000]))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(250, None), (9999, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] > 0.5) == (i % 2 == 0) for i in range(200, 300)) >= 98


def test_sample_is_bounded_and_tables_may_be_empty(spark):
    docs = documents(spark, ["a b", "c!"])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert fit_quality(docs, labels, sample=1).leaf.size == 0
    assert score_quality(documents(spark, []), fit_quality(docs, labels.limit(0))).count() == 0
