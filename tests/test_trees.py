"""Boosted trees: splits are learned, and the number of tasks changes nothing but rounding."""

import random
from itertools import permutations

import numpy as np
import pytest

from wicketlake.operators import trees
from wicketlake.operators.trees import BoostedTrees, fit_trees


def exclusive_or(spark, n=3000):
    """Class 1 where just one of two features is high, which no single split tells; the third feature is noise."""
    random.seed(4)
    rows = [[random.random() for _ in range(3)] for _ in range(n)]
    return spark.createDataFrame([(x, int((x[0] > 0.5) != (x[1] > 0.3))) for x in rows], "features array<double>, target int")


def test_one_stage_of_several_tasks_fits_like_one_task(spark, monkeypatch):
    data = exclusive_or(spark)
    one = fit_trees(data, trees=4, rate=0.9, depth=3)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 1600)
    many = fit_trees(data, trees=4, rate=0.9, depth=3)
    rows = data.collect()
    x, y = np.array([r.features for r in rows]), np.array([r.target for r in rows])
    for model in (one, many):
        assert ((model.margin(x) > 0) == y).mean() > 0.95
        shares = model.importance(3)
        assert shares.sum() == pytest.approx(1) and shares[2] < 0.1
    assert (np.sign(one.margin(x)) == np.sign(many.margin(x))).mean() > 0.97


def test_probability_column_and_reading_back(spark):
    data = exclusive_or(spark, 300)
    model = fit_trees(data, trees=5)
    again = BoostedTrees.read(model.frame(spark))
    got = [r.p for r in data.select(again.probability(data.features).alias("p")).collect()]
    assert got == pytest.approx((1 / (1 + np.exp(-model.margin(np.array([r.features for r in data.collect()]))))).tolist(), abs=1e-12)


def test_one_class_and_no_rows(spark):
    ones = spark.createDataFrame([([1.0, float(i)], 1) for i in range(20)], "features array<double>, target int")
    assert fit_trees(ones, trees=3).margin(np.zeros((1, 2)))[0] > 3
    assert fit_trees(ones.limit(0), trees=3).margin(np.zeros((1, 2)))[0] == 0


def test_contributions_match_all_orders_of_switching():
    random = np.random.default_rng(8)
    shape = (6, 7)
    model = BoostedTrees(random.integers(0, 4, shape), random.random(shape), random.normal(size=(6, 8)), np.ones(shape))
    neutral, rows = np.full(4, 0.5), random.random((5, 4))
    rows[0, 2] = 0.5
    expected = np.zeros(rows.shape)
    for n, row in enumerate(rows):
        for order in permutations(range(4)):
            now = neutral.copy()
            for f in order:
                before = 1 / (1 + np.exp(-model.margin(now[None])[0]))
                now[f] = row[f]
                expected[n, f] += (1 / (1 + np.exp(-model.margin(now[None])[0])) - before) / 24
    got = model.contributions(rows, neutral)
    assert got == pytest.approx(expected, abs=1e-12) and got[0, 2] == 0
