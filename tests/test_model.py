"""Winner model: a planted signal is learned, a reloaded model scores the same."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wicketlake.operators import cleaning, evaluation, winmodel
from wicketlake.sources import Feeds

SCHEMA = ("id bigint, season int, city string, date date, team1 string, team2 string, toss_winner string, "
          "toss_decision string, result string, dl_applied int, winner string, result_margin double, eliminator string, "
          "method string, umpire1 string, umpire2 string, venue string, ingested_at timestamp, match_result_type string")


def planted_matches(spark, n=600):
    """Made-up records in which 'Strong XI' wins nine matches in ten."""
    rnd = random.Random(3)
    teams = ["Strong XI", "Weak XI", "Mid XI", "Other XI"]
    rows = []
    for i in range(n):
        t1, t2 = rnd.sample(teams, 2)
        strong = "Strong XI" in (t1, t2)
        if strong:
            winner = "Strong XI" if rnd.random() < 0.9 else (t2 if t1 == "Strong XI" else t1)
        else:
            winner = rnd.choice([t1, t2])
        day = datetime.date(2015 + i // 200, 4, 1) + datetime.timedelta(days=i % 60)
        rows.append((i, 2015 + i // 200, "Town", day, t1, t2, t1, "bat", "runs", 0, winner, 1.0, "N", None,
                     "U", "V", f"Ground {i % 5}, Town", datetime.datetime(2020, 1, 1), "runs"))
    return spark.createDataFrame(rows, SCHEMA)


def test_planted_signal_is_learned(spark):
    wm, metrics = winmodel.train_win_model(planted_matches(spark), test_fraction=0.3, trees=10)
    m = metrics.first()
    assert m["test_rows"] > 100 and m["train_rows"] + m["test_rows"] == 600
    assert 0 <= m["accuracy"] <= 1 and m["accuracy"] > m["majority_rate"] + 0.1


def test_saved_model_scores_identically(spark, odd_dir, scratch):
    f = Feeds(spark, odd_dir)
    wm, _ = winmodel.train_win_model(f.matches, trees=5)
    fixtures = cleaning.normalize_teams(f.fixtures, ("team1", "team2", "toss_winner"), f.aliases)
    fixtures = fixtures.where(F.col("team1") != F.col("team2"))
    first = spark_rows(wm.score(fixtures))
    one = fixtures.orderBy("fixture_id").first()
    alone = wm.score_match(f.aliases, *[one[c] for c in ("team1", "team2", "toss_winner", "toss_decision", "venue")])
    assert tuple(alone.first())[5:] == tuple(wm.score(fixtures.where(F.col("fixture_id") == one["fixture_id"])).first())[4:]
    alias = f.aliases.first()
    with pytest.raises(ValueError):
        wm.score_match(f.aliases, alias["old_name"], alias["old_name"])
    assert wm.score_match(f.aliases, "Unseen A", "Unseen B").first()["toss_winner"] is None
    moved = wm.explain(fixtures).groupBy("fixture_id").agg((F.sum("contribution") + F.first("neutral_p")).alias("p"), F.count("*").alias("n")).collect()
    assert {r.n for r in moved} == {10}
    assert {r.fixture_id: r.p for r in moved} == pytest.approx({r[0]: r[3] for r in first}, abs=1e-6)
    path = wm.save(spark, f"{scratch}/model")
    again = spark_rows(winmodel.WinModel.load(spark, f"{scratch}/model").score(fixtures))
    assert first == again and path.startswith(f"{scratch}/model/v")
    assert all(50.0 <= r[5] <= 100.0 for r in first)
    assert all((r[4] == r[1]) == (r[3] > 0.5) for r in first)
    imp = winmodel.WinModel.load(spark, f"{scratch}/model").importance(spark).collect()
    assert [r["feature"] for r in imp] == winmodel.FEATURE_NAMES
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-6) and min(r["importance"] for r in imp) >= 0


def test_metrics_formulas(spark):
    pred = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0), (1, 1)], "actual int, predicted int")
    m = evaluation.classifier_metrics(pred).first()
    assert (m["rows"], m["accuracy"], m["precision"], m["recall"]) == (5, 0.6, 2 / 3, 2 / 3)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in evaluation.confusion_matrix(pred).collect()}
    assert cells == {(1, 1): 2, (1, 0): 1, (0, 1): 1, (0, 0): 1}
    rep = {r["label"]: r for r in evaluation.class_report(pred).collect()}
    assert rep["0"]["support"] == 2 and rep["weighted avg"]["support"] == 5
    none = spark.createDataFrame([(0, 0)], "actual int, predicted int")
    assert evaluation.classifier_metrics(none).first()["f1"] == 0.0


def test_season_backtest_trains_on_earlier_seasons(spark, monkeypatch):
    fitted, fit = [], winmodel.fit
    monkeypatch.setattr(winmodel, "fit", lambda rows, **params: fitted.append(rows.count()) or fit(rows, **params))
    matches = planted_matches(spark)
    predictions = winmodel.backtest_predictions(matches, trees=20).cache()
    out = {r["season"]: r for r in winmodel.season_backtest(predictions).collect()}
    per_season = {r["s"]: r["n"] for r in matches.groupBy(F.year("date").alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()}
    seasons = sorted(per_season)
    assert sorted(out) == seasons[1:] and sorted(fitted) == sorted(r["train_rows"] for r in out.values())
    for s in seasons[1:]:
        assert out[s]["test_rows"] == per_season[s]
        assert out[s]["train_rows"] == sum(n for t, n in per_season.items() if t < s)
        own = [r for r in predictions.where(F.col("season") == s).collect()]
        assert out[s]["accuracy"] == pytest.approx(sum((r.p_team1 > 0.5) == (r.actual == 1) for r in own) / len(own))
        ones = sum(r.actual for r in own) / len(own)
        assert out[s]["majority_rate"] == pytest.approx(max(ones, 1 - ones))
    bands = winmodel.confidence_check(predictions).collect()
    tested = sum(r["test_rows"] for r in out.values())
    assert sum(b.matches for b in bands) == tested
    assert sum(b.matches * b.correct_pct for b in bands) == pytest.approx(100 * sum(r["test_rows"] * r["accuracy"] for r in out.values()))
    assert all(b.confidence_from <= b.mean_confidence <= b.confidence_from + 10 for b in bands)
    assert winmodel.backtest_predictions(matches.limit(0)).count() == 0


def test_confidence_bands(spark):
    rows = [(2020, 9, 1, 0.5), (2020, 9, 0, 0.5), (2020, 9, 1, 0.6), (2020, 9, 0, 0.05), (2020, 9, 1, 1.0), (2020, 9, 1, 0.31)]
    bands = winmodel.confidence_check(spark.createDataFrame(rows, "season int, train_rows long, actual int, p_team1 double"))
    got = {r.confidence_from: (r.matches, r.mean_confidence, r.correct_pct) for r in bands.collect()}
    assert got == {50: (2, 50.0, 50.0), 60: (2, pytest.approx(64.5), 50.0), 90: (2, 97.5, 100.0)}
