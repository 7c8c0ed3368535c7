"""The match-winner model: gradient-boosted trees on the ten match features.

Each fit is one Spark stage (:mod:`~wicketlake.operators.trees`), scoring a column.
A trained model is saved together with the rate tables and label codes it was
built from, so scoring later rebuilds exactly the features it learned on.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.functions import round_half_even
from wicketlake.operators.cleaning import normalize_teams
from wicketlake.operators.evaluation import classifier_metrics, majority_rate
from wicketlake.operators.features import (
    CODED_COLUMNS,
    FEATURE_COLUMNS,
    apply_codes,
    encode_labels,
    features_from_rates,
    h2h_rate_lookup,
    match_features,
    match_features_prior,
    split_rows,
    team_win_rates,
    training_rows,
    venue_rate_lookup,
)
from wicketlake.operators.trees import ROWS_PER_TASK, BoostedTrees, fit_trees, probability_by
from wicketlake.sources.tables import latest_version, mark_complete, new_version_path, shared_root

# The ten inputs in the order the model learns them, and their display names.
MODEL_INPUTS = [f"{c}_code" for c in CODED_COLUMNS] + FEATURE_COLUMNS
FEATURE_NAMES = CODED_COLUMNS + FEATURE_COLUMNS
# Boosting settings: 300 trees, learning rate 0.05, depth 5, seed 42.
DEFAULT_PARAMS = {"trees": 300, "rate": 0.05, "depth": 5, "seed": 42}


def assemble(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes used as plain numbers plus the seven rates and flags, as one array."""
    coded = apply_codes(features, codes)
    return coded.withColumn("features", F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS]))


def stored(assembled: DataFrame) -> DataFrame:
    """The assembled rows computed once, so that no fit repeats the plan behind them."""
    shared_root(assembled.sparkSession)
    return assembled.checkpoint()


def fit(assembled: DataFrame, **params) -> BoostedTrees:
    return fit_trees(assembled, **{**DEFAULT_PARAMS, **params})


def probability_of_team1(model: BoostedTrees, assembled: DataFrame) -> DataFrame:
    return assembled.withColumn("p_team1", model.probability(F.col("features")))


def holdout_predictions(model: BoostedTrees, assembled: DataFrame) -> DataFrame:
    """(actual, predicted) with class 1 when its probability exceeds 0.5."""
    s = probability_of_team1(model, assembled)
    return s.select(
        F.col("target").cast("int").alias("actual"),
        F.when(F.col("p_team1") > 0.5, 1).otherwise(0).cast("int").alias("predicted"),
    )


@dataclass
class WinModel:
    """A fitted model with the rate tables and codes its features come from."""

    model: BoostedTrees
    team_rates: DataFrame
    venue_rates: DataFrame
    h2h_rates: DataFrame
    codes: DataFrame

    PARTS = ("team_rates", "venue_rates", "h2h_rates", "codes")

    def save(self, spark: SparkSession, root: str, extras: dict[str, DataFrame] | None = None) -> str:
        """Write model, rates, codes and ``extras`` as a new complete version."""
        path = new_version_path(root)
        self.model.frame(spark).write.parquet(f"{path}/model")
        parts = {p: getattr(self, p) for p in self.PARTS} | (extras or {})
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{path}/{name}")
        mark_complete(spark, path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "WinModel":
        path = latest_version(spark, root)
        if path is None:
            raise FileNotFoundError(f"no saved model under {root}")
        return cls.load_version(spark, path)

    @classmethod
    def load_version(cls, spark: SparkSession, path: str) -> "WinModel":
        parts = {p: spark.read.parquet(f"{path}/{p}") for p in cls.PARTS}
        return cls(BoostedTrees.read(spark.read.parquet(f"{path}/model")), **parts)

    def features(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        return features_from_rates(rows, self.team_rates, self.venue_rates, self.h2h_rates, keep)

    def importance(self, spark: SparkSession) -> DataFrame:
        weights = self.model.importance(len(FEATURE_NAMES)).tolist()
        return spark.createDataFrame(list(zip(FEATURE_NAMES, weights)),
                                     "feature string, importance double")

    def score(self, fixtures: DataFrame) -> DataFrame:
        """Probability, predicted winner and confidence per fixture.

        Fixtures must name two different teams.  A missing toss gives 0 for
        both toss features, and unseen teams or grounds take code 0.
        """
        p = probability_of_team1(self.model, self._inputs(fixtures))
        return p.select(
            "fixture_id", "team1", "team2", "p_team1",
            F.when(F.col("p_team1") > 0.5, F.col("team1")).otherwise(F.col("team2")).alias("predicted_winner"),
            round_half_even(F.greatest(F.col("p_team1"), 1 - F.col("p_team1")) * 100, 2).alias("confidence"),
        )

    def explain(self, fixtures: DataFrame) -> DataFrame:
        """How much each of the ten features moves the probability of each fixture that :meth:`score` takes.

        Contributions start from a match of which nothing is known and add up to p_team1.
        """
        model, unknown = self.model, np.array([0.0] * 3 + [0.5] * 5 + [0.0] * 2)

        @F.arrow_udf("array<double>")
        def moved(x: pa.Array) -> pa.Array:
            rows, same = np.unique(x.flatten().to_numpy().reshape(-1, len(unknown)), axis=0, return_inverse=True)
            return pa.array(model.contributions(rows, unknown)[same.ravel()].tolist(), pa.list_(pa.float64()))

        neutral = float(1 / (1 + np.exp(-model.margin(unknown[None])[0])))
        each = self._inputs(fixtures).select("fixture_id", moved("features").alias("moved"))
        names = F.array(*[F.lit(name) for name in FEATURE_NAMES])
        return each.select("fixture_id", F.inline(F.arrays_zip(names.alias("feature"), F.col("moved").alias("contribution")))).withColumn("neutral_p", F.lit(neutral))

    def _inputs(self, fixtures: DataFrame) -> DataFrame:
        """The model's inputs for fixtures; without a toss winner the decision says nothing."""
        rows = fixtures.withColumn("toss_decision", F.when(F.col("toss_winner").isNotNull(), F.col("toss_decision")))
        return assemble(self.features(rows, ["fixture_id", "team1", "team2", "venue"]), self.codes)

    def score_match(
        self, aliases: DataFrame, team1: str, team2: str, toss_winner: str | None = None,
        toss_decision: str | None = None, venue: str | None = None,
    ) -> DataFrame:
        """:meth:`score` for one match given by plain values; ``aliases`` give former teams their current names.

        Raises ValueError if both names stand for one team.
        """
        names = ("team1", "team2", "toss_winner")
        match = aliases.sparkSession.createDataFrame(
            [(0, team1, team2, toss_winner, toss_decision, venue)],
            "fixture_id long, team1 string, team2 string, toss_winner string, toss_decision string, venue string",
        )
        match = normalize_teams(match, names, aliases)
        current = match.first()
        if current["team1"] == current["team2"]:
            raise ValueError(f"{team1!r} and {team2!r} are one team")
        values = [F.lit(current[c]).cast("string").alias(c) for c in ("team1", "team2", "toss_winner", "toss_decision", "venue")]
        return self.score(match).select(*values, "predicted_winner", "confidence")


def train_win_model(matches: DataFrame, test_fraction: float = 0.05, seed: int = 7, **params) -> tuple[WinModel, DataFrame]:
    """Fit on the 'train' rows of the holdout split and measure on 'test'.

    Returns the model with its rate tables and codes, and one lazy metrics
    row: train_rows, test_rows, accuracy, precision, recall, f1 and the
    majority-class rate of the test rows.
    """
    rows = training_rows(matches)
    codes = encode_labels(rows)
    split = split_rows(rows, test_fraction, seed).dropDuplicates(["id"])
    data = stored(assemble(match_features(rows), codes).join(split, "id").select("split", "target", "features"))
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = fit(train, **params)
    pred = holdout_predictions(model, test)
    metrics = (
        classifier_metrics(pred)
        .crossJoin(majority_rate(pred))
        .crossJoin(train.agg(F.count(F.lit(1)).alias("train_rows")))
        .select("train_rows", F.col("rows").alias("test_rows"), "accuracy", "precision", "recall", "f1", "majority_rate")
    )
    wm = WinModel(model, team_win_rates(rows), venue_rate_lookup(rows), h2h_rate_lookup(rows), codes)
    return wm, metrics


def backtest_predictions(matches: DataFrame, **params) -> DataFrame:
    """(season, train_rows, actual, p_team1) of every row that a model of earlier seasons can be tested on.

    Features are leak-free (:func:`match_features_prior`).  Each season has a model of its
    own, fitted on all rows of the seasons before it.  Fits run side by side as far as the
    cluster has room for all their tasks.
    """
    rows = training_rows(matches)
    feats = match_features_prior(rows, with_date=True).withColumn("season", F.year("date"))
    data = stored(assemble(feats, encode_labels(rows)).where("season is not null").select("season", "target", "features"))
    sizes = {r["season"]: r["count"] for r in data.groupBy("season").count().collect()}
    seasons = sorted(sizes)
    history = {s: sum(sizes[t] for t in seasons if t < s) for s in seasons[1:]}
    # Later seasons have the most history and the longest fits; start them first.
    room = data.sparkSession.sparkContext.defaultParallelism // (1 + sum(sizes.values()) // ROWS_PER_TASK)
    with ThreadPoolExecutor(max(1, room)) as pool:
        models = dict(zip(seasons[:0:-1], pool.map(lambda s: fit(data.where(F.col("season") < s), **params), seasons[:0:-1])))
    tested = data.where(F.col("season").isin(list(models))).withColumn("p_team1", probability_by(models, F.col("season"), F.col("features")))
    known = data.sparkSession.createDataFrame(list(history.items()), "season int, train_rows long")
    return tested.join(known, "season").select("season", "train_rows", F.col("target").cast("int").alias("actual"), "p_team1")


def season_backtest(predictions: DataFrame) -> DataFrame:
    """Accuracy of each season's model on its season, next to the share of the commoner result.

    ``predictions`` are those of :func:`backtest_predictions`.
    """
    right = (F.col("p_team1") > 0.5).cast("int") == F.col("actual")
    share = F.avg("actual")
    return predictions.groupBy("season", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(right.cast("int")).alias("accuracy"), F.greatest(share, 1 - share).alias("majority_rate"))


def confidence_check(predictions: DataFrame) -> DataFrame:
    """How often predictions of each confidence came true, in bands of ten points.

    ``predictions`` are those of :func:`backtest_predictions`; nothing is rescaled.
    """
    confidence = F.greatest("p_team1", 1 - F.col("p_team1")) * 100
    right = (F.col("p_team1") > 0.5).cast("int") == F.col("actual")
    band = F.least(F.floor(confidence / 10) * 10, F.lit(90)).cast("int")
    return predictions.groupBy(band.alias("confidence_from")).agg(
        F.count(F.lit(1)).alias("matches"), F.avg(confidence).alias("mean_confidence"), (F.avg(right.cast("int")) * 100).alias("correct_pct"))
