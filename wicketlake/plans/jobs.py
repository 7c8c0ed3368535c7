"""End-to-end jobs over a data folder.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the feeds
``cricket_matches`` and ``deliveries``, the fixtures and the four lookups as
Parquet (or CSV) files named after the tables, and returns a lazy DataFrame.
Jobs that must persist something (cleaned tables, a model, a stream's
progress) write versioned folders under the cluster's shared checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.operators import (
    cards,
    careers,
    cleaning,
    evaluation,
    features,
    forecast,
    innings,
    matchups,
    players,
    playoffs,
    projections,
    quality,
    ratings,
    teams,
    tournament,
    winmodel,
)
from wicketlake.sources import Feeds
from wicketlake.sources.feeds import CLEANING_RULES, read_stored
from wicketlake.streaming import live
from wicketlake.sources.tables import (
    input_fingerprint,
    latest_version,
    mark_complete,
    new_version_path,
    read_snapshot,
    workspace,
    write_snapshot,
)


# ---------------------------------------------------------------- ingest

def _ingest(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    f = Feeds(spark, data_dir, reuse_cleaned=False)
    root = f.cleaned_root(name)
    write_snapshot(getattr(f, name), root)
    return read_snapshot(spark, root)


def ingest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed match records from raw and write the cleaned matches table.

    Later jobs over the same raw inputs read this table instead of cleaning
    the raw feed again.
    """
    return _ingest(spark, data_dir, "matches")


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed balls from raw and write the cleaned deliveries table.

    Later jobs over the same raw inputs read this table instead of cleaning
    the raw feed again.
    """
    return _ingest(spark, data_dir, "deliveries")


def merge_match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed records into the current matches table.

    The state is the current table plus the quarantine of conflicting ids.  The
    whole feed is merged into it each time, since a record may reach the feed long
    after it landed; merging a record again changes nothing.  Both tables are parts
    of one version with one commit marker.  Recoded team names belong to the alias
    table and the cleaning rules, so a change of these starts a new state.
    """
    f = Feeds(spark, data_dir)
    rules = f"r{CLEANING_RULES}-{input_fingerprint(spark, [f.path('team_aliases')])}"
    root = workspace(spark, data_dir, "tables", "match_state", rules)
    before = latest_version(spark, root)
    if before is None:
        current, quarantine = cleaning.resolve_latest(f.matches)
    else:
        state = [spark.read.parquet(f"{before}/{part}") for part in ("current", "quarantine")]
        current, quarantine = cleaning.merge_match_updates(*state, f.matches)
    version = new_version_path(root)
    quarantine.write.parquet(f"{version}/quarantine")
    current.write.parquet(f"{version}/current")
    mark_complete(spark, version)
    return spark.read.parquet(f"{version}/current")


def enrich_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned ball with its match's season, date, ground, result and toss; a re-sent match repeats its balls."""
    f = Feeds(spark, data_dir)
    return innings.enrich_deliveries(f.matches, f.deliveries)


def normalize_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw team name in both feeds with the current name it maps to and whether an alias applied."""
    f = Feeds(spark, data_dir)
    return cleaning.team_name_report(f.raw_matches, f.raw_deliveries, f.aliases)


def publish_stat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard refresh: write cleaned feeds, then batting, bowling and team tables.

    Both feeds are cleaned from raw and written first; the statistics are
    computed from the written tables, which cuts the lineage and lets each
    statistic prune columns from the stored table.
    Every table is written as a new version, so a re-run replaces it.
    """
    m = ingest_matches(spark, data_dir)
    d = ingest_deliveries(spark, data_dir)
    root = workspace(spark, data_dir, "published")
    stats = {
        "batting_stats": players.batting_stats(d),
        "bowling_stats": players.bowling_stats(d),
        "team_stats": teams.team_stats(m),
    }
    counts = []
    for name, df in stats.items():
        write_snapshot(df, f"{root}/{name}")
        written = read_snapshot(spark, f"{root}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- quality

def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type, row count and NULL count of every column of both raw feeds."""
    f = Feeds(spark, data_dir)
    return quality.profile_columns(
        {name: read_stored(spark, f.path(name)) for name in ("cricket_matches", "deliveries")}
    )


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasons, teams, players and grounds a user can filter by."""
    f = Feeds(spark, data_dir)
    return quality.dimension_values(f.matches, f.deliveries)


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ids that have balls but no record, or a record but no balls."""
    f = Feeds(spark, data_dir)
    return quality.orphan_report(f.raw_matches, f.raw_deliveries)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, the balls that landed two or more days after the match day."""
    f = Feeds(spark, data_dir)
    return quality.late_arrivals(f.raw_deliveries, f.current)


# ---------------------------------------------------------------- innings

def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, wickets and balls of every innings, with its match's season."""
    f = Feeds(spark, data_dir)
    return innings.innings_totals(f.matches, f.deliveries)


def batting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side batted first in each current record, from the toss."""
    return innings.batting_order(Feeds(spark, data_dir).current)


def derive_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result, margin and winner of each match implied by its innings totals."""
    return innings.derive_results(Feeds(spark, data_dir).deliveries)


def result_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each recorded result and winner agree with the ball totals."""
    f = Feeds(spark, data_dir)
    return innings.result_agreement(f.current, innings.derive_results(f.deliveries))


def innings_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running score and wickets at every ball position, with the chase target."""
    return innings.innings_progress(Feeds(spark, data_dir).deliveries)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and balls of every batting stand, numbered by wickets fallen."""
    return innings.partnerships(Feeds(spark, data_dir).deliveries)


def split_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ball's extras by kind, and whether its total adds up."""
    return innings.split_extras(Feeds(spark, data_dir).deliveries)


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scorecard line per current record with both innings side by side."""
    f = Feeds(spark, data_dir)
    return innings.match_summary(f.current, f.deliveries)


# ---------------------------------------------------------------- players

def batting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting per player by the simple formulas (every row a ball, runs per match)."""
    return players.batting_stats(Feeds(spark, data_dir).deliveries)


def batting_stats_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting per player by the scoring conventions (no wides faced, runs per dismissal)."""
    return players.batting_stats(Feeds(spark, data_dir).deliveries, rules="official")


def bowling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career bowling per player by the simple formulas (every run charged, run-outs credited)."""
    return players.bowling_stats(Feeds(spark, data_dir).deliveries)


def bowling_stats_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career bowling per player by the scoring conventions."""
    return players.bowling_stats(Feeds(spark, data_dir).deliveries, rules="official")


def top_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest run scorers."""
    return players.top_batters(batting_stats(spark, data_dir))


def top_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading wicket takers."""
    return players.top_bowlers(bowling_stats(spark, data_dir))


def batter_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batter's line in each innings: runs, balls, boundaries and whether out."""
    return players.batter_innings(Feeds(spark, data_dir).deliveries)


def batting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifties, hundreds and best score per batter, with the team of the latest innings."""
    f = Feeds(spark, data_dir)
    return players.batting_milestones(f.matches, f.deliveries)


def bowling_hauls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four- and five-wicket innings per bowler, and the best haul."""
    return players.bowling_hauls(Feeds(spark, data_dir).deliveries)


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per batter and season, for form charts."""
    f = Feeds(spark, data_dir)
    return players.player_seasons(f.matches, f.deliveries)


def batting_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the seven batting measures across players."""
    return players.batting_correlation(batting_stats(spark, data_dir))


def season_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's top run scorer and top wicket taker."""
    f = Feeds(spark, data_dir)
    return players.season_caps(f.matches, f.deliveries)


def team_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's top scorer, top wicket taker and best individual season."""
    f = Feeds(spark, data_dir)
    return players.team_leaders(f.matches, f.deliveries)


def distinct_batters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct batters per season."""
    f = Feeds(spark, data_dir)
    return players.distinct_batters_approx(f.matches, f.deliveries)


def player_profile_of(spark: SparkSession, data_dir: str, player: str) -> DataFrame:
    """The card of ``player``, matched exactly."""
    f = Feeds(spark, data_dir)
    d = f.deliveries_of(player)
    return players.player_profile(
        players.batting_stats(d), players.batting_milestones(f.matches, d),
        players.bowling_stats(d), players.bowling_hauls(d), player,
    )


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card of the leading run scorer of the data."""
    leader = top_batters(spark, data_dir).select("player").first()
    name = leader["player"] if leader else ""
    return player_profile_of(spark, data_dir, name)


# ---------------------------------------------------------------- teams

def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match record and side, the base of every per-team count."""
    return teams.team_matches(Feeds(spark, data_dir).matches)


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played, wins, losses, win % and toss record per team (a no-result is a loss)."""
    return teams.team_stats(Feeds(spark, data_dir).matches)


def top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten teams with the best win %."""
    return teams.top_teams(team_stats(spark, data_dir))


def team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played and won per team and season it played in."""
    return teams.team_seasons(Feeds(spark, data_dir).matches)


def team_seasons_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played and won per team and season, with 0/0 rows for seasons a team missed between its first and last."""
    return teams.team_seasons(Feeds(spark, data_dir).matches, fill_gaps=True)


def head_to_head_decided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's record against every other team over decided matches only."""
    return teams.head_to_head(Feeds(spark, data_dir).matches, decided_only=True)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's record against every other team, zeros for pairs that never met."""
    return teams.head_to_head(Feeds(spark, data_dir).matches)


def toss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each team's toss results line up with its match results."""
    return teams.toss_impact(Feeds(spark, data_dir).current)


def rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's best, worst and most frequent opponent, and its level rivalries."""
    return teams.rivalries(teams.met_opponents(Feeds(spark, data_dir).matches))


def season_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's best and worst season by wins."""
    return teams.season_extremes(team_seasons(spark, data_dir))


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest winning and losing runs of every team in date order."""
    return teams.streaks(Feeds(spark, data_dir).current)


def home_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win % at home (the ground a team plays at most) and away."""
    return teams.home_record(Feeds(spark, data_dir).current)


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team win % with curated values taking precedence over computed ones."""
    f = Feeds(spark, data_dir)
    return teams.apply_overrides(teams.team_stats(f.matches), f.team_overrides)


def team_summary_of(spark: SparkSession, data_dir: str, team: str) -> DataFrame:
    """The headline card of ``team``, matched exactly."""
    f = Feeds(spark, data_dir)
    return teams.team_summary(teams.team_stats(f.matches), tournament.season_champions(f.current), team)


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card of the team that played the most records."""
    busiest = team_stats(spark, data_dir).orderBy(F.col("matches_played").desc(), "team").select("team").first()
    return team_summary_of(spark, data_dir, busiest["team"] if busiest else "")


# ---------------------------------------------------------------- tournament

def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season points tables by the simple rules, with net run rate from every ball."""
    f = Feeds(spark, data_dir)
    return tournament.points_table(f.matches, f.deliveries)


def points_table_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season points tables by the scoring conventions (a point per no-result, legal-ball overs)."""
    f = Feeds(spark, data_dir)
    return tournament.points_table(f.current, f.deliveries, rules="official")


def all_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One points table over all seasons pooled, by the simple rules."""
    f = Feeds(spark, data_dir)
    return tournament.points_table(f.matches, f.deliveries, by_season=False)


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten of every season's points table, ranked, with no-results and qualification."""
    f = Feeds(spark, data_dir)
    return tournament.standings(tournament.points_table(f.matches, f.deliveries), f.matches)


def playoff_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons in the top four out of seasons played, per team."""
    return tournament.playoff_record(points_table(spark, data_dir))


def season_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion and runner-up of each season: the winner and loser of its last decided match."""
    return tournament.season_champions(Feeds(spark, data_dir).current)


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per team with its display code."""
    f = Feeds(spark, data_dir)
    return tournament.title_counts(tournament.season_champions(f.current), f.team_codes)


def finals_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finals played, won and lost per team."""
    return tournament.finals_record(season_champions(spark, data_dir))


def season_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's finish in each season: champion, runner-up, played or absent."""
    f = Feeds(spark, data_dir)
    return tournament.season_finishes(tournament.season_champions(f.current), teams.team_seasons(f.matches))


def season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per season: matches, champion, runner-up, table topper and both caps."""
    f = Feeds(spark, data_dir)
    table = tournament.standings(tournament.points_table(f.matches, f.deliveries), f.matches)
    return tournament.season_report(
        f.current, tournament.season_champions(f.current), table, players.season_caps(f.matches, f.deliveries)
    )


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of the whole competition in one row."""
    f = Feeds(spark, data_dir)
    return tournament.overview(f.matches, f.deliveries)


def matches_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records per season."""
    return tournament.matches_per_season(Feeds(spark, data_dir).matches)


def toss_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often toss winners chose each option."""
    return tournament.toss_decisions(Feeds(spark, data_dir).matches)


def toss_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all records won by the toss winner."""
    return tournament.toss_conversion(Feeds(spark, data_dir).matches)


def result_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per result type."""
    return tournament.result_breakdown(Feeds(spark, data_dir).matches)


def bat_first_vs_chase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of decided records won batting first and chasing."""
    return tournament.bat_first_vs_chase(Feeds(spark, data_dir).matches)


def top_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten grounds with the most records."""
    return tournament.top_venues(Feeds(spark, data_dir).matches)


def venue_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city of every ground, from its name."""
    return tournament.venue_city(Feeds(spark, data_dir).matches)


def venue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean first-innings score and runs per over per ground, with a score band."""
    f = Feeds(spark, data_dir)
    return tournament.venue_scoring(f.current, f.deliveries, f.venue_bands)


def first_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of first-innings totals per ground."""
    f = Feeds(spark, data_dir)
    return tournament.first_innings_quantiles(f.current, f.deliveries)


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest innings per team."""
    f = Feeds(spark, data_dir)
    return tournament.score_records(f.current, f.deliveries)


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest and the lowest innings of the whole competition."""
    return tournament.total_records(score_records(spark, data_dir))


def chase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest successful chase and lowest total defended."""
    f = Feeds(spark, data_dir)
    return tournament.chase_records(f.current, f.deliveries)


# ---------------------------------------------------------------- model

def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records the winner model can learn from, labelled with whether team 1 won."""
    return features.training_rows(Feeds(spark, data_dir).matches)


def team_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per team over the training rows."""
    return features.team_win_rates(training_rows(spark, data_dir))


def venue_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of every team-1 name at every ground over the training rows."""
    return features.venue_win_rates(training_rows(spark, data_dir))


def h2h_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head win rate for every pair of team names over the training rows."""
    return features.h2h_win_rates(training_rows(spark, data_dir))


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten model features of every training row from rates over all rows."""
    return features.match_features(training_rows(spark, data_dir))


def match_features_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free model features: rates from earlier days only."""
    return features.match_features_prior(training_rows(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes for teams and grounds, in code-point order."""
    return features.encode_labels(training_rows(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable train/test assignment of the training rows (5% test)."""
    return features.split_rows(training_rows(spark, data_dir))


def _rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rate_rule_predictions(match_features(spark, data_dir))


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the rate-rule baseline (team 1 wins if its win rate is higher)."""
    return evaluation.classifier_metrics(_rule_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four counts of actual versus predicted classes for the rate-rule baseline."""
    return evaluation.confusion_matrix(_rule_predictions(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support for the rate-rule baseline."""
    return evaluation.class_report(_rule_predictions(spark, data_dir))


# Bumped whenever training rows, features or model settings change, so a
# model saved under older rules is not reused.
MODEL_RULES = "2"


def _model_root(spark: SparkSession, data_dir: str) -> str:
    f = Feeds(spark, data_dir)
    key = input_fingerprint(spark, [f.path("cricket_matches"), f.path("team_aliases")])
    return workspace(spark, data_dir, "models", f"win_model-r{MODEL_RULES}", key)


def train_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the winner model, save it with its rates, codes and holdout metrics.

    Training is seeded and keyed by a fingerprint of its input files, so when
    a complete model for the same inputs is already saved its metrics are
    returned instead of fitting the same 300 trees again.
    """
    root = _model_root(spark, data_dir)
    done = latest_version(spark, root)
    if done is None:
        wm, metrics = winmodel.train_win_model(Feeds(spark, data_dir).matches)
        done = wm.save(spark, root, extras={"metrics": metrics})
    return spark.read.parquet(f"{done}/metrics")


def saved_win_model(spark: SparkSession, data_dir: str) -> winmodel.WinModel:
    """The newest model saved for these inputs, trained first if there is none."""
    root = _model_root(spark, data_dir)
    if latest_version(spark, root) is None:
        train_win_model(spark, data_dir)
    return winmodel.WinModel.load(spark, root)


def predict_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every upcoming fixture with the saved model and write the predictions.

    Fixtures naming one team twice (after recoding) are written to a
    quarantine table instead.
    """
    f = Feeds(spark, data_dir)
    wm = saved_win_model(spark, data_dir)
    fixtures = cleaning.normalize_teams(f.fixtures, ("team1", "team2", "toss_winner"), f.aliases)
    same = F.coalesce(F.col("team1") == F.col("team2"), F.lit(False))
    root = workspace(spark, data_dir, "predictions")
    write_snapshot(fixtures.where(same), f"{root}/rejected_fixtures")
    write_snapshot(wm.score(fixtures.where(~same)), f"{root}/fixture_predictions")
    return read_snapshot(spark, f"{root}/fixture_predictions")


def _scored_fixtures(f: Feeds) -> DataFrame:
    """Upcoming fixtures of two different teams, with current names."""
    return cleaning.normalize_teams(f.fixtures, ("team1", "team2", "toss_winner"), f.aliases).where(~F.col("team1").eqNullSafe(F.col("team2")))


def explain_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the ten features moves the predicted probability of every fixture."""
    return saved_win_model(spark, data_dir).explain(_scored_fixtures(Feeds(spark, data_dir)))


def season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected points and playoff chance of every team over the upcoming fixtures."""
    return forecast.season_forecast(predict_fixtures(spark, data_dir))


def predict_match(
    spark: SparkSession, data_dir: str, team1: str | None = None, team2: str | None = None,
    toss_winner: str | None = None, toss_decision: str | None = None, venue: str | None = None,
) -> DataFrame:
    """Winner and confidence of one match given by plain values; without teams, of the latest match played."""
    f = Feeds(spark, data_dir)
    if team1 is None or team2 is None:
        latest = f.current.where("team1 != team2").orderBy(F.col("date").desc_nulls_last(), F.col("id").desc()).first()
        team1, team2, toss_winner, toss_decision, venue = (latest[c] for c in ("team1", "team2", "toss_winner", "toss_decision", "venue"))
    return saved_win_model(spark, data_dir).score_match(f.aliases, team1, team2, toss_winner, toss_decision, venue)


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each chase succeeds, after every over, learned from earlier seasons."""
    f = Feeds(spark, data_dir)
    return projections.chase_win_probability(f.matches, f.deliveries)


def projected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-innings total to expect after every over, with a likely range, learned from earlier seasons."""
    f = Feeds(spark, data_dir)
    return projections.projected_totals(f.matches, f.deliveries)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each of the ten features in the saved winner model."""
    return saved_win_model(spark, data_dir).importance(spark)


def _backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predictions of these inputs, computed once and saved like the model."""
    root = f"{_model_root(spark, data_dir)}/backtest"
    if latest_version(spark, root) is None:
        write_snapshot(winmodel.backtest_predictions(Feeds(spark, data_dir).matches), root)
    return read_snapshot(spark, root)


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all earlier seasons, test on the next, for every season, with leak-free features."""
    return winmodel.season_backtest(_backtest(spark, data_dir))


def confidence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the backtest's predictions of each confidence came true."""
    return winmodel.confidence_check(_backtest(spark, data_dir))


# ---------------------------------------------------------------- matchups

def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls, runs and dismissals for every batter and bowler who met."""
    return matchups.batter_vs_bowler(Feeds(spark, data_dir).deliveries)


def bowler_economy_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy of every bowler in the powerplay, the middle overs and the death overs."""
    return matchups.bowler_economy_by_phase(Feeds(spark, data_dir).deliveries)


def dismissal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dismissals by season, kind and credited player."""
    f = Feeds(spark, data_dir)
    return matchups.dismissal_breakdown(f.matches, f.deliveries)


def fielding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catches, run-outs and stumpings of every fielder."""
    return matchups.fielding_stats(Feeds(spark, data_dir).deliveries)


def season_run_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per over in first and second innings, season by season."""
    f = Feeds(spark, data_dir)
    return matchups.season_run_rate_trend(f.matches, f.deliveries)


def umpire_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches stood by every umpire in every season."""
    return matchups.umpire_matches(Feeds(spark, data_dir).current)


def season_caps_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's top scorer and wicket taker by the scoring conventions."""
    f = Feeds(spark, data_dir)
    return players.season_caps(f.matches, f.deliveries, "official")


def bowling_hauls_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four- and five-wicket innings per bowler, run-outs not credited."""
    return players.bowling_hauls(Feeds(spark, data_dir).deliveries, "official")


def update_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly landed balls to the stored careers; each load's players with their figures after it."""
    root = workspace(spark, data_dir, f"careers-r{CLEANING_RULES}")
    careers.apply_loads(spark, Feeds(spark, data_dir).deliveries, root)
    return careers.career_updates(spark, root)


def match_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full scorecard of every match; a re-run replaces the table."""
    root = workspace(spark, data_dir, "match_scorecards")
    write_snapshot(cards.match_scorecards(Feeds(spark, data_dir).deliveries), root)
    return read_snapshot(spark, root)


def record_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every innings that holds one of the competition's records."""
    f = Feeds(spark, data_dir)
    return cards.record_book(f.current, f.deliveries)


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's chance against an average one after every season, by whom it beat and lost to."""
    return ratings.team_strength(Feeds(spark, data_dir).current)


def run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that each player added or saved against what the state of the innings promised."""
    return ratings.run_values(Feeds(spark, data_dir).deliveries)


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rates of batters, bowlers and grounds, adjusted for the opponents met and the grounds played on."""
    f = Feeds(spark, data_dir)
    return ratings.player_ratings(f.current, f.deliveries)


def playoff_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which teams are sure of a playoff place, or out of reach of one, after every match day."""
    return playoffs.playoff_race(Feeds(spark, data_dir).current)


def venue_score_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, usual and high first-innings total of every ground over every span of seasons, from stored summaries."""
    f = Feeds(spark, data_dir)
    inputs = [f.path(t) for t in ("cricket_matches", "deliveries", "team_aliases")]
    root = workspace(spark, data_dir, "season_summaries", input_fingerprint(spark, inputs))
    if latest_version(spark, root) is None:
        write_snapshot(tournament.season_summaries(tournament.first_innings_totals(f.current, f.deliveries)), root)
    return tournament.venue_score_spans(read_snapshot(spark, root))


# ---------------------------------------------------------------- streams

# Bumped whenever a stream's stateful logic changes, since a checkpoint only
# resumes the plan that wrote it.
STREAM_LAYOUT = "5"


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = workspace(spark, data_dir, "streams", f"{name}-v{STREAM_LAYOUT}")
    return f"{root}/table", f"{root}/checkpoint"


def _drain(query) -> None:
    """Wait for an available-now stream to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed balls into the cleaned ball table, resuming from saved progress."""
    f = Feeds(spark, data_dir)
    table, checkpoint = _stream_paths(spark, data_dir, "delivery_ingest")
    _drain(live.start_delivery_ingest(spark, f.path("deliveries"), f.aliases, table, checkpoint))
    return live.read_ingested(spark, table)


def live_run_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every batter's runs and balls current from the streaming ball feed."""
    f = Feeds(spark, data_dir)
    table, checkpoint = _stream_paths(spark, data_dir, "run_tally")
    _drain(live.start_run_tally(spark, f.path("deliveries"), f.aliases, table, checkpoint))
    return live.run_tally(spark, table)


def live_innings_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a scoreboard of every innings current from the streaming ball feed."""
    f = Feeds(spark, data_dir)
    table, checkpoint = _stream_paths(spark, data_dir, "innings_scores")
    _drain(live.start_innings_scores(spark, f.path("deliveries"), f.aliases, table, checkpoint))
    return live.innings_scores(spark, table)


def live_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep season standings current from the streaming match feed."""
    f = Feeds(spark, data_dir)
    table, checkpoint = _stream_paths(spark, data_dir, "points_table")
    _drain(live.start_points_table(spark, f.path("cricket_matches"), f.aliases, table, checkpoint))
    return live.points_table(spark, table)
