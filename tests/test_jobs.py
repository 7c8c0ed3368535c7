"""Jobs that write tables or take a parameter."""

from pyspark.sql import functions as F

from compare import spark_rows
from wicketlake.operators import players, teams, tournament
from wicketlake.plans import jobs
from wicketlake.sources import Feeds
from wicketlake.sources.tables import read_snapshot, workspace


def test_publish_replaces_tables_and_counts_rows(spark, odd_dir):
    first = {r["table_name"]: r["rows"] for r in jobs.publish_stat_tables(spark, odd_dir).collect()}
    second = {r["table_name"]: r["rows"] for r in jobs.publish_stat_tables(spark, odd_dir).collect()}
    f = Feeds(spark, odd_dir)
    want = {"batting_stats": players.batting_stats(f.deliveries).count(),
            "bowling_stats": players.bowling_stats(f.deliveries).count(),
            "team_stats": teams.team_stats(f.matches).count()}
    assert first == second == want
    root = workspace(spark, odd_dir, "published")
    assert spark_rows(read_snapshot(spark, f"{root}/team_stats")) == spark_rows(teams.team_stats(f.matches))


def test_player_profile_combines_the_four_cards(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    name = players.top_batters(players.batting_stats(f.deliveries)).first()["player"]
    card = jobs.player_profile_of(spark, odd_dir, name).collect()
    assert len(card) == 1
    bat = players.batting_stats(f.deliveries).where(F.col("player") == name).first()
    assert card[0]["total_runs"] == bat["total_runs"] and card[0]["strike_rate"] == bat["strike_rate"]
    assert jobs.player_profile_of(spark, odd_dir, "Nobody At All").count() == 0


def test_team_summary_counts_titles(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    champs = tournament.season_champions(f.current)
    top = champs.groupBy("champion").count().orderBy(F.col("count").desc(), "champion").first()
    card = jobs.team_summary_of(spark, odd_dir, top["champion"]).first()
    assert card["titles"] == top["count"]
    assert jobs.team_summary_of(spark, odd_dir, "No Such Team").count() == 0


def test_csv_and_parquet_read_alike(spark, odd_dir, scratch):
    import pytest
    from wicketlake.sources import MissingColumnError, RAW_MATCHES, read_raw, write_csv

    parquet = read_raw(spark, f"{odd_dir}/cricket_matches.parquet", RAW_MATCHES)
    write_csv(parquet, f"{scratch}/matches.csv")
    csv = read_raw(spark, f"{scratch}/matches.csv", RAW_MATCHES, fmt="csv")
    # CSV has no way to tell empty text from NULL; both read back as NULL.
    blank_as_null = parquet.select(*[
        F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in parquet.dtypes
    ])
    assert spark_rows(csv.drop("ingested_at")) == spark_rows(blank_as_null.drop("ingested_at"))
    with pytest.raises(MissingColumnError):
        read_raw(spark, f"{odd_dir}/team_codes.parquet", RAW_MATCHES)


def test_a_folder_of_csv_feeds_is_read_like_parquet(spark, odd_dir, scratch):
    import shutil

    from wicketlake.sources import RAW_MATCHES, read_raw, write_csv

    write_csv(read_raw(spark, f"{odd_dir}/cricket_matches.parquet", RAW_MATCHES), f"{scratch}/cricket_matches.csv")
    shutil.copy(f"{odd_dir}/team_aliases.parquet", f"{scratch}/team_aliases.parquet")
    f = Feeds(spark, scratch, reuse_cleaned=False)
    assert f.path("cricket_matches").endswith(".csv")
    csv_stats = spark_rows(teams.team_stats(f.matches))
    assert csv_stats == spark_rows(teams.team_stats(Feeds(spark, odd_dir, reuse_cleaned=False).matches))
