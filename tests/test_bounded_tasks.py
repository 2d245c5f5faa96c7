"""Jobs whose tasks stay small however long the tables get."""

from marquee.operators import relational
from marquee.plans import  ratings
from marquee.sources.raw import read_ratings
from marquee.streaming import ratings as stream_ratings


def test_latest_votes_are_dealt_to_tasks_by_their_number(spark, data_root, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_AT_ONCE", 5_000)
    assert ratings.latest_rating_per_user_film(spark, f"{data_root}/sf0.01").rdd.getNumPartitions() >= 20


def test_votes_of_one_account_on_one_film_are_spread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_AT_ONCE", 500)
    spark.range(10_000).selectExpr("7L userId", "if(id < 9000, 1, id) movieId", "id % 10 / 2D + 0.5 rating", "id div 2 timestamp").write.parquet(
        str(tmp_path / "film_ratings.parquet"))
    dealt = ratings.dealt_by_time(read_ratings(spark, str(tmp_path)))
    assert max(dealt.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()) < 3_000
    votes = {v["movieId"]: v for v in ratings.latest_rating_per_user_film(spark, str(tmp_path)).collect()}
    assert len(votes) == 1_001 and (votes[1]["votes"], votes[1]["rating"]) == (9_000, 5.0)


def test_daily_counts_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_AT_ONCE", 100)
    rows = spark.range(2_000).selectExpr("date_add(date'2020-01-01', cast(id % 5 as int)) day", "id userId", "1L rows", "1L votes", "2D stars")
    assert stream_ratings._sum_parts(rows).rdd.getNumPartitions() >= 20


def test_sides_of_a_null_safe_join_are_not_broadcast(spark):
    left, right = (spark.range(3).selectExpr("id k", f"id {name}") for name in "ab")
    joined = relational.join_null_safe(left, right, "k")
    assert joined.count() == 3 and "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
