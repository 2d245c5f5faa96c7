from marquee.plans.ratings import rating_counts_by_user_and_star


def test_star_counts_per_user(spark, tmp_path):
    spark.createDataFrame([(1, 1, 5.0, 0), (1, None, 0.5, 1), (1, 2, 3.0, 2), (1, 2, 3.0, 2), (2, 1, None, 3), (None, 1, 4.0, 4)],
                          "userId bigint, movieId bigint, rating double, timestamp bigint").write.parquet(
        str(tmp_path / "film_ratings.parquet"))
    rows = rating_counts_by_user_and_star(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    assert (rows[0]["rating_0_5"], rows[0]["rating_3_0"], rows[0]["rating_5_0"], rows[0]["votes"]) == (1, 2, 1, 4)
    assert rows[0]["extreme_share"] == 0.5
