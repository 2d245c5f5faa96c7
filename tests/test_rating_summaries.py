"""Rating summaries of a few votes made up for the tests, against rows worked out by hand."""

import datetime as dt

import pytest

from marquee.operators.normalize import normalize_money, normalize_release_date
from marquee.plans import ratings

DAY = 86_400
# User, film, stars, seconds; the last three votes lack something.
VOTES = [(1, 10, 4.0, 0), (1, 10, 4.0, 0), (1, 10, 2.0, 40 * DAY), (2, 10, 5.0, DAY), (2, 11, 0.5, DAY),
         (None, 10, 3.0, 2 * DAY), (3, None, 1.0, 3 * DAY), (3, 11, None, 4 * DAY)]


def at(days):
    return dt.datetime(1970, 1, 1) + dt.timedelta(days=days)


@pytest.fixture(scope="module")
def votes(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("votes"))
    spark.createDataFrame(VOTES, "userId bigint, movieId bigint, rating double, timestamp bigint").write.parquet(
        f"{folder}/film_ratings.parquet")
    return folder


@pytest.mark.parametrize("job, expected", [
    (ratings.rating_counts_long, {(10, 4.0, 2), (10, 2.0, 1), (10, 5.0, 1), (10, 3.0, 0), (11, 0.5, 1)}),
    (ratings.film_rating_summary, {(10, 5, 2, 3.6, at(0), at(40)), (11, 1, 1, 0.5, at(1), at(1))}),
    (ratings.user_activity_summary, {(1, 3, 1, 10 / 3, at(0), at(40)), (2, 2, 2, 2.75, at(1), at(1)),
                                     (3, 1, 0, 1.0, at(3), at(3))}),
    (ratings.monthly_rating_activity, {(dt.date(1970, 1, 1), 6, 3, 2, 17.5 / 6), (dt.date(1970, 2, 1), 1, 1, 1, 2.0)}),
    (ratings.latest_rating_per_user_film, {(1, 10, 2.0, at(40), 3), (2, 10, 5.0, at(1), 1), (2, 11, 0.5, at(1), 1)}),
    (ratings.duplicate_rating_lines, {(1, 10, 4.0, 0, 2)}),
])
def test_summaries(spark, votes, job, expected):
    found = {tuple(r) for r in job(spark, votes).collect()}
    assert found == expected


def test_strict_parsing_stops_at_found_values_without_a_meaning(spark):
    rows = spark.createDataFrame([("$2 million", "July 1990"), ("£3 million", "soon"), (None, None)], "money string, day string")
    read = normalize_release_date(normalize_money(rows, "money", "m", strict=True), "day", "d", strict=True)
    assert [(r["m"], r["d"]) for r in read.collect()] == [(2e6, dt.date(1990, 7, 1)), (None, None), (None, None)]
    odd = spark.createDataFrame([("$1,234.567.890", "July 39, 1990")], "money string, day string")
    assert normalize_money(odd, "money", "m").first()["m"] is None
    for strict in (normalize_money(odd, "money", "m", strict=True), normalize_release_date(odd, "day", "d", strict=True)):
        with pytest.raises(Exception, match="cannot be read"):
            strict.collect()
