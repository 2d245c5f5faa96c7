"""Recommendations, revenue estimates and late arrivals, compared with plain Python."""

import datetime
import math
import random
import statistics
from collections import defaultdict

from marquee.plans import ratings


def test_lateness_against_a_running_maximum(spark, tmp_path):
    draw = random.Random(3)
    day = 86_400
    log = [(i, t := draw.randrange(20 * day), t - draw.choice([-90, 0, 5, 5, day, 3 * day])) for i in range(3_000)]
    log += [(10_000 + i, 7 * day, 7 * day - i) for i in range(50)]  # one second with many arrivals
    spark.createDataFrame(log, "arrival_id bigint, received_at bigint, timestamp bigint").write.parquet(
        str(tmp_path / "rating_arrivals.parquet"))
    seconds = defaultdict(list)
    for _, received, given in log:
        seconds[received].append(given)
    newest, late, total = None, defaultdict(list), defaultdict(int)
    for second in sorted(seconds):
        for given in seconds[second]:
            total[given // day] += 1
            if newest is not None and newest > given:
                late[given // day].append(newest - given)
        newest = max([*seconds[second], *([] if newest is None else [newest])])
    rows = {(r["day"] - datetime.date(1970, 1, 1)).days: r for r in ratings.rating_arrival_lateness(spark, str(tmp_path)).collect()}
    assert {d: r["ratings"] for d, r in rows.items()} == total
    for d, r in rows.items():
        assert (r["late"], r["max_late_seconds"]) == (len(late[d]), max(late[d], default=None))
        assert r["mean_late_seconds"] is None if not late[d] else math.isclose(r["mean_late_seconds"], statistics.fmean(late[d]))
