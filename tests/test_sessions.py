import os
import random

from pyspark.sql import functions as F

from clickwork.operators.history import sessionize
from clickwork.session import shared_dir


def expected(rows, gap):
    out, last = {}, {}
    for user, ts, imp in sorted(rows):
        pos, seq, place, before = last.get(user, (-1, -1, -1, None))
        pos, (seq, place) = pos + 1, (seq, place + 1) if before is not None and ts - before <= gap else (seq + 1, 0)
        last[user] = pos, seq, place, ts
        out[imp] = pos, seq, place
    return out


def test_users_in_several_ranges_are_cut_with_one_sort(spark):
    # made-up log: user 1 fills several ranges, with long and short sessions
    draw = random.Random(3)
    users = [1] * 500 + [draw.randrange(2, 9) for _ in range(100)]
    rows = [(u, draw.randrange(3_000) if u == 1 else draw.randrange(60_000), i) for i, u in enumerate(users)]
    imps = spark.createDataFrame(rows, "user_id long, at long, imp_id long").withColumn("event_ts", F.timestamp_seconds("at"))
    base = os.path.dirname(shared_dir(spark, "x"))
    stored = {d for d in os.listdir(base) if d.startswith("ranges-")} if os.path.isdir(base) else set()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for gap in (5, 15, 4_000):
            got = {r["imp_id"]: (r["pos"], r["session_seq"], r["pos_in_session"]) for r in sessionize(imps, gap).collect()}
            assert got == expected(rows, gap)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({d for d in os.listdir(base) if d.startswith("ranges-")} - stored) == 3
