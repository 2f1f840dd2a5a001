"""Streaming jobs give the same final tables for any arrival cut and after restarts."""

import os

import pytest
from pyspark.sql import functions as F

from clickwork.sources.tables import SCHEMAS
from clickwork.streaming import jobs


def _landing(spark, odd_dir, folder, parts=4):
    df = spark.read.schema(SCHEMAS["ad_impressions"]).parquet(os.path.join(odd_dir, "ad_impressions.parquet"))
    # arrival files cut by received_at, as a collector would deliver them
    cut = F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "imp_id"))
    tagged = df.withColumn("__f", cut)
    for i in range(1, parts + 1):
        tagged.where(F.col("__f") == i).drop("__f").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return os.path.join(folder, "part*")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hourly_ctr_is_arrival_independent_and_restartable(spark, odd_dir, tmp_path):
    src = _landing(spark, odd_dir, str(tmp_path / "land"))
    out = str(tmp_path / "hourly")
    first = _rows(jobs.hourly_ctr(spark, src, out))
    again = _rows(jobs.hourly_ctr(spark, src, out))
    one_go = _rows(jobs.hourly_ctr(spark, os.path.join(odd_dir, "ad_impressions*.parquet"), str(tmp_path / "h2")))
    assert first == again == one_go


def test_ingest_restart_does_not_repeat_rows(spark, odd_dir, tmp_path):
    src = _landing(spark, odd_dir, str(tmp_path / "land"))
    out = str(tmp_path / "ingest")
    a = jobs.ingest(spark, src, out)
    n = a.count()
    b = jobs.ingest(spark, src, out)
    assert b.count() == n == b.select("imp_id").distinct().count()
    quarantined = spark.read.parquet(f"{out}/quarantine").select("imp_id").distinct().count()
    total = spark.read.parquet(os.path.join(odd_dir, "ad_impressions.parquet")).select("imp_id").distinct().count()
    assert n + quarantined == total


def test_click_history_state_matches_one_pass(spark, odd_dir, tmp_path):
    src = _landing(spark, odd_dir, str(tmp_path / "land"))
    a = _rows(jobs.click_histories_stream(spark, src, str(tmp_path / "a")))
    b = _rows(jobs.click_histories_stream(spark, os.path.join(odd_dir, "ad_impressions*.parquet"), str(tmp_path / "b")))
    assert a == b


@pytest.mark.parametrize("job, checkpoint", [
    (jobs.click_histories_stream, "_checkpoint"),
    (jobs.sessions, "_checkpoint"),
    (jobs.hourly_ctr, "_checkpoint"),
    (jobs.ingest, "_checkpoints/clean")])
def test_small_files_share_a_micro_batch(spark, tmp_path, job, checkpoint):
    def batches(folder):
        return len([f for f in os.listdir(os.path.join(folder, checkpoint, "commits")) if f.isdigit()])

    # impressions made up for this test: 5 users, one row every 11 minutes
    ts = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 660)
    made = {"imp_id": F.col("id"), "event_ts": ts, "received_at": ts, "hour": jobs.utc_hour_text(ts), "click": F.col("id") % 2,
            "user_id": F.col("id") % 5, "ad_id": F.col("id") % 7, "ad_category": F.col("id") % 3, "site_id": F.lit("s")}
    rows = spark.range(400).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["ad_impressions"]])
    for part in range(4):
        rows.where(F.col("imp_id") % 4 == part).coalesce(1).write.parquet(str(tmp_path / f"land/part{part}"))
    src = str(tmp_path / "land/part*")
    together, apart = str(tmp_path / "together"), str(tmp_path / "apart")
    a = sorted(map(str, job(spark, src, together).collect()))
    b = sorted(map(str, job(spark, src, apart, batch_bytes=1).collect()))
    assert a == b and (batches(together), batches(apart)) == (1, 4)


def test_time_jobs_do_not_depend_on_session_time_zone(spark, small_dir):
    from clickwork.plans import impressions, streams

    def epoch_rows(df):
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c) for c, t in df.dtypes]
        return sorted(tuple(r) for r in df.select(*cols).collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = epoch_rows(impressions.impressions_late_arrival_profile(spark, small_dir))
        c = epoch_rows(streams.impressions_ingest(spark, small_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        b = epoch_rows(impressions.impressions_late_arrival_profile(spark, small_dir))
        d = epoch_rows(streams.impressions_ingest(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b and c == d
