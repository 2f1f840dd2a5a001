"""Streaming ingest, hourly click rates, sessions and per-user click histories."""

from __future__ import annotations

import heapq
import itertools

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from clickwork.operators.history import session_summaries, sessionize
from clickwork.sources.tables import SCHEMAS


BATCH_BYTES = 1 << 30


def impression_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The impression log as a stream (files are taken in arrival order).

    Every micro-batch takes waiting files up to ``batch_bytes``, at least one. Each has a fixed cost for all state
    partitions, so a log of many small files must not get a micro-batch for each of them.
    """
    return spark.readStream.schema(SCHEMAS["ad_impressions"]).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def utc_hour_text(ts) -> F.Column:
    """YYMMDDHH of a timestamp in UTC, whatever the session time zone."""
    hour = F.pmod(F.floor(F.unix_micros(ts) / 3_600_000_000), F.lit(24)).cast("string")
    return F.concat(F.date_format(utc_date(ts), "yyMMdd"), F.lpad(hour, 2, "0"))


def utc_date(ts) -> F.Column:
    """Date of a timestamp in UTC, counted from the epoch, so that no local clock change matters."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def rejection_reason(df: DataFrame) -> F.Column:
    return (F.when(F.col("event_ts").isNull(), F.lit("missing event_ts"))
            .when(F.col("click").isNull() | ~F.col("click").isin(0, 1), F.lit("click not 0 or 1"))
            .when(F.col("hour").isNull() | (F.col("hour") != utc_hour_text(F.col("event_ts"))), F.lit("hour differs from event_ts")))


def ingest(spark: SparkSession, source: str, out: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Validate, quarantine bad rows with a reason, drop redelivered copies, write the
    clean table partitioned by event_date. Re-running resumes from the checkpoint."""
    stream = impression_stream(spark, source, batch_bytes)
    stream = stream.withColumn("reason", rejection_reason(stream))
    bad = stream.where(F.col("reason").isNotNull())
    good = stream.where(F.col("reason").isNull()).drop("reason")
    clean = good.dropDuplicates(["imp_id"]).withColumn(
        "event_date", utc_date(F.col("event_ts")))
    q1 = (clean.writeStream.format("parquet").option("path", f"{out}/clean").partitionBy("event_date")
          .option("checkpointLocation", f"{out}/_checkpoints/clean").trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", f"{out}/quarantine")
          .option("checkpointLocation", f"{out}/_checkpoints/quarantine").trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    cols = [f.name for f in SCHEMAS["ad_impressions"].fields] + ["event_date"]
    schema = T.StructType(list(SCHEMAS["ad_impressions"].fields) + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{out}/clean").select(*cols)


def _upsert_log(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's updated rows under its batch id (replays overwrite the same folder)."""
    batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The newest version of every key in an upsert log."""
    log = spark.read.parquet(path)
    best = log.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return log.join(best, [*key, "batch_id"]).drop("batch_id")


def hourly_ctr(spark: SparkSession, source: str, out: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Impressions, clicks and click rate per (site, UTC hour), counting each imp_id once.

    No watermark: a row is folded into its event hour however late it comes, and
    the changed hourly rows are emitted after every micro-batch.
    """
    stream = impression_stream(spark, source, batch_bytes).dropDuplicates(["imp_id"])
    agg = stream.groupBy("site_id", F.window("event_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("click").cast("long").alias("clicks"))
    rows = agg.select("site_id", F.col("w.start").alias("window_start"), "impressions", "clicks")
    q = (rows.writeStream.outputMode("update").foreachBatch(lambda b, i: _upsert_log(b, i, f"{out}/log"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    final = latest_rows(spark, f"{out}/log", ["site_id", "window_start"])
    return final.select("site_id", "window_start", F.col("impressions").cast("long"), "clicks",
                        (F.col("clicks") / F.col("impressions")).alias("ctr"))


def sessions(spark: SparkSession, source: str, out: str, gap_seconds: int = 1800, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Sessions per user (gap over 30 minutes starts a new one), kept exact under late rows.

    Each micro-batch appends its new distinct impressions to a stored table and
    re-cuts the sessions of only the users it touched.
    """
    stream = impression_stream(spark, source, batch_bytes).where(F.col("user_id").isNotNull()).dropDuplicates(["imp_id"]) \
        .select("imp_id", "user_id", "event_ts", "click", "ad_id")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
        spark_ = batch.sparkSession
        stored = spark_.read.parquet(f"{out}/rows")
        mine = stored.drop("batch_id")
        if batch_id:  # the first batch has all rows
            users = spark_.read.parquet(f"{out}/rows/batch_id={batch_id}").select("user_id").distinct()
            mine = mine.join(users, "user_id", "left_semi")
        summary = session_summaries(sessionize(mine, gap_seconds))
        summary.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/sessions/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    log = spark.read.parquet(f"{out}/sessions")
    newest = log.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    final = log.join(newest, ["user_id", "batch_id"])
    return final.select("user_id", "session_start", "session_end", "impressions", "clicks", "ads")


HISTORY_STATE = "ads array<bigint>, categories array<bigint>, ts array<timestamp>, ids array<bigint>, clicks bigint, last_click_ts timestamp"
HISTORY_OUT = "user_id bigint, ads array<bigint>, categories array<bigint>, clicks bigint, last_click_ts timestamp"


def _history_update(max_len: int):
    def update(key, pdfs, state):
        # plain tuples: a user's few rows are not worth a data frame of their own
        held, clicks, last = [], 0, None
        if state.exists:
            ads, cats, ts, ids, clicks, last = state.get
            held = list(zip(ts, ids, ads, cats))
        for pdf in pdfs:
            clicks += len(pdf)
            held = heapq.nlargest(max_len, itertools.chain(
                held, zip(pdf["event_ts"], pdf["imp_id"].tolist(), pdf["ad_id"].tolist(), pdf["ad_category"].tolist())))
            last = held[0][0] if last is None else max(last, held[0][0])
        ts, ids, ads, cats = (list(c) for c in zip(*sorted(held)))
        state.update((ads, cats, ts, ids, clicks, last))
        yield pd.DataFrame({"user_id": [key[0]], "ads": [ads], "categories": [cats], "clicks": [clicks], "last_click_ts": [last]})
    return update


def click_histories_stream(spark: SparkSession, source: str, out: str, max_len: int = 16,
                           batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per-user state: the latest clicked ads by event time, total clicks and last click time."""
    clicks = (impression_stream(spark, source, batch_bytes).where(F.col("user_id").isNotNull() & (F.col("click") == 1))
              .dropDuplicates(["imp_id"])
              .select("user_id", "imp_id", "event_ts", "ad_id", "ad_category"))
    rows = clicks.groupBy("user_id").applyInPandasWithState(
        _history_update(max_len), HISTORY_OUT, HISTORY_STATE, "update", GroupStateTimeout.NoTimeout)
    q = (rows.writeStream.outputMode("update").foreachBatch(lambda b, i: _upsert_log(b, i, f"{out}/log"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return latest_rows(spark, f"{out}/log", ["user_id"]).select("user_id", "ads", "categories", "clicks", "last_click_ts")
