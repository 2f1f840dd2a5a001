"""Daily reach of ads from small stored summaries, and the drift of the click model's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.operators.encoding import to_long
from clickwork.plans.impressions import distinct_impressions, impressions
from clickwork.session import shared_dir
from clickwork.sources.parts import StoredParts
from clickwork.sources.tables import IMPRESSION_SPARSE_FIELDS

USER_SKETCH = 12  # 4,096 registers: a standard error of 1.6 %
FLOOR_SKETCH = 800  # ranks within about 0.5 %


def utc_day(instant):
    """The UTC date of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def open_summaries(spark: SparkSession, folder: str) -> StoredParts:
    return StoredParts(spark, folder, "ad_id long, day date, impressions long, users binary, floors binary")


def store_new_days(store: StoredParts, log: DataFrame) -> None:
    """Add one summary per ad and day for the days of the log that aren't stored yet."""
    rows = log.select("imp_id", "ad_id", "user_id", "bid_floor", utc_day("event_ts").alias("day"))
    days = {r["day"] for r in rows.select("day").distinct().collect()}
    new = sorted(days - {r["day"] for r in store.read().select("day").distinct().collect()} - {None})
    if new:
        summaries = distinct_impressions(rows.where(F.col("day").isin(new))).groupBy("ad_id", "day").agg(
            F.count(F.lit(1)).alias("impressions"), F.hll_sketch_agg("user_id", USER_SKETCH).alias("users"),
            F.kll_sketch_agg_double("bid_floor", FLOOR_SKETCH).alias("floors"))
        store.add(",".join(map(str, new)), summaries)


def reach_by_day(summaries: DataFrame) -> DataFrame:
    """Reach of every ad on every day from its first to the last one stored, over the last seven days and in all."""
    last = summaries.agg(F.max("day")).first()[0]
    days = summaries.groupBy("ad_id").agg(F.min("day").alias("first")).select(
        "ad_id", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day"))
    by_day = Window.partitionBy("ad_id").orderBy("day")  # one row per day
    week, so_far = by_day.rowsBetween(-6, 0), by_day.rowsBetween(Window.unboundedPreceding, 0)
    merged = days.join(summaries, ["ad_id", "day"], "left").select(
        "ad_id", "day", F.coalesce(F.sum("impressions").over(week), F.lit(0)).alias("impressions_week"),
        F.sum("impressions").over(so_far).alias("impressions_total"),
        F.hll_union_agg("users").over(week).alias("users_week"), F.hll_union_agg("users").over(so_far).alias("users_total"),
        F.kll_merge_agg_double("floors").over(week).alias("floors_week"))
    return merged.select(
        "ad_id", "day", "impressions_week", "impressions_total",
        F.coalesce(F.hll_sketch_estimate("users_week"), F.lit(0)).alias("reach_week"),
        F.coalesce(F.hll_sketch_estimate("users_total"), F.lit(0)).alias("reach_total"),
        F.when(F.col("impressions_week") > 0, F.kll_sketch_get_quantile_double("floors_week", F.lit(0.5))).alias("median_floor_week"))


def ad_reach_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many users each ad has reached by each day. Only the summaries of new days are computed from the log."""
    store = open_summaries(spark, shared_dir(spark, "ad-days"))
    store_new_days(store, impressions(spark, sf_dir))
    return reach_by_day(store.read())


DRIFT_FIELDS = [*IMPRESSION_SPARSE_FIELDS, "click"]


def impression_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the values of every field moved each day from all days before.

    The distance is half the summed difference of shares. Values that are missing on a day add their earlier share, and
    all earlier shares sum to one, so only the values of the day itself are looked at.
    """
    rows = distinct_impressions(impressions(spark, sf_dir).select("imp_id", "event_ts", *DRIFT_FIELDS))
    text = {f: F.coalesce(F.col(f).cast("string"), F.lit("-1")) for f in DRIFT_FIELDS}
    text["hour"] = F.coalesce(F.right("hour", F.lit(2)), F.lit("-1"))
    values = to_long(rows.select(utc_day("event_ts").alias("day"), *[c.alias(f) for f, c in text.items()]), "day", DRIFT_FIELDS)
    counts = values.groupBy("field", "value", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(utc_day("event_ts").alias("day")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "rows_before", F.sum("rows").over(earlier))  # one row per day
    before = Window.partitionBy("field", "value").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    shares = counts.withColumn("before", F.sum("n").over(before)).join(totals.where("rows_before > 0"), "day").withColumns({
        "share": F.col("n") / F.col("rows"), "old_share": F.coalesce("before", F.lit(0)) / F.col("rows_before")})
    new = F.col("before").isNull()
    moved = F.sum(F.abs(F.col("share") - F.col("old_share")) - F.col("old_share"))
    return shares.groupBy("field", "day").agg(
        F.first("rows").alias("rows"), F.round((moved + 1) / 2, 9).alias("distance"),
        F.count_if(new).alias("new_values"),
        F.round(F.sum(F.when(new, F.col("n")).otherwise(0)) / F.first("rows"), 9).alias("new_share"))


FIELD_DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (imp_id) * FROM ad_impressions),
t AS (SELECT event_ts::DATE AS day, {", ".join(f"coalesce({'right(hour, 2)' if f == 'hour' else f}::VARCHAR, '-1') AS {f}" for f in DRIFT_FIELDS)} FROM d),
long AS (UNPIVOT t ON {", ".join(DRIFT_FIELDS)} INTO NAME field VALUE value),
days AS (SELECT day, count(*) AS n FROM t GROUP BY day),
old AS (SELECT a.day, sum(b.n) AS n FROM days a JOIN days b ON b.day < a.day GROUP BY a.day),
c AS (SELECT field, value, day, count(*) AS n FROM long GROUP BY ALL),
seen AS (SELECT c.field, c.value, o.day, sum(CASE WHEN c.day < o.day THEN c.n ELSE 0 END) AS before,
                sum(CASE WHEN c.day = o.day THEN c.n ELSE 0 END) AS today
         FROM c JOIN old o ON c.day <= o.day GROUP BY c.field, c.value, o.day)
SELECT s.field, s.day, d.n::BIGINT AS rows, round(sum(abs(today / d.n - before / o.n)) / 2, 9) AS distance,
       count(*) FILTER (before = 0)::BIGINT AS new_values, round(coalesce(sum(today) FILTER (before = 0), 0) / d.n, 9) AS new_share
FROM seen s JOIN days d ON s.day = d.day JOIN old o ON s.day = o.day GROUP BY s.field, s.day, d.n
"""
