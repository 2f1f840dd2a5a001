"""Jobs over the mobile ad impression log."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.operators.embeddings import hashed_vector, held_vectors, in_stretches, meet_vectors, places, vector_lists
from clickwork.operators.encoding import field_vocabulary, to_long
from clickwork.operators.history import (click_histories, earlier_sessions, prior_counts, session_summaries,
                                          sessionize)
from clickwork.operators.ranking import exact_rank
from clickwork.operators.splits import split_weighted
from clickwork.functions.hashing import key_hash
from clickwork.session import shared_dir
from clickwork.sources.tables import IMPRESSION_SPARSE_FIELDS, SCHEMAS, read_table


def impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ad_impressions")


def distinct_impressions(df: DataFrame) -> DataFrame:
    """One row per imp_id; redelivered copies are identical, so any copy will do."""
    return df.dropDuplicates(["imp_id"])


def impression_long(df: DataFrame) -> DataFrame:
    text = df.select("imp_id", *[F.coalesce(F.col(c).cast("string"), F.lit("-1")).alias(c) for c in IMPRESSION_SPARSE_FIELDS])
    return to_long(text, "imp_id", IMPRESSION_SPARSE_FIELDS)


def impression_vocabulary(df: DataFrame) -> DataFrame:
    """Per field and value: id = 2 + rank in byte order (0 pads, 1 is unseen), and its row count."""
    return field_vocabulary(impression_long(df), start=2)


def impression_field_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vocabularies of the impression fields, written for reuse at scoring time."""
    vocab = impression_vocabulary(impressions(spark, sf_dir))
    out = shared_dir(spark, "impression-vocabulary")
    vocab.write.partitionBy("field").parquet(out)
    return spark.read.parquet(out).select("field", "value", "id", "count")


def _text_sql(c: str) -> str:
    return f"coalesce({c}::VARCHAR, '-1') AS {c}"


IMPRESSION_VOCABULARY_SQL = f"""
WITH t AS (SELECT {", ".join(_text_sql(c) for c in IMPRESSION_SPARSE_FIELDS)} FROM ad_impressions),
long AS (UNPIVOT t ON {", ".join(IMPRESSION_SPARSE_FIELDS)} INTO NAME field VALUE value)
SELECT field, value, (dense_rank() OVER (PARTITION BY field ORDER BY value) + 1)::BIGINT AS id, count(*)::BIGINT AS count
FROM long GROUP BY field, value
"""


def impression_split_weighted(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """About 8:1:1 by a seeded uniform hash of imp_id; copies share a split."""
    ids = impressions(spark, sf_dir).select("imp_id").distinct()
    return split_weighted(ids, "imp_id", (8, 1, 1), seed=seed)


SPLIT_WEIGHTED_SQL = """
WITH d AS (SELECT DISTINCT imp_id FROM ad_impressions),
u AS (SELECT imp_id, ('0x' || substr(md5('split42|' || imp_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u FROM d)
SELECT imp_id, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split FROM u
"""

CATEGORICAL_PROFILE_FIELDS = IMPRESSION_SPARSE_FIELDS


def profile_table(df: DataFrame, key: str, categorical: list[str]) -> DataFrame:
    """Per column: position, stored type, non-null and exact distinct counts; plus a table row.

    Values are compared as text in one long pass; partial aggregation keeps
    hot values from reaching the shuffle more than once per task.
    """
    fields = df.schema.fields
    long_df = df.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f.name).cast("string").alias("value")) for i, f in enumerate(fields)])))
    per_value = long_df.where(F.col("value").isNotNull()).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("position").agg(F.sum("n").alias("non_null"), F.count(F.lit(1)).alias("distinct"))
    spark = df.sparkSession
    meta = spark.createDataFrame([(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
                                 "position int, column string, type string")
    cols = F.broadcast(meta).join(per_col, "position", "left").select(
        "position", "column", "type", F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"))
    table = df.agg(F.count(F.lit(1)).alias("non_null"), F.count_distinct(key).alias("distinct")).select(
        F.lit(0).alias("position"), F.lit("__table__").alias("column"), F.lit("table").alias("type"),
        F.col("non_null").cast("long"), F.col("distinct").cast("long"))
    out = cols.unionByName(table)
    from pyspark.sql import Window
    width = F.sum(F.when(F.col("column").isin(*categorical), F.col("distinct")).otherwise(F.lit(0))).over(Window.partitionBy())
    # at most a few dozen rows: a single-partition window is harmless
    return out.select("*", width.cast("long").alias("one_hot_width"))


def click_log_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row and entity counts, non-null and exact distinct counts per column."""
    return profile_table(impressions(spark, sf_dir), "imp_id", CATEGORICAL_PROFILE_FIELDS)


def _profile_sql() -> str:
    fields = SCHEMAS["ad_impressions"].fields
    rows = " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS type, "
        f"count({f.name})::BIGINT AS non_null, count(DISTINCT {f.name})::BIGINT AS \"distinct\" FROM ad_impressions"
        for i, f in enumerate(fields))
    cats = ", ".join(f"'{c}'" for c in CATEGORICAL_PROFILE_FIELDS)
    return f"""
WITH c AS ({rows}
  UNION ALL SELECT 0, '__table__', 'table', count(*)::BIGINT, count(DISTINCT imp_id)::BIGINT FROM ad_impressions)
SELECT position::INTEGER AS position, "column", type, non_null, "distinct",
       (SELECT sum("distinct") FROM c WHERE "column" IN ({cats}))::BIGINT AS one_hot_width FROM c
"""


CLICK_LOG_PROFILE_SQL = _profile_sql()


def impressions_late_arrival_profile(spark: SparkSession, sf_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Arrival delay per event hour: rows, late rows, maximum delay and late share."""
    df = impressions(spark, sf_dir)
    delay = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(1e6)
    hour = F.timestamp_micros(F.floor(F.unix_micros("event_ts") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    g = df.select(hour.alias("event_hour"), delay.alias("d")).groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("rows"), F.sum((F.col("d") > late_seconds).cast("long")).alias("late_rows"),
        F.max("d").alias("max_delay_seconds"))
    return g.select("event_hour", "rows", "late_rows", F.col("max_delay_seconds").cast("double"),
                    (F.col("late_rows") / F.col("rows")).alias("late_share"))


LATE_ARRIVAL_SQL = """
WITH d AS (SELECT time_bucket(INTERVAL 1 HOUR, event_ts::TIMESTAMP) AS event_hour,
                  (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS d FROM ad_impressions)
SELECT event_hour, count(*)::BIGINT AS rows, count(*) FILTER (WHERE d > 3600)::BIGINT AS late_rows,
       max(d)::DOUBLE AS max_delay_seconds, (count(*) FILTER (WHERE d > 3600)) / count(*) AS late_share
FROM d GROUP BY event_hour
"""


# ----------------------------------------------------------------- histories

def behaviour_history(spark: SparkSession, sf_dir: str, max_len: int = 16) -> DataFrame:
    """The user's latest 16 clicked ads and categories strictly before each impression."""
    imps = distinct_impressions(impressions(spark, sf_dir))
    return click_histories(imps, max_len).select("imp_id", "user_id", "hist_ads", "hist_categories", "hist_len")


BEHAVIOUR_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT imp_id, user_id, event_ts, click, ad_id, ad_category FROM ad_impressions),
h AS (SELECT imp_id, user_id,
        list(CASE WHEN click = 1 THEN {'a': ad_id, 'c': ad_category} END) OVER w AS l
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, imp_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
f AS (SELECT imp_id, user_id, CASE WHEN user_id IS NULL THEN [] ELSE
        list_filter(coalesce(l, []), lambda x: x IS NOT NULL) END AS l FROM h),
t AS (SELECT imp_id, user_id, CASE WHEN len(l) > 16 THEN l[len(l) - 15:] ELSE l END AS l FROM f)
SELECT imp_id, user_id, list_transform(l, lambda x: x.a) AS hist_ads, list_transform(l, lambda x: x.c) AS hist_categories,
       len(l)::INTEGER AS hist_len FROM t
"""


def session_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The user's latest five earlier sessions (first ten ads each) per impression."""
    imps = distinct_impressions(impressions(spark, sf_dir))
    return earlier_sessions(imps).select("imp_id", "sessions", "sess_count")


def impression_sessions(spark: SparkSession, sf_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Batch form of the streaming session job: one summary row per user session."""
    imps = distinct_impressions(impressions(spark, sf_dir)).select("imp_id", "user_id", "event_ts", "click", "ad_id")
    return session_summaries(sessionize(imps, gap_seconds)).select(
        "user_id", "session_start", "session_end", "impressions", "clicks", "ads")


SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT imp_id, user_id, event_ts, click, ad_id FROM ad_impressions WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS st FROM d WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, imp_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_ts, imp_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS impressions,
       sum(click)::BIGINT AS clicks, list(ad_id ORDER BY event_ts, imp_id) AS ads
FROM s GROUP BY user_id, sid
"""

SESSION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT imp_id, user_id, event_ts, ad_id FROM ad_impressions),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS st FROM d WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, imp_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_ts, imp_id ROWS UNBOUNDED PRECEDING) AS sid FROM g),
heads AS (SELECT user_id, sid, list(ad_id ORDER BY event_ts, imp_id)[1:10] AS ads FROM s GROUP BY user_id, sid),
per AS (SELECT s.imp_id, list(h.ads ORDER BY h.sid) FILTER (WHERE h.sid IS NOT NULL) AS l
        FROM s LEFT JOIN heads h ON h.user_id = s.user_id AND h.sid < s.sid AND h.sid >= s.sid - 5 GROUP BY s.imp_id)
SELECT d.imp_id, coalesce(per.l, []) AS sessions, len(coalesce(per.l, []))::INTEGER AS sess_count
FROM d LEFT JOIN per USING (imp_id)
"""


PRIOR_FIELDS = {"ad": "ad_id", "site": "site_id", "user": "user_id"}


def impression_prior_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the ad, site and user of each impression had been shown and clicked by then.

    Only impressions that had arrived before it count, as a model in production would know no others.
    """
    return prior_counts(distinct_impressions(impressions(spark, sf_dir)), PRIOR_FIELDS)


def _prior_clicks_sql() -> str:
    counts = ", ".join(
        f"""CASE WHEN x.{c} IS NOT NULL THEN (SELECT count(*) FROM d p WHERE p.{c} = x.{c} AND p.known < x.event_ts) END AS {n}_shown,
       CASE WHEN x.{c} IS NOT NULL THEN (SELECT count(*) FROM d p WHERE p.{c} = x.{c} AND p.known < x.event_ts AND p.click = 1) END AS {n}_clicks"""
        for n, c in PRIOR_FIELDS.items())
    return f"""
WITH d AS (SELECT DISTINCT imp_id, ad_id, site_id, user_id, click, event_ts, greatest(event_ts, received_at) AS known FROM ad_impressions)
SELECT imp_id, {counts} FROM d x
"""


PRIOR_CLICKS_SQL = _prior_clicks_sql()


def ad_catalogue(imps: DataFrame) -> DataFrame:
    """Distinct ads with their category and a dense 0-based index."""
    ads = imps.groupBy("ad_id").agg(F.min("ad_category").alias("ad_category"))
    return exact_rank(ads, [F.col("ad_id")], rank_col="ad_index", total_col="n_ads")


def negative_histories(hist: DataFrame, ads: DataFrame, seed: int = 7) -> DataFrame:
    """For each history position p pick a different ad: index + 1 + hash mod (n - 1), wrapped."""
    exploded = hist.select("imp_id", F.posexplode("hist_ads").alias("p", "ad_id"))
    idx = exploded.join(ads.select("ad_id", "ad_index", "n_ads"), "ad_id")
    shift = F.lit(1) + F.pmod(key_hash(f"neg{seed}", F.col("imp_id"), "|", F.col("p")), F.col("n_ads") - 1)
    picked = idx.where(F.col("n_ads") > 1).withColumn("neg_index", F.pmod(F.col("ad_index") + shift, F.col("n_ads")))
    named = picked.join(ads.select(F.col("ad_index").alias("neg_index"), F.col("ad_id").alias("neg_ad"),
                                   F.col("ad_category").alias("neg_category")), "neg_index")
    grouped = named.groupBy("imp_id").agg(F.array_sort(F.collect_list(F.struct("p", "neg_ad", "neg_category"))).alias("__n"))
    out = hist.join(grouped, "imp_id", "left")
    empty = F.array().cast(grouped.schema["__n"].dataType)
    negs = F.coalesce(F.col("__n"), empty)
    return out.select("imp_id", "hist_ads", F.transform(negs, lambda e: e["neg_ad"]).alias("neg_ads"),
                      F.transform(negs, lambda e: e["neg_category"]).alias("neg_categories"))


def negative_history(spark: SparkSession, sf_dir: str, seed: int = 7) -> DataFrame:
    """One non-clicked ad per click-history position, chosen by a seeded hash."""
    imps = distinct_impressions(impressions(spark, sf_dir))
    hist = click_histories(imps)
    return negative_histories(hist, ad_catalogue(imps), seed)


def stored_ad_vectors(imps: DataFrame, dim: int) -> DataFrame:
    """A fixed vector for every ad, stored, so that Spark knows the table's true size when it plans the lookups."""
    folder = shared_dir(imps.sparkSession, "ad-vectors")
    ads = imps.select("ad_id").distinct()
    ads.select("ad_id", hashed_vector(dim, "ad|", F.col("ad_id")).alias("vector")).write.parquet(folder)
    return imps.sparkSession.read.parquet(folder)


def pooled_histories(hist: DataFrame, table: DataFrame, dim: int = 8) -> DataFrame:
    """Sum, mean (sum / (len + 1e-8)) and true max of the history's ad vectors.

    The vectors are summed where they are looked up; lists of them would be many times larger than the histories.
    """
    exploded = hist.select("imp_id", "hist_len", F.explode_outer("hist_ads").alias("ad_id"))
    part = [F.col("vector")[j] for j in range(dim)]
    pooled = exploded.join(table, "ad_id", "left").groupBy("imp_id", "hist_len").agg(
        *[F.sum(v).alias(f"s{j}") for j, v in enumerate(part)], *[F.max(v).alias(f"m{j}") for j, v in enumerate(part)])
    total, most = (F.array(*[F.coalesce(f"{c}{j}", F.lit(0.0)) for j in range(dim)]) for c in "sm")
    return pooled.select("imp_id", "hist_len", total.alias("sum"),
                         F.transform(total, lambda x: x / (F.col("hist_len") + F.lit(1e-8))).alias("mean"), most.alias("max"))


def sequence_pool(spark: SparkSession, sf_dir: str, dim: int = 8) -> DataFrame:
    """Pool each impression's click-history ad vectors into sum, mean and max."""
    imps = distinct_impressions(impressions(spark, sf_dir))
    hist = click_histories(imps)
    return pooled_histories(hist, stored_ad_vectors(imps, dim), dim)


def attention_weights(dim: int = 8, hidden=(80, 40), seed: int = 2024):
    """A fixed attention network (Glorot-normal weights from ``seed``, zero biases)."""
    rng = np.random.default_rng(seed)
    sizes = [4 * 2 * dim, *hidden, 1]
    return [rng.normal(0.0, (2.0 / (a + b)) ** 0.5, size=(a, b)) for a, b in zip(sizes[:-1], sizes[1:])]


def attention_scores(q, k, layers):
    """Score [q, k, q - k, q * k] with sigmoid hidden layers and a linear output (NumPy)."""
    x = np.concatenate([q, k, q - k, q * k], axis=1)
    for w in layers[:-1]:
        x = 1.0 / (1.0 + np.exp(-(x @ w)))
    return (x @ layers[-1])[:, 0]


def attention_pooled(hist: DataFrame, imps: DataFrame, table: DataFrame, dim: int = 8, seed: int = 2024) -> DataFrame:
    """Per impression: attention weight of every history ad against the candidate
    (ad and category vectors concatenated) and the weighted sum of the history vectors.

    Scores are unnormalised and empty histories pool to zeros. Histories stay whole: each stretch of impressions gets
    the vectors of its ads and categories once, and scores and sums them where it is.
    """
    layers = attention_weights(dim, seed=seed)
    categories = imps.select("ad_category").distinct().select(
        F.lit("category").alias("field"), F.col("ad_category").alias("value"),
        hashed_vector(dim, "category|", F.col("ad_category")).alias("vector"))
    vectors = table.select(F.lit("ad").alias("field"), F.col("ad_id").alias("value"), "vector").unionByName(categories)
    candidates = imps.select("imp_id", F.col("ad_id").alias("ad"), F.col("ad_category").alias("category"))
    stored = in_stretches(hist.select("imp_id", "hist_len", "hist_ads", "hist_categories").join(candidates, "imp_id", "left"))
    asked = F.array(*[F.struct(F.lit(field).alias("field"), F.array_append(listed, F.col(field)).alias("values"))
                      for field, listed in (("ad", "hist_ads"), ("category", "hist_categories"))])
    wanted = stored.select("__stretch", F.inline(asked)).select("__stretch", "field", F.explode("values").alias("value"))

    def pool(part: pa.Table, held: pa.Table) -> pa.Table:
        known = held_vectors(held, dim)
        weights, sizes, sums = [], [], []
        for start in range(0, part.num_rows, 4096):
            rows = part.slice(start, 4096)
            size = np.where(rows.column("ad").is_valid().to_numpy(), pc.list_value_length(rows.column("hist_ads")).to_numpy(), 0)
            rows = rows.filter(pa.array(size > 0))
            both = lambda ads, cats: np.concatenate([known[places(held, "ad", ads)], known[places(held, "category", cats)]], axis=1)
            shown = both(pc.list_flatten(rows.column("hist_ads")), pc.list_flatten(rows.column("hist_categories")))
            wanted_by = np.repeat(both(rows.column("ad"), rows.column("category")), size[size > 0], axis=0)
            weight = attention_scores(wanted_by, shown, layers)
            pooled, first = np.zeros((len(size), 2 * dim)), np.cumsum(size) - size
            for p in range(size.max(initial=0)):
                long = np.flatnonzero(size > p)
                pooled[long] += shown[first[long] + p] * weight[first[long] + p, None]
            weights.append(weight)
            sizes.append(size)
            sums.append(pooled)
        ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        return part.select(["imp_id", "hist_len"]).append_column(
            "weights", pa.ListArray.from_arrays(ends, np.concatenate(weights))).append_column(
            "pooled", vector_lists(np.concatenate(sums)))
    return meet_vectors(stored, wanted, vectors, pool, "imp_id long, hist_len int, weights array<double>, pooled array<double>")


def attention_pool(spark: SparkSession, sf_dir: str, dim: int = 8) -> DataFrame:
    """Click-history ad vectors pooled by a fixed attention network against the candidate ad."""
    imps = distinct_impressions(impressions(spark, sf_dir))
    hist = click_histories(imps)
    return attention_pooled(hist, imps, stored_ad_vectors(imps, dim), dim)
