"""Jobs over the hashed display-ad log (label, 13 counts, 26 categorical hashes)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.functions import vectors as V
from clickwork.functions.hashing import hash_bucket as hash_bucket_col, unit_hash, unit_hash_of
from clickwork.operators.embeddings import (attach_vectors, hashed_vector, init_embedding_table, looked_up,
                                            pair_kernel_products, pooled_interactions, standin_table)
from clickwork.operators.encoding import (approx_edges, attach_ids, bins_from_edges, field_cardinality, field_values,
                                          field_vocabulary, fill_missing, min_max_scale, min_max_state, to_long)
from clickwork.operators.splits import split_holdout
from clickwork.session import shared_dir
from clickwork.sources.tables import DENSE_FIELDS, SPARSE_FIELDS, read_table

EMBED_DIM = 8


def display_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "display_features")


def filled_values(df: DataFrame) -> DataFrame:
    """row_id and c1..c26 with nulls read as '-1'."""
    return fill_missing(df.select("row_id", *SPARSE_FIELDS), sparse=SPARSE_FIELDS)


def filled_long(df: DataFrame) -> DataFrame:
    """(row_id, field, position, value) for c1..c26 with nulls read as '-1'."""
    return to_long(filled_values(df), "row_id", SPARSE_FIELDS)


def display_vocabulary(df: DataFrame, start: int = 0) -> DataFrame:
    return field_vocabulary(filled_long(df), start=start)


def stored_vocabulary(filled: DataFrame, folder: str) -> DataFrame:
    """Write the vocabularies of the categorical fields, one folder per field, and read them back.

    Each file holds up to a million values of one field.
    """
    vocab = field_vocabulary(to_long(filled, "row_id", SPARSE_FIELDS))
    vocab.repartition("field", F.floor(F.col("id") / 1_000_000)).write.partitionBy("field").parquet(folder)
    return filled.sparkSession.read.parquet(folder)


# ---------------------------------------------------------------- cardinality

def display_field_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct values per categorical field after filling, with one-hot offsets."""
    vocab = display_vocabulary(display_table(spark, sf_dir))
    return field_cardinality(vocab, SPARSE_FIELDS)


def _filled_sql() -> str:
    return ", ".join(f"coalesce({c}, '-1') AS {c}" for c in SPARSE_FIELDS)


_FIELD_VALUES = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(SPARSE_FIELDS))

FIELD_CARDINALITY_SQL = f"""
WITH f AS (SELECT * FROM (VALUES {_FIELD_VALUES}) t(field, position)),
filled AS (SELECT {_filled_sql()} FROM display_features),
long AS (UNPIVOT filled ON {", ".join(SPARSE_FIELDS)} INTO NAME field VALUE value),
card AS (SELECT field, count(DISTINCT value) AS cardinality FROM long GROUP BY field)
SELECT f.position::INTEGER AS position, f.field, card.cardinality::BIGINT AS cardinality,
       coalesce(sum(card.cardinality) OVER (ORDER BY f.position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS "offset"
FROM f JOIN card USING (field)
"""


# ------------------------------------------------------------ one-hot indices

def display_one_hot_indices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sorted global one-hot positions (offset + id per field) of each row's values."""
    rows = fill_missing(display_table(spark, sf_dir).select("row_id", *SPARSE_FIELDS), sparse=SPARSE_FIELDS)
    vocab = stored_vocabulary(rows, shared_dir(spark, "display-vocabulary"))
    card = field_cardinality(vocab, SPARSE_FIELDS).orderBy("position").collect()  # one row per field
    places = [F.col(f"{c['field']}_id") + F.lit(c["offset"]) for c in card]
    width = F.lit(sum(c["cardinality"] for c in card)).cast("long")
    return attach_ids(rows, vocab, SPARSE_FIELDS).select("row_id", F.array(*places).alias("indices"), width.alias("width"))


ONE_HOT_INDICES_SQL = f"""
WITH filled AS (SELECT row_id, {_filled_sql()} FROM display_features),
long AS (UNPIVOT filled ON {", ".join(SPARSE_FIELDS)} INTO NAME field VALUE value),
vocab AS (SELECT field, value, (dense_rank() OVER (PARTITION BY field ORDER BY value) - 1) AS id
          FROM (SELECT DISTINCT field, value FROM long)),
f AS (SELECT * FROM (VALUES {_FIELD_VALUES}) t(field, position)),
card AS (SELECT field, count(*) AS cardinality FROM vocab GROUP BY field),
offs AS (SELECT f.field, coalesce(sum(cardinality) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
         FROM f JOIN card USING (field))
SELECT row_id, list((off + id)::BIGINT ORDER BY off + id) AS indices,
       (SELECT sum(cardinality) FROM card)::BIGINT AS width
FROM long JOIN vocab USING (field, value) JOIN offs USING (field)
GROUP BY row_id
"""


# ------------------------------------------------------------ feature encoding

def encode_display(df: DataFrame, out_dir: str) -> DataFrame:
    """Fill gaps, index categories by sorted value and min-max scale the counts.

    ``out_dir`` receives the vocabularies and the encoded table, which is read back.
    """
    filled = fill_missing(df, sparse=SPARSE_FIELDS, dense=DENSE_FIELDS)
    vocab = stored_vocabulary(filled, f"{out_dir}/vocabulary")
    state = min_max_state(filled, DENSE_FIELDS)
    encoded = attach_ids(filled, vocab, SPARSE_FIELDS).select(
        "row_id", "label", *[f"{c}_id" for c in SPARSE_FIELDS], *[min_max_scale(F.col(c), *state[c]).alias(c) for c in DENSE_FIELDS])
    encoded.write.parquet(f"{out_dir}/encoded")
    return df.sparkSession.read.parquet(f"{out_dir}/encoded")


def display_feature_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model-ready table: ids by sorted value per field, counts scaled to [0, 1]."""
    return encode_display(display_table(spark, sf_dir), shared_dir(spark, "display-encoding"))


def _feature_encoding_sql() -> str:
    ids = ",\n       ".join(
        f"(SELECT id FROM vocab v WHERE v.field = '{c}' AND v.value = coalesce(d.{c}, '-1'))::BIGINT AS {c}_id"
        for c in SPARSE_FIELDS)
    scaled = ",\n       ".join(
        f"CASE WHEN s.mx_{c} = s.mn_{c} THEN 0.0 ELSE (coalesce(d.{c}, 0) - s.mn_{c}) / (s.mx_{c} - s.mn_{c}) END AS {c}"
        for c in DENSE_FIELDS)
    stats = ", ".join(f"min(coalesce({c}, 0)) AS mn_{c}, max(coalesce({c}, 0)) AS mx_{c}" for c in DENSE_FIELDS)
    return f"""
WITH filled AS (SELECT row_id, {_filled_sql()} FROM display_features),
long AS (UNPIVOT filled ON {", ".join(SPARSE_FIELDS)} INTO NAME field VALUE value),
vocab AS (SELECT field, value, (dense_rank() OVER (PARTITION BY field ORDER BY value) - 1) AS id
          FROM (SELECT DISTINCT field, value FROM long)),
s AS (SELECT {stats} FROM display_features)
SELECT d.row_id, d.label,
       {ids},
       {scaled}
FROM display_features d, s
"""


FEATURE_ENCODING_SQL = _feature_encoding_sql()


# ------------------------------------------------------------------- split

def display_split_holdout(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """Exact 20% test, 20% of the rest validation, the remainder train."""
    return split_holdout(display_table(spark, sf_dir).select("row_id"), "row_id", seed=seed)


SPLIT_HOLDOUT_SQL = """
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY ('0x' || substr(md5('holdout42:' || row_id::VARCHAR), 1, 15))::BIGINT, row_id) - 1 AS r,
                  count(*) OVER () AS n FROM display_features),
c AS (SELECT *, ceil(0.2 * n)::BIGINT AS nt FROM r)
SELECT row_id, CASE WHEN r < nt THEN 'test' WHEN r < nt + ceil(0.2 * (n - nt))::BIGINT THEN 'validation' ELSE 'train' END AS split
FROM c
"""


# ------------------------------------------------------------------- hashing

def hash_buckets(df: DataFrame, num_buckets: int = 1_000_000, mask_zero: bool = False) -> DataFrame:
    filled = fill_missing(df.select("row_id", *SPARSE_FIELDS), sparse=SPARSE_FIELDS)
    return filled.select("row_id", F.array(*[hash_bucket_col(c, F.col(c), num_buckets, mask_zero)
                                             for c in SPARSE_FIELDS]).alias("buckets"))


def hash_bucket(spark: SparkSession, sf_dir: str, num_buckets: int = 1_000_000, mask_zero: bool = False) -> DataFrame:
    """Bounded ids per field from a 64-bit string hash; no vocabulary needed."""
    return hash_buckets(display_table(spark, sf_dir), num_buckets, mask_zero)


# ---------------------------------------------------------------- embeddings

def display_embedding_standin(df: DataFrame) -> DataFrame:
    """The fixed width-8 table e(f, v)_j = u('e|f|v|j') - 0.5 over the log's values."""
    return standin_table(field_values(filled_long(df)), "e", EMBED_DIM)


def display_row_vectors(df: DataFrame, combine=None) -> DataFrame:
    """``row_id`` and ``vectors``, those of the 26 categorical values or what ``combine`` makes of them."""
    return looked_up(filled_values(df), SPARSE_FIELDS, display_embedding_standin(df), EMBED_DIM, combine)


def embedding_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row's categorical values joined to their embedding vectors (long form)."""
    df = display_table(spark, sf_dir)
    long_df = filled_long(df)
    table = standin_table(field_values(long_df), "e", EMBED_DIM)
    return attach_vectors(long_df, table).select("row_id", "field", "position", "vector")


def _u_sql(expr: str) -> str:
    return f"(('0x' || substr(md5({expr}), 1, 8))::BIGINT / 4294967296.0)"


def _vec_sql(prefix_expr: str, dim: int = EMBED_DIM) -> str:
    return "[" + ", ".join(f"{_u_sql(f'{prefix_expr} || ' + repr('|' + str(j)))} - 0.5" for j in range(dim)) + "]"


_LONG_SQL = f"""
filled AS (SELECT row_id, {_filled_sql()} FROM display_features),
long AS (UNPIVOT filled ON {", ".join(SPARSE_FIELDS)} INTO NAME field VALUE value),
f AS (SELECT * FROM (VALUES {_FIELD_VALUES}) t(field, position)),
lv AS (SELECT row_id, field, position, value, {_vec_sql("'e|' || field || '|' || value")} AS vector
       FROM long JOIN f USING (field))
"""

EMBEDDING_LOOKUP_SQL = f"""
WITH {_LONG_SQL}
SELECT row_id, field, position::INTEGER AS position, vector FROM lv
"""


def dense_to_embedding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each dense count times one vector shared by all dense fields."""
    df = display_table(spark, sf_dir)
    shared = hashed_vector(EMBED_DIM, "dense")
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.coalesce(F.col(c), F.lit(0.0)).alias("x"))
                        for c in DENSE_FIELDS])
    long_df = df.select("row_id", F.inline(entries))
    return long_df.select("row_id", "field", V.vec_scale(shared, F.col("x")).alias("vector"))


def _dense_vec_sql() -> str:
    return "[" + ", ".join(f"{_u_sql(repr('dense|' + str(j)))} - 0.5" for j in range(EMBED_DIM)) + "]"


DENSE_TO_EMBEDDING_SQL = f"""
WITH long AS (UNPIVOT (SELECT row_id, {", ".join(f"coalesce({c}, 0.0) AS {c}" for c in DENSE_FIELDS)} FROM display_features)
              ON {", ".join(DENSE_FIELDS)} INTO NAME field VALUE x)
SELECT row_id, field, list_transform({_dense_vec_sql()}, lambda w: w * x) AS vector FROM long
"""


# --------------------------------------------------------------- linear score

def linear_weights(df: DataFrame) -> DataFrame:
    """Stand-in per-value weights w(f, v) = u('w|f|v') - 0.5 over the log's values."""
    vocab = field_values(filled_long(df))
    return vocab.select("field", "value", (unit_hash("w|", F.col("field"), "|", F.col("value")) - F.lit(0.5)).alias("weight"))


def dense_weights() -> list:
    return [unit_hash(f"a|{k}") - F.lit(0.5) for k in range(1, 14)]


def score_linear(df: DataFrame, weights: DataFrame, bias: float = -1.0) -> DataFrame:
    """logit = bias + per-value weights + dense dot product, and its sigmoid.

    The weights are looked up as vectors of length one and summed there; the
    dense part is a projection on the original row.
    """
    a = dense_weights()
    dense = sum((a[k] * F.coalesce(F.col(c), F.lit(0.0)) for k, c in enumerate(DENSE_FIELDS)), F.lit(0.0))
    rows = fill_missing(df.select("row_id", "label", dense.alias("__d"), *SPARSE_FIELDS), sparse=SPARSE_FIELDS)
    summed = looked_up(rows, SPARSE_FIELDS, weights.withColumn("vector", F.array("weight")), 1,
                       lambda vectors: vectors.sum(axis=1, keepdims=True))
    logit = F.lit(bias) + F.col("vectors")[0][0] + F.col("__d")
    return summed.select("row_id", "label", logit.alias("logit"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("probability"))


def linear_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fixed linear click model score per display row."""
    df = display_table(spark, sf_dir)
    return score_linear(df, linear_weights(df)).select("row_id", "logit", "probability")


LINEAR_SCORE_SQL = f"""
WITH filled AS (SELECT row_id, {_filled_sql()} FROM display_features),
long AS (UNPIVOT filled ON {", ".join(SPARSE_FIELDS)} INTO NAME field VALUE value),
w AS (SELECT row_id, sum({_u_sql("'w|' || field || '|' || value")} - 0.5) AS ws FROM long GROUP BY row_id),
d AS (SELECT row_id, -1.0 + {" + ".join(f"({_u_sql(repr('a|' + str(k)))} - 0.5) * coalesce(i{k}, 0.0)" for k in range(1, 14))} AS ds FROM display_features)
SELECT row_id, ds + ws AS logit, 1.0 / (1.0 + exp(-(ds + ws))) AS probability FROM d JOIN w USING (row_id)
"""


# ----------------------------------------------------------- interactions

def bi_interaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pooled pairwise interaction vector 0.5((sum e)^2 - sum e^2) per row."""
    pooled = display_row_vectors(display_table(spark, sf_dir), pooled_interactions)
    return pooled.select("row_id", F.col("vectors")[0].alias("vector"))


def fm_interaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Factorisation-machine pair term: sum of inner products over field pairs."""
    return bi_interaction(spark, sf_dir).select("row_id", V.vec_total(F.col("vector")).alias("fm"))


def pairwise_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner product of every pair of field embeddings, one row per pair."""
    rv = display_row_vectors(display_table(spark, sf_dir))
    pairs = rv.select("row_id", F.inline(V.pair_products(F.col("vectors"), F.lit(SPARSE_FIELDS))))
    return pairs.select("row_id", "field_i", "field_j", "inner")


def standin_kernels(fields: int = len(SPARSE_FIELDS), dim: int = EMBED_DIM, shape: str = "matrix") -> np.ndarray:
    """Fixed kernels K[a][b] = u('k|i|j|a|b') - 0.5 for every pair i < j of fields.

    ``shape`` is ``matrix``, ``diagonal`` (only a = b) or ``number`` (only a = b = 0).
    """
    cells = {"matrix": [(a, b) for a in range(dim) for b in range(dim)], "diagonal": [(a, a) for a in range(dim)],
             "number": [(0, 0)]}[shape]
    flat = np.array([[unit_hash_of(f"k|{i}|{j}|{a}|{b}") - 0.5 for a, b in cells]
                     for i in range(1, fields + 1) for j in range(i + 1, fields + 1)])
    return {"matrix": flat.reshape(-1, dim, dim), "diagonal": flat, "number": flat[:, 0]}[shape]


def pairwise_kernel_products(spark: SparkSession, sf_dir: str, shape: str = "matrix") -> DataFrame:
    """Component-wise and kernel-weighted products of every pair of field embeddings, as lists for each row."""
    rv = display_row_vectors(display_table(spark, sf_dir))
    return pair_kernel_products(rv, "row_id", standin_kernels(shape=shape))


BI_INTERACTION_SQL = f"""
WITH {_LONG_SQL},
c AS (SELECT row_id, j, sum(vector[j]) AS s, sum(vector[j] * vector[j]) AS q
      FROM lv, (SELECT unnest(range(1, {EMBED_DIM + 1})) AS j) GROUP BY row_id, j)
SELECT row_id, list(0.5 * (s * s - q) ORDER BY j) AS vector FROM c GROUP BY row_id
"""

FM_INTERACTION_SQL = f"""
WITH {_LONG_SQL},
c AS (SELECT row_id, j, sum(vector[j]) AS s, sum(vector[j] * vector[j]) AS q
      FROM lv, (SELECT unnest(range(1, {EMBED_DIM + 1})) AS j) GROUP BY row_id, j)
SELECT row_id, sum(0.5 * (s * s - q)) AS fm FROM c GROUP BY row_id
"""

PAIRWISE_PRODUCTS_SQL = f"""
WITH {_LONG_SQL}
SELECT a.row_id, a.field AS field_i, b.field AS field_j,
       list_sum(list_transform(range(1, {EMBED_DIM + 1}), lambda j: a.vector[j] * b.vector[j])) AS inner
FROM lv a JOIN lv b ON a.row_id = b.row_id AND a.position < b.position
"""


# ---------------------------------------------------------------- k-max pool

def k_max_pool(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """The k largest dense counts per row, largest first."""
    df = display_table(spark, sf_dir)
    values = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in DENSE_FIELDS])
    return df.select("row_id", V.top_k(values, k).alias("top"))


K_MAX_POOL_SQL = f"""
SELECT row_id, list_slice(list_reverse_sort([{", ".join(f"coalesce({c}, 0.0)" for c in DENSE_FIELDS)}]), 1, 3) AS top
FROM display_features
"""


# ---------------------------------------------------------- approximations

def approx_field_cardinality(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates per field, plus their sum as the one-hot width.

    One sketch per field over the long form (one row per row and field): the
    sketches merge map-side, and only 26 of them cross the shuffle.
    """
    long_df = filled_long(display_table(spark, sf_dir))
    est = long_df.groupBy("field").agg(F.approx_count_distinct("value", rsd).cast("long").alias("estimate"))
    total = est.agg(F.lit("__total__").alias("field"), F.sum("estimate").cast("long").alias("estimate"))
    return est.unionByName(total)


def approx_quantile_bins(spark: SparkSession, sf_dir: str, n_bins: int = 10) -> DataFrame:
    """Equal-frequency bins from approximate percentiles, duplicate edges dropped."""
    df = fill_missing(display_table(spark, sf_dir).select("row_id", *DENSE_FIELDS), dense=DENSE_FIELDS)
    edges = approx_edges(df, DENSE_FIELDS, n_bins)
    return df.select("row_id", F.array(*[bins_from_edges(F.col(c), edges[c]) for c in DENSE_FIELDS]).alias("bins"))


def binned_auc(scored: DataFrame, label: str = "label", score: str = "score", n_bins: int = 2000) -> DataFrame:
    """AUC estimated from a histogram of scores with bins of equal weight.

    The cuts are approximate percentiles, so crowded scores get narrow bins. Pairs that share a bin count half;
    a score that fills several bins alone is a tie and is counted half by the exact area too.
    """
    steps = [k / n_bins for k in range(1, n_bins)]
    cuts = scored.agg(F.percentile_approx(score, steps, 20 * n_bins).alias("cuts")).first()["cuts"] or []
    # a cut just above each value keeps the value itself with the ones below
    splits = sorted({math.nextafter(c, math.inf) for c in cuts} | set(cuts))
    binned = Bucketizer(splits=[-math.inf, *splits, math.inf] if splits else [-math.inf, 0.0, math.inf],
                        inputCol="__score", outputCol="b").transform(
        scored.select(F.col(label).cast("long").alias("y"), F.col(score).cast("double").alias("__score")))
    hist = binned.groupBy("b").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    below = F.coalesce(F.sum("neg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = hist.withColumn("below", below).agg(  # a few thousand rows at most
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2)).alias("A"))
    return out.select((F.col("P") + F.col("N")).cast("long").alias("rows"), F.col("P").cast("long").alias("positives"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("A") / (F.col("P") * F.col("N")))
                      .alias("auc_estimate"))


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Binned AUC of the fixed linear score over the whole display log."""
    df = display_table(spark, sf_dir)
    scored = score_linear(df, linear_weights(df)).select("label", F.col("probability").alias("score"))
    return binned_auc(scored)


# ------------------------------------------------------------ init tables

def init_embeddings(spark: SparkSession, sf_dir: str, embedding_size: int | str = 8,
                    init_std: float = 1e-4, seed: int = 1024) -> DataFrame:
    """Initial embedding table: a reproducible N(0, init_std) vector per field value."""
    vocab = field_values(filled_long(display_table(spark, sf_dir)))
    return init_embedding_table(vocab, embedding_size, init_std, seed)
