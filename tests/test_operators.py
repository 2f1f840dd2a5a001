"""Worked examples and laws of the operators, on rows built here."""

import math

from pyspark.sql import functions as F
from clickwork.operators.encoding import bins_from_edges, exact_edges, min_max_scale, min_max_state
from clickwork.operators.metrics import coverage_at_lowest_threshold, hard_label_auc, precision_recall_curve, roc_auc
from clickwork.operators.ranking import exact_rank, running_totals
from clickwork.operators.splits import assign_folds, split_holdout
from clickwork.operators.stats import merge_summaries, partial_summaries, summary_table


def test_stats_with_missing_example_and_merge(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, 3.0), (4, None)], "k int, x double")
    whole = summary_table(merge_summaries(partial_summaries(df, [], ["x"])), ["x"]).first()
    assert (whole.n, whole.mean, whole.stddev, whole.min, whole.max, whole.missing) == (2, 2.0, 1.0, 1.0, 3.0, 2)
    parts = partial_summaries(df, ["k"], ["x"])
    merged = summary_table(merge_summaries(parts), ["x"]).first()
    assert merged.n == 2 and math.isclose(merged.stddev, 1.0) and merged.missing == 2


def test_min_max_constant_column_is_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    lo, hi = min_max_state(df, ["x"])["x"]
    assert [r[0] for r in df.select(min_max_scale(F.col("x"), lo, hi)).collect()] == [0.0, 0.0, 0.0]


def test_quantile_bins_examples(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5])], "k long, x double")
    e = exact_edges(df, "k", ["x"], 2)["x"]
    assert [r[0] for r in df.orderBy("k").select(bins_from_edges(F.col("x"), e)).collect()] == [0, 0, 0, 1, 1]
    df2 = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 0, 0, 1, 2])], "k long, x double")
    e2 = exact_edges(df2, "k", ["x"], 4)["x"]
    assert e2 == [0.0, 0.75, 2.0]
    assert [r[0] for r in df2.orderBy("k").select(bins_from_edges(F.col("x"), e2)).collect()] == [0, 0, 0, 0, 1, 1]


def test_auc_examples(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.6), (1, 0.7), (1, 0.8)], "label int, score double")
    assert roc_auc(df).first().auc == 1.0
    hard = df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    assert hard_label_auc(hard).first().auc == 0.75
    tie = spark.createDataFrame([(0, 0.5), (1, 0.5)], "label int, score double")
    assert roc_auc(tie).first().auc == 0.5
    one = spark.createDataFrame([(1, 0.5), (1, 0.7)], "label int, score double")
    assert roc_auc(one).first().auc is None


def test_auc_matches_pairwise_count(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(roc_auc(df).first().auc, want, rel_tol=1e-12)


def test_coverage_example(spark):
    df = spark.createDataFrame([(0, 0.1), (1, 0.3), (0, 0.4), (1, 0.8)], "label int, score double")
    curve = precision_recall_curve(df)
    row = coverage_at_lowest_threshold(curve).first()
    assert row.threshold == 0.3 and row.coverage == 0.75


def test_exact_split_sizes_and_partition_independence(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "k")
    a = {r.k: r.split for r in split_holdout(df, "k").collect()}
    b = {r.k: r.split for r in split_holdout(df.repartition(5), "k").collect()}
    assert a == b
    sizes = {s: list(a.values()).count(s) for s in ("test", "validation", "train")}
    assert sizes["test"] == math.ceil(0.2 * 1003)
    assert sizes["validation"] == math.ceil(0.2 * (1003 - sizes["test"]))


def test_fold_sizes(spark):
    folds = [r.fold for r in assign_folds(spark.range(0, 100).withColumnRenamed("id", "k"), "k", 3).collect()]
    assert sorted(folds.count(f) for f in range(3)) == [33, 33, 34]


def test_rank_with_one_hot_group(spark):
    # one group holds most rows: ranks must still be consecutive inside it
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v long")
    ranked = exact_rank(df, [F.col("v")], rank_col="r", total_col="n", within=["g"])
    got = {(r.g, r.v): (r.r, r.n) for r in ranked.collect()}
    assert all(got[("hot", i)] == (i, 500) for i in range(500))
    assert all(got[("cold", i)] == (i, 7) for i in range(7))


def test_rare_tokens_rule(spark):
    from clickwork.plans.brands import token_counts
    df = spark.createDataFrame([(1, ["a", "a"]), (2, ["b"])], "k long, tokens array<string>")
    vocab, cv = token_counts(df, "k", min_total=2)
    assert vocab == ["a"]
    counts = {r.k: r.words.toArray().tolist() for r in cv.transform(df).collect()}
    assert counts == {1: [2.0], 2: [0.0]}


def test_approx_cardinality_within_five_percent(spark, small_dir):
    from clickwork.plans import display
    est = {r.field: r.estimate for r in display.approx_field_cardinality(spark, small_dir).collect()}
    exact = {r.field: r.cardinality for r in display.display_field_cardinality(spark, small_dir).collect()}
    for f, n in exact.items():
        assert abs(est[f] - n) <= max(1, 0.05 * n)
    assert abs(est["__total__"] - sum(exact.values())) <= 0.05 * sum(exact.values())


def test_approx_roc_auc_close_to_exact(spark, small_dir):
    from clickwork.plans import display
    df = display.display_table(spark, small_dir)
    scored = display.score_linear(df, display.linear_weights(df)).select("label", F.col("probability").alias("score"))
    exact = roc_auc(scored, "label", "score").first().auc
    est = display.approx_roc_auc(spark, small_dir).first().auc_estimate
    assert abs(est - exact) <= 0.005


def test_token_frequency_matches_python_count(spark, small_dir):
    import os
    import re
    from collections import Counter
    import duckdb
    from clickwork.plans import brands
    got = {r.token: r.n for r in brands.token_frequency(spark, small_dir).collect()}
    names = [r[0] for r in duckdb.sql(f"select company from '{os.path.join(small_dir, 'brand_links.parquet')}'").fetchall()]
    want = Counter()
    for name in names:
        text = re.sub(r"[()\[\]{}（）【】［］｛｝〔〕<>《》]", " ", name)
        text = re.sub("有限责任公司|有限公司|公司", " ", text).lower()
        for tok in re.findall(r"[一-鿿]|[^\W一-鿿]+", text):
            want[tok] += 1
    assert got == dict(want)


def test_ranks_over_many_ranges(spark):
    df = spark.range(0, 2000).select((F.col("id") % 37).alias("g"), F.col("id").alias("v"))
    ranked = exact_rank(df, [F.col("v")], rank_col="r", total_col="n", within=["g"])
    got = sorted((r.g, r.v, r.r, r.n) for r in ranked.collect())
    want = []
    for g in range(37):
        vs = [v for v in range(2000) if v % 37 == g]
        want += [(g, v, i, len(vs)) for i, v in enumerate(vs)]
    assert got == sorted(want)


def test_running_totals_plan_does_not_grow_with_partitions(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("v"))
    sizes, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for n in (3, 300):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            sums = running_totals(df, ["v"], {"s": F.col("v"), "n": F.lit(1)}, with_grand_total=True)
            assert sums.where("s <> v * (v + 1) / 2 or n <> v + 1 or s__total <> 4498500").count() == 0
            sizes.append(len(sums._jdf.queryExecution().optimizedPlan().toString().split("\n")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sizes[0] == sizes[1]


def test_rank_of_nulls_and_of_no_rows(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 1)], "g string, v int")
    got = {(r.g, r.v): (r.r, r.n) for r in exact_rank(df, ["v"], "r", "n", within=["g"]).collect()}
    assert got == {(None, 1): (0, 2), (None, 2): (1, 2), ("a", 1): (0, 1)}
    assert exact_rank(df.limit(0), ["v"], "r", "n").count() == 0


def test_hash_buckets_with_and_without_a_place_for_zero(spark, small_dir):
    from clickwork.functions.hashing import hash_bucket
    values = ["0", "0.0", "-0.", "+00.00", ".0", " 0 ", "0e16817d", "0d", "0f", "", ".", "10", "0x0", "-1", None]
    df = spark.createDataFrame([(v,) for v in values * 2], "v string")
    zero = {r.v: r.b for r in df.select("v", hash_bucket("c1", F.col("v"), 50, mask_zero=True).alias("b")).collect()}
    assert all((zero[v] == 0) == (v in values[:6]) and 0 <= zero[v] < 50 for v in values)
    from clickwork.plans import display
    rows = display.hash_bucket(spark, small_dir, num_buckets=1000).collect()
    again = {r.row_id: r.buckets for r in display.hash_bucket(spark, small_dir, num_buckets=1000).repartition(7).collect()}
    table = {r.row_id: r for r in display.display_table(spark, small_dir).collect()}
    seen = {}
    for r in rows:
        assert len(r.buckets) == 26 and again[r.row_id] == r.buckets
        for i, b in enumerate(r.buckets, 1):
            assert 0 <= b < 1000 and seen.setdefault((i, table[r.row_id][f"c{i}"] or "-1"), b) == b
