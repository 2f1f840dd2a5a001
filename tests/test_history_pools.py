"""Pooled click histories: right values, and no list of vectors on its way through one machine."""

import math
import re

from clickwork.plans import impressions


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_history_vectors_are_pooled_without_lists_of_them(spark):
    hist = spark.createDataFrame([(1, [7, 8, 7], 3), (2, [], 0)], "imp_id long, hist_ads array<bigint>, hist_len int")
    table = spark.createDataFrame([(7, [1.0, -3.0]), (8, [-5.0, -1.0])], "ad_id long, vector array<double>")
    pooled = impressions.pooled_histories(hist, table, 2)
    got = {r.imp_id: r for r in pooled.collect()}
    assert got[1].sum == [-3.0, -7.0] and got[1].max == [1.0, -1.0] and got[2].sum == got[2].mean == got[2].max == [0.0, 0.0]
    assert all(math.isclose(m, s / 3, rel_tol=1e-6) for m, s in zip(got[1].mean, got[1].sum))
    assert "collect_list" not in _plan(pooled)


def test_attention_shuffles_ids_and_no_vectors(spark, tmp_path, capsys):
    imps = spark.createDataFrame([(1, 10, 100), (2, 11, 101)], "imp_id long, ad_id long, ad_category long")
    hist = spark.createDataFrame([(1, [11], [101], 1), (2, [], [], 0)],
                                 "imp_id long, hist_ads array<bigint>, hist_categories array<bigint>, hist_len int")
    table = spark.createDataFrame([(10, [0.5] * 8), (11, [1.0] * 8)], "ad_id long, vector array<double>")
    for name, rows in (("imps", imps), ("hist", hist), ("table", table)):  # stored, so that their sizes are known
        rows.write.parquet(str(tmp_path / name))
    hist, imps, table = (spark.read.parquet(str(tmp_path / name)) for name in ("hist", "imps", "table"))
    impressions.attention_pooled(hist, imps, table).explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not [columns for columns in moved if re.search(r"\b(q|__v)#", columns)]


def test_attention_keeps_histories_whole(spark):
    """Weights and sums are made where a history's vectors are; its items are never gathered again."""
    imps = spark.createDataFrame([(1, 10, 100), (2, 11, 101), (3, 12, 100)], "imp_id long, ad_id long, ad_category long")
    hist = spark.createDataFrame([(1, [11, 12, 11], [101, 100, 101], 3), (2, [], [], 0), (3, [11], [101], 1)],
                                 "imp_id long, hist_ads array<bigint>, hist_categories array<bigint>, hist_len int")
    table = spark.createDataFrame([(10, [0.5] * 8), (11, [1.0] * 8), (12, [2.0] * 8)], "ad_id long, vector array<double>")
    pooled = impressions.attention_pooled(hist, imps, table)
    assert "collect_list" not in _plan(pooled)
    got = {r.imp_id: r for r in pooled.collect()}
    first, second, third = got[1].weights
    assert first == third != second and math.isclose(got[1].pooled[0], first + 2 * second + third)
    assert got[2].weights == [] and got[2].pooled == [0.0] * 16 and math.isclose(got[3].pooled[0], got[3].weights[0])
