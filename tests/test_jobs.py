"""Laws and independently computed values of jobs that have no reference SQL."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwork.operators.metrics import log_loss, roc_auc
from clickwork.plans import binned, brands, display, movies
from clickwork.session import shared_dir
from clickwork.sources.delimited import import_click_log, read_click_log
from clickwork.sources.tables import read_table
from clickwork.streaming import jobs


def test_shared_folder_is_asked_for_on_a_cluster():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session(), "x")


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/Los_Angeles", "UTC"])
def test_valid_impressions_pass_in_every_time_zone(spark, small_dir, zone):
    """The clocks of Berlin go back on 25 October 2026, within the data."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = read_table(spark, small_dir, "ad_impressions")
        assert rows.where(jobs.rejection_reason(rows).isNotNull()).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_binned_area_is_close_for_crowded_scores(spark):
    rng = np.random.default_rng(3)
    label = rng.random(20_000) < 0.3
    score = 1 / (1 + np.exp(-(rng.normal(0, 12, 20_000) + 14 * label)))  # crowds near 0 and 1
    score[:4000] = 0.5
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(label, score)], "label int, score double")
    exact = roc_auc(df, "label", "score").first()["auc"]
    assert display.binned_auc(df).first()["auc_estimate"] == pytest.approx(exact, abs=0.005)


def test_recommendations_are_the_best_factor_products(spark, small_dir):
    fit = movies.fitted_als(spark, small_dir)
    users = {r["id"]: np.array(r["features"]) for r in fit.model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in fit.model.itemFactors.collect()}
    ids = {r["u"]: r["user_id"] for r in fit.users.collect()}
    got = {}
    for r in movies.movie_recommendations(spark, small_dir).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["score"]))
    for u, vector in list(users.items())[:20]:
        best = sorted((float(vector @ v) for v in items.values()), reverse=True)[:5]
        assert [s for _, s in sorted(got[ids[u]])] == pytest.approx(best, abs=1e-4)
    item_ids, by_item = {r["i"]: r["item_id"] for r in fit.items.collect()}, {}
    for r in movies.movie_top_users(spark, small_dir).collect():
        by_item.setdefault(r["item_id"], []).append((r["rank"], r["score"], r["user_id"]))
    assert len(by_item) == len(items)
    for i, vector in list(items.items())[:20]:
        best = sorted((float(vector @ v) for v in users.values()), reverse=True)[:5]
        assert [s for _, s, _ in sorted(by_item[item_ids[i]])] == pytest.approx(best, abs=1e-4)
        assert len({u for *_, u in by_item[item_ids[i]]}) == 5
    pairs = movies.movie_rating_predict(spark, small_dir)
    assert pairs.where(F.abs(F.col("prediction") - F.col("rating") - F.col("error")) > 1e-9).count() == 0


def test_token_frequency_is_sorted_and_complete(spark, small_dir):
    rows = brands.token_frequency(spark, small_dir).collect()
    assert [(-r["n"], r["token"]) for r in rows] == sorted((-r["n"], r["token"]) for r in rows)
    assert {r["vocabulary_size"] for r in rows} == {len(rows)}


def test_brand_model_ranks_better_than_chance(spark, small_dir):
    scored = brands.brand_company_fm(spark, small_dir.replace("sf0.001", "sf0.1")).cache()
    assert roc_auc(scored, "label", "score").first()["auc"] > 0.5
    assert scored.where("score is null or isnan(score)").count() == 0
    assert scored.groupBy("brand", "company").agg(F.countDistinct("score").alias("n")).where("n > 1").count() == 0


def test_learning_curve_measures_every_iteration(spark, small_dir):
    curve = [tuple(r) for r in binned.binned_ctr_learning_curve(spark, small_dir, 6).orderBy("iteration").collect()]
    assert [r[0] for r in curve] == list(range(1, 7)) and all(0 <= r[3] <= 1 and r[2] > 0 for r in curve)
    losses = [r[1] for r in curve]
    assert len(set(losses)) == 6 and losses == sorted(losses, reverse=True)
    early = binned.binned_ctr_learning_curve(spark, small_dir, 2).orderBy("iteration").collect()
    assert [r["train_loss"] for r in early] == pytest.approx(losses[:2], abs=1e-9)


def _half_sum(y, predicted):
    return (np.mean(predicted[y == 1]) + 1 - np.mean(predicted[y == 0])) / 2


def test_log_import_keeps_text_and_sets_broken_lines_aside(spark, tmp_path):
    (tmp_path / "raw.txt").write_text('1\t2.5\ta "b", c\n2\tNaN\t x\\ \n3\t\t\n4\t1\n5\t1\tx\ty\n6\tno\t"q"\n', encoding="utf-8")
    schema = "id long, x double, t string"
    got = import_click_log(spark, str(tmp_path / "raw.txt"), spark.createDataFrame([], schema).schema, str(tmp_path / "out"))
    rows = {r["id"]: (r["x"], r["t"]) for r in got.collect()}
    assert math.isnan(rows.pop(2)[0]) and got.where("id = 2").first()["t"] == " x\\ "
    assert rows == {1: (2.5, 'a "b", c'), 3: (None, None), 6: (None, '"q"')}
    assert sorted(r["value"] for r in spark.read.text(str(tmp_path / "out" / "quarantine")).collect()) == ["4\t1", "5\t1\tx\ty"]
    other = spark.createDataFrame([], "id long, y double, t string").schema
    with pytest.raises(Exception, match="header"):
        read_click_log(spark, str(tmp_path / "out" / "log"), other).collect()


def test_factor_tuning_judges_later_ratings(spark, small_dir):
    trials = movies.movie_factor_tuning(spark, small_dir).orderBy("trial_no").collect()
    assert [(t["rank"], t["regularisation"]) for t in trials] == [(k, r) for k in (5, 10, 20) for r in (0.01, 0.1, 1.0)]
    best = min(trials, key=lambda t: t["validation_rmse"])
    assert [t["chosen"] for t in trials] == [t is best for t in trials]
    latest = sorted(((r["rated_at"], r["user_id"], r["item_id"], r["rating"])
                     for r in movies.prepared_ratings(spark, small_dir).collect()))
    ratings = np.array([r[3] for r in latest])
    n = len(ratings)
    baseline = np.sqrt(np.mean((ratings[9 * n // 10:] - ratings[:8 * n // 10].mean()) ** 2))
    assert best["test_rmse"] > 0 and {round(t["baseline_rmse"], 9) for t in trials} == {round(float(baseline), 9)}


def test_binned_regression_ends_at_the_weights_of_another_optimiser(spark, small_dir):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array
    rows = binned._binned_rows(spark, small_dir, 10, 42).where("split = 'train'")
    steps = binned.fit_regression(rows, 131)
    ours = log_loss(binned._scored(rows, steps[-1:]), "label", "score").first()[0]
    hot = F.transform(F.sequence(F.lit(1), F.lit(130)), lambda i: F.array_contains("places", i).cast("double"))
    vectors = rows.select("label", array_to_vector(hot).alias("features"))
    other = LogisticRegression(maxIter=200, tol=1e-9, standardization=False).fit(vectors).transform(vectors)
    theirs = log_loss(other.select("label", vector_to_array("probability")[1].alias("score")), "label", "score").first()[0]
    assert ours == pytest.approx(theirs, abs=2e-4) and len(steps) < 30
