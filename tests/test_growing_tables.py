"""Tables that grow by parts: dictionaries, daily summaries, vectors of new users."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwork.operators.dictionaries import add_values, dictionary, open_dictionary
from clickwork.operators.fold_in import fold_in
from clickwork.plans import growing_log, movies, reach
from clickwork.session import shared_dir
from clickwork.sources.tables import DENSE_FIELDS, SPARSE_FIELDS, read_table


def test_a_dictionary_never_changes_an_id(spark):
    store = open_dictionary(spark, shared_dir(spark, "dictionary"))
    batches = [[("a", "m"), ("a", "x"), ("a", "m"), ("b", "é")], [("a", "b"), ("a", "x"), ("a", "a"), ("c", "")], []]
    seen = []
    for number, rows in enumerate([*batches, batches[0]], 1):
        number = 1 if number == 4 else number  # the first batch comes again
        add_values(store, number, spark.createDataFrame(rows, "field string, value string"))
        seen.append({(r["field"], r["value"]): (r["id"], r["version"], r["count"]) for r in dictionary(store).collect()})
    assert seen[0] == {("a", "m"): (2, 1, 2), ("a", "x"): (3, 1, 1), ("b", "é"): (2, 1, 1)}
    assert seen[1] == {("a", "m"): (2, 1, 2), ("a", "x"): (3, 1, 2), ("b", "é"): (2, 1, 1),
                       ("a", "a"): (4, 2, 1), ("a", "b"): (5, 2, 1), ("c", ""): (2, 2, 1)}
    assert seen[3] == seen[2] == seen[1]


def test_reach_is_close_to_exact_counts_however_the_days_arrive(spark, small_dir):
    log = read_table(spark, small_dir, "ad_impressions")
    ads = [r["ad_id"] for r in log.groupBy("ad_id").count().orderBy(F.desc("count")).limit(20).collect()]
    log = log.where(F.col("ad_id").isin(ads))
    at_once, day_by_day = (reach.open_summaries(spark, shared_dir(spark, "days")) for _ in range(2))
    reach.store_new_days(at_once, log)
    reach.store_new_days(day_by_day, log.where("event_ts >= '2026-10-26'"))
    reach.store_new_days(day_by_day, log)
    reach.store_new_days(day_by_day, log)
    rows = {r["imp_id"]: r for r in log.collect()}.values()
    day = lambda r: datetime.datetime.fromtimestamp(r["event_ts"].timestamp(), datetime.timezone.utc).date()
    last = max(map(day, rows))
    for store in (at_once, day_by_day):
        got = reach.reach_by_day(store.read()).collect()
        assert len(got) == sum((last - min(day(r) for r in rows if r["ad_id"] == ad)).days + 1 for ad in ads)
        for g in got:
            so_far = [r for r in rows if r["ad_id"] == g["ad_id"] and day(r) <= g["day"]]
            week = [r for r in so_far if (g["day"] - day(r)).days < 7]
            assert (g["impressions_week"], g["impressions_total"]) == (len(week), len(so_far))
            for name, part in (("reach_week", week), ("reach_total", so_far)):
                users = len({r["user_id"] for r in part} - {None})
                assert abs(g[name] - users) <= max(1, users / 10)
            floors = np.array([r["bid_floor"] for r in week])
            if week:
                assert max((floors < g["median_floor_week"]).mean(), (floors > g["median_floor_week"]).mean()) <= 0.52
            else:
                assert g["median_floor_week"] is None


def test_fold_in_solves_the_least_squares_of_every_user(spark):
    rng = np.random.default_rng(5)
    items = {i: rng.normal(size=3) for i in range(12)}
    rated = [(u, i, float(rng.integers(1, 6))) for u in range(6) for i in range(12) if rng.random() < 0.2 + u / 8]
    rated += [(7, 99, 4.0), (8, 3, 5.0), (8, 99, 1.0), (8, 4, None)]  # no item 99 in the model
    got = fold_in(spark.createDataFrame(rated, "id long, other long, rating double"),
                  spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "other long, features array<double>"), 3, 0.1)
    got = {r["id"]: r["features"] for r in got.collect()}
    assert 7 not in got and set(got) == {u for u, i, r in rated if i in items and r is not None}
    for user, vector in got.items():
        mine = [(items[i], r) for u, i, r in rated if u == user and i in items and r is not None]
        v, r = np.array([m[0] for m in mine]), np.array([m[1] for m in mine])
        stacked = np.vstack([v, np.sqrt(0.1 * len(r)) * np.eye(3)])
        assert vector == pytest.approx(np.linalg.lstsq(stacked, np.r_[r, 0, 0, 0], rcond=None)[0], abs=1e-9)


def test_refreshed_recommendations_reach_everyone_with_new_ratings(spark, small_dir):
    rated = sorted(movies.prepared_ratings(spark, small_dir).collect(), key=lambda r: (r["rated_at"], r["user_id"], r["item_id"]))
    old = len(rated) * 8 // 10
    known = {r["item_id"] for r in rated[:old]}
    active = {r["user_id"] for r in rated[old:]} & {r["user_id"] for r in rated if r["item_id"] in known}
    got = {}
    for r in movies.movie_recommendations_refresh(spark, small_dir).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], -r["score"], r["item_id"]))
    assert set(got) == active
    for best in got.values():
        best.sort()
        assert [b[0] for b in best] == [1, 2, 3, 4, 5] and [b[1:] for b in best] == sorted(b[1:] for b in best)
        assert {b[2] for b in best} <= known


def test_online_scores_equal_a_plain_loop_and_survive_a_restart(spark, small_dir):
    log = growing_log.in_batches(read_table(spark, small_dir, "display_clicks"), 4)
    folder = shared_dir(spark, "online")
    growing_log.follow_clicks(log, 2, folder)
    got = {r["row_id"]: r for r in growing_log.follow_clicks(log, 4, folder).collect()}
    rows = sorted(log.collect(), key=lambda r: r["row_id"])
    assert set(got) == {r["row_id"] for r in rows}
    weights, curvature = {}, {}
    for batch in range(1, 5):
        sums = {}
        for r in (r for r in rows if r["batch"] == batch):
            inputs = {(f, r[f] or "-1"): 1.0 for f in SPARSE_FIELDS} | {("bias", ""): 1.0}
            inputs |= {(f, ""): np.log1p(max(r[f] or 0.0, 0.0)) for f in DENSE_FIELDS}
            score = 1 / (1 + np.exp(-sum(x * weights.get(k, 0.0) for k, x in inputs.items())))
            assert got[r["row_id"]]["score"] == pytest.approx(score, abs=1e-9) and got[r["row_id"]]["batch"] == batch
            for k, x in inputs.items():
                slope, more = sums.get(k, (0.0, 0.0))
                sums[k] = slope + (r["label"] - score) * x, more + score * (1 - score) * x * x
        for k, (slope, more) in sums.items():
            curvature[k] = curvature.get(k, 10.0) + more
            weights[k] = weights.get(k, 0.0) + slope / curvature[k] / 5
