import numpy as np
from pyspark.sql import functions as F

from clickwork.operators import top_products as top


def table(spark, vectors, first=0):
    return spark.createDataFrame([(i + first, v) for i, v in enumerate(vectors.tolist())], "id long, features array<float>")


def test_equals_all_pairs_and_skips_most_blocks(spark, tmp_path):
    rng = np.random.default_rng(1)
    direction = np.array([2.0, 1, 1, 0.5])
    users = direction + rng.normal(0, 0.2, (300, 4))
    items = (direction + rng.normal(0, 0.2, (2000, 4))) * rng.lognormal(0, 0.5, (2000, 1))
    items[700:900] = items[500:700]  # equal scores
    users[:5] = -users[:5]  # their best items are the shortest ones, so every block counts
    users, items = users.astype(np.float32).astype(float), items.astype(np.float32).astype(float)
    scores = (users @ items.T).astype(np.float32)
    got = {(r["id"], r["rank"]): (r["other"], r["score"]) for r in top.top_products(table(spark, users), table(spark, items), 5, 100).collect()}
    want = {(u, rank + 1): (int(i), float(scores[u, i])) for u in range(300)
            for rank, i in enumerate(np.lexsort((np.arange(2000), -scores[u]))[:5])}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(abs(got[k][1] - want[k][1]) < 1e-5 for k in want)

    blocks = top._blocks(table(spark, items), str(tmp_path / "blocks"), 100)
    looked_at = top.first_candidates(table(spark, users), blocks, 5).agg(F.sum(F.col("last") + 1)).first()[0]
    assert looked_at * 100 < 0.4 * users.shape[0] * items.shape[0]


def test_few_or_no_rows(spark):
    few = table(spark, np.eye(3))
    got = sorted(map(tuple, top.top_products(few, few, 5).select("id", "rank", "other").collect()))
    assert got[:3] == [(0, 1, 0), (0, 2, 1), (0, 3, 2)] and len(got) == 9
    assert top.top_products(few, few.limit(0), 5).count() == 0
    assert top.top_products(few.limit(0), few, 5).count() == 0


def test_any_number_of_ties_go_by_id(spark):
    others = table(spark, np.array([[1.0]] * 99 + [[5.0]]))
    for block_rows in (7, 4096):
        got = top.top_products(table(spark, np.array([[1.0]])), others, 5, block_rows).orderBy("rank").collect()
        assert [r["other"] for r in got] == [99, 0, 1, 2, 3]
