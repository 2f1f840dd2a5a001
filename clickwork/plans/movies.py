"""Explicit-rating recommendation: counts, latest-rating upserts, ALS factorisation."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.operators.fold_in import fold_in
from clickwork.operators.ranking import exact_rank
from clickwork.operators.top_products import top_products
from clickwork.operators.tuning import choose, fit_trials, stacked_predictions
from clickwork.session import shared_dir
from clickwork.sources.models import latest, model_folder, publish, table_fingerprint
from clickwork.sources.tables import read_table


def ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ratings")


def movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "movies")


def ratings_entity_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, distinct users, items and pairs, items missing from the catalogue, catalogue size."""
    r = ratings(spark, sf_dir)
    m = movies(spark, sf_dir)
    counts = r.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
                   F.count_distinct("item_id").alias("items"))
    pairs = r.select("user_id", "item_id").distinct().agg(F.count(F.lit(1)).alias("pairs"))
    unknown = r.select("item_id").distinct().join(m.select("item_id"), "item_id", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_items"))
    catalogue = m.agg(F.count(F.lit(1)).alias("catalogue"))
    # four single-row aggregates side by side, joined on a constant key
    k = F.lit(1)
    out = (counts.withColumn("__k", k).join(pairs.withColumn("__k", k), "__k")
           .join(unknown.withColumn("__k", k), "__k").join(catalogue.withColumn("__k", k), "__k"))
    return out.select(*[F.col(c).cast("long") for c in ("rows", "users", "items", "pairs", "unknown_items", "catalogue")])


RATINGS_ENTITY_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT item_id)::BIGINT AS items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings))::BIGINT AS pairs,
       (SELECT count(*) FROM (SELECT DISTINCT item_id FROM ratings) r WHERE item_id NOT IN (SELECT item_id FROM movies))::BIGINT AS unknown_items,
       (SELECT count(*) FROM movies)::BIGINT AS catalogue
FROM ratings
"""


def latest_per_pair(df: DataFrame) -> DataFrame:
    """One row per (user, item): the greatest rated_at, ties to the higher rating.

    A max over a struct is an ordinary mergeable aggregate, so the result does
    not depend on row order or batch cuts, and re-applying rows changes nothing.
    """
    best = df.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("__b"))
    return best.select("user_id", "item_id", F.col("__b.rating").alias("rating"), F.col("__b.rated_at").alias("rated_at"))


def prepared_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_per_pair(ratings(spark, sf_dir).distinct())


class RatingStore:
    """The current rating table as numbered Parquet versions in one folder.

    ``merge`` folds a batch into the latest version by key and writes the next
    version; re-applying a batch reproduces the same table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.version = spark, path, 0

    def current(self) -> DataFrame | None:
        return None if self.version == 0 else self.spark.read.parquet(f"{self.path}/v{self.version}")

    def merge(self, batch: DataFrame) -> DataFrame:
        rows = batch.select("user_id", "item_id", "rating", "rated_at")
        old = self.current()
        merged = latest_per_pair(rows if old is None else old.unionByName(rows))
        self.version += 1
        merged.repartition("user_id").write.parquet(f"{self.path}/v{self.version}")
        return self.current()


def ratings_latest_upsert(spark: SparkSession, sf_dir: str, batches: int = 4) -> DataFrame:
    """Merge rating rows batch by batch (one batch twice) so each pair holds its latest rating."""
    r = ratings(spark, sf_dir)
    store = RatingStore(spark, shared_dir(spark, "ratings-current"))
    cut = F.pmod(F.xxhash64("user_id", "item_id", "rated_at", "rating"), F.lit(batches))
    for b in range(batches):
        store.merge(r.where(cut == b))
    final = store.merge(r.where(cut == 1))
    known = movies(spark, sf_dir).select("item_id", F.lit(True).alias("__known"))
    return final.join(known, "item_id", "left").select(
        "user_id", "item_id", "rating", "rated_at", F.coalesce("__known", F.lit(False)).alias("known_item"))


RATINGS_LATEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings),
b AS (SELECT user_id, item_id, max({'t': rated_at, 'r': rating}) AS m FROM r GROUP BY user_id, item_id)
SELECT user_id, item_id, m.r AS rating, m.t AS rated_at, item_id IN (SELECT item_id FROM movies) AS known_item FROM b
"""


def _als(rank: int = 10, regularisation: float = 0.01) -> ALS:
    return ALS(rank=rank, maxIter=10, regParam=regularisation, userCol="u", itemCol="i", ratingCol="rating",
               seed=42, coldStartStrategy="nan", nonnegative=False)


def id_index(df: DataFrame, col: str, index_col: str) -> DataFrame:
    """Dense 0-based int index of the distinct ids (ALS needs int ids; ours are 64-bit)."""
    return exact_rank(df.select(col).distinct(), [F.col(col)], rank_col=index_col, total_col=None) \
        .select(col, F.col(index_col).cast("int").alias(index_col))


class FittedFactors:
    """ALS factors plus the id indexes that map model ids back to user and item ids."""

    def __init__(self, model: ALSModel, users: DataFrame, items: DataFrame):
        self.model, self.users, self.items = model, users, items

    def indexed(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self.users, "user_id").join(self.items, "item_id")


def fitted_als(spark: SparkSession, sf_dir: str) -> FittedFactors:
    """Fit on all prepared pairs once per state of the table; saved without overwriting, then reloaded."""
    registry = model_folder(spark, "movie-als", table_fingerprint(ratings(spark, sf_dir)))
    if latest(spark, registry) is None:
        folder = shared_dir(spark, "movie-als")
        prepared = prepared_ratings(spark, sf_dir)
        id_index(prepared, "user_id", "u").write.parquet(f"{folder}/users")
        id_index(prepared, "item_id", "i").write.parquet(f"{folder}/items")
        users, items = spark.read.parquet(f"{folder}/users"), spark.read.parquet(f"{folder}/items")
        train = prepared.join(users, "user_id").join(items, "item_id").select("u", "i", F.col("rating").cast("float"))
        _als().fit(train).write().save(f"{folder}/model")
        publish(spark, registry, folder)
    folder = latest(spark, registry)
    return FittedFactors(ALSModel.load(f"{folder}/model"), spark.read.parquet(f"{folder}/users"),
                         spark.read.parquet(f"{folder}/items"))


def _best(fit: FittedFactors, keys: DataFrame, key: str, key_ix: str, others: DataFrame, other: str, other_ix: str, k: int) -> DataFrame:
    """``key, rank, other, score`` of the k highest predicted ratings of every key; ids ascend with their index."""
    factors = {"u": fit.model.userFactors, "i": fit.model.itemFactors}
    best = top_products(factors[key_ix], factors[other_ix], k)
    return best.join(keys, F.col("id") == F.col(key_ix)).join(others, F.col("other") == F.col(other_ix)).select(key, "rank", other, "score")


def movie_recommendations(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Each user's five best items (rated ones included) with trimmed titles."""
    fit = fitted_als(spark, sf_dir)
    report = shared_dir(spark, "movie-counts")
    prepared_ratings(spark, sf_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items")).write.parquet(report)
    recs = _best(fit, fit.users, "user_id", "u", fit.items, "item_id", "i", k)
    titles = movies(spark, sf_dir).select(F.col("item_id"), F.trim(F.col("title")).alias("title"))
    out = recs.join(titles, "item_id", "left").select("user_id", "rank", "item_id", "title", "score")
    path = shared_dir(spark, "movie-recommendations")
    out.write.parquet(path)
    return spark.read.parquet(path)


def movie_top_users(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """For every item, the five users predicted to rate it highest."""
    fit = fitted_als(spark, sf_dir)
    return _best(fit, fit.items, "item_id", "i", fit.users, "user_id", "u", k)


def movie_rating_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted rating, observed latest rating and error for every rated pair."""
    fit = fitted_als(spark, sf_dir)
    prepared = prepared_ratings(spark, sf_dir)
    pred = fit.model.transform(fit.indexed(prepared))
    return pred.select("user_id", "item_id", "rating",
                       F.col("prediction").cast("double").alias("prediction"),
                       (F.col("prediction").cast("double") - F.col("rating")).alias("error"))


def movie_recommendations_refresh(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The k best movies for everyone with one of the latest 20% of ratings, newcomers included, without a new factorisation.

    Items keep the vectors that were fitted on the old ratings. Each of these users gets a new vector from all own
    ratings; both tables are written to the shared folder. Users who rated only items without a vector are left out.
    """
    folder, rank, regularisation = shared_dir(spark, "movie-refresh"), 10, 0.01
    ratings_by_time(prepared_ratings(spark, sf_dir)).write.parquet(f"{folder}/ratings")
    rated = spark.read.parquet(f"{folder}/ratings")
    old = rated.where("part = 'train'")
    for column, index in (("user_id", "u"), ("item_id", "i")):
        id_index(old, column, index).write.parquet(f"{folder}/{column}")
    users, items = spark.read.parquet(f"{folder}/user_id"), spark.read.parquet(f"{folder}/item_id")
    model = _als(rank, regularisation).fit(
        old.join(users, "user_id").join(items, "item_id").select("u", "i", F.col("rating").cast("float")))
    model.itemFactors.join(items, F.col("id") == F.col("i")).select("i", "item_id", "features").write.parquet(f"{folder}/items")
    vectors = spark.read.parquet(f"{folder}/items")
    active = rated.join(rated.where("part <> 'train'").select("user_id").distinct(), "user_id", "left_semi")
    fold_in(active.select(F.col("user_id").alias("id"), F.col("item_id").alias("other"), "rating"),
            vectors.select(F.col("item_id").alias("other"), "features"), rank, regularisation).write.parquet(f"{folder}/users")
    best = top_products(spark.read.parquet(f"{folder}/users"), vectors.select(F.col("i").alias("id"), "features"), k)
    titles = movies(spark, sf_dir).select("item_id", F.trim("title").alias("title"))
    return best.join(items, F.col("other") == F.col("i")).join(titles, "item_id", "left").select(
        F.col("id").alias("user_id"), "rank", "item_id", "title", "score")


FACTOR_GRID = [{"rank": k, "regularisation": r} for k in (5, 10, 20) for r in (0.01, 0.1, 1.0)]


def ratings_by_time(prepared: DataFrame) -> DataFrame:
    """``part``: the earliest 80% of the ratings are train, the next 10% validation, the latest 10% test."""
    timed = prepared.withColumn("__at", F.unix_micros("rated_at"))
    ranked = exact_rank(timed, ["__at", "user_id", "item_id"], rank_col="__r", total_col="__n")
    before = lambda tenths: F.col("__r") < F.floor(F.col("__n") * tenths / 10)
    part = F.when(before(8), "train").when(before(9), "validation").otherwise("test")
    return ranked.select("user_id", "item_id", "rating", part.alias("part"))


def movie_factor_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nine factorisations fitted on earlier ratings and judged on later ones, as they would be used.

    The chosen one is saved with its id indexes. Ratings of users or items without an earlier rating are predicted as
    the mean earlier rating, which is also the baseline.
    """
    folder = shared_dir(spark, "movie-tuning")
    ratings_by_time(prepared_ratings(spark, sf_dir)).write.parquet(f"{folder}/ratings")
    rows = spark.read.parquet(f"{folder}/ratings")
    train = rows.where("part = 'train'")
    for column, index in (("user_id", "u"), ("item_id", "i")):
        id_index(train, column, index).write.parquet(f"{folder}/{column}")
    indexed = rows
    for column, index in (("user_id", "u"), ("item_id", "i")):
        ids = spark.read.parquet(f"{folder}/{column}")
        indexed = indexed.join(ids, column, "left").withColumn(index, F.coalesce(index, F.lit(-1)))
    indexed = indexed.select("u", "i", F.col("rating").cast("float").alias("rating"), "part").cache()
    mean = train.agg(F.avg("rating")).first()[0]
    fits = fit_trials(lambda p: _als(**p), FACTOR_GRID, indexed.where("part = 'train'").drop("part"), parallelism=4)

    def squared_error(prediction):
        known = F.when(~F.isnan(prediction), prediction.cast("double"))
        return F.pow(F.coalesce(known, F.lit(mean)) - F.col("rating"), 2)

    judged = stacked_predictions(fits, indexed.where("part = 'validation'"),
                                 [squared_error(F.col("prediction")).alias("error")])
    errors = {r["trial_no"]: r["rmse"] for r in judged.groupBy("trial_no").agg(F.sqrt(F.avg("error")).alias("rmse")).collect()}
    trials = [{**p, "rmse": errors.get(i + 1)} for i, p in enumerate(FACTOR_GRID)]
    best = choose(trials, "rmse", higher_is_better=False)
    fits[best][1].write().save(f"{folder}/model")
    test = fits[best][1].transform(indexed.where("part = 'test'")).agg(
        F.sqrt(F.avg(squared_error(F.col("prediction")))).alias("chosen"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("rating"), 2))).alias("baseline")).first()
    indexed.unpersist()
    return spark.createDataFrame(
        [(i + 1, t["rank"], t["regularisation"], t["rmse"], i == best, test["chosen"] if i == best else None, test["baseline"])
         for i, t in enumerate(trials)],
        "trial_no int, rank int, regularisation double, validation_rmse double, chosen boolean, test_rmse double, "
        "baseline_rmse double")
