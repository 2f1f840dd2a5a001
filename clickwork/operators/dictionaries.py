"""Value dictionaries that grow with a log and never change an id.

A model that was trained on version 3 of a dictionary finds the same ids in
version 30. Each batch adds one part to a stored table: its values with their
counts. Values that it brought carry its number as version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.operators.ranking import exact_rank
from clickwork.sources.parts import StoredParts

FIRST_ID = 2  # 0 pads, 1 stands for values that a dictionary doesn't hold


def open_dictionary(spark: SparkSession, folder: str) -> StoredParts:
    return StoredParts(spark, folder, "field string, value string, id long, version int, count long, batch int")


def add_values(store: StoredParts, batch: int, values: DataFrame) -> None:
    """Learn the values of one batch (``field, value``, one row per occurrence); a batch that is stored is passed over.

    A field's new values take its next free ids in byte order.
    """
    if str(batch) in store:
        return
    known = store.read().where("version = batch").select("field", "value", "id", "version")
    free = known.groupBy("field").agg((F.max("id") + 1).alias("__free"))
    counts = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))
    marked = counts.join(known, ["field", "value"], "left").withColumn("__known", F.col("id").isNotNull())
    # new values come first, so their rank is their place among the new ones
    ranked = exact_rank(marked, ["__known", "value"], rank_col="__place", total_col=None, within=["field"])
    new_id = F.coalesce("__free", F.lit(FIRST_ID)) + F.col("__place")
    store.add(str(batch), ranked.join(free, "field", "left").select(
        "field", "value", F.coalesce("id", new_id).alias("id"), F.coalesce("version", F.lit(batch)).alias("version"),
        "count", F.lit(batch).alias("batch")))


def dictionary(store: StoredParts) -> DataFrame:
    """``field, value, id, version, count`` for every value. Rows up to a version are the dictionary as it stood then."""
    return store.read().groupBy("field", "value").agg(
        F.min("id").alias("id"), F.min("version").alias("version"), F.sum("count").alias("count"))
