"""From raw documents to a training run: filter, deduplicate, decontaminate, protect, mix.

Each stage takes what the one before kept. Every result is written as Parquet in
the shared folder, so a stage that fails can start again from the last one.

Rows with the same doc_id and text are one document; rows with one doc_id and
different texts are different documents. Ids, texts and other columns may be null.
Extra columns stay as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.llm import ngram_join, quality_net, source_mixing, surrogates, template_match
from clickwork.session import shared_dir
from clickwork.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects. It learns from the labels of the documents at hand."""
    model = quality_net.fit(*quality_net.training_sample(docs, read_table(spark, sf_dir, "labels")))
    aside = {"score": "__score"}  # a column of that name stays as it is
    scored = quality_net.score_documents(docs.withColumnsRenamed(aside), model).where(f"score >= {quality_net.THRESHOLD}")
    return scored.drop("score").withColumnsRenamed({"__score": "score"}).select(docs.columns)


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``__row`` is the same for rows with the same id and text only."""
    return docs.withColumn("__row", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id. Null ids come last.

    A document that was delivered several times is kept once.
    """
    rows, folder = _with_row_keys(docs), shared_dir(spark, "near-duplicates")
    found = ngram_join.similar_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    found = found.groupBy(F.col("doc_id").alias("__row")).agg(F.first("component_id").alias("group"), F.count("*").alias("copies"))
    members = found.join(rows.select("__row", "doc_id").distinct(), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = members.groupBy("group").agg(first["__row"].alias("kept"))
    # most documents are neither a copy nor repeated, so the list is short
    (members.join(kept, "group").select("__row", (F.col("__row") == F.col("kept")).alias("stays"), "copies")
     .where("not stays or copies > 1").write.parquet(folder))
    listed = spark.read.parquet(folder)
    repeated = rows.join(listed.where("stays"), "__row", "left_semi").dropDuplicates(["__row"])
    return rows.join(listed, "__row", "left_anti").union(repeated).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with its own or with other values."""
    rows = _with_row_keys(docs)
    leaks = template_match.benchmark_matches(rows.select(F.col("__row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("__row")), "__row", "left_anti").select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give personal data and secrets surrogates, under the key in the session's setting ``clickwork.surrogates.key``."""
    aside = {"n_replaced": "__n_replaced"}  # a column of that name stays as it is
    key = spark.conf.get("clickwork.surrogates.key", "replace this key")
    replaced = surrogates.with_surrogates(docs.withColumnsRenamed(aside), key=key).drop("n_replaced")
    return replaced.withColumnsRenamed({"__n_replaced": "n_replaced"}).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as the training run reads them, with epoch and place."""
    return source_mixing.mix_sources(docs)


STAGES = [
    ("quality", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read_table(spark, sf_dir, "documents"), shared_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
