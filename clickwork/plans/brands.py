"""Brand-to-company ownership: member lists, a factorisation machine, curves;
and company amount lines: parsing, folds and a name-word classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import FMRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.functions.cleaning import plain_number
from clickwork.functions.hashing import unit_hash
from clickwork.functions.text import name_tokens
from clickwork.operators.metrics import (accuracy, confusion_matrix, hard_label_auc, precision_recall_curve, rmse,
                                         roc_auc)
from clickwork.operators.segmentation import cut_names, learn_words
from clickwork.operators.splits import assign_folds, split_holdout
from clickwork.session import shared_dir
from clickwork.sources.tables import read_in_file_order, read_table


def brand_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_in_file_order(spark, sf_dir, "brand_links")


def group_members(df: DataFrame, key: str, member: str, kind: str, distinct: bool) -> DataFrame:
    """Members per key in input order; with ``distinct`` each member once, at its first appearance."""
    order = F.struct(F.col("_file"), F.col("_row_index"))
    if distinct:
        df = df.groupBy(key, member).agg(F.min(order).alias("__o"))
    else:
        df = df.select(key, member, order.alias("__o"))
    g = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col("__o"), F.col(member).alias("m")))).alias("__l"))
    return g.select(F.lit(kind).alias("kind"), F.col(key).alias("name"),
                    F.transform("__l", lambda e: e["m"]).alias("members"), F.size("__l").cast("int").alias("n"))


def brand_company_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Companies per brand (repeats kept, input order) and distinct brands per company."""
    df = brand_links(spark, sf_dir)
    return group_members(df, "brand", "company", "brand", False).unionByName(
        group_members(df, "company", "brand", "company", True))


BRAND_COMPANY_GROUPS_SQL = """
WITH t AS (SELECT brand, company, row_number() OVER () AS pos FROM brand_links),
b AS (SELECT 'brand' AS kind, brand AS name, list(company ORDER BY pos) AS members, count(*)::INTEGER AS n FROM t GROUP BY brand),
f AS (SELECT company, brand, min(pos) AS pos FROM t GROUP BY company, brand),
c AS (SELECT 'company' AS kind, company AS name, list(brand ORDER BY pos) AS members, count(*)::INTEGER AS n FROM f GROUP BY company)
SELECT * FROM b UNION ALL SELECT * FROM c
"""


def brand_precision_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, recall and coverage at every distinct stand-in affinity score."""
    df = read_table(spark, sf_dir, "brand_links")
    scored = df.select("label", unit_hash("s|", F.col("brand"), "|", F.col("company")).alias("score"))
    return precision_recall_curve(scored, "label", "score")


BRAND_PRECISION_RECALL_SQL = """
WITH s AS (SELECT label, ('0x' || substr(md5('s|' || brand || '|' || company), 1, 8))::BIGINT / 4294967296.0 AS score FROM brand_links),
t AS (SELECT DISTINCT score AS threshold FROM s),
tot AS (SELECT count(*) AS n, sum(CASE WHEN label = 1.0 THEN 1 ELSE 0 END) AS p FROM s)
SELECT threshold,
       (SELECT sum(CASE WHEN label = 1.0 THEN 1 ELSE 0 END) FROM s WHERE score >= threshold) / (SELECT count(*) FROM s WHERE score >= threshold) AS precision,
       CASE WHEN (SELECT p FROM tot) > 0 THEN (SELECT sum(CASE WHEN label = 1.0 THEN 1 ELSE 0 END) FROM s WHERE score >= threshold) / (SELECT p FROM tot) END AS recall,
       (SELECT count(*) FROM s WHERE score >= threshold) / (SELECT n FROM tot) AS coverage
FROM t
"""


def token_counts(tokens_df: DataFrame, row_key: str, vocab: list[str] | None = None, min_total: int = 1):
    """Sorted vocabulary of tokens with at least ``min_total`` occurrences, and a
    count-vectoriser over it (rows keep every token, rare ones are ignored)."""
    if vocab is None:
        freq = tokens_df.select(F.explode("tokens").alias("t")).groupBy("t").count()
        vocab = [r["t"] for r in freq.where(F.col("count") >= min_total).orderBy("t").collect()]
    return vocab, CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="words")


FM_STEPS = (0.01, 0.03, 0.1)  # step sizes that are tried


def brand_company_fm(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """Factorisation machine over company-name word counts and a brand one-hot.

    The step size is the one with the least error on a part of the training rows.
    Side tables (RMSE, ROC area, coverage at the lowest positive threshold and
    the precision-recall curve on test rows) are written to the shared folder.
    """
    df = brand_links(spark, sf_dir)
    df = df.withColumn("__key", F.concat_ws("|", "brand", "company", "_file", F.col("_row_index").cast("string")))
    df = df.withColumn("tokens", name_tokens(F.col("company")))
    df = split_holdout(df, "__key", 0.2, 0.2, seed=seed).cache()
    train, test = df.where("split <> 'test'"), df.where("split = 'test'")

    def fitted(rows: DataFrame, step: float):
        # vocabulary sizes are bounded by the distinct words of the training names
        return Pipeline(stages=[
            token_counts(rows, "__key")[1],
            StringIndexer(inputCol="brand", outputCol="brand_ix", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCol="brand_ix", outputCol="brand_vec", dropLast=False, handleInvalid="keep"),
            VectorAssembler(inputCols=["words", "brand_vec"], outputCol="features"),
            FMRegressor(featuresCol="features", labelCol="label", factorSize=10, regParam=0.002, solver="adamW",
                        maxIter=50, stepSize=step, initStd=0.01, miniBatchFraction=1.0, seed=seed)]).fit(rows)

    def error(step: float) -> float:
        judged = fitted(df.where("split = 'train'"), step).transform(df.where("split = 'validation'"))
        row = rmse(judged, "label", "prediction").first()
        return row["rmse"] if row and row["rmse"] is not None else 0.0
    step = min(FM_STEPS, key=error)
    scored = fitted(train, step).transform(test).select("brand", "company", "label", F.col("prediction").alias("score"))
    out = shared_dir(spark, "brand-fm")
    scored.write.parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    curve = precision_recall_curve(scored, "label", "score")
    curve.write.parquet(f"{out}/precision_recall")
    lowest = scored.where(F.col("label") == 1.0).agg(F.min("score").alias("t"))
    r = rmse(scored, "label", "score").first()
    a = roc_auc(scored, "label", "score").first()
    t = lowest.first()["t"]
    coverage = None if t is None else scored.where(F.col("score") >= t).count() / max(1, scored.count())
    spark.createDataFrame([(r["rmse"] if r else None, a["auc"] if a else None, t, coverage)],
                          "rmse double, auc double, threshold double, coverage double").write.parquet(f"{out}/metrics")
    return scored


def token_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Corpus-wide token counts over company names (brackets and company-form suffixes
    removed), most frequent first, with the vocabulary size on every row.

    Counting is a partial aggregation per token, so a very common token costs one
    row per task before the shuffle.
    """
    df = read_table(spark, sf_dir, "brand_links")
    tokens = df.select(F.explode(name_tokens(F.col("company"))).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    size = counts.agg(F.count(F.lit(1)).alias("vocabulary_size"))  # one row
    return counts.join(F.broadcast(size)).select("token", "n", "vocabulary_size").orderBy(F.desc("n"), "token")


def parse_quota_lines(df: DataFrame) -> DataFrame:
    """(line_no, company, quota, has_quota): first piece, then an optional plain number."""
    pieces = F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), " ")
    second = F.when(F.size(pieces) >= 2, F.element_at(pieces, 2))
    amount = plain_number(second)
    return df.select("line_no", F.element_at(pieces, 1).alias("company"),
                     F.coalesce(amount, F.lit(0.0)).alias("quota"), amount.isNotNull().cast("int").alias("has_quota"))


def quota_presence_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Company, amount (0 when absent or not a plain number) and a presence flag."""
    return parse_quota_lines(read_table(spark, sf_dir, "quota_lines"))


QUOTA_PRESENCE_SQL = r"""
WITH p AS (SELECT line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ') AS pc FROM quota_lines),
q AS (SELECT line_no, pc[1] AS company,
             CASE WHEN len(pc) >= 2 AND regexp_matches(pc[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN pc[2]::DOUBLE END AS amount FROM p)
SELECT line_no, company, coalesce(amount, 0.0) AS quota, (amount IS NOT NULL)::INTEGER AS has_quota FROM q
"""


def company_folds(spark: SparkSession, sf_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Three shuffled near-equal folds by a seeded hash rank of line_no."""
    return assign_folds(read_table(spark, sf_dir, "quota_lines").select("line_no"), "line_no", k, seed)


COMPANY_FOLDS_SQL = """
SELECT line_no, ((row_number() OVER (ORDER BY ('0x' || substr(md5('fold42:' || line_no::VARCHAR), 1, 15))::BIGINT, line_no) - 1) % 3)::INTEGER AS fold
FROM quota_lines
"""


def company_quota_classifier(spark: SparkSession, sf_dir: str, k: int = 3, C: float = 1000.0, seed: int = 42) -> DataFrame:
    """Does a line carry an amount? Name-word counts, L2 logistic regression, 3 folds."""
    parsed = parse_quota_lines(read_table(spark, sf_dir, "quota_lines"))
    toks = parsed.select("line_no", F.col("has_quota").cast("double").alias("label"),
                         name_tokens(F.col("company"), drop_suffixes=False).alias("tokens"))
    # rare tokens (fewer than 2 occurrences over all rows) leave the vocabulary
    _, cv = token_counts(toks, "line_no", min_total=2)
    data = assign_folds(cv.transform(toks), "line_no", k, seed).withColumnRenamed("words", "features").cache()
    sizes = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}

    def one(fold):
        train, test = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        n = sum(v for f, v in sizes.items() if f != fold)
        lr = LogisticRegression(regParam=1.0 / (C * max(n, 1)), elasticNetParam=0.0, standardization=False, maxIter=100)
        model = lr.fit(train)
        train_acc = accuracy(model.transform(train), "label", "prediction").first()["accuracy"]
        pred = model.transform(test)
        auc = hard_label_auc(pred, "label", "prediction").first()["auc"]
        cm = confusion_matrix(pred, "label", "prediction", [0, 1])
        return cm.select(F.lit(fold).alias("fold"), "actual", "predicted", "n",
                         F.lit(train_acc).cast("double").alias("train_accuracy"), F.lit(auc).cast("double").alias("auc"))

    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=k) as pool:
        results = list(pool.map(one, range(k)))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def company_name_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct company name cut into its words. The learned word list is written beside it."""
    names = read_table(spark, sf_dir, "brand_links").select(F.col("company").alias("name"))
    folder = shared_dir(spark, "company-words")
    learn_words(names).write.parquet(folder)
    return cut_names(names, spark.read.parquet(folder)).withColumnRenamed("name", "company")
