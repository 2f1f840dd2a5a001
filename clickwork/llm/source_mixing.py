"""Mix sources to even weights: temperature, budget and order of a training run.

A source with a share p of all tokens gets a weight in proportion to p^x. With
x = 1 the mix is the corpus as it is, with x = 0 all sources weigh the same. The
job looks for the most even mix that still keeps two limits: an entropy, and the
number of times that any source may be repeated.

The weights are then turned into reading lists. Each source is cut into blocks
by a hash; every pass reads its blocks in another order, and the last pass stops
where the source's part of the budget is used up. ``slot`` places each block in
the run so that every part of the run has nearly the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.session import shared_dir
from clickwork.sources.tables import read_table

BLOCK_TOKENS = 50_000
MOST_BLOCKS = 1 << 17  # of one source, whose blocks are put in order together; larger sources have larger blocks
SLOTS = 1000
GRID = 16  # exponents that one pass over the sources tries


def token_count(text: F.Column) -> F.Column:
    """Tokens here are runs of anything but white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _exponent(shares: DataFrame, evenness: float, limit: float) -> float:
    """The smallest x in [0, 1] whose mix has at most the given entropy and repeats no source too often.

    ``limit`` is the allowed number of passes over the passes of an even reading. Both figures fall as x
    grows, so the interval is narrowed step by step; each step tries ``GRID`` values in one aggregation.
    """
    low, high = 0.0, 1.0
    log = F.log("share")
    for _ in range(5):
        tried = [low + (high - low) * k / GRID for k in range(GRID)]
        row = shares.agg(F.count("*").alias("n"), F.min(log).alias("least"),
                         *[F.sum(F.exp(x * log)).alias(f"z{k}") for k, x in enumerate(tried)],
                         *[F.sum(log * F.exp(x * log)).alias(f"d{k}") for k, x in enumerate(tried)],
                         F.log(F.count("*")).alias("most")).first()
        if not row["n"]:
            return 1.0

        def fits(k: int, x: float) -> bool:
            entropy = math.log(row[f"z{k}"]) - x * row[f"d{k}"] / row[f"z{k}"]
            passes = math.exp((x - 1) * row["least"]) / row[f"z{k}"]
            return entropy <= evenness * row["most"] + 1e-12 and passes <= limit + 1e-12
        best = next((k for k, x in enumerate(tried) if fits(k, x)), GRID)
        if best == 0:
            return low
        step = (high - low) / GRID
        low, high = low + (best - 1) * step, low + best * step
    return high


def mix_sources(docs: DataFrame, budget: int | None = None, evenness: float = 0.95, max_passes: float = 4.0,
                seed: int = 11) -> DataFrame:
    """``docs`` once for each time that the run reads it, with ``n_tokens``, ``epoch`` and ``slot``.

    ``budget``: tokens of the run, by default as many as there are. ``evenness``: the entropy of the weights
    over that of equal weights, at most; a corpus that is more even already stays as it is. ``max_passes``: how
    often any source may be read. A budget that needs more passes than that over all sources is an error.
    ``epoch`` numbers the passes over a source, ``slot`` (0 to 999) is the place in the run. Rows without a
    source form one source. Sources without tokens are left out, so an empty table gives no rows. Columns named
    like the three new ones are replaced.
    """
    docs = docs.drop("n_tokens", "epoch", "slot")
    names = docs.columns
    key = F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = docs.withColumns({"n_tokens": token_count(F.col("text")), "__source": key,
                             "__hash": F.xxhash64(F.lit(seed), "doc_id", "text")})

    folder = shared_dir(docs.sparkSession, "token-counts")
    rows.select("__source", "__hash", "n_tokens").write.parquet(folder)  # so that plans don't read the texts again
    counts = docs.sparkSession.read.parquet(folder)
    sources = counts.groupBy("__source").agg(F.sum("n_tokens").alias("size")).where("size > 0")
    total = sources.agg(F.sum("size")).first()[0] or 0
    budget = total if budget is None else budget
    if total and budget > max_passes * total:
        raise ValueError(f"{budget} tokens need more than {max_passes} passes over {total} tokens")
    shares = sources.withColumn("share", F.col("size") / F.lit(max(total, 1)))
    x = _exponent(shares, evenness, max_passes * total / budget if budget else float("inf"))
    weights = shares.withColumn("weight", F.pow("share", F.lit(x)))
    scale = weights.agg(F.sum("weight")).first()[0] or 1.0
    cells = min(MOST_BLOCKS, 1 << math.ceil(math.log2(max(1.0, total / BLOCK_TOKENS))))
    wanted = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.lit(1.0), F.col("size") / BLOCK_TOKENS))))
    plan = weights.select("__source", "size", (F.col("weight") / scale * budget).alias("quota"),
                          F.least(wanted, F.lit(cells)).cast("long").alias("blocks"))
    cell = F.pmod(F.shiftrightunsigned("__hash", 20), F.lit(cells))
    return _read_in_blocks(rows.withColumn("__cell", cell), counts.withColumn("__cell", cell), plan, seed).select(
        *names, "n_tokens", "epoch", "slot")


def _read_in_blocks(rows: DataFrame, counts: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Choose blocks pass by pass; of the block in which a quota ends only the first texts.

    Texts are counted in hash cells before anything is dealt out by source, so a source of any size sends few
    rows. The numbers of cells and blocks are powers of two, so every cell lies in one block.
    """
    cells = counts.groupBy("__source", "__cell").agg(F.sum("n_tokens").alias("tokens")).join(plan, "__source") \
        .withColumn("__block", F.pmod("__cell", "blocks"))
    blocks = cells.groupBy("__source", "__block", "size", "quota").agg(F.sum("tokens").alias("tokens"))
    passes = blocks.withColumn("epoch", F.explode(F.expr("sequence(0, cast(ceil(quota / size) as int) - 1)")))
    order = Window.partitionBy("__source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "__block"), "__block")
    start = F.col("epoch") * F.col("size") + F.sum("tokens").over(order) - F.col("tokens")
    chosen = passes.withColumn("start", start).where("start < quota").select(
        "__source", "__block", "epoch", F.least(F.lit(SLOTS - 1), F.floor(F.col("start") / F.col("quota") * SLOTS))
        .cast("int").alias("slot"),
        F.when(F.col("start") + F.col("tokens") > F.col("quota"), F.col("quota") - F.col("start")).alias("__room"))
    chosen = cells.select("__source", "__block", "__cell").join(chosen, ["__source", "__block"])
    read = rows.join(chosen, ["__source", "__cell"])
    whole = read.where("__room is null")
    inside = Window.partitionBy("__source", "__block", "epoch").orderBy("__hash").rowsBetween(
        Window.unboundedPreceding, -1)
    last = read.where("__room is not null").withColumn("__before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return whole.unionByName(last.where("__before < __room").drop("__before"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reading list of one training run over all documents: ``doc_id, source, n_tokens, epoch, slot``."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select("doc_id", "source", "n_tokens", "epoch", "slot")
