"""Global ranks and running sums without funnelling data into one task.

An unpartitioned window runs in a single task. Instead the rows are sorted into
contiguous ranges and stored, each with its range and its place there. A small
table with one row per range then supplies what comes before it. The rows are
stored once, so every later step sees the same ranges, and the plan is the same
for any number of them. Adaptive execution merges small ranges, so a small table
has only one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwork.session import shared_dir

AT, RANGE = "__at", "__range"
_PLACE_BITS = 33  # monotonically_increasing_id keeps the place in the partition in the lower bits


def _cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sorted_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The stored rows in ``order``, with their range and their 0-based place in it."""
    folder = shared_dir(df.sparkSession, "ranges")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(AT, F.monotonically_increasing_id()).write.parquet(folder))
    stored = df.sparkSession.read.parquet(folder)
    return stored.withColumn(RANGE, F.shiftright(AT, _PLACE_BITS)).withColumn(
        AT, F.col(AT).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))


def _before(totals: DataFrame, names: Sequence[str], with_totals: bool) -> DataFrame:
    """Per range, the sums over all earlier ranges, and over all ranges if wanted."""
    # one row per range: these small windows run in one task by design
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(f"__t_{k}").over(earlier), F.lit(0)).alias(f"__o_{k}") for k in names]
    if with_totals:
        sums += [F.sum(f"__t_{k}").over(Window.partitionBy()).alias(f"{k}__total") for k in names]
    return F.broadcast(totals.select(RANGE, *sums))


def running_totals(df: DataFrame, order: Sequence, values: Mapping[str, Column],
                   with_grand_total: bool = False) -> DataFrame:
    """Add, for each name in ``values``, the inclusive running sum in ``order``.

    ``order`` (ascending) must be a total order, so end it with a unique key. With
    ``with_grand_total`` a column ``<name>__total`` holds the sum over all rows.
    """
    names = list(values)
    rows = sorted_ranges(df.select("*", *[values[k].alias(f"__v_{k}") for k in names]), _cols(order))
    frame = Window.partitionBy(RANGE).orderBy(AT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select("*", *[F.sum(f"__v_{k}").over(frame).alias(f"__l_{k}") for k in names])
    totals = rows.groupBy(RANGE).agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in names])
    return local.join(_before(totals, names, with_grand_total), RANGE).select(
        *df.columns, *[(F.col(f"__l_{k}") + F.col(f"__o_{k}")).alias(k) for k in names],
        *[f"{k}__total" for k in names if with_grand_total])


def exact_rank(df: DataFrame, order: Sequence, rank_col: str = "rank0", total_col: str | None = "n_total",
               within: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based consecutive rank in ``order`` (a total order) and the row count.

    With ``within``, ranks and counts restart for every group of those columns;
    the groups are ranked together, so one large group is still spread over
    many tasks. Null forms a group of its own.
    """
    rows = sorted_ranges(df, [*_cols(within), *_cols(order)])
    totals = rows.groupBy(RANGE).agg(F.count(F.lit(1)).alias("__t_n"))
    ranked = rows.join(_before(totals, ["n"], total_col is not None and not within), RANGE).withColumn(
        AT, F.col(AT) + F.col("__o_n"))
    total = [F.col("n__total").alias(total_col)] if total_col else []
    if within:
        groups = ranked.groupBy(*[F.col(c).alias(f"__w{i}") for i, c in enumerate(within)]).agg(
            F.min(AT).alias("__start"), F.count(F.lit(1)).alias("n__total"))
        same = [F.col(c).eqNullSafe(F.col(f"__w{i}")) for i, c in enumerate(within)]
        ranked = ranked.join(groups, same).withColumn(AT, F.col(AT) - F.col("__start"))
    return ranked.select(*df.columns, F.col(AT).alias(rank_col), *total)
