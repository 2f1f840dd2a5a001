"""Delimited text: headerless, headered and ragged records, and headered CSV output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Headerless records split on ``sep`` with a declared schema."""
    return spark.read.schema(schema).option("sep", sep).option("header", False).csv(path)


def read_headered(spark: SparkSession, path: str, sep: str = "\t", drop_quotes: bool = True) -> DataFrame:
    """Drop every line equal to the first (the header), optionally remove double
    quotes, split on ``sep``; columns are named after the header."""
    lines = spark.read.text(path)
    header = lines.first()["value"]
    names = [h.replace('"', "") if drop_quotes else h for h in header.split(sep)]
    body = lines.where(F.col("value") != F.lit(header))
    value = F.regexp_replace("value", '"', "") if drop_quotes else F.col("value")
    parts = F.split(value, sep, -1)
    return body.select(*[F.element_at(parts, i + 1).alias(n) for i, n in enumerate(names)])


def read_click_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV with a declared schema; an empty cell is missing.

    Reading fails if a file's header differs from the schema.
    """
    rows = (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("escape", '"')
            .option("nullValue", "").csv(path))
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name) for f in schema])


def read_ragged(spark: SparkSession, path: str, names: Sequence[str], sep: str = " ") -> DataFrame:
    """Strip each line, split on ``sep``, allow missing trailing fields (null)."""
    parts = F.split(F.regexp_replace("value", r"^\s+|\s+$", ""), sep, -1)
    return spark.read.text(path).select(*[F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)])


def write_headered_csv(df: DataFrame, path: str, header: Sequence[str]) -> None:
    """Comma-separated text with a header line; nulls as empty cells.

    A header whose width differs from the rows is rejected.
    """
    if len(header) != len(df.columns):
        raise ValueError(f"header has {len(header)} names but rows have {len(df.columns)} fields")
    out = df.toDF(*header)
    (out.write.option("header", True).option("nullValue", "").option("emptyValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def import_click_log(spark: SparkSession, path: str, schema: T.StructType, folder: str, sep: str = "\t") -> DataFrame:
    """Turn headerless lines into headered CSV files and return these as a typed table.

    ``folder`` receives ``log`` (the CSV files) and ``quarantine`` (lines with another number of cells than the schema
    has columns, unchanged). Cells are split by ``sep`` alone: quotes, commas and outer spaces belong to the values. An
    empty cell is null, and so is a cell that is no number in a column of numbers.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    cells = F.split("value", f"\\Q{sep}\\E", -1)
    complete = F.size(cells) == len(schema)
    lines.where(~complete).write.text(f"{folder}/quarantine")
    write_headered_csv(lines.where(complete).select(*[cells[i].alias(n) for i, n in enumerate(schema.names)]),
                       f"{folder}/log", schema.names)
    return read_click_log(spark, f"{folder}/log", schema)
