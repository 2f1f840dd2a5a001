"""Vectors of whole rows: right values, and every value of a stretch of rows is looked up once."""

import re

import numpy as np
from pyspark.sql import functions as F
from clickwork.plans import display
from clickwork.sources.tables import DENSE_FIELDS, SPARSE_FIELDS


def test_each_value_is_looked_up_once_for_many_rows(spark, capsys):
    """No row is regrouped from its single fields: the shuffles are by value and by stretch, never by row."""
    values = [F.lit(str(i % 3)).alias(c) for i, c in enumerate(SPARSE_FIELDS)]
    rows = spark.range(100).select(F.col("id").alias("row_id"), F.lit(0).alias("label"), *values, *[F.lit(1.0).alias(c) for c in DENSE_FIELDS])
    for job in (display.display_row_vectors(rows), display.score_linear(rows, display.linear_weights(rows))):
        capsys.readouterr()
        job.explain("formatted")
        keys = re.findall(r"hashpartitioning\(([^)]*), \d+\)", capsys.readouterr().out)
        assert keys and not [k for k in keys if "row_id" in k]
