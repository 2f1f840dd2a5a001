"""Tables that grow by parts, such as one part for each day or batch.

Every part is written to a new folder and then announced with one more row in a
list. So a part that was only half written is never read, and a job that starts
again passes over the parts that are already there.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LIST = "part string, folder string"


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table, without a Python task."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


class StoredParts:
    """A stored table of the given schema, in named parts under ``folder``. One job writes at a time."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def folders(self) -> dict[str, str]:
        """The folder of every part by name."""
        try:
            rows = self.spark.read.schema(_LIST).json(f"{self.folder}/parts").collect()
        except AnalysisException:
            return {}  # nothing was stored yet
        return {r["part"]: r["folder"] for r in rows}

    def __contains__(self, part: str) -> bool:
        return part in self.folders()

    def read(self, *parts: str) -> DataFrame:
        """The rows of the named parts, or of all."""
        folders = self.folders()
        chosen = [folders[p] for p in parts or folders]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*chosen) if chosen else no_rows(self.spark, self.schema)

    def add(self, part: str, rows: DataFrame) -> None:
        """Store a part, unless there is one of that name."""
        if part in self:
            return
        folder = f"{self.folder}/rows-{os.urandom(6).hex()}"
        rows.write.parquet(folder)
        self.spark.range(1).select(F.lit(part).alias("part"), F.lit(folder).alias("folder")).coalesce(1).write.mode("append").json(f"{self.folder}/parts")
