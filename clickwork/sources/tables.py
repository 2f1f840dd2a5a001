"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DENSE_FIELDS = [f"i{k}" for k in range(1, 14)]
SPARSE_FIELDS = [f"c{k}" for k in range(1, 27)]

IMPRESSION_SPARSE_FIELDS = [
    "hour", "banner_pos", "site_id", "site_domain", "site_category", "app_id",
    "device_type", "device_model", "device_conn_type", "ad_id", "ad_category",
]

PAGE_NUMERIC_FIELDS = [
    "alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2",
    "commonlinkratio_3", "commonlinkratio_4", "compression_ratio", "embed_ratio",
    "framebased", "frame_tag_ratio", "has_domain_link", "html_ratio", "image_ratio",
    "is_news", "lengthy_link_domain", "linkwordscore", "news_front_page",
    "non_markup_alphanum_characters", "number_of_links", "numwords_in_url",
    "parametrized_link_ratio", "spelling_errors_ratio",
]

COVER_MEASURES = [
    "elevation", "aspect", "slope", "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology", "horizontal_distance_to_roadways",
    "hillshade_9am", "hillshade_noon", "hillshade_3pm", "horizontal_distance_to_fire_points",
]
COVER_FEATURES = (COVER_MEASURES + [f"wilderness_area_{k}" for k in range(1, 5)]
                  + [f"soil_type_{k}" for k in range(1, 41)])

BIKE_FEATURES = ["season", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
                 "temp", "atemp", "hum", "windspeed"]

SCHEMAS: dict[str, T.StructType] = {
    "ad_impressions": _schema(
        ("imp_id", L), ("event_ts", TS), ("received_at", TS), ("hour", S), ("click", I),
        ("user_id", L), ("ad_id", L), ("ad_category", L), ("banner_pos", I), ("site_id", S),
        ("site_domain", S), ("site_category", S), ("app_id", S), ("device_type", I),
        ("device_model", S), ("device_conn_type", I), ("bid_floor", D)),
    "display_features": _schema(
        ("row_id", L), ("label", I), *[(c, D) for c in DENSE_FIELDS], *[(c, S) for c in SPARSE_FIELDS]),
    "display_clicks": _schema(
        ("row_id", L), ("label", I), *[(c, D) for c in DENSE_FIELDS], *[(c, S) for c in SPARSE_FIELDS]),
    "ratings": _schema(("user_id", L), ("item_id", L), ("rating", D), ("rated_at", TS)),
    "movies": _schema(("item_id", L), ("title", S), ("genres", S), ("release_date", S)),
    "web_pages": _schema(
        ("url", S), ("urlid", L), ("boilerplate", S), ("alchemy_category", S),
        *[(c, S) for c in PAGE_NUMERIC_FIELDS], ("label", I)),
    "cover_samples": _schema(("sample_id", L), *[(c, I) for c in COVER_FEATURES], ("cover_type", I)),
    "bike_hours": _schema(
        ("instant", L), ("station_id", L), ("dteday", S), ("season", I), ("yr", I), ("mnth", I),
        ("hr", I), ("holiday", I), ("weekday", I), ("workingday", I), ("weathersit", I),
        ("temp", D), ("atemp", D), ("hum", D), ("windspeed", D), ("casual", I),
        ("registered", I), ("cnt", I)),
    "brand_links": _schema(("brand", S), ("company", S), ("label", D)),
    "quota_lines": _schema(("line_no", L), ("line", S)),
}


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(sf_dir, name))


def read_in_file_order(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table with ``row_pos``: its position in the stored file order.

    The position is (file name, row index inside the file) from Parquet
    metadata, so it does not depend on how the scan is split into tasks.
    """
    from pyspark.sql import functions as F
    df = read_table(spark, sf_dir, name)
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
