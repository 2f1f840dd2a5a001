"""Streaming jobs run over the impression table as their source, to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwork.session import shared_dir
import os
from clickwork.streaming import jobs


def _source(sf_dir: str) -> str:
    # a glob keeps the stream to this table's files inside the folder
    return os.path.join(sf_dir, "ad_impressions*.parquet")


def impressions_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validated, deduplicated impressions; bad rows go to a quarantine table."""
    return jobs.ingest(spark, _source(sf_dir), shared_dir(spark, "ingest"))


def impressions_hourly_ctr_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly impressions, clicks and click rate per site, late rows folded in."""
    return jobs.hourly_ctr(spark, _source(sf_dir), shared_dir(spark, "hourly-ctr"))


def impression_sessions_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User sessions cut by 30 minutes of inactivity, exact under late rows."""
    return jobs.sessions(spark, _source(sf_dir), shared_dir(spark, "sessions"))


def user_click_history_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest sixteen clicked ads per user, kept as streaming state."""
    return jobs.click_histories_stream(spark, _source(sf_dir), shared_dir(spark, "click-history"))


INGEST_SQL = """
SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM (SELECT DISTINCT * FROM ad_impressions)
WHERE event_ts IS NOT NULL AND click IN (0, 1) AND hour = strftime(event_ts AT TIME ZONE 'UTC', '%y%m%d%H')
"""

HOURLY_CTR_SQL = """
WITH d AS (SELECT DISTINCT imp_id, site_id, event_ts, click FROM ad_impressions)
SELECT site_id, time_bucket(INTERVAL 1 HOUR, event_ts::TIMESTAMP) AS window_start, count(*)::BIGINT AS impressions,
       sum(click)::BIGINT AS clicks, sum(click) / count(*) AS ctr
FROM d GROUP BY ALL
"""

CLICK_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT imp_id, user_id, event_ts, ad_id, ad_category FROM ad_impressions
           WHERE user_id IS NOT NULL AND click = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, imp_id DESC) AS k FROM d)
SELECT user_id, list(ad_id ORDER BY event_ts, imp_id) FILTER (WHERE k <= 16) AS ads,
       list(ad_category ORDER BY event_ts, imp_id) FILTER (WHERE k <= 16) AS categories,
       count(*)::BIGINT AS clicks, max(event_ts) AS last_click_ts
FROM r GROUP BY user_id
"""
