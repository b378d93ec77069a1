"""Request quotas over the API call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe import defaults
from marketframe.operators import quota
from marketframe.sources.tables import read_landed


def request_quota(
    spark: SparkSession, root: str, window: int = defaults.QUOTA_WINDOW_SECONDS, limit: int = defaults.QUOTA_LIMIT
) -> DataFrame:
    return quota.request_quota(read_landed(spark, root, "api_calls"), window, limit)


def request_sessions(
    spark: SparkSession, root: str, window: int = defaults.QUOTA_WINDOW_SECONDS, limit: int = defaults.QUOTA_LIMIT
) -> DataFrame:
    return quota.request_sessions(read_landed(spark, root, "api_calls"), window, limit)
