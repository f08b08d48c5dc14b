"""SparkSession builder with recommended settings for these jobs. None of them affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Load and streaming jobs run the same few query plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Daily sketches and per-account sets are small, so hash aggregation is cheaper than sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Capturing each expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` extend and override the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
