"""Helpers for reading corpus tables and drawing bounded samples for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_HASH_BUCKETS = 1 << 52


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bounded_sample(df: DataFrame, key: Column, size: int, seed: int = 0) -> DataFrame:
    """Sample at most `size` rows by a seeded hash of `key`, independent of partitioning.

    The table is prefiltered to slightly more than `size` rows to keep the sort small.
    """
    bucket = pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS))
    fraction = min(1.0, (1.1 * size + 100) / max(1, df.count()))
    return df.filter(bucket < int(fraction * _HASH_BUCKETS)).orderBy(bucket).limit(size)


def repartition_evenly(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Spread a small number of expensive rows over all shuffle partitions, without AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )
