"""Merge-on-read tables that support streaming upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from carryover.operators.bloom import prefilter_by_keys
from carryover.operators.frames import max_per_key
from carryover.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, where the cost of an upsert depends only on the batch size.

    Each upsert appends a new layer, and reads take each key's row from its latest layer. Once there
    are more than `most_layers` layers, they are compacted into one.
    """

    name: str
    key: tuple[str, ...]
    most_layers: int = 16

    def read(self, tables: Warehouse | Release) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(tables[self.name])

    def read_for(
        self, tables: Release, keys_df: DataFrame, on: Sequence[str]
    ) -> DataFrame | None:
        """Return the latest row for each key that matches `keys_df` on the `on` key columns.

        Other keys are filtered out during the scan, but a few false positives may remain. Returns
        None if the table doesn't exist yet.
        """
        if self.name not in tables:
            return None
        return self._current(
            prefilter_by_keys(tables[self.name], keys_df, on, keys_df.count())
        )

    def upsert(self, release: Release, updates_df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Input keys must be unique."""
        layer = lit(release.number)
        needs_compaction = len(release.parts(self.name)) >= self.most_layers
        release.append(self.name, updates_df.withColumn("layer", layer))
        if needs_compaction:
            release.replace(self.name, self.read(release).withColumn("layer", layer))

    def _current(self, layers_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in layers_df.columns if name not in (*self.key, "layer")
        ]
        return max_per_key(layers_df, self.key, ["layer", *value_columns]).drop("layer")
