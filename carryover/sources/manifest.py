"""Manifests that track a store's contents: one small, numbered JSON file per release."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from carryover.runtime.files import FileSystem


class ConcurrentReleaseError(RuntimeError):
    """Another job published to the store while this one was running."""


@dataclass(frozen=True)
class Part:
    """A data directory of a table, with the release that wrote it and its shard, if any."""

    path: str
    release: int
    shard: int | None = None


@dataclass(frozen=True)
class StoredTable:
    """A table stored as a union of parts.

    `other_columns` is the DDL for site-specific columns that are not in `schema`.
    """

    schema: str
    parts: tuple[Part, ...]
    other_columns: str = ""

    @property
    def is_by_shard(self) -> bool:
        """Whether the table is partitioned by shard, so shards can be replaced individually."""
        return all(part.shard is not None for part in self.parts)

    def added_by(self, release: int) -> StoredTable:
        """Return a copy with only the parts written by the given release."""
        return replace(
            self, parts=tuple(part for part in self.parts if part.release == release)
        )


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a store's tables and job progress markers as of one release."""

    number: int = 0
    job: str | None = None
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(
        cls, fs: FileSystem, store_dir: str, number: int | None = None
    ) -> Manifest:
        """Read the manifest of a release, by default the latest. Release 0 is the empty store."""
        if number is None:
            number = _find_latest_release_number(fs, store_dir)
        if number == 0:
            return cls()
        payload = json.loads(fs.read_text(_path(store_dir, number)))
        tables = {
            name: StoredTable(
                table["schema"],
                tuple(Part(**part) for part in table["parts"]),
                table.get("other_columns", ""),
            )
            for name, table in payload["tables"].items()
        }
        return cls(**payload | {"tables": tables})

    def publish(self, fs: FileSystem, store_dir: str) -> None:
        """Commit this as the latest manifest. An atomic rename hides partial writes from readers."""
        path = _path(store_dir, self.number)
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs.write_text(temp_path, json.dumps(asdict(self), indent=1))
        try:
            fs.move(temp_path, path)
        except FileExistsError as exc:
            raise ConcurrentReleaseError(f"another job has published {path}") from exc


def _find_latest_release_number(fs: FileSystem, store_dir: str) -> int:
    """Find the latest release number by exponential search.

    Release numbers are contiguous, so a few existence checks replace a directory listing that
    would grow with each release.
    """

    def is_unused(number: int) -> bool:
        return not fs.exists(_path(store_dir, number))

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused)
        - 1
    )


def _path(store_dir: str, number: int) -> str:
    return f"{store_dir}/_releases/{number:010d}.json"
