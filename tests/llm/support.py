"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import get_query_plan

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
_COMMON_WORDS = "the of and to a in is that it for was on with as be by".split()
_SYLLABLES = "ba den fi gor hal ken lum mer nov pel qua rin sel tor vin wen".split()

EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r", "\x00", "é 😀 K İ  漢字\x1c \x85"]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate prose-like text with stop words, punctuation and a varied vocabulary."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(n_words))


def generate_fuzz_texts(
    seed: int, fragments: list[str], n_texts: int, length: int = 25
) -> list[str]:
    """Concatenate random fragments into texts that exercise a pattern's edge cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, length)))
        for _ in range(n_texts)
    ]


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame) -> list:
    """Collect all rows, sorted by `doc_id`."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def digest(spans: Iterable[tuple]) -> str:
    """Return the SHA-256 hex digest of the spans, serialised in the report format."""
    return hashlib.sha256(
        ",".join("%s:%d:%d" % span for span in spans).encode()
    ).hexdigest()


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the query plan has an operator that runs Python on the executors."""
    return any(name in get_query_plan(df) for name in ("Python", "Pandas", "Arrow"))
