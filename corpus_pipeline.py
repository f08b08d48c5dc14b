"""Build a tokenised training mix from raw documents.

The pipeline filters out toxic documents, removes near duplicates, redacts secrets, mixes sources by
weight and tokenises the result. Each stage's output is materialised as Parquet and read back by the
next stage, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from carryover.llm import (
    mixing,
    near_duplicates,
    secret_scan,
    sentence_pieces,
    toxicity,
)
from carryover.llm.piece_lattice import PieceModel
from carryover.llm.tables import DOCUMENT_COLUMNS, read_table
from carryover.runtime.scratch import materialize_result

SOURCE_WEIGHTS = (5, 2, 1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the `labels` table. Null texts are kept."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~toxicity.is_held_out())
    scored_df = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, train_labels))
    return scored_df.filter(col("toxicity.score") < toxicity.THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster and deduplicate identical rows.

    Null texts and texts without words belong to no cluster and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, and null texts remain null."""
    models = secret_scan.train_markov_models(secret_scan.build_training_samples(docs))
    return _recompute_char_counts(secret_scan.redact_secrets(docs, models))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each document appears at most three times. Documents without words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return _recompute_char_counts(mix.texts(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, verified by decoding. Null texts yield null IDs."""
    model = PieceModel.load(sentence_pieces.default_model_path())
    return sentence_pieces.encode_and_verify(
        docs.select("doc_id", "text", "lang", "source"), model
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Columns outside the document schema are dropped. An empty table yields an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
