"""SentencePiece encoding and decoding, using a max-plus parallel scan for very large documents.

A large document is split at fixed offsets, mid-word if necessary. Each chunk produces a transfer
matrix of the best scores between the pieces that may span its two boundaries. Max-plus products
are associative, so the matrices are reduced first per run of chunks and then per document. A
down-sweep then resolves each chunk's two boundary pieces, so that chunks can be backtraced
independently. The ids match the SentencePiece library's output for the whole text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    struct,
    when,
)

from carryover.llm.piece_lattice import Decoder, Lattice, PieceModel
from carryover.llm.tables import read_table, repartition_evenly
from carryover.llm.tasks import make_row_udf
from carryover.runtime.scratch import materialize

_MATRIX_SCHEMA = "array<array<double>>"


def default_model_path() -> str:
    """Return the default model path under the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    output_col: str = "token_ids",
    chunk_chars: int = 16_384,
    run_chunks: int = 256,
    digest_col: str | None = None,
) -> DataFrame:
    """Replace the text column with a column of token ids.

    Texts shorter than two chunks skip the scan and are encoded without a shuffle. Longer texts are
    distributed across the cluster by chunk. `chunk_chars` and `run_chunks` do not affect results,
    except for tie-breaking between equal-scoring paths in a unigram model.

    If set, `digest_col` names a column for the SHA-256 of the decoded text. It is computed along
    with the ids, since calling `decode_pieces` in the same stage would start a second Python worker.

    A null text yields null and an empty text yields an empty array. Duplicate rows are preserved,
    and no key is required. Other columns pass through, but an existing `output_col` is overwritten.
    """
    if chunk_chars < 2 * model.longest_piece:
        raise ValueError(
            f"a chunk must have at least {2 * model.longest_piece} characters"
        )

    def make_lattice_udf(func: Callable, return_type: str) -> Callable[..., Column]:
        return make_row_udf(lambda: partial(func, Lattice(model)), return_type)

    passthrough_cols = [
        name for name in docs.columns if name not in (text_col, output_col)
    ]
    passthrough = struct(
        *(docs[f"`{name}`"] for name in passthrough_cols), lit(0).alias(output_col)
    )
    input_df = docs.select(passthrough.alias("rest"), col(text_col).alias("text"))
    is_large = coalesce(length("text") >= 2 * chunk_chars, lit(False))
    encode_udf = make_row_udf(
        partial(_make_encoder, model, bool(digest_col)),
        "struct<ids:array<int>,digest:string>",
    )
    small_df = (
        input_df.filter(~is_large)
        .select("rest", encode_udf("text").alias("of"))
        .select("rest", "of.*")
    )

    # The generated document id depends on partitioning, so materialize the chunks to keep it stable.
    split_udf = make_lattice_udf(
        partial(_split_into_chunks, chunk_chars, model.longest_piece),
        "array<struct<text:string,first:int,last:int>>",
    )
    chunks = materialize(
        input_df.filter(is_large)
        .select(
            monotonically_increasing_id().alias("doc"),
            "rest",
            split_udf("text").alias("chunks"),
        )
        .select("doc", "rest", posexplode("chunks").alias("chunk", "piece"))
        .select(
            "doc",
            "chunk",
            when(col("chunk") == 0, col("rest")).alias("rest"),
            "piece.*",
        )
    )
    repartitioned = repartition_evenly(chunks, "doc", "chunk")
    matrix = make_lattice_udf(_transfer_matrix, _MATRIX_SCHEMA)("text", "first", "last")
    states = _resolve_chunk_states(
        materialize(repartitioned.select("doc", "chunk", matrix.alias("matrix"))),
        run_chunks,
    )
    ids = make_lattice_udf(_backtrace, "array<int>")(
        "text", "first", "last", "entry", "exit"
    )
    large_df = (
        repartitioned.join(states, ["doc", "chunk"])
        .select("doc", "chunk", "rest", ids.alias("ids"))
        .groupBy("doc")
        .agg(
            F.first("rest", ignorenulls=True), flatten(_collect_ordered("chunk", "ids"))
        )
        .drop("doc")
        .toDF("rest", "ids")
    )
    digest = (
        make_row_udf(partial(_make_digest_fn, model), "string")("ids")
        if digest_col
        else lit(None)
    )
    row = col("rest").withField(output_col, col("ids"))
    if digest_col:
        row = row.withField(digest_col, col("digest"))
    return (
        small_df.union(large_df.withColumn("digest", digest))
        .select(row.alias("row"))
        .select("row.*")
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "token_ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode each row's token ids into `output_col`, overwriting any existing column.

    The output is the model's normalised text, with U+2581 replaced by a space. A null array, a null
    id or an out-of-vocabulary id yields null. Control ids are skipped and invalid bytes become U+FFFD.
    """
    return df.withColumn(
        output_col, make_row_udf(partial(Decoder, model), "string")(ids_col)
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace `text` with `token_ids`, and add `n_tokens` and a `round_trips` decoding check."""
    hashed_df = docs.withColumn("round_trips", sha2("text", 256))
    result_cols = {
        "round_trips": col("text").eqNullSafe(col("round_trips")),
        "n_tokens": array_size("token_ids").cast("bigint"),
    }
    return (
        encode_pieces(hashed_df, model, digest_col="text")
        .withColumns(result_cols)
        .drop("text")
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document and report whether its ids decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_verify(docs, PieceModel.load(model_path or default_model_path()))


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def _resolve_chunk_states(matrices: DataFrame, run_chunks: int) -> DataFrame:
    """Return the `entry` and `exit` state of each chunk on its document's best path."""
    product_udf = make_row_udf(lambda: _max_plus_product, _MATRIX_SCHEMA)
    trace_udf = make_row_udf(
        lambda: _trace_boundary_states, "array<struct<entry:int,exit:int>>"
    )
    runs = matrices.groupBy(
        "doc", expr(f"int(chunk div {run_chunks})").alias("run")
    ).agg(_collect_ordered("chunk", "matrix").alias("matrices"))
    run_states = (
        runs.select("doc", "run", product_udf("matrices").alias("matrix"))
        .groupBy("doc")
        .agg(_collect_ordered("run", "matrix").alias("matrices"))
        .select("doc", trace_udf("matrices").alias("states"))
        .select("doc", posexplode("states").alias("run", "state"))
    )
    return (
        runs.join(run_states, ["doc", "run"])
        .select(
            "doc",
            "run",
            trace_udf("matrices", "state.entry", "state.exit").alias("states"),
        )
        .select("doc", "run", posexplode("states").alias("place", "state"))
        .select(
            "doc", (col("run") * run_chunks + col("place")).alias("chunk"), "state.*"
        )
    )


def _collect_ordered(order: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order, value_col)))[value_col]


def _make_encoder(
    model: PieceModel, with_digest: bool
) -> Callable[[str | None], tuple]:
    """Build a function that returns a text's ids and, optionally, the digest of the decoded text."""
    lattice = Lattice(model)
    digest_fn = _make_digest_fn(model) if with_digest else None

    def encode(text: str | None) -> tuple:
        ids = None if text is None else lattice.best_path(lattice.normalize(text))
        return ids, digest_fn and digest_fn(ids)

    return encode


def _make_digest_fn(model: PieceModel) -> Callable[[np.ndarray | None], str | None]:
    decode = Decoder(model)

    def compute_digest(ids: np.ndarray | None) -> str | None:
        text = decode(ids)
        return None if text is None else hashlib.sha256(text.encode()).hexdigest()

    return compute_digest


def _split_into_chunks(
    size: int, margin: int, lattice: Lattice, text: str
) -> list[tuple[str, int, int]]:
    """Split the normalised text evenly into chunks with overlap margins and relative boundaries."""
    text = lattice.normalize(text)
    n_chunks = max(1, len(text) // size)
    chunks = []
    for first, last in pairwise(len(text) * i // n_chunks for i in range(n_chunks + 1)):
        start = max(0, first - margin)
        chunks.append((text[start : last + margin], first - start, last - start))
    return chunks


def _transfer_matrix(
    lattice: Lattice, text: str, first: int, last: int
) -> list[list[float]]:
    return lattice.transfer_matrix(text, first, last).tolist()


def _max_plus_product(matrices: Sequence[list]) -> list[list[float]]:
    return reduce(max_plus, map(np.array, matrices)).tolist()


def _trace_boundary_states(
    matrices: Sequence[list], first: int = 0, last: int | None = None
) -> list[tuple]:
    """Return each matrix's (entry, exit) states on the best path from `first` to `last`.

    If `last` is None, the path ends in the highest-scoring state.
    """
    transitions = [np.array(matrix) for matrix in matrices]
    *prefix_scores, final_scores = accumulate(
        transitions[1:], max_plus, initial=transitions[0][[first]]
    )
    states = [int(final_scores.argmax()) if last is None else last]
    for scores, transition in zip(reversed(prefix_scores), reversed(transitions)):
        states.append(int((scores[0] + transition[:, states[-1]]).argmax()))
    return list(pairwise([first, *reversed(states)]))


def _backtrace(
    lattice: Lattice, text: str, first: int, last: int, entry: int, exit_state: int
) -> np.ndarray:
    _, start = lattice.states(text, first)[entry]
    _, end = lattice.states(text, last)[exit_state]
    return lattice.best_path(text[start:end])
