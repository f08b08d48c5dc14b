"""Tests that token IDs match the SentencePiece library regardless of how the text is chunked."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from carryover.llm.piece_lattice import PieceModel
from carryover.llm.sentence_pieces import (
    decode_pieces,
    default_model_path,
    encode_pieces,
    max_plus,
    tokenized_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_prose,
    read_rows,
    generate_fuzz_texts,
)
from tests.support import to_multiset, get_query_plan

PIECES = [*"the ing a aa == - é 😀 𓀀 漢 ▁ <s> 1".split(), " ", "   ", "\n", "\r"]
EDGE_CASE_INPUTS = [
    *EDGE_CASE_TEXTS,
    *(unit * 301 for unit in ("a", "ab", " ", "=", "𓀀")),
    *generate_fuzz_texts(1, PIECES, 60, length=250),
    generate_prose(random.Random(1), 500),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(default_model_path())


def encode_in_small_chunks(spark, model):
    docs_df = spark.createDataFrame(
        enumerate(EDGE_CASE_INPUTS), "doc_id long, text string"
    )
    return [
        row.token_ids
        for row in collect_by_doc_id(
            encode_pieces(docs_df, model, chunk_chars=33, run_chunks=3)
        )
    ]


def reference_token_ids(model, texts):
    processor = SentencePieceProcessor(model_proto=model.original)
    return [None if text is None else processor.encode(text) for text in texts]


def test_max_plus_product_is_associative():
    rng = np.random.default_rng(0)
    a, b, c = (
        rng.choice([-np.inf, 0, 1, 5], shape) for shape in ((2, 3), (3, 4), (4, 2))
    )
    assert np.array_equal(max_plus(max_plus(a, b), c), max_plus(a, max_plus(b, c)))


def test_chunked_bpe_encoding_matches_reference(spark, model):
    assert encode_in_small_chunks(spark, model) == reference_token_ids(
        model, EDGE_CASE_INPUTS
    )


def test_chunked_unigram_encoding_has_optimal_score(spark, model, tmp_path):
    # Build a unigram model from the same vocabulary, with synthetic probabilities.
    proto = sentencepiece_model_pb2.ModelProto.FromString(model.original)
    rng = random.Random(1)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randint(1, 12) * (piece.type == piece.NORMAL)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram_model = PieceModel.load(tmp_path / "unigram.model")
    decode = SentencePieceProcessor(model_proto=unigram_model.original).decode
    for actual, expected in zip(
        encode_in_small_chunks(spark, unigram_model)[1:],
        reference_token_ids(unigram_model, EDGE_CASE_INPUTS[1:]),
    ):
        assert decode(actual) == decode(expected)
        assert sum(proto.pieces[i].score for i in actual) == sum(
            proto.pieces[i].score for i in expected
        )


def test_sample_encoding_matches_reference_and_round_trips(spark, model, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    result = collect_by_doc_id(tokenized_documents(spark, sample_dir))
    assert [row.token_ids for row in result] == reference_token_ids(
        model, [row["text"] for row in docs]
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)


def test_large_and_duplicate_rows_round_trip_with_column_name_collisions(spark, model):
    large_text = generate_prose(random.Random(2), 100_000)
    rows = [
        (None, "r", "c", "t", text)
        for text in (*EDGE_CASE_TEXTS, large_text, large_text)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc long, rest string, chunk string, token_ids string, text string"
    )
    decoded_df = decode_pieces(encode_pieces(docs_df, model), model)
    assert to_multiset(decoded_df.drop("token_ids")) == to_multiset(
        docs_df.drop("token_ids")
    )
    assert encode_pieces(docs_df.limit(0), model).collect() == []


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    id_sequences = [None, [], [1, 2], [None], [-1], [99_999], [3 + 0xFF]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_sequences], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.text for row in decode_pieces(df, model).collect()]
    assert decoded == [None, "", "", None, None, None, "�"]


def test_digests_are_computed_in_the_python_encoding_stage(spark):
    texts = [None, "", "é 😀", "a▁b", generate_prose(random.Random(5), 8_000)]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    encoded_df = encode_pieces(
        docs_df, PieceModel.load(default_model_path()), digest_col="digest"
    )
    digests = [
        hashlib.sha256(text.replace("▁", " ").encode()).hexdigest()
        for text in texts[1:]
    ]
    assert "Python" not in get_query_plan(encoded_df).partition("Union")[0]
    assert [row.digest for row in collect_by_doc_id(encoded_df)] == [None, *digests]
