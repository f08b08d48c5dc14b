"""Represent SentencePiece tokenisation as a best-path search over a lattice of pieces.

In a unigram model, a path's score is the sum of its pieces' log-probabilities. In a BPE model, the
encoding is the only path in which every adjacent pair of pieces, encoded in isolation, yields the
same two pieces; that path scores 0 and all others score negative infinity. In both cases scores are
additive and the highest-scoring path is selected, so it can be computed with max-plus products.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

_SPACE_MARKER = "▁"
_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}*[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")
_REMEMBERED, _LONGEST_REMEMBERED = 1 << 18, 64

Piece = tuple[int, int]


@dataclass(frozen=True)
class PieceModel:
    """Serialised model and metadata for tasks. `verbatim` is the model without its normaliser."""

    original: bytes
    verbatim: bytes
    is_bpe: bool
    adds_space: bool
    longest_piece: int
    splits_at_words: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model. Byte fallback is required so that no character is lost."""
        original = Path(path).read_bytes()
        proto = sentencepiece_model_pb2.ModelProto.FromString(original)
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or not trainer.byte_fallback
        ):
            raise ValueError(f"{path} is no unigram or BPE model with byte fallback")
        if any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in proto.pieces
        ):
            raise ValueError(f"{path} has user-defined or unused pieces")
        pieces = [piece.piece for piece in proto.pieces if piece.type == piece.NORMAL]
        adds_space = normalizer.add_dummy_prefix
        normalizer.ClearField("precompiled_charsmap")
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
        return cls(
            original,
            proto.SerializeToString(),
            is_bpe=trainer.model_type == trainer.BPE,
            adds_space=adds_space,
            longest_piece=max(map(len, pieces)),
            splits_at_words=all(map(_WORD_PATTERN.fullmatch, pieces)),
        )


class _PackedIdCache(dict):
    """Cache of token ids for short texts, packed as 32-bit integers and cleared when full."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self._encode = processor.encode

    def __missing__(self, text: str) -> bytes:
        ids = array("i", self._encode(text)).tobytes()
        if len(self) >= _REMEMBERED:
            self.clear()
        if len(text) <= _LONGEST_REMEMBERED:
            self[text] = ids
        return ids


class Lattice:
    """Per-task lattice for a model. Pieces are (start, end) offsets into the normalised text."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normalizer = SentencePieceProcessor(model_proto=model.original)
        self._pieces = SentencePieceProcessor(model_proto=model.verbatim)
        self._packed_ids = _PackedIdCache(self._pieces).__getitem__

    def normalize(self, text: str) -> str:
        """Apply the model's normaliser to the text."""
        return self._normalizer.normalize(text)

    def best_path(self, text: str) -> np.ndarray:
        """Return the best path's token ids for a normalised text, encoding per word when exact."""
        segments = (
            _WORD_PATTERN.findall(text) if self._model.splits_at_words else [text]
        )
        return np.frombuffer(b"".join(map(self._packed_ids, segments)), np.int32)

    def states(self, text: str, boundary: int) -> list[Piece]:
        """Return the candidates for the last piece on a path to start before `boundary`."""
        starts = range(max(0, boundary - self._model.longest_piece), boundary)
        pieces = [(start, end) for start in starts for end in self._ends(text, start)]
        return [piece for piece in pieces if piece[1] >= boundary] or [(0, 0)]

    def transfer_matrix(
        self, text: str, start_boundary: int, end_boundary: int
    ) -> np.ndarray:
        """Return the best score from each state at `start_boundary` to each at `end_boundary`.

        A cut point is a position that no piece spans, so all paths pass through it. The text
        between the first and last cut points adds a constant to every entry and is skipped.
        """
        entry_states = self.states(text, start_boundary)
        unreachable = np.full(len(entry_states), -np.inf)
        # best_scores[end][start] holds the best score from each entry state up to that piece.
        best_scores: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for index, (start, end) in enumerate(entry_states):
            best_scores[end][start] = np.where(
                np.arange(len(entry_states)) == index, 0.0, -np.inf
            )

        position, max_end = start_boundary, max(end for _, end in entry_states)
        last_cut = self._last_cut(text, start_boundary, end_boundary)
        while position < end_boundary:
            if max_end == position < last_cut:
                cut_scores = np.max(
                    [unreachable, *best_scores.pop(position, {}).values()], axis=0
                )
                position = last_cut
                best_scores[position][position] = cut_scores
            incoming_scores = best_scores.pop(position, {})
            for end in self._ends(text, position):
                max_end, piece = max(max_end, end), text[position:end]
                valid_scores = [
                    scores
                    for start, scores in incoming_scores.items()
                    if self._may_follow(text[start:position], piece)
                ]
                if valid_scores:
                    best_scores[end][position] = np.max(
                        valid_scores, axis=0
                    ) + self._score(piece)
            position += 1
        exit_states = self.states(text, end_boundary)
        return np.column_stack(
            [best_scores[end].get(start, unreachable) for start, end in exit_states]
        )

    def _last_cut(self, text: str, start_boundary: int, end_boundary: int) -> int:
        """Return the last cut point before `end_boundary`, or `start_boundary` if there is none."""
        cut = end_boundary - 1
        for start in range(end_boundary - 2, -1, -1):
            if cut <= start_boundary or start <= cut - self._model.longest_piece:
                break
            if self._ends(text, start)[-1] > cut:
                cut = start
        return max(cut, start_boundary)

    def _ends(self, text: str, start: int) -> list[int]:
        """Return the end offsets of pieces at `start`. Byte fallback makes any character a piece."""
        ends = range(start + 2, min(start + self._model.longest_piece, len(text)) + 1)
        return [start + 1, *(end for end in ends if self._is_piece(text[start:end]))]

    def _is_piece(self, piece: str) -> bool:
        processor = self._pieces
        piece_id = self._pieces.piece_to_id(piece)
        return not (
            processor.is_unknown(piece_id)
            or processor.is_control(piece_id)
            or processor.is_byte(piece_id)
        )

    def _score(self, piece: str) -> float:
        if self._model.is_bpe:
            return 0.0
        # SentencePiece's penalty for an unknown character is simply a score below any piece's.
        processor = self._pieces
        return (
            processor.get_score(processor.piece_to_id(piece))
            if self._is_piece(piece)
            else -1e3
        )

    def _may_follow(self, previous: str, piece: str) -> bool:
        if not self._model.is_bpe:
            return True
        encode = self._packed_ids
        is_atomic = len(piece) == 1 or len(encode(piece)) == np.int32().itemsize
        return is_atomic and encode(previous + piece) == encode(previous) + encode(
            piece
        )


class Decoder:
    """Decodes token ids into text."""

    def __init__(self, model: PieceModel):
        processor = SentencePieceProcessor(model_proto=model.verbatim)

        def decode_piece(piece_id: int) -> bytes:
            if processor.is_control(piece_id):
                return b""
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARKER, " ").encode()

        self._surfaces = pa.array(
            map(decode_piece, range(len(processor))), pa.large_binary()
        )
        self._added = " " if model.adds_space else ""

    def __call__(self, ids: np.ndarray | None) -> str | None:
        if ids is None or not ((ids >= 0) & (ids < len(self._surfaces))).all():
            return None
        piece_bytes = self._surfaces.take(ids.astype(np.int32))
        list_array = pa.ListArray.from_arrays(
            np.array([0, len(ids)], np.int32), piece_bytes
        )
        text_bytes = pc.binary_join(list_array, pa.scalar(b"", piece_bytes.type))[
            0
        ].as_py()
        return text_bytes.decode(errors="replace").removeprefix(self._added)
