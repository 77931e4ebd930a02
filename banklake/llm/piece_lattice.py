"""Lattice representation of a SentencePiece BPE model, where encoding is a max-plus best-path search.

Byte-pair encoding is defined by a sequence of merges, but its result is also the unique segmentation in
which every pair of adjacent pieces encodes to itself (Berglund and van der Merwe, 2023). A transition is
therefore weighted by the next piece's score if the pair is compatible, and by negative infinity otherwise.
The state at a text position is the piece that covers the preceding character.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from banklake.llm.ragged import Ragged, ragged_from_strings
from banklake.llm.tokens import WordEncoder, to_ragged_ids, word_starts

SPACE_MARK = "▁"
# Appended to a serialised model, this protocol buffer field sets normalizer_spec.add_dummy_prefix to false.
_WITHOUT_LEADING_SPACE = b"\x1a\x02\x18\x00"
_NORMALISER_PROBE = " ﬁ  Ａ\t"


class PieceLattice:
    """BPE segmentation lattice. Input texts must already start with ``prefix``, the model's leading space."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(
            model_proto=model + _WITHOUT_LEADING_SPACE
        )
        if processor.normalize(_NORMALISER_PROBE) != _NORMALISER_PROBE.replace(
            " ", SPACE_MARK
        ):
            raise ValueError(
                "only models that leave characters and white space as they are can work in chunks"
            )
        self.prefix = " " * SentencePieceProcessor(model_proto=model).normalize(
            "a"
        ).startswith(SPACE_MARK)

        self._ids: dict[str, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self.longest = max(map(len, self._ids))

        pieces = ragged_from_strings(pa.array(self._ids))
        is_multiword = np.diff(np.searchsorted(word_starts(pieces), pieces.offsets)) > 1
        multiword_pieces = pa.array(self._ids).filter(is_multiword).to_pylist()
        self.encode = WordEncoder(
            lambda texts: to_ragged_ids(processor.encode(texts, num_threads=1)),
            multiword_pieces,
        ).encode
        self._fit = lru_cache(maxsize=2**16)(self._encode_to_themselves)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to bytes."""
        surfaces = ragged_from_strings(self._surfaces.take(ids.values))
        return Ragged(surfaces.values, surfaces.offsets[ids.offsets]).as_binary()

    def _encode_to_themselves(self, prev_piece: str, piece: str) -> bool:
        encode = self._processor.encode
        prev_ids, piece_ids = (
            [self._ids[part]] if part in self._ids else encode(part)
            for part in (prev_piece, piece)
        )
        return encode(prev_piece + piece) == prev_ids + piece_ids

    def _spans_from(
        self, text: str, start: int, min_end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield piece spans starting at ``start``. An out-of-vocabulary character is one byte-fallback span."""
        ends = range(min_end, min(start + self.longest, len(text)) + 1)
        return (
            (start, end)
            for end in ends
            if end == start + 1 or text[start:end] in self._ids
        )

    def _covering(self, text: str, pos: int) -> Iterator[tuple[int, int]]:
        for start in range(pos - 1, max(pos - self.longest, 0) - 1, -1):
            yield from self._spans_from(text, start, pos)

    def transfer(
        self, text: str, left: int, right: int
    ) -> tuple[np.ndarray, list[int]]:
        """Return the best scores from states at ``left`` to states at ``right``, and each exit state's end offset.

        ``text`` must extend past both boundaries by the maximum piece length, unless the document ends
        there. All paths converge at positions that no piece crosses. Between the first and last of these
        sync points, the paths are identical and add the same score to every entry, so that span is skipped.
        """
        entries = list(self._covering(text, left)) or [(0, 0)]
        exits = list(self._covering(text, right))
        interior = range(left + self.longest, right - self.longest)
        first_sync_point, last_sync_point = (
            next(
                (
                    pos
                    for pos in positions
                    if all(end == pos for _, end in self._covering(text, pos))
                ),
                None,
            )
            for positions in (interior, reversed(interior))
        )
        unreachable = np.full(len(entries), -np.inf)
        # End position -> piece ending there -> best score from each entry state.
        paths: dict[int, dict[str, np.ndarray]] = defaultdict(dict)
        for entry_index, (start, end) in enumerate(entries):
            paths[end][text[start:end]] = np.where(
                np.arange(len(entries)) == entry_index, 0.0, unreachable
            )

        pos = left
        while pos < right:
            incoming = paths.pop(pos, {})
            if pos == first_sync_point:
                pos, incoming = last_sync_point, {
                    "": reduce(np.maximum, incoming.values(), unreachable)
                }
            for _, end in self._spans_from(text, pos, pos + 1) if incoming else ():
                piece = text[pos:end]
                if compatible_scores := [
                    scores
                    for prev_piece, scores in incoming.items()
                    if self._fit(prev_piece, piece)
                ]:
                    paths[end][piece] = reduce(
                        np.maximum, compatible_scores
                    ) + self._scores.get(piece, 0.0)
            pos += 1
        matrix = np.column_stack(
            [paths[end].get(text[start:end], unreachable) for start, end in exits]
        )
        return matrix, [end for _, end in exits]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def viterbi_exit_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state after each transfer matrix. The first matrix must have one row.

    Adjacent matrices are multiplied in a tree reduction. Backtracking down the tree then uses each
    product's entry and exit states to select the state between its factors.
    """
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        levels.append(
            [reduce(max_plus, level[i : i + 2]) for i in range(0, len(level), 2)]
        )
    final_scores = levels.pop()[0][0]
    if final_scores.max() == -np.inf:
        raise ValueError(
            "no segmentation fits; this is not a BPE model with byte fallback"
        )

    states = [0, final_scores.argmax()]
    for level in reversed(levels):
        level_states = states[:1]
        for i, (entry_state, exit_state) in zip(
            range(0, len(level), 2), pairwise(states)
        ):
            if i + 1 < len(level):
                level_states.append(
                    (level[i][entry_state] + level[i + 1][:, exit_state]).argmax()
                )
            level_states.append(exit_state)
        states = level_states
    return states[1:]


@lru_cache(maxsize=1)
def load_lattice(model: bytes) -> PieceLattice:
    """Load and cache the lattice, so that a worker reuses it and its word cache across tasks."""
    return PieceLattice(model)
