"""Compute 64-bit hashes of words and word n-grams.

A word is a run of characters other than ASCII whitespace. Only the letters A to Z are lowercased, so
results are independent of locale and Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from banklake.llm.ragged import Ragged, ragged_from_strings

PACKED_BYTES = 16
# For each length, a mask of the unused bytes in a uint64. The padding is 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array([2**64 - 2 ** (8 * length) for length in range(9)], np.uint64)


def sequence_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each sequence of 64-bit integers, given in columnar form with one array per position."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = hashes + column
        # Apply the SplitMix64 finaliser.
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> np.uint64(shift)
            hashes *= np.uint64(factor)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def packed_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Pack the first ``PACKED_BYTES`` of each UTF-8 span into two uint64s, which uniquely identify spans that fit."""
    padded = np.concatenate([data, np.zeros(PACKED_BYTES, np.uint8)])
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    return [
        uint64_view[starts + offset]
        | _PADDING_MASKS.take(lengths - offset, mode="clip")
        for offset in (0, 8)
    ]


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = sequence_hashes(packed_spans(data, starts, ends - starts))
    long_idx = np.flatnonzero(ends - starts > PACKED_BYTES)
    buffer = data.data
    hashes[long_idx] = [
        xxh3_64_intdigest(buffer[a:b])
        for a, b in zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    ]
    return hashes


def hash_runs(text: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the hashes and lengths of the contiguous byte runs that ``mask`` selects in each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[text.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return (
        Ragged(
            _span_hashes(text.values, starts, ends),
            np.searchsorted(starts, text.offsets),
        ),
        ends - starts,
    )


def words_and_lengths(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    text = ragged_from_strings(pc.ascii_lower(texts))
    return hash_runs(
        text, (text.values != 0x20) & ((text.values < 0x09) | (text.values > 0x0D))
    )


def word_hashes(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's words, in order."""
    return words_and_lengths(texts)[0]


def shingle_sets(words: Ragged, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    num_shingles = max(len(words.values) - width + 1, 0)
    shingle_hashes = sequence_hashes(
        words.values[shift : shift + num_shingles] for shift in range(width)
    )

    def get_distinct_shingles(start: int, count: int) -> np.ndarray:
        if count < width:
            return (
                sequence_hashes(words.values[start : start + count, None])
                if count
                else shingle_hashes[:0]
            )
        sorted_hashes = np.sort(shingle_hashes[start : start + count - width + 1])
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    return list(
        map(get_distinct_shingles, words.offsets.tolist(), words.lengths.tolist())
    )
