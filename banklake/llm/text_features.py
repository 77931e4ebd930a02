"""Document-level features that distinguish prose from spam, menus and repetition in any space-delimited language."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from banklake.llm.ragged import Ragged, ragged_from_strings
from banklake.llm.words import hash_runs, shingle_sets, words_and_lengths

_PROSE_PUNCTUATION = ".,;:?'\"()-"
BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "full_stop": b".",
    "comma": b",",
    "symbol": "".join(sorted(set(punctuation) - set(_PROSE_PUNCTUATION))).encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
}
REPEATED_RUNS = {
    "distinct_word_share": 1,
    "distinct_pair_share": 2,
    "distinct_passage_share": 5,
}
SHORT_WORD_BYTES = 3
SHORT_LINE_BYTES = 30

FEATURE_NAMES = (
    "words",
    "lines",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "mean_line_bytes",
    "short_line_share",
    "distinct_line_share",
    *REPEATED_RUNS,
    *(f"{name}_share" for name in BYTE_CLASSES),
)
_CLASS_TABLES = [
    bytes(byte in members for byte in range(256)) for members in BYTE_CLASSES.values()
]


def _row_means(rows: Ragged, values: np.ndarray) -> np.ndarray:
    return rows.reduce(np.add, values) / np.maximum(rows.lengths, 1)


def _distinct_ngram_ratio(rows: Ragged, ngram_size: int) -> np.ndarray:
    return np.array(list(map(len, shingle_sets(rows, ngram_size)))) / np.maximum(
        rows.lengths - ngram_size + 1, 1
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, in ``FEATURE_NAMES`` order. Empty texts get all zeros."""
    text = ragged_from_strings(texts)
    raw_bytes = text.values.tobytes()
    words, word_lengths = words_and_lengths(texts)
    lines, line_lengths = hash_runs(text, text.values != ord("\n"))
    features = [
        words.lengths,
        lines.lengths,
        _row_means(words, word_lengths),
        words.reduce(np.maximum, word_lengths),
        _row_means(words, word_lengths <= SHORT_WORD_BYTES),
        _row_means(lines, line_lengths),
        _row_means(lines, line_lengths <= SHORT_LINE_BYTES),
        _distinct_ngram_ratio(lines, 1),
        *(
            _distinct_ngram_ratio(words, ngram_size)
            for ngram_size in REPEATED_RUNS.values()
        ),
        *(
            _row_means(text, np.frombuffer(raw_bytes.translate(table), np.uint8))
            for table in _CLASS_TABLES
        ),
    ]
    return np.column_stack(features).astype(np.float32)
