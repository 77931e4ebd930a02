"""Tokenizer loading, and encoding with a word-level cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from banklake.errors import MissingInputError
from banklake.llm.ragged import Ragged, ragged_from_strings, gather, lengths_to_offsets
from banklake.llm.words import PACKED_BYTES, packed_spans, sequence_hashes

TOKEN_ID = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 * 2**20
# Cache capacity, 44 MB in total per Python worker. Eviction only affects speed, never the token ids.
REMEMBERED_WORDS = 2**20
REMEMBERED_IDS = 5 * 2**20

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_ENDS_WORD = bytes(chr(byte) in punctuation for byte in range(256))
# Used to detect tokenizers whose output depends on context beyond a word boundary.
_PROBE_TEXT = f"It's one of the  3 cafés,\n\nin New York.\n\tA <b> 12 34 ... 東京 é\n{_LATIN_LETTERS} e.g. x_y end \n"

BatchEncoder = Callable[[list[str]], Ragged]


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file so that executors do not need a local copy."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def to_ragged_ids(rows: list[list[int]]) -> Ragged:
    return Ragged(
        np.fromiter(chain.from_iterable(rows), TOKEN_ID),
        lengths_to_offsets(list(map(len, rows))),
    )


def word_starts(text: Ragged) -> np.ndarray:
    """Return word boundary offsets: at a space or newline after a visible character, or punctuation after a letter."""
    prev2 = text.values[:-2]
    prev = text.values[1:-1]
    current = text.values[2:]
    after_letter = (prev | 0x20) - np.uint8(ord("a")) < 26
    # Two-byte UTF-8 characters from U+00C0 onwards are never whitespace.
    after_visible = (prev > 0x20) & (prev < 0x7F) | (prev2 >= 0xC3) & (prev2 <= 0xDF)
    is_punctuation = np.frombuffer(current.tobytes().translate(_ENDS_WORD), bool)
    is_boundary = np.zeros(len(text.values) + 1, bool)
    is_boundary[2:-1] = (
        (current == 0x20) | (current == 0x0A)
    ) & after_visible | is_punctuation & after_letter
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Encodes texts using cached token ids for each word, including its leading whitespace.

    This is several times faster than the tokenizer and gives the same ids, provided no token crosses a
    ``word_starts`` boundary. Other tokenizers fall back to encoding whole texts, as do batches that
    contain one of the ``unsplittable`` strings. The cache is direct-mapped and compares exact keys.
    """

    def __init__(
        self, encode_batch: BatchEncoder, unsplittable: list[str] | None = None
    ) -> None:
        self._encode_each = encode_batch
        self._uncuttable = (
            re.compile("|".join(map(re.escape, unsplittable)).encode())
            if unsplittable
            else None
        )
        # Each slot holds the two halves of a packed word, then the packed offset and count of its token ids.
        self._slots = np.full((REMEMBERED_WORDS, 3), np.iinfo(np.uint64).max)
        self._ids = np.empty(REMEMBERED_IDS, TOKEN_ID)
        self._used = 0
        probe_ids = self._encode_words(ragged_from_strings(pa.array([_PROBE_TEXT])))
        self._is_cuttable = np.array_equal(
            probe_ids.values, encode_batch([_PROBE_TEXT]).values
        )

    def encode(self, texts: pa.Array) -> Ragged:
        text = ragged_from_strings(texts)
        if not self._is_cuttable or (
            self._uncuttable and self._uncuttable.search(text.values.data)
        ):
            return self._encode_each(texts.to_pylist())
        return self._encode_words(text)

    def _encode_words(self, text: Ragged) -> Ragged:
        words = Ragged(text.values, word_starts(text))
        is_cacheable = words.lengths <= PACKED_BYTES
        low, high = packed_spans(words.values, words.offsets[:-1], words.lengths)
        slots = (sequence_hashes([low, high]) % np.uint64(REMEMBERED_WORDS)).view(
            np.int64
        )
        entries = self._slots.take(slots, axis=0)
        id_spans = entries[:, 2].copy()

        misses = np.flatnonzero(
            (entries[:, 0] != low) | (entries[:, 1] != high) | ~is_cacheable
        )
        distinct = words.as_binary().take(misses).dictionary_encode()
        encoded = self._encode_each(
            distinct.dictionary.view(pa.large_string()).to_numpy(False).tolist()
        )
        id_spans[misses] = (
            (self._used + encoded.offsets[:-1]) << 32 | encoded.lengths
        )[distinct.indices.to_numpy()]

        end = self._used + len(encoded.values)
        if end <= len(self._ids):
            ids = self._ids
            to_cache = misses[is_cacheable[misses]]
            ids[self._used : end], self._used = encoded.values, end
            self._slots[slots[to_cache]] = np.column_stack(
                [low[to_cache], high[to_cache], id_spans[to_cache]]
            )
        else:
            ids, self._used = (
                np.concatenate([self._ids[: self._used], encoded.values]),
                0,
            )
            self._slots.fill(np.iinfo(np.uint64).max)
        ids_per_word = gather(
            ids, id_spans.view(np.int64) >> 32, id_spans.view(np.int64) & 0xFFFFFFFF
        )
        return Ragged(
            ids_per_word.values,
            ids_per_word.offsets[np.searchsorted(words.offsets, text.offsets)],
        )


def _with_latin_fast_path(
    tokenizer: Tokenizer, encode_batch: BatchEncoder
) -> BatchEncoder:
    """Pass Latin-script words directly to a model with an end-of-word suffix, if the token ids are unchanged.

    These tokenizers spend two thirds of their time on normalisation and pre-tokenization, which for
    such words reduce to a fixed per-character mapping.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not (suffix and tokenizer.normalizer and tokenizer.pre_tokenizer):
        return encode_batch
    normalised = {
        ord(letter): tokenizer.normalizer.normalize_str(letter)
        for letter in _LATIN_LETTERS
    }
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        code: "".join(part for part, _ in split(letter))
        for code, letter in normalised.items()
    } | {32: " "}
    word_end_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token.endswith(suffix)
    ]
    is_word_end = np.isin(np.arange(tokenizer.get_vocab_size()), word_end_ids)
    is_latin_word = re.compile(f"[ \n]?[{_LATIN_LETTERS}]+").fullmatch
    minimal_tokenizer = Tokenizer(tokenizer.model)
    minimal_tokenizer.pre_tokenizer = WhitespaceSplit()

    def encode_with_fast_path(texts: list[str]) -> Ragged:
        latin_mask = np.fromiter(map(bool, map(is_latin_word, texts)), bool, len(texts))
        words = list(compress(texts, latin_mask))
        lines = [
            " ".join(words[start : start + 64]).translate(char_map)
            for start in range(0, len(words), 64)
        ]
        ids = to_ragged_ids(
            [
                line.ids
                for line in minimal_tokenizer.encode_batch_fast(
                    lines, add_special_tokens=False
                )
            ]
        ).values
        fallback_ids = encode_batch(list(compress(texts, ~latin_mask)))
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(is_word_end[ids]) + 1,
                fallback_ids.offsets[1:] + len(ids),
            ]
        )
        order = np.argsort(np.argsort(~latin_mask, kind="stable"))
        return gather(
            np.concatenate([ids, fallback_ids.values]),
            bounds[order],
            np.diff(bounds)[order],
        )

    probe_texts = [
        *_PROBE_TEXT.split(),
        *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
    ]
    outputs_match = all(
        map(
            np.array_equal,
            encode_with_fast_path(probe_texts),
            encode_batch(probe_texts),
        )
    )
    return encode_with_fast_path if outputs_match else encode_batch


@lru_cache(maxsize=1)
def _load_json_tokenizer(definition: bytes) -> tuple[BatchEncoder, list[str]]:
    """Load a tokenizer and its added tokens. Cached because discarded tokenizers do not free all their memory."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one task per core.
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> Ragged:
        return to_ragged_ids(
            [
                encoded.ids
                for encoded in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return _with_latin_fast_path(tokenizer, encode_batch), added_tokens


@lru_cache(maxsize=1)
def json_encoder(definition: bytes) -> WordEncoder:
    """Return the encoder for a ``tokenizers`` JSON file. It adds no special tokens and is cached per worker."""
    return WordEncoder(*_load_json_tokenizer(definition))
