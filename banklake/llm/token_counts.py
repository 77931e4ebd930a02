"""Token counts per field or section, computed by tokenizing each document once.

Tokenizing sections separately gives wrong counts, because tokens can cross section boundaries. Instead,
token offsets are derived from cumulative token lengths. Token spans and sections are both sorted, so
they are interval-joined by binary search in the task that tokenized them, which avoids shuffling tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, length, lit, struct

from banklake.llm.columns import select_id_and_text, text_or_empty
from banklake.llm.ragged import (
    Ragged,
    ragged_from_strings,
    lengths_to_offsets,
    ragged_ranges,
    run_starts,
)
from banklake.llm.tasks import BatchColumns, map_texts
from banklake.llm.tokens import WordEncoder, broadcast_tokenizer, to_ragged_ids

# Pre-tokenization regex for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Which section a boundary-crossing token is assigned to. "most" compares character overlap; ties go to the first.
CrossingRule = Literal["first", "last", "most"]


class _Sections(NamedTuple):
    """The sections of a batch in text order, with character offsets relative to the start of the batch."""

    doc: np.ndarray
    number: np.ndarray
    name: pa.Array
    start: np.ndarray
    end: np.ndarray


@lru_cache(maxsize=1)
def _load_rank_encoder(
    rank_file: bytes, pattern: str
) -> tuple[WordEncoder, np.ndarray]:
    """Return the encoder for a tiktoken rank file and the byte length of each token, indexed by id."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, disallowed_special=())
        except (
            ValueError
        ):  # tiktoken's regex engine overflows its stack on a million whitespace characters.
            return [
                token
                for part in regex.findall(pattern, text)
                for token in encoding.encode_ordinary(part)
            ]

    return (
        WordEncoder(lambda texts: to_ragged_ids(list(map(encode, texts)))),
        token_lengths,
    )


def _line_sections(text: Ragged, byte_to_char: np.ndarray) -> _Sections:
    """Return one section per line, including its newline. Each text's first is named ``title``, the rest ``body``."""
    bounds = np.union1d(np.flatnonzero(text.values == ord("\n")) + 1, text.offsets)
    lines = ragged_ranges(0, np.diff(np.searchsorted(bounds, text.offsets)))
    names = pa.array(["title", "body"]).take(np.minimum(lines.values, 1))
    return _Sections(
        lines.owners,
        lines.values,
        names,
        byte_to_char[bounds[:-1]],
        byte_to_char[bounds[1:]],
    )


def _clip_sections(section_lists: pa.Array, doc_bounds: np.ndarray) -> _Sections:
    """Clip user-supplied sections to their document bounds and trim any overlaps."""
    section_numbers = ragged_ranges(
        0, section_lists.value_lengths().fill_null(0).to_numpy()
    )
    doc_idx, (names, starts, ends) = (
        section_numbers.owners,
        section_lists.flatten().flatten(),
    )
    doc_start = doc_bounds[doc_idx]
    doc_length = np.diff(doc_bounds)[doc_idx]
    start = doc_start + starts.fill_null(0).to_numpy().clip(0, doc_length)
    end = doc_start + ends.fill_null(doc_bounds[-1]).to_numpy().clip(0, doc_length)
    order = np.lexsort((start, doc_idx))
    end = np.maximum.accumulate(np.maximum(start, end)[order])
    start = np.maximum(start[order], np.concatenate([[0], end])[:-1])
    return _Sections(
        doc_idx, section_numbers.values[order], names.take(order), start, end
    )


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, sections: _Sections, rule: CrossingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Count each section's fully contained tokens and the boundary-crossing tokens assigned to it by ``rule``."""
    overlap_start = np.searchsorted(ends, sections.start, "right")
    overlap_end = np.where(
        sections.end > sections.start,
        np.searchsorted(starts, sections.end),
        overlap_start,
    )
    inside_start = np.searchsorted(starts, sections.start).clip(
        overlap_start, overlap_end
    )
    inside_end = np.searchsorted(ends, sections.end, "right").clip(
        inside_start, overlap_end
    )

    edges = ragged_ranges(overlap_start, inside_start - overlap_start), ragged_ranges(
        inside_end, overlap_end - inside_end
    )
    token = np.concatenate([edge.values for edge in edges])
    section = np.concatenate([edge.owners for edge in edges])
    overlap_chars = np.minimum(ends[token], sections.end[section]) - np.maximum(
        starts[token], sections.start[section]
    )
    order = np.lexsort(
        (
            section,
            {"first": section, "last": -section, "most": -overlap_chars}[rule],
            token,
        )
    )
    assigned_sections = section[order[run_starts(token[order])]]
    return inside_end - inside_start, np.bincount(
        assigned_sections, minlength=len(sections.doc)
    )


def _count_batch_tokens(
    encoder: WordEncoder,
    token_lengths: np.ndarray,
    rule: CrossingRule,
    batch: pa.RecordBatch,
) -> BatchColumns:
    text = ragged_from_strings(batch["text"])
    tokens = encoder.encode(batch["text"])
    byte_to_char = lengths_to_offsets(text.values & 0xC0 != 0x80)
    doc_bounds = byte_to_char[text.offsets]
    token_bounds = lengths_to_offsets(token_lengths.take(tokens.values))
    if token_bounds[-1] != len(text.values):
        raise ValueError(
            "the split pattern leaves out parts of a text, so its tokens have no offsets"
        )
    # A token that covers only part of a multi-byte character is treated as spanning the whole character.
    starts = byte_to_char[1:].take(token_bounds[:-1]) - 1
    ends = byte_to_char.take(token_bounds[1:])
    has_sections = "sections" in batch.column_names
    sections = (
        _clip_sections(batch["sections"], doc_bounds)
        if has_sections
        else _line_sections(text, byte_to_char)
    )
    n_inside, n_crossing = _assign_tokens_to_sections(starts, ends, sections, rule)

    n_unassigned = tokens.lengths - np.bincount(
        sections.doc, n_inside + n_crossing, batch.num_rows
    ).astype(np.int64)
    null_section_docs = np.flatnonzero(
        (n_unassigned > 0) | (np.bincount(sections.doc, minlength=batch.num_rows) == 0)
    )
    spans = (
        bound - doc_bounds[sections.doc] for bound in (sections.start, sections.end)
    )
    section_columns = map(pa.array, (sections.number, sections.name, *spans))
    doc_idx = np.concatenate([sections.doc, null_section_docs])
    return (
        batch["doc_id"].take(doc_idx),
        *(
            pa.concat_arrays([column, pa.nulls(len(null_section_docs), column.type)])
            for column in section_columns
        ),
        np.concatenate([n_inside + n_crossing, n_unassigned[null_section_docs]]),
        np.pad(n_crossing, (0, len(null_section_docs))),
        tokens.lengths[doc_idx],
    )


def count_section_tokens(
    docs: DataFrame,
    rank_file: str,
    *,
    sections_column: str | None = None,
    rule: CrossingRule = "most",
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per section, with ``n_tokens`` summing to ``doc_tokens`` for each document.

    The other columns are ``doc_id``, ``section_no`` (zero-based), ``section``, ``start`` and ``end``
    (character offsets), and ``n_crossing``, the number of boundary-crossing tokens assigned by ``rule``.

    ``sections_column`` is an array of (name, start, end) structs; if omitted, each line is a section.
    A null start or end defaults to that of the text, and overlaps go to the section that starts first.
    Tokens outside every section are counted in an extra row with a null section. A document without
    sections, such as a null or empty one, produces only that row. Null and duplicate ids get no special
    handling. Other input columns are ignored, and empty input produces an empty result.
    """
    if rule not in get_args(CrossingRule):
        raise ValueError(f"the rule has to be one of {get_args(CrossingRule)}")
    ranks_broadcast = broadcast_tokenizer(docs.sparkSession, rank_file)
    section_type = "array<struct<name: string, start: long, end: long>>"
    extra_columns = (
        [col(sections_column).cast(section_type).alias("sections")]
        if sections_column
        else []
    )
    return map_texts(
        select_id_and_text(docs, id_column, text_column, *extra_columns),
        lambda batch: _count_batch_tokens(
            *_load_rank_encoder(ranks_broadcast.value, pattern), rule, batch
        ),
        "doc_id long, section_no long, section string, start long, end long, "
        "n_tokens long, n_crossing long, doc_tokens long",
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, treating nulls as empty, and record their offsets in ``sections``."""
    sections, start = [], lit(0)
    for field in fields:
        end = start + length(text_or_empty(field))
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *map(text_or_empty, fields))
    return df.withColumns({"text": text, "sections": array(*sections)})
