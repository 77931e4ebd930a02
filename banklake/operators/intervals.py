"""Point-in-time lookups in a history table whose validity intervals may overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)

# Days are numbered from the earliest date Spark can represent, so every day number fits in 32 bits.
DAY_BITS = 32


def _day_number(date_expr: str) -> str:
    return f"unix_date({date_expr}) + {2 ** (DAY_BITS - 1)}L"


def _split_intervals(
    history: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreak: str,
    value: str,
) -> DataFrame:
    """Split each interval into two segments: a suffix of one block of days and a prefix of the next.

    At level n the calendar is divided into blocks of 2**n days. An interval's level is the highest
    bit in which its first and last day differ. At that level the two days fall in adjacent blocks:
    the interval covers the even block from its first day on and the odd block up to its last day. An
    open-ended interval is a single segment at the top level, where one block spans the whole calendar.
    """
    intervals = project(
        history,
        *keys,
        first_day=_day_number(start),
        last_day=_day_number(end),
        record=f"named_struct('since', {start}, 'tiebreak', {tiebreak}, 'value', {value})",
    ).filter("first_day <= coalesce(last_day, first_day)")
    segments = project(
        intervals,
        *keys,
        "record",
        level=f"coalesce(length(bin(first_day ^ last_day)) - 1, {DAY_BITS})",
        day="explode(IF(last_day IS NULL, array(first_day), array(first_day, last_day)))",
    )
    return aggregate_by(segments, [*keys, "level", "day"], record="max(record)")


def lookup_as_of(
    lookups: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    on: str,
    start: str,
    end: str = "CAST(NULL AS DATE)",
    tiebreak: str,
    value: str,
) -> DataFrame:
    """Return the history record in effect for each distinct key and ``on`` date in ``lookups``.

    A record is valid from ``start`` through ``end`` (null means open-ended). Overlaps are resolved by
    the latest start, then the greatest ``tiebreak``. The result has the keys, ``on``, and the record's
    ``since`` and ``value``; unmatched lookups are omitted.

    This avoids a range join. Both sides are first reduced to one row per key and day at each level,
    so window size is bounded by the calendar even for hot keys. A running maximum within each block
    of days then propagates the highest-priority record to the lookup dates it covers.
    """
    keys = list(keys)
    segments = _split_intervals(history, keys, start, end, tiebreak, value)
    levels = segments.selectExpr(*keys, "level").distinct()
    lookup_dates = lookups.filter(f"{on} IS NOT NULL").selectExpr(*keys, on).distinct()
    lookups_by_level = with_columns(
        lookup_dates.join(levels, keys), day=_day_number(on)
    )
    timeline = with_columns(
        union_by_name([segments, lookups_by_level]), block="shiftright(day, level)"
    )
    block_sort_key = "IF(block % 2 = 0, day, -day)"
    running_max_expr = f"max(record) OVER (PARTITION BY {', '.join(keys)}, level, block ORDER BY {block_sort_key})"
    matched = with_columns(timeline, record=running_max_expr).filter(
        f"{on} IS NOT NULL AND record IS NOT NULL"
    )
    return project(
        aggregate_by(matched, [*keys, on], record="max(record)"),
        *keys,
        on,
        "record.since",
        "record.value",
    )
