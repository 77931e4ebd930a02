"""Skew-tolerant joins between fact tables and their parent tables.

One account or customer can own a third of all fact rows. The parent side is broadcast if its
estimated size allows. Otherwise hot keys are detected by sampling, their fact rows are salted across
many tasks, and only their few parent rows are replicated for each salt. Sampling affects
partitioning only, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from banklake.functions.rules import is_in
from banklake.operators.columns import project, aggregate_by
from banklake.sources.scratch import materialize

# Session settings as (key, default): the maximum broadcast size, the size below which an input
# cannot overload a task regardless of skew, and the row count at which a key is considered hot.
BROADCAST_BYTES = ("spark.banklake.broadcastBytes", 10 * 2**20)
SMALL_INPUT_BYTES = ("spark.banklake.smallInputBytes", 8 * 2**20)
HOT_KEY_ROWS = ("spark.banklake.hotKeyRows", 200_000)

# Any key outside the top 1,000 holds under 0.1% of the rows; adaptive query execution handles that skew.
MAX_HOT_KEYS = 1000
SAMPLED_ROWS_PER_HOT_KEY = 200
SALTS_PER_PARTITION = 4
# Approximate ratio of in-memory row size to compressed columnar size.
ROW_EXPANSION = 4


def _get_int_setting(df: DataFrame, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(df.sparkSession.conf.get(name, str(default)))


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, based on source file sizes. Does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(df: DataFrame) -> int:
    return _get_int_setting(df, BROADCAST_BYTES)


def is_broadcastable(df: DataFrame) -> bool:
    return estimated_bytes(df) <= broadcast_limit(df)


def is_small_input(df: DataFrame) -> bool:
    return estimated_bytes(df) < _get_int_setting(df, SMALL_INPUT_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit; otherwise leave it for a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def sorting_partitions(df: DataFrame, factor: float) -> int:
    """Return the shuffle partition count for a stage that sorts each partition more than once.

    Adaptive query execution sizes tasks for a single sort, using the advisory partition size up to the
    session's shuffle partition count. This returns ``factor`` times as many partitions, and at least
    two per core if the scaled limit allows.
    """
    spark = df.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    advisory_bytes = parse_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    partitions_by_size = factor * ROW_EXPANSION * estimated_bytes(df) / advisory_bytes
    max_partitions = factor * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return math.ceil(
        min(
            max(partitions_by_size, 2 * spark.sparkContext.defaultParallelism),
            max_partitions,
        )
    )


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching hot keys, which may include the null key, or None if there are none."""
    if is_small_input(df):
        return None
    hot_key_threshold = _get_int_setting(df, HOT_KEY_ROWS)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    key_hash = f"xxhash64({', '.join(keys)})"
    key_counts = aggregate_by(
        project(df.sample(fraction, seed=0), key_hash=key_hash),
        ["key_hash"],
        seen="count(*)",
    )
    hot_keys = (
        key_counts.filter(f"seen >= {hot_key_threshold * fraction}")
        .orderBy(desc("seen"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return (
        is_in(key_hash, sorted(row.key_hash for row in hot_keys)) if hot_keys else None
    )


def _cast_join_keys(facts: DataFrame, parents: DataFrame, keys: list[str]) -> list[str]:
    """Build expressions that cast the join keys to their common types, so equal keys hash identically."""
    combined_keys = facts.select(*keys).union(parents.select(*keys))
    return [f"CAST({key} AS {dtype})" for key, dtype in combined_keys.dtypes]


def salted_join(
    facts: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join on shared key columns, salting hot keys (``how``: left, inner, left_semi or left_anti).

    ``spread_by`` lists columns that distinguish fact rows within a key, usually the fact id. The salt
    is their hash, so partitioning is deterministic across task retries. ``sample_from`` is a DataFrame
    with the same key distribution that is cheaper to scan than ``facts``, such as its raw input.
    """
    keys = list(keys)
    sample_source = facts if sample_from is None else sample_from
    is_hot = hot_key_condition(sample_source, _cast_join_keys(facts, parents, keys))
    if is_hot is None:
        return facts.join(parents, keys, how)
    num_salts = SALTS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_facts = project(
        facts, "*", _salt=f"IF({is_hot}, pmod(hash({spread_by}), {num_salts}), 0)"
    )
    replicated_parents = project(
        parents, "*", _salt=f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))"
    )
    return salted_facts.join(replicated_parents, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to parents: a plain join for small inputs, a broadcast for small parents, else ``salted_join``."""
    if is_small_input(facts if sample_from is None else sample_from):
        return facts.join(parents, list(keys), how)
    if is_broadcastable(parents):
        return facts.join(broadcast(parents), list(keys), how)
    return salted_join(
        facts, parents, keys, spread_by=spread_by, how=how, sample_from=sample_from
    )


def flag_orphans(
    facts: DataFrame,
    *,
    spread_by: str,
    raw: DataFrame | None = None,
    **parents: DataFrame,
) -> DataFrame:
    """Flag foreign keys that have no matching parent, keeping all fact rows.

    For example, ``card=cards`` adds ``card_orphan`` by looking up ``card_id`` in ``cards``, where it
    must be unique. Null foreign keys count as orphans. ``raw`` is a DataFrame that contains all of the
    facts' foreign keys and is cheaper to scan, such as their raw input.

    Parent tables too large to broadcast are not joined to the facts. Orphan keys are computed first,
    from the key column alone, and broadcast if small enough. Otherwise the affected fact ids are found
    on a narrow projection and joined back on ``spread_by``, the fact id. Wide fact rows are therefore
    shuffled at most once, and not at all if they are already partitioned by id.
    """
    flagged = facts
    key_source = facts if raw is None else raw
    for parent_name, parent_df in parents.items():
        key = f"{parent_name}_id"
        parent_keys = project(parent_df, key, _listed="true")
        if is_small_input(key_source) or is_broadcastable(parent_keys):
            joined = lookup_join(
                flagged, parent_keys, [key], spread_by=spread_by, sample_from=key_source
            )
            is_orphan = "_listed IS NULL"
        else:
            orphan_keys = materialize(
                project(key_source, key).distinct().join(parent_keys, key, "left_anti"),
                "orphans",
            )
            if is_broadcastable(orphan_keys):
                joined = flagged.join(
                    broadcast(project(orphan_keys, key, _unknown=f"array({key})")),
                    key,
                    "left",
                )
            else:
                fact_keys = project(key_source, spread_by, key).filter(
                    f"{spread_by} IS NOT NULL"
                )
                orphans = salted_join(
                    fact_keys, orphan_keys, [key], spread_by=spread_by, how="left_semi"
                )
                orphan_keys_by_id = aggregate_by(
                    orphans, [spread_by], _unknown=f"collect_set({key})"
                )
                joined = flagged.join(orphan_keys_by_id, spread_by, "left")
            is_orphan = f"{key} IS NULL OR array_contains(_unknown, {key}) IS TRUE"
        flagged = project(
            joined, *flagged.columns, **{f"{parent_name}_orphan": is_orphan}
        )
    return flagged
