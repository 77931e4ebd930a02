"""Tests comparing the generic operators with brute-force results on small datasets with hot keys, nulls and ties."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from banklake.operators.columns import explode_entries, literal_rows
from banklake.operators.components import connected_components
from banklake.operators.intervals import lookup_as_of
from banklake.operators.latest import deduplicate
from banklake.operators.numbering import (
    count_preceding_rows,
    number_rows,
    top_ranked,
    add_prefix_sums,
)
from banklake.operators.skew import flag_orphans, lookup_join
from banklake.operators.summaries import compute_check_counts, merge_summaries
from banklake.session import settings
from tests.support import collect_by_key, make_df, get_physical_plan

HOT_KEY = 7


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles use all their partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, many_tasks):
    if request.param == "large":
        request.getfixturevalue("at_scale")


def make_skewed_rows(num_rows: int = 600) -> list[tuple]:
    """Return ``(id, key, value)`` rows where a third share one key and some keys and values are null."""
    rng = random.Random(num_rows)
    return [
        (
            i,
            HOT_KEY if i % 3 == 0 else None if i % 25 == 1 else rng.randrange(300),
            rng.choice([None, 1, 2, 3]),
        )
        for i in rng.sample(range(num_rows), num_rows)
    ]


def make_skewed_df(spark):
    return make_df(spark, "id BIGINT, key BIGINT, value INT", make_skewed_rows())


def nulls_last_key(*values: object) -> list[tuple]:
    return [(value is None, value or 0) for value in values]


def test_deduplicate_keeps_latest_row_and_counts_rows_per_key(spark):
    rows = [row for row in make_skewed_rows() if row[1] is not None]
    counts = Counter(key for _, key, _ in rows)
    expected = {
        key: (row_id, counts[key])
        for row_id, key, _ in sorted(rows, key=lambda row: (row[2] or 0, row[0]))
    }
    assert (
        collect_by_key(
            deduplicate(make_skewed_df(spark), "key", ["value", "id"], "copies"),
            "key",
            "id",
            "copies",
        )
        == expected
    )


def test_rows_are_numbered_without_gaps(spark, many_tasks):
    sorted_rows = sorted(
        make_skewed_rows(), key=lambda row: nulls_last_key(row[1], row[2], row[0])
    )
    numbered_df = number_rows(make_skewed_df(spark), ["key", "value", "id"], "no")
    assert collect_by_key(numbered_df, "id", "no") == {
        row[0]: row_num for row_num, row in enumerate(sorted_rows, 1)
    }
    assert len(numbered_df.inputFiles()) == 8


def test_only_rows_matching_filter_are_numbered(spark, many_tasks):
    numbered_df = number_rows(
        make_skewed_df(spark), ["id DESC"], "no", where="id % 2 = 1"
    )
    assert collect_by_key(numbered_df, "id", "no") == {
        i: (601 - i) // 2 if i % 2 else None for i in range(600)
    }


def test_prefix_sums_accumulate_across_partitions(spark, many_tasks):
    result_df = add_prefix_sums(
        spark.range(500).selectExpr("id", "id % 4 AS size"), ["id"], before="size"
    )
    assert collect_by_key(result_df, "id", "before") == {
        i: sum(j % 4 for j in range(i)) for i in range(500)
    }


def test_preceding_rows_are_counted_per_key(spark, either_size):
    counts, expected = Counter(), {}
    for row_id, key, _ in sorted(
        make_skewed_rows(), key=lambda row: nulls_last_key(row[2], row[0])
    ):
        expected[row_id] = counts[key]
        counts[key] += 1
    assert (
        collect_by_key(
            count_preceding_rows(
                make_skewed_df(spark), "key", ["value", "id"], "earlier"
            ),
            "id",
            "earlier",
        )
        == expected
    )


def test_top_ranked_sorts_nulls_last(spark):
    df = make_df(spark, "id INT, value INT", [(1, None), (2, 5), (3, 9), (4, 5)])
    assert collect_by_key(
        top_ranked(df, ["value DESC", "id"], 3), "list_rank", "id"
    ) == {1: 3, 2: 2, 3: 4}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    facts_df = make_skewed_df(spark)
    lookup_df = make_df(
        spark,
        "key BIGINT, name STRING",
        [(None, "none"), *((key, f"p{key}") for key in range(150))],
    )
    result_df = lookup_join(facts_df, lookup_df, ["key"], spread_by="id", how=how)
    assert Counter(result_df.collect()) == Counter(
        facts_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize(
    "types", [("INT", "BIGINT"), ("BIGINT", "SMALLINT"), ("INT", "DECIMAL(9, 2)")]
)
def test_lookup_join_preserves_rows_with_mismatched_key_types(
    spark, either_size, types
):
    facts_df = make_skewed_df(spark).selectExpr("id", f"CAST(key AS {types[0]}) AS key")
    lookup_df = spark.range(150).selectExpr(
        f"CAST(id AS {types[1]}) AS key", "-id AS name"
    )
    result_df = lookup_join(facts_df, lookup_df, ["key"], spread_by="id", how="inner")
    assert collect_by_key(result_df, "id", "name") == {
        i: -key for i, key, _ in make_skewed_rows() if key in range(150)
    }


def test_lookup_join_distributes_hot_key_across_partitions(spark, at_scale, many_tasks):
    joined_df = lookup_join(
        make_skewed_df(spark), spark.range(300).toDF("key"), ["key"], spread_by="id"
    )
    rows = joined_df.selectExpr("key", "spark_partition_id() AS task").collect()
    hot_rows_per_partition = Counter(row.task for row in rows if row.key == HOT_KEY)
    assert (
        hot_rows_per_partition.total() >= 200
        and max(hot_rows_per_partition.values()) < 70
    )


def test_unmatched_and_null_foreign_keys_are_flagged_as_orphans(spark, either_size):
    facts_df = make_skewed_df(spark).withColumnRenamed("key", "card_id")
    flagged_df = flag_orphans(
        facts_df, spread_by="id", card=spark.range(10, 200).toDF("card_id")
    )
    assert collect_by_key(flagged_df, "id", "card_orphan") == {
        i: key not in range(10, 200) for i, key, _ in make_skewed_rows()
    }


def test_flag_orphans_avoids_fact_shuffle_with_few_orphans_and_large_parent_table(
    spark,
):
    facts_df = spark.range(100_000).selectExpr("id", "id % 50000 AS card_id")
    with settings(
        spark,
        {
            "spark.banklake.smallInputBytes": "0",
            "spark.banklake.broadcastBytes": "50000",
        },
    ):
        flagged_df = flag_orphans(
            facts_df, spread_by="id", card=spark.range(5, 50_000).toDF("card_id")
        )
    assert "Exchange hashpartitioning" not in get_physical_plan(flagged_df)
    assert flagged_df.filter("card_orphan").count() == 10


def test_lookup_as_of_matches_brute_force_search(spark):
    rng = random.Random(3)

    def sample_date() -> date | None:
        return (
            None
            if rng.random() < 0.15
            else date(1969, 11, 1) + timedelta(days=rng.randrange(150))
        )

    history = [
        (rng.choice([1, 1, 1, *range(30)]), sample_date(), sample_date(), record_id)
        for record_id in range(250)
    ]
    history += [
        (40, date(1970, 1, day), date(1970, 1, day), 900 + day) for day in (1, 4)
    ]
    lookups = [(rng.randrange(32), sample_date()) for _ in range(1500)] + [
        (40, date(1970, 1, day)) for day in range(1, 7)
    ]
    expected = set()
    for key, as_of in lookups:
        candidates = [
            row
            for row in history
            if row[0] == key and as_of and row[1] and row[1] <= as_of
        ]
        matches = [
            (start, record_id)
            for _, start, end, record_id in candidates
            if end is None or as_of <= end
        ]
        if matches:
            expected.add((key, as_of, *max(matches)))
    result_df = lookup_as_of(
        make_df(spark, "key INT, asked DATE", lookups),
        make_df(spark, "key INT, first DATE, last DATE, record_id INT", history),
        ["key"],
        on="asked",
        start="first",
        end="last",
        tiebreak="record_id",
        value="record_id",
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_connected_components_handles_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(4800, 5000)),
        (9, 9),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    components: dict[int, frozenset] = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    actual = collect_by_key(
        connected_components(make_df(spark, "a BIGINT, b BIGINT", edges)),
        "node",
        "component",
        "size",
    )
    assert actual == {
        node: (min(component), len(component)) for node, component in components.items()
    }


def test_merge_summaries_aligns_rows_like_full_outer_join(spark):
    left_df = make_df(
        spark, "key INT, worst INT, name STRING", [(1, -5, "a"), (None, 2, "b")]
    )
    right_df = make_df(spark, "key INT, mean INT", [(1, 3), (2, 4)])
    merged_df = merge_summaries(["key"], [left_df, right_df], nullable=["mean"])
    assert collect_by_key(merged_df, "key", "worst", "name", "mean") == {
        1: (-5, "a", 3),
        2: (0, None, 4),
        None: (2, "b", None),
    }


def test_check_counts_are_zero_for_empty_input(spark):
    result_df = compute_check_counts(
        literal_rows(spark, {"x": "INT"}, []), rows="count(*)", total="sum(x)"
    )
    assert collect_by_key(result_df, "check_name", "qty") == {"rows": 0, "total": 0}


def test_explode_entries_uses_one_based_positions(spark):
    df = make_df(
        spark,
        "id INT, items ARRAY<STRING>",
        [(1, ["a", None, "a"]), (2, []), (3, None)],
    )
    assert explode_entries(df, "items", "id").collect() == [
        (1, 1, "a"),
        (1, 2, None),
        (1, 3, "a"),
    ]


@pytest.mark.parametrize("filter_bytes", [16, 1000, 2**20])
def test_deduplicate_skips_ranking_unique_keys_and_is_exact_for_any_filter_size(
    spark, filter_bytes
):
    df = make_skewed_df(spark).union(
        spark.range(10_000, 12_000).selectExpr("id", "-id AS key", "1 AS value")
    )
    rows = sorted(
        (row for row in df.collect() if row.key is not None),
        key=lambda row: (row.value or 0, row.id),
    )
    counts = Counter(row.key for row in rows)
    with settings(
        spark,
        {
            "spark.banklake.smallInputBytes": "0",
            "spark.banklake.broadcastBytes": str(filter_bytes),
        },
    ):
        deduped_df = deduplicate(
            df, "key", ["value", "id"], "copies", gather_by="value"
        )
    assert "LeftAnti" in get_physical_plan(deduped_df)
    assert deduped_df.count() == len(counts)
    assert collect_by_key(deduped_df, "key", "id", "copies") == {
        row.key: (row.id, counts[row.key]) for row in rows
    }
