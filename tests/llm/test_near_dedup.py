"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity of shingle sets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from banklake.llm import linking, queries
from banklake.llm.near_dedup import HammingIndex, drop_near_duplicates, near_duplicates
from banklake.llm.ragged import Ragged, ragged_from_strings
from banklake.sources.scratch import ScratchDirectory
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import collect_by_key, make_df


def brute_force_near_dedup(rows: list[tuple], shingle_words: int) -> Counter:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words, 0) + 1)
            if words
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            left
            and 5 * len(left) >= 4 * len(right)
            and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return Counter(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id, _ in rows
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.fixture
def handled(monkeypatch) -> Counter:
    """Count the block memberships compared (``seats``) and the edges resolved into components (``links``)."""
    counts = Counter()

    def count_input_rows(metric, func):
        def wrapper(df, *args, **kwargs):
            counts[metric] += df.count()
            return func(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        linking, "_test_tiles", count_input_rows("seats", linking._test_tiles)
    )
    monkeypatch.setattr(
        linking, "_components", count_input_rows("links", linking._components)
    )
    return counts


def test_splitting_large_groups_into_blocks_preserves_matches_near_threshold(
    spark, at_scale
):
    edit_chain = [generate_text(3, 150)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 6, step))
    variants = [
        apply_random_edits(generate_text(2, 120), 2 + seed % 6, seed)
        for seed in range(90)
    ]
    shared_prefix_texts = [
        generate_text(4, 80) + " " + generate_text(seed, 4 + seed % 25)
        for seed in range(100, 160)
    ]
    texts = [*edit_chain, *variants, *shared_prefix_texts, *[generate_text(5, 60)] * 50]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -30))
    result_df = near_duplicates(documents(spark, rows), shingle_words=2, block_weight=8)
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_dedup(rows, 2)


def test_handles_edge_cases_duplicate_rows_and_similarity_at_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a b c d e f g h i",
        "A b c d e f g h",
        "b c d e f g h",
        "Two words",
        "two\n WORDS",
        "two",
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    result_df = near_duplicates(documents(spark, [*rows, (None, "x")]))
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_dedup(
        rows, 5
    ) + Counter([(None, 1, None, True)])


def test_drop_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    original = generate_text(6, 400)
    docs = documents(
        spark,
        [
            (7, original),
            (3, apply_random_edits(original, 2, 0)),
            (3, apply_random_edits(original, 2, 0)),
            (9, "other"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 9]


def test_texts_with_same_id_are_deduplicated_independently(spark):
    rows = [
        (2, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (3, generate_text(3, 50)),
        (3, generate_text(4, 50)),
        (3, None),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows * 2))
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        rows[1:]
    )


@pytest.mark.parametrize(
    "index",
    [HammingIndex(), HammingIndex(chunks=4, chunk_symbols=6, chunk_errors=2, bits=8)],
)
def test_signatures_at_hamming_radius_share_key_regardless_of_mismatch_positions(
    spark, index
):
    rng = random.Random(1)
    interleaved = sorted(
        range(index.symbols), key=lambda position: position % index.chunk_symbols
    )
    patterns_at_radius = [
        interleaved[: index.radius],
        *(rng.sample(interleaved, index.radius) for _ in range(30)),
    ]
    mismatch_patterns = [[], *patterns_at_radius, interleaved[: index.radius + 1]]
    signatures = [
        np.isin(np.arange(index.symbols), positions).astype(index.symbol_type).tobytes()
        for positions in mismatch_patterns
    ]
    postings_df = index.postings(
        make_df(spark, "node long, payload binary", list(enumerate(signatures)))
    )
    candidates_df = (
        postings_df.join(postings_df.filter("node = 0").select("key"), "key")
        .select("node")
        .distinct()
    )
    assert sorted(row.node for row in candidates_df.collect()) == list(
        range(len(patterns_at_radius) + 1)
    )


def test_signature_distances_match_independent_minhash_distribution():
    index, num_pairs = HammingIndex(), 2000
    unions = np.random.default_rng(2).integers(
        2**64, size=(num_pairs, 100), dtype=np.uint64
    )
    left, right = (
        ragged_from_strings(
            index.signatures(Ragged(sets.ravel(), np.arange(num_pairs + 1) * 90))
        ).values.view(index.symbol_type)
        for sets in (unions[:, :90], unions[:, 10:])
    )
    distances = (left != right).reshape(num_pairs, -1).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * index.symbols, rel=0.1)
    assert index.miss_chance(0.8) < 1e-6 and index.miss_chance(0.85) < 1e-10


def test_rejects_index_radius_too_small_for_similarity_threshold(spark):
    with pytest.raises(ValueError, match="too small"):
        near_duplicates(documents(spark, []), similarity=0.6)


@pytest.mark.parametrize("limit", [linking.BRIDGES_FOR_ONE_TASK, 0])
def test_edges_from_different_groups_merge_into_connected_components(
    spark, at_scale, monkeypatch, limit
):
    monkeypatch.setattr(linking, "BRIDGES_FOR_ONE_TASK", limit)
    members_df = make_df(
        spark,
        "group long, node long, weight long",
        [(n // 2, n - n // 2, 1) for n in range(24)],
    )
    payloads_df = make_df(
        spark,
        "node long, payload binary",
        [(node, bytes([node // 7] * 240)) for node in range(13)],
    )
    with ScratchDirectory(spark, "test") as scratch:
        components_df = linking.find_components_within_groups(
            members_df, payloads_df, HammingIndex().matcher, scratch
        )
        assert collect_by_key(components_df, "node", "component") == {
            node: node // 7 * 7 for node in range(13)
        }


def test_large_duplicate_cluster_needs_about_two_edges_per_document(spark, handled):
    # Synthetic near-duplicates with a few words replaced. Each takes about one edge to find and one to verify.
    rows = [
        (seed, apply_random_edits(generate_text(7, 200), 1 + seed % 3, seed))
        for seed in range(400)
    ]
    result_df = near_duplicates(documents(spark, rows), block_weight=64)
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_dedup(rows, 5)
    assert handled["links"] < 2.5 * len(rows)


def test_avoids_pairwise_block_comparison_when_group_representative_is_outside_cluster(
    spark, handled
):
    nodes = range(800)
    members_df = make_df(
        spark, "group long, node long, weight long", [(0, node, 1) for node in nodes]
    )
    payloads_df = make_df(
        spark,
        "node long, payload binary",
        [(node, bytes([node > 0] * 240)) for node in nodes],
    )
    with ScratchDirectory(spark, "test") as scratch:
        components_df = linking.find_components_within_groups(
            members_df, payloads_df, HammingIndex().matcher, scratch, block_weight=16
        )
        assert collect_by_key(components_df, "node", "component") == dict.fromkeys(
            nodes[1:], 1
        )
    assert handled["seats"] < 4 * len(nodes)


def test_finds_matches_outside_largest_group_of_either_node(spark, at_scale):
    rng = random.Random(3)
    labels = [rng.randrange(30) for _ in range(150)]
    sizes = [60, 45, 30, *[8, 5, 2] * 30]
    groups = [
        [min_node, *rng.sample(range(min_node + 1, len(labels)), size - 1)]
        for min_node, size in enumerate(sizes)
    ]
    expected = {}
    for a, b in (pair for group in groups for pair in combinations(group, 2)):
        if labels[a] == labels[b]:
            low, high = sorted((expected.setdefault(a, a), expected.setdefault(b, b)))
            expected = {
                node: low if component == high else component
                for node, component in expected.items()
            }
    rows = [(group[0], node, 1) for group in groups for node in group]
    members_df = make_df(spark, "group long, node long, weight long", rows)
    payloads_df = make_df(
        spark,
        "node long, payload binary",
        [(n, bytes([label] * 240)) for n, label in enumerate(labels)],
    )
    with ScratchDirectory(spark, "test") as scratch:
        components_df = linking.find_components_within_groups(
            members_df, payloads_df, HammingIndex().matcher, scratch, block_weight=8
        )
        assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_near_dedup(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 2
    )
    assert (
        Counter(map(tuple, queries.near_duplicate_groups(spark, small_dir).collect()))
        == expected
    )
