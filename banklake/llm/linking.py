"""Connected components of a similarity graph whose nodes are only compared within candidate groups.

Groups can be of any size. Every pair in a group is a candidate, but the pairs are never materialized.
Each group is partitioned into blocks of bounded weight, and its representative node is replicated to
every block. A task compares the nodes of a tile (a block or a pair of blocks) and links each to the
smallest node reachable within it. If every group fits in one block, a single pass is enough.

A large cluster of near-duplicates spans many overlapping groups, each of which would find the same edges.
So when groups are split, each node is first compared only within its largest group, and later passes
merge whole components. Groups that still span several components are repartitioned with a new seed, which
also connects the blocks of a cluster that does not match its group's representative. Finally, nodes outside
a split group's main component are compared with the whole group, block against block, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from banklake.llm.ragged import Ragged, ragged_from_strings
from banklake.llm.tasks import BatchColumns, map_batches, map_groups, shuffle_partitions
from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.components import connected_components
from banklake.operators.skew import broadcast_if_small, lookup_join, salted_join
from banklake.sources.scratch import ScratchDirectory

BLOCK_WEIGHT = 512
# Up to 2 MB of edges between stars are contracted in one task. Distributed passes only pay off above that.
BRIDGES_FOR_ONE_TASK = 2**17

# Takes the payloads of a block and returns a function that maps (probe index, candidate indices) to a match mask.
Matcher = Callable[[Ragged], Callable[[int, np.ndarray], np.ndarray]]


def _local_components(links: pa.RecordBatch) -> BatchColumns:
    nodes, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def _contract_edges(edges: DataFrame) -> DataFrame:
    if edges.count() > BRIDGES_FOR_ONE_TASK:
        return connected_components(edges)
    single_group = project(edges, "a", "b", task="0").repartition(1).groupBy("task")
    return map_groups(single_group, _local_components, "node long, component long")


def _relabel_components(components: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Relabel ``(node, component)`` rows by looking up each component ID as a node in ``label_mapping``."""
    new_labels = project(label_mapping, smallest="component", component="node")
    joined = lookup_join(components, new_labels, ["component"], spread_by="node")
    return project(joined, "node", component="coalesce(smallest, component)")


def _components(links: DataFrame, work: ScratchDirectory) -> DataFrame:
    """Compute ``(node, component)`` from star graphs, whose edges link the smallest node ``a`` to each other node ``b``.

    Most stars are already complete components. Only the centres of stars that share a node are contracted.
    """
    endpoints = project(links, centre="a", node="explode(array(a, b))")
    min_centres = work.store(
        aggregate_by(
            endpoints,
            ["node"],
            component="min(centre)",
            is_shared="min(centre) < max(centre)",
        )
    )
    shared_nodes = min_centres.filter("is_shared")
    if shared_nodes.isEmpty():
        return min_centres.drop("is_shared")
    overlaps = lookup_join(
        endpoints.distinct(),
        shared_nodes,
        ["node"],
        spread_by="centre",
        how="inner",
        sample_from=endpoints,
    )
    centre_edges = work.store(
        project(
            overlaps.filter("component < centre"), a="component", b="centre"
        ).distinct()
    )
    return work.store(
        _relabel_components(min_centres, work.store(_contract_edges(centre_edges)))
    )


def _merge_components(
    components: DataFrame, links: DataFrame, work: ScratchDirectory
) -> DataFrame:
    """Update ``components`` with new star edges, whose endpoints are component IDs or unassigned nodes."""
    if links.isEmpty():
        return components
    label_mapping = _components(links, work)
    return work.store(
        union_by_name(
            [_relabel_components(components, label_mapping), label_mapping]
        ).distinct()
    )


def _find_star_edges(
    initial_labels: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    matches: Callable[[int, np.ndarray], np.ndarray],
) -> set[tuple[int, int]]:
    """Compare each probe with targets outside its current component; return edges from each component's smallest label."""
    labels = initial_labels.copy()
    is_target = is_target.copy()
    for probe in np.flatnonzero(is_probe).tolist():
        is_target[probe] = False
        candidates = np.flatnonzero(is_target & (labels != labels[probe]))
        if len(candidates) and len(
            matched_labels := labels[candidates[matches(probe, candidates)]]
        ):
            matched_labels = np.append(matched_labels, labels[probe])
            labels[np.isin(labels, matched_labels, kind="sort")] = matched_labels.min()
    return set(
        zip(
            labels[labels != initial_labels].tolist(),
            initial_labels[labels != initial_labels].tolist(),
        )
    )


def _tile_id_expr(offset_expr: str) -> str:
    """Build the SQL expression for a tile ID. IDs are consecutive within a group to spread its tiles across tasks."""
    return f"shiftrightunsigned(xxhash64(`group`), 2) + {offset_expr}"


def _test_tiles(
    seats: DataFrame, payloads: DataFrame, matcher: Matcher, work: ScratchDirectory
) -> DataFrame:
    """Materialize edges between labels, given ``(tile, node, label, is_probe, is_target)`` rows of bounded-size tiles."""

    def find_batch_edges(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        *metadata_columns, payload_column = batch["seats"].flatten().flatten()
        labels, is_probe, is_target = (
            column.to_numpy(zero_copy_only=False) for column in metadata_columns
        )
        data, offsets = ragged_from_strings(payload_column)
        edges = []
        for start, end in pairwise(batch["seats"].offsets.to_pylist()):
            matches = matcher(
                Ragged(
                    data[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )
            )
            edges += _find_star_edges(
                labels[start:end], is_probe[start:end], is_target[start:end], matches
            )
        yield np.array(edges, np.int64).reshape(-1, 2).T

    tile_members = payloads.join(broadcast_if_small(work.store(seats)), "node")
    num_partitions = shuffle_partitions(seats.sparkSession)
    partitioned = with_columns(
        tile_members, task=f"CAST(tile % {num_partitions} AS INT)"
    ).repartitionById(num_partitions, "task")
    tiles = aggregate_by(
        partitioned,
        ["task", "tile"],
        seats="collect_list(struct(label, is_probe, is_target, payload))",
    )
    return work.store(
        map_batches(
            tiles.select("seats"), find_batch_edges, "a long, b long"
        ).distinct()
    )


def _assign_intra_block_tiles(
    members: DataFrame, label: str = "node", seed: int = 0
) -> DataFrame:
    """Hash nodes into blocks using ``seed``, one tile per block, replicating the group's representative to each."""
    block_expr = f"explode(IF(node = `group`, sequence(0L, blocks - 1), array(pmod(xxhash64(node, {seed}), blocks))))"
    block_members = with_columns(members, block=block_expr)
    return project(
        block_members,
        "node",
        tile=_tile_id_expr("block"),
        label=label,
        is_probe="true",
        is_target="true",
    )


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of nodes outside a group's main component with each block of the whole group."""
    common_columns = ["group", "blocks", "node", "label"]
    probes = project(
        members.filter("label <> main"),
        *common_columns,
        stray_block="pmod(xxhash64(node), stray_blocks)",
        block="explode(sequence(0L, blocks - 1))",
        is_probe="true",
    )
    targets = project(
        members,
        *common_columns,
        stray_block="explode(sequence(0L, stray_blocks - 1))",
        block="pmod(xxhash64(node), blocks)",
        is_probe="false",
    )
    assignments = with_columns(
        union_by_name([probes, targets]),
        tile=_tile_id_expr("stray_block * blocks + block"),
        is_target="NOT is_probe",
    )
    return assignments.drop("group", "blocks", "stray_block", "block")


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, work: ScratchDirectory, block_weight: int
) -> DataFrame:
    """Materialize the members of groups that span several components and were not fully compared in the first pass.

    Adds ``label`` (the node's component), ``main`` (the group's largest component by weight) and
    ``stray_blocks`` (the number of blocks needed for the nodes outside ``main``).
    """
    member_columns = ["`group`", "node", "weight", "blocks", "is_home"]
    labelled = project(
        members.join(components, "node", "left"),
        *member_columns,
        label="coalesce(component, node)",
    )
    labelled = work.store(labelled)
    component_stats = aggregate_by(
        labelled,
        ["group", "label"],
        weight="sum(weight)",
        is_tested="every(is_home AND blocks = 1)",
    )
    group_stats = aggregate_by(
        component_stats,
        ["group"],
        main="max(struct(weight, label)).label",
        stray_blocks=f"ceil((sum(weight) - max(weight)) / {block_weight})",
        is_tested="every(is_tested)",
    )
    unresolved_groups = work.store(
        group_stats.filter("stray_blocks > 0 AND NOT is_tested").drop("is_tested")
    )
    return work.store(
        salted_join(
            labelled, unresolved_groups, ["group"], spread_by="node", how="inner"
        )
    )


def find_components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    work: ScratchDirectory,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``(node, component)`` for each node that matches another node in one of its groups.

    ``members`` contains materialized ``(group, node, weight)`` rows. A group is identified by one of its
    nodes, and the weight (at least 1) measures the size of the node's payload. ``payloads`` contains
    ``(node, payload)`` rows. A component is identified by its smallest node. Every step is materialized in ``work``.
    """
    find_edges = partial(_test_tiles, payloads=payloads, matcher=matcher, work=work)
    group_sizes = work.store(
        aggregate_by(
            members,
            ["group"],
            size="sum(weight)",
            blocks=f"ceil(sum(weight) / {block_weight})",
        )
    )
    members = salted_join(
        members, group_sizes, ["group"], spread_by="node", how="inner"
    )
    if group_sizes.filter("blocks > 1").isEmpty():
        return _components(find_edges(_assign_intra_block_tiles(members)), work)

    largest_group_expr = (
        "max_by(`group`, struct(size, `group`)) OVER (PARTITION BY node)"
    )
    members = work.store(
        with_columns(members, is_home=f"`group` = {largest_group_expr}")
    )
    components = _components(
        find_edges(_assign_intra_block_tiles(members.filter("is_home"))), work
    )

    unresolved = _find_unresolved_members(members, components, work, block_weight)
    if unresolved.isEmpty():
        return components
    components = _merge_components(
        components,
        find_edges(_assign_intra_block_tiles(unresolved, "label", seed=1)),
        work,
    )

    unresolved = _find_unresolved_members(
        unresolved.filter("blocks > 1"), components, work, block_weight
    )
    if unresolved.isEmpty():
        return components
    return _merge_components(
        components, find_edges(_assign_cross_block_tiles(unresolved)), work
    )
