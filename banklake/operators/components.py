"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash in its neighbourhood and rewrites
the edges between these representatives. A constant fraction of the nodes is eliminated per iteration
for any graph shape, so a chain of length n takes about log n iterations over shrinking tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.operators.columns import project, aggregate_by
from banklake.operators.skew import lookup_join
from banklake.sources.scratch import ScratchDirectory


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return project(
        edges.filter("a <> b"), a="least(a, b)", b="greatest(a, b)"
    ).distinct()


def _representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node that has an edge with the lowest-hash node among itself and its neighbours."""
    endpoints = project(
        edges,
        node="explode(array(a, b))",
        best=f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)",
    )
    return aggregate_by(
        endpoints, ["node"], label=f"min_by(best, xxhash64(best, {seed}))"
    )


def _relabel(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    spread_by: str,
    sample_from: DataFrame,
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = project(labels, **{column: "node", "_label": "label"})
    joined = lookup_join(
        df, label_lookup, [column], spread_by=spread_by, sample_from=sample_from
    )
    other_columns = [name for name in df.columns if name != column]
    return project(joined, *other_columns, **{column: f"coalesce(_label, {column})"})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node with a neighbour in the bigint edges ``(a, b)``.

    The component id is its smallest node id. Each iteration is materialised in the shared scratch
    directory to truncate lineage and preserve progress if an executor is lost.
    """
    checkpoint = ScratchDirectory(edges.sparkSession, "components").store
    remaining_edges = checkpoint(_normalise_edges(edges))
    label_history = []
    while not label_history or not remaining_edges.isEmpty():
        labels = checkpoint(_representatives(remaining_edges, seed=len(label_history)))
        label_history.append(labels)
        a_relabelled = _relabel(
            remaining_edges, "a", labels, spread_by="b", sample_from=remaining_edges
        )
        remaining_edges = checkpoint(
            _normalise_edges(
                _relabel(
                    a_relabelled,
                    "b",
                    labels,
                    spread_by="a",
                    sample_from=remaining_edges,
                )
            )
        )

    final_labels = label_history.pop()
    for labels in reversed(label_history):
        final_labels = _relabel(
            labels, "label", final_labels, spread_by="node", sample_from=labels
        )
    final_labels = checkpoint(final_labels)
    components = aggregate_by(
        final_labels, ["label"], component="min(node)", size="count(*)"
    )
    return lookup_join(final_labels, components, ["label"], spread_by="node").drop(
        "label"
    )
