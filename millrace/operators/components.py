"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millrace.session import Scratch, truncate_lineage

PASSES_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by an edge ``(a, b)`` with a representative node of its ``component``.

    Each pass maps every node to the minimum of itself and its neighbours under a pseudo-random ordering, then relabels
    the edges. A new ordering shrinks every component by a constant factor on average, so even a long chain needs only
    a logarithmic number of passes, each on a smaller graph. Adjacency lists are never collected: high-degree nodes are
    reduced by partial aggregation, and adaptive query execution splits their skewed join partitions. That only works
    on a join of two plain shuffles, which is one reason the mappings are materialised before the join.

    Each ordering is reused for a few passes. Its minimum node then absorbs one more hop of neighbours per pass, which
    contracts a star graph of any size in two passes.
    """
    with Scratch(edges.sparkSession) as scratch:
        mappings = []
        remaining = scratch.store(_simplify_edges(edges))
        while not remaining.isEmpty():
            mappings.append(
                scratch.store(
                    _find_min_neighbours(
                        remaining, seed=len(mappings) // PASSES_PER_ORDER
                    )
                )
            )
            contracted = scratch.store(
                _simplify_edges(
                    _relabel_nodes(
                        _relabel_nodes(remaining, "a", mappings[-1]), "b", mappings[-1]
                    )
                )
            )
            scratch.release(remaining)
            remaining = contracted

        labels = mappings.pop() if mappings else remaining.toDF("node", "target")
        for mapping_df in reversed(mappings):
            labels = _relabel_nodes(mapping_df, "target", labels)
        return truncate_lineage(labels.select("node", col("target").alias("component")))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS id)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({ranked_endpoints}) AS candidate"
    )
    return candidates.groupBy("node").agg(expr("min(candidate).id AS target"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their mapped targets, leaving unmapped nodes unchanged."""
    joined_df = df.join(mapping_df.toDF(node_col, "_to"), node_col, "left")
    select_exprs = (
        f"coalesce(_to, {name}) AS {name}" if name == node_col else name
        for name in df.columns
    )
    return joined_df.selectExpr(*select_exprs)
