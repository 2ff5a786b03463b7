"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame

from cohortstats.operators.frames import aggregate, project
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` and its ``component``, given edges as long columns ``a``, ``b``.

    A component is identified by one of its nodes. Each iteration maps every node to the node with
    the smallest hash among itself and its neighbors, which shrinks any graph, even a long chain,
    by a constant factor. Iterations are materialized to truncate lineage, and high-degree nodes
    are salted.
    """
    edges = materialize(project(input_edges, ["a", "b"]).filter("a != b"))
    mappings = []
    while not edges.isEmpty():
        hash_expr = f"xxhash64({len(mappings)}, {{}})".format
        min_endpoint = f"if({hash_expr('a')} < {hash_expr('b')}, a, b)"
        endpoints = project(edges, [], node="explode(array(a, b))", near=min_endpoint)
        mappings.append(
            materialize(
                aggregate(
                    endpoints, ["node"], component=f"min_by(near, {hash_expr('near')})"
                )
            )
        )
        contracted = _relabel_nodes(
            materialize(_relabel_nodes(edges, "a", mappings[-1]).distinct()),
            "b",
            mappings[-1],
        )
        canonical_edges = project(
            contracted.filter("a != b"), [], a="least(a, b)", b="greatest(a, b)"
        )
        edges = materialize(canonical_edges.distinct())

    components = (
        mappings.pop() if mappings else project(edges, [], node="a", component="b")
    )
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, "component", components))
    return components


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component ids, leaving unmapped nodes unchanged."""
    joined = join_group_lookup(
        df, project(mapping, [], **{column: "node"}, _moved="component"), [column]
    )
    other_columns = [name for name in df.columns if name != column]
    return project(joined, other_columns, **{column: f"coalesce(_moved, {column})"})
