"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to the shared scratch directory, which truncates lineage and limits
the cost of a lost executor to one task. Iterations join only unresolved rows, and each checkpoint
is deleted when the next one replaces it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from tickloom.operators.grouping import aggregate
from tickloom.operators.skew import Lookup, join_lookups
from tickloom.sources.scratch import IterationCheckpointer, materialize


def _assign_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest per-iteration hash.

    On even iterations a leaf node maps to its only neighbour, which contracts a star in one step.
    Doing so on every iteration would make the endpoints of an isolated edge swap labels forever.
    """
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    node_rank, neighbour_rank = (
        f"(xxhash64({iteration}, {column}) AS rank, {column} AS name)"
        for column in ("node", "other")
    )
    representative_expr = f"least({node_rank}, min({neighbour_rank})).name"
    if iteration % 2 == 0:
        representative_expr = (
            f"IF(min(other) = max(other), min(other), {representative_expr})"
        )
    return aggregate(neighbours, ["node"], f"{representative_expr} AS component")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
    labelled_endpoints = join_lookups(
        endpoints, Lookup(representatives), key="node", spread_by=["a", "b"]
    )
    contracted_edges = aggregate(
        labelled_endpoints,
        ["a", "b"],
        "min(component) AS low",
        "max(component) AS high",
    )
    return contracted_edges.selectExpr("low AS a", "high AS b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component's representative, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes with
    the same representative. This removes a constant fraction of the nodes even from a long chain,
    and never adds an edge. The final labels are then propagated back through earlier iterations.
    """
    mappings = []
    checkpointer = IterationCheckpointer("edges")
    for iteration in count():
        edges = checkpointer.store(edges.filter("a <> b").select("a", "b").distinct())
        if edges.isEmpty():
            break
        mappings.append(
            materialize(_assign_representatives(edges, iteration), "leaders")
        )
        edges = _contract_edges(edges, mappings[-1])

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for representatives in reversed(mappings):
        component_lookup = Lookup(components.toDF("component", "final"), how="left")
        labelled_nodes = join_lookups(
            representatives, component_lookup, key="component", spread_by=["node"]
        )
        components = labelled_nodes.selectExpr(
            "node", "nvl(final, component) AS component"
        )
    return components


def ancestor_totals(nodes: DataFrame) -> DataFrame:
    """Compute the ``root``, ``depth`` and total path ``weight`` of each ``node`` in a forest.

    The input has ``node``, ``parent`` and the ``weight`` of the edge between them. Uses pointer
    jumping: every node points to an ancestor, and each iteration doubles that pointer's distance.
    """
    paths = nodes.selectExpr(
        "node",
        "parent",
        "nvl(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
        "IF(parent IS NULL, 0, weight) AS weight",
        "parent IS NULL AS arrived",
    )
    checkpointer = IterationCheckpointer("paths")
    while True:
        paths = checkpointer.store(paths)
        unresolved_paths = paths.filter("NOT arrived")
        if unresolved_paths.isEmpty():
            return paths.drop("arrived")
        ancestor_lookup = Lookup(paths.selectExpr("node AS root", "struct(*) AS up"))
        extended_paths = join_lookups(
            unresolved_paths, ancestor_lookup, key="root", spread_by=["node"]
        ).selectExpr(
            "node",
            "parent",
            "up.root",
            "depth + up.depth AS depth",
            "weight + up.weight AS weight",
            "up.arrived",
        )
        paths = paths.filter("arrived").union(extended_paths)
