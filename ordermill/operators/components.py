"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.storage.scratch import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph with edges `(a, b)`.

    Returns `node`, `component` (its smallest node) and `component_size` for every node that has
    a neighbour. Each iteration merges every node into a representative from its neighbourhood,
    which shrinks the graph by a constant fraction regardless of topology. Chains therefore take
    a logarithmic number of progressively cheaper iterations, and the neighbours of a high-degree
    node are only aggregated, never collected.
    """
    with scratch_tables() as store:
        edges, mappings = store(edges.filter("a <> b")), []
        while not edges.isEmpty():
            # Use each seed twice: a hub's representative has the lowest hash in the neighbourhood,
            # so the remaining neighbours merge into it in the next iteration.
            mappings.append(
                store(_find_representatives(edges, seed=len(mappings) // 2))
            )
            edges = store(_contract_edges(edges, mappings[-1]))

        roots = edges.selectExpr("a AS node", "b AS root")
        for representatives in reversed(mappings):
            representative_roots = roots.selectExpr("node AS leader", "root")
            roots = representatives.join(
                representative_roots, "leader", "left"
            ).selectExpr("node", "coalesce(root, leader) AS root")
        roots = materialize(roots)
    components = aggregate(
        roots, ["root"], "min(node) AS component", "count(*) AS component_size"
    )
    return lookup_join(roots, components, ["root"]).drop("root")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    return aggregate(
        candidates, ["node"], f"min_by(choice, xxhash64({seed}, choice)) AS leader"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    return (
        edges.join(representatives.selectExpr("node AS a", "leader AS x"), "a")
        .join(representatives.selectExpr("node AS b", "leader AS y"), "b")
        .filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
