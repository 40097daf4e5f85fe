"""Connected components by randomised contraction.

Each iteration maps every node to the lowest-hash node among itself and its neighbours, then drops
the resulting self-loops. This removes a constant fraction of the nodes regardless of topology, so
even a long chain takes a logarithmic number of progressively smaller iterations. See Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import fits_broadcast, lookup_join
from tillbook.sources.scratch import materialize, retain, scratch_scope


@scratch_scope()
def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every endpoint of the edges (`a`, `b`).

    Each component is identified by one of its nodes; which one is unspecified.
    """
    mappings = []
    while True:
        contracted = materialize(_contract_edges(edges, salt=len(mappings)))
        endpoints_sql = "stack(2, a, new_a, b, new_b) AS (node, component)"
        mappings.append(contracted.selectExpr(endpoints_sql).distinct())
        remaining_edges = contracted.filter("new_a <> new_b")
        if remaining_edges.isEmpty():
            break
        edges = remaining_edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = edges.distinct()

    # Compose the small mappings from later iterations in one job. Then join the large ones in
    # reverse order, so that only the final join runs at full size.
    num_large = sum(not fits_broadcast(mapping) for mapping in mappings[:-1])
    components = reduce(_compose_mappings, mappings[num_large:])
    for mapping in reversed(mappings[:num_large]):
        components = _compose_mappings(mapping, materialize(components))
    return retain(materialize(components))


def _compose_mappings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings, applying `earlier` and then `later`."""
    joined = lookup_join(earlier, later.toDF("component", "later"), "component", "left")
    return joined.selectExpr("node", "coalesce(later, component) AS component")


def _contract_edges(edges: DataFrame, salt: int) -> DataFrame:
    """Add `new_a` and `new_b`, the representative nodes that each edge's endpoints merge into."""
    representatives = (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64({salt}, neighbour)) AS chosen"))
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, representatives.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    return edges
