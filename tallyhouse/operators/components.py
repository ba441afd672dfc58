"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.draws import RandomDraws
from tallyhouse.operators.groups import Groups
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` with its `component` (the minimum node id) and the component `size`.

    The input has undirected edges `a`-`b`. Each iteration merges every node into the member of its
    neighbourhood with the lowest sort key. The first iteration uses node ids as keys, which contracts a
    star centred on its minimum node in one step. Later keys are random, so the graph shrinks by a constant
    factor per iteration regardless of topology, and even a long path takes a logarithmic number of
    progressively cheaper iterations. No adjacency list is collected in a single task.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b"))
    mappings = []
    while not edges.isEmpty():
        representatives = materialize(_pick_representatives(edges, step=len(mappings)))
        mappings.append(representatives)
        edges = materialize(_contract_edges(edges, representatives))

    roots = mappings[-1] if mappings else edges.selectExpr("a AS node", "b AS root")
    for mapping in reversed(mappings[:-1]):
        resolved = mapping.join(
            roots.selectExpr("node AS root", "root AS final_root"), "root", "left"
        )
        roots = materialize(
            resolved.selectExpr("node", "coalesce(final_root, root) AS root")
        )
    return (
        Groups.of(roots, "root")
        .with_totals(roots, component="min(node)", size="count(*)")
        .drop("root")
    )


def _pick_representatives(edges: DataFrame, step: int) -> DataFrame:
    sort_key = (
        RandomDraws("candidate", seed=step).ticket("merge") if step else "candidate"
    )
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
    candidates = endpoints.selectExpr("node", "explode(array(a, b)) AS candidate")
    return candidates.groupBy("node").agg(
        *named_columns(root=f"min_by(candidate, {sort_key})")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            representatives.selectExpr(
                f"node AS {endpoint}", f"root AS root_{endpoint}"
            ),
            endpoint,
        )
    return (
        edges.selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
        .filter("a <> b")
        .distinct()
    )
