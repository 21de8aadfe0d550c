"""Connected components, by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import lookup
from starloom.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with its `component` (minimum node ID) and component `size`.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours,
    then contracts the graph to the edges between merged nodes. This repeats until no edges remain;
    the number of iterations is logarithmic in the length of the longest path.
    """
    mappings = [materialize(_select_merge_targets(edges, seed=0))]
    while not (edges := materialize(_contract_edges(edges, mappings[-1]))).isEmpty():
        mappings.append(materialize(_select_merge_targets(edges, seed=len(mappings))))

    resolved = mappings.pop()
    while mappings:
        final_targets = resolved.selectExpr("node AS target", "target AS final")
        joined = lookup(mappings.pop(), final_targets, "target")
        resolved = materialize(
            joined.selectExpr("node", "coalesce(final, target) AS target")
        )
    components = resolved.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(resolved, materialize(components), "target").drop("target")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = F.expr(f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", F.xxhash64(F.lit(seed), "target")).alias("target")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    mapped_edges = edges
    for endpoint in ("a", "b"):
        mapped_edges = lookup(
            mapped_edges,
            targets.toDF(endpoint, f"target_{endpoint}"),
            endpoint,
            like=edges,
        )
    non_loop_edges = mapped_edges.filter("target_a != target_b")
    return non_loop_edges.selectExpr(
        "least(target_a, target_b) AS a", "greatest(target_a, target_b) AS b"
    ).distinct()
