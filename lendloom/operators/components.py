"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into whichever of itself and its neighbours ranks first in a new
pseudo-random order. On average the graph shrinks by a constant factor per iteration, so even a long chain
converges in a logarithmic number of iterations. Fully contracted components drop out of later iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise, materialise_only_result


def build_star_edges(memberships_df: DataFrame) -> DataFrame:
    """Link each ``node`` to the smallest node that shares its ``token``, which avoids generating all pairs."""
    hubs_df = memberships_df.groupBy("token").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    shared_tokens_df = hubs_df.filter(col("other") != col("last")).drop("last")
    return lookup_join(memberships_df, shared_tokens_df, ["token"], "inner").select(
        "node", "other"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` ID (the smallest member) and the component's ``size``.

    ``edges`` must have the columns ``node`` and ``other``.
    """
    return materialise_only_result(lambda: _compute_components(_normalise_edges(edges)))


def _compute_components(edges: DataFrame) -> DataFrame:
    if edges.isEmpty():
        return edges.select(
            "node", col("other").alias("component"), lit(0).cast("long").alias("size")
        )
    merge_dfs = [_choose_merges(edges, 0)]
    while not (edges := _contract_edges(edges, merge_dfs[-1])).isEmpty():
        merge_dfs.append(_choose_merges(edges, len(merge_dfs)))

    # Later iterations are smaller, so resolve them first; the largest table is joined only once.
    *earlier_merge_dfs, roots_df = merge_dfs
    for merge_df in reversed(earlier_merge_dfs):
        root_lookup_df = roots_df.select(
            col("node").alias("into"), col("into").alias("root")
        )
        roots_df = lookup_join(merge_df, root_lookup_df, ["into"]).select(
            "node", coalesce("root", "into").alias("into")
        )
    if earlier_merge_dfs:
        roots_df = materialise(roots_df)

    components_df = roots_df.groupBy("into").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(roots_df, components_df, ["into"], "inner").drop("into")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered_df = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialise(ordered_df.filter(col("node") != col("other")).distinct())


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its merge target (``into``): the first-ranked of itself and its neighbours.

    The first iteration (seed 0) ranks by node ID, which collapses star subgraphs.
    """

    def build_sort_key(endpoint_col: str):
        priority = xxhash64(lit(seed), endpoint_col) if seed else lit(0)
        return struct(priority.alias("position"), col(endpoint_col).alias("id"))

    min_endpoint = least(build_sort_key("node"), build_sort_key("other")).alias(
        "first_end"
    )
    endpoints_df = edges.select(
        min_endpoint, explode(array("node", "other")).alias("end")
    )
    return materialise(
        endpoints_df.groupBy(col("end").alias("node")).agg(
            F.min("first_end")["id"].alias("into")
        )
    )


def _contract_edges(edges: DataFrame, merge_df: DataFrame) -> DataFrame:
    for endpoint_col in ("node", "other"):
        joined_df = lookup_join(
            edges,
            merge_df.withColumnRenamed("node", endpoint_col),
            [endpoint_col],
            "inner",
        )
        edges = joined_df.drop(endpoint_col).withColumnRenamed("into", endpoint_col)
    return _normalise_edges(edges)
