"""Connected components of a graph whose edge list is too large for a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from reelkin.llm.batches import Columns, map_batches, map_groups
from reelkin.operators.joins import lookup
from reelkin.sources.scratch import materialize

EDGES_PER_TASK = 2**19

_EDGE_SCHEMA = "node long, component long"


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component`, the smallest reachable node id. Each component's smallest node is omitted.

    `links` is an edge list with two id columns. In each iteration, every task contracts a bounded partition of the
    edges into stars, then pointer jumping moves each node to its grandparent. Edges are partitioned by their larger
    endpoint, so the root of a large star does not become a hot key.
    """
    forest = links.toDF("node", "component")
    while True:
        forest = materialize(forest)
        n_partitions = max(1, math.ceil(forest.count() / links_per_task))
        contracted = map_batches(
            forest, lambda batch: [_contract_to_stars(batch)], _EDGE_SCHEMA
        )
        bucketed = contracted.withColumn(
            "share", pmod(xxhash64("node"), lit(n_partitions))
        )
        forest = materialize(
            map_groups(
                bucketed, "share", _contract_to_stars, _EDGE_SCHEMA, n_partitions
            )
        )
        if n_partitions == 1 or _has_converged(forest):
            return forest
        parents = materialize(
            forest.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        forest = lookup(forest, parents, "component", "left").selectExpr(
            "node", "coalesce(above, component) component"
        )


def _contract_to_stars(links: pa.RecordBatch) -> Columns:
    """Return an edge from each non-root node to the smallest node reachable within this batch."""
    ids, endpoints = np.unique(
        [links["node"].to_numpy(), links["component"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(ids))
    return [ids[is_leaf], ids[root[is_leaf]]]


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has a single parent and every parent is a root."""
    endpoints = forest.selectExpr(
        "inline(array(struct(node AS id, 1 AS n_up), struct(component AS id, 0 AS n_up)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(expr("sum(n_up) > 0 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
