"""Connected components of a large graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, coalesce, col, pmod, xxhash64

from thermospell.operators.joins import lookup_join
from thermospell.sources.storage import checkpoint

_EDGES_PER_CHUNK = 4_000_000
_EDGES_PER_SALT = 64
# A hub is a node with more than 1 / _MAX_HUBS of all edges, which bounds the number of hubs to broadcast.
_MAX_HUBS = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``src``, ``dst`` edges with its ``component`` (smallest node ID).

    Edges are range-partitioned by node, and each task contracts its partition to stars around local roots.
    A node with several roots links them, and these links form a smaller graph that is solved recursively.
    The distance covered at least doubles per level, so even long paths need few levels. The closer the IDs
    of neighbouring nodes, the more of the graph is resolved in the first level.
    """
    roots = range_partition_edges(edges).mapInArrow(
        _find_local_roots, "node bigint, root bigint"
    )
    roots = checkpoint(
        roots.withColumn("parent", F.min("root").over(Window.partitionBy("node")))
    )

    parents = roots.select("node", "parent").distinct()
    root_edges = (
        roots.filter(col("root") != col("parent"))
        .select("root", "parent")
        .distinct()
        .toDF("src", "dst")
    )
    if root_edges.isEmpty():
        return parents.withColumnRenamed("parent", "component")
    parent_components = connected_components(root_edges).withColumnRenamed(
        "node", "parent"
    )
    return lookup_join(parents, parent_components, ["parent"], ["node"], "left").select(
        "node", coalesce("component", "parent").alias("component")
    )


def range_partition_edges(edges: DataFrame) -> DataFrame:
    """Range-partition and sort both directions of each edge by ``src``. Only salted hubs may span partitions."""
    symmetric = checkpoint(edges.select("src", "dst")).selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    degree = col("count")
    hubs = (
        symmetric.groupBy("src")
        .count()
        .filter(degree > max(_EDGES_PER_SALT, symmetric.count() / _MAX_HUBS))
    )
    salt = pmod(xxhash64("dst"), ceil(degree / _EDGES_PER_SALT)).alias("salt")
    salted = symmetric.join(broadcast(hubs), "src", "left").select("src", "dst", salt)
    # Sort for determinism: a retried task must produce the same chunks, and therefore the same roots.
    return (
        salted.repartitionByRange("src", "salt")
        .drop("salt")
        .sortWithinPartitions("src", "dst")
    )


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _EDGES_PER_CHUNK:
            yield contract_to_stars(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield contract_to_stars(pa.Table.from_batches(chunk))


def contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Map each ``node`` in a task's local edges to its ``root``, the smallest node reachable through them.

    Hooks each root onto its smallest neighbouring root and compresses paths until all edges are contracted.
    """
    nodes, endpoints = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
