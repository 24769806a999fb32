"""Connected components of link tables of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.llm.storage import stored


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what the given links join: each node with its component's smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        one, two = label[left], label[right]
        low, nearer = np.minimum(one, two), label.copy()
        np.minimum.at(nearer, one, low)
        np.minimum.at(nearer, two, low)
        while not np.array_equal(nearer, further := nearer[nearer]):
            nearer = further
        if np.array_equal(nearer, label):
            break
        label = nearer
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, low = star_links(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.record_batch({"node": pa.array(node, pa.int64()), "low": pa.array(low, pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the two-column link table that is not its component's smallest node.

    ``component`` is that smallest node. Null ends, self links and repeated links are harmless. Each round
    lets every node pass its smallest neighbour on to its other neighbours, first to the larger ones and then
    to the smaller ones, until the links form stars; minima are combined before every shuffle.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("low"))
    links = links.where("node is not null and low is not null and node <> low").mapInArrow(_contract, "node long, low long")
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.withColumnRenamed("low", "component")
        before = state
        both = links.union(links.select("low", "node"))
        least = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least"))
        larger = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        larger = larger.where("node <> low").distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
        links = stored(smaller.where("node <> low").distinct(), "links")
