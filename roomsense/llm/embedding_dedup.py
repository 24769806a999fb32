"""Near-duplicate vectors: spherical k-means cells, blocked cosine products and one kept vector per group.

Equal vectors are counted once before anything is compared. A vector lives in the cell of its nearest centre
and visits every other cell that can hold a vector within the angle asked for, so no link is lost at a border.
Crowded cells are compared block by block in separate tasks.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.components import connected_components, star_links
from roomsense.llm.storage import stored
from roomsense.sources.tables import read_table

BLOCK = 2048


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def spherical_centres(rows: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """``cells`` unit vectors near which the unit vectors ``rows`` gather."""
    centres = rows[np.random.default_rng(5).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        norms = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _joined(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Star links with the components of the links that the matrix marks between ``left`` and ``right`` ids."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    label_left, label_right = left, right
    while (apart := linked & (label_left[:, None] != label_right[None, :])).any():
        rows = np.flatnonzero(apart.any(axis=1))
        a, b = star_links(np.concatenate([a, left[rows]]), np.concatenate([b, right[apart[rows].argmax(axis=1)]]))
        lowest = lambda ids: np.where(np.isin(ids, a), b[np.minimum(np.searchsorted(a, ids), len(a) - 1)], ids)
        label_left, label_right = lowest(left), lowest(right)
    return a, b


def embedding_groups(vectors: DataFrame, *, least: float = 0.95, sample: int = 20_000) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors with a cosine of at least ``least``, in double precision;
    ``component_id`` is the smallest id reachable over such links, and that vector is kept. Vectors that are null
    or zero or hold null or non-finite numbers link with nothing; shorter vectors count as ending in zeros. A
    repeated row counts once and gets the same answer each time. Rows without an id have no links and no
    component, and are kept. Cell centres are fitted on about ``sample`` vectors; every vector is compared.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    rows = rows.select("*", F.xxhash64("embedding").alias("k1"), F.xxhash64("embedding", F.lit(1)).alias("k2"))
    usable_rows = rows.where("embedding is not null")
    copies = usable_rows.select("vec_id", "k1", "k2", "embedding").groupBy("vec_id", "k1", "k2").agg(F.any_value("embedding").alias("embedding"))
    unique = copies.groupBy("k1", "k2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    unique = stored(unique, "vectors")
    total, width = unique.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return vectors.select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    unique = unique.withColumn("embedding", padded)

    chosen = unique.where(F.pmod("k1", F.lit(1 << 30)) <= F.lit(int((1 << 30) * min(1.0, sample / total))))
    centres = spherical_centres(_matrix(chosen.select("embedding").toArrow()["embedding"], width) if not chosen.isEmpty() else np.eye(1, width), min(total // BLOCK + 1, sample // 8))
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = sqrt(1 - least * least) + 1e-9

    def settle(batches):
        """Each vector in its own cell, and as a visitor in lower-numbered cells that may hold a neighbour."""
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                near = _matrix(part.column("embedding"), width) @ centres.T
                home = near.argmax(axis=1)
                gap = near[np.arange(len(near)), home][:, None] - near
                visits = (gap <= reach * between[home]) & (np.arange(len(centres)) < home[:, None])
                visits[np.arange(len(near)), home] = True
                row, cell = np.nonzero(visits)
                taken = part.select(["node", "copies", "embedding"]).take(pa.array(row))
                yield pa.record_batch([*taken.columns, pa.array(cell, pa.int32()), pa.array(cell != home[row])], ["node", "copies", "embedding", "cell", "visitor"])

    settled = unique.mapInArrow(settle, "node long, copies long, embedding array<double>, cell int, visitor boolean")
    settled = stored(settled, "cells")
    sizes = settled.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("visitor")) / BLOCK).cast("int").alias("homes"), F.ceil(F.count("*") / BLOCK).cast("int").alias("all")
    )
    placed = settled.join(F.broadcast(sizes), "cell")  # one row per centre
    deal = lambda blocks: F.pmod(F.xxhash64("node"), F.greatest(F.col(blocks), F.lit(1))).cast("int")
    spread = lambda blocks: F.explode(F.sequence(F.lit(0), F.greatest(F.col(blocks), F.lit(1)) - 1))
    residents = placed.where(~F.col("visitor")).select("cell", deal("homes").alias("home_block"), spread("all").alias("block"), "node", "copies", "embedding", "visitor", F.lit(True).alias("resident"))
    others = placed.select("cell", spread("homes").alias("home_block"), deal("all").alias("block"), "node", "copies", "embedding", "visitor", F.lit(False).alias("resident"))

    def compare(table: pa.Table) -> pa.Table:
        """How many vectors each one links with in this pair of blocks, and links that join what they join."""
        home, other = table.filter(table["resident"]), table.filter(pa.compute.invert(table["resident"]))
        if not len(home) or not len(other):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
        left, right = home["node"].to_numpy(), other["node"].to_numpy()
        linked = (_matrix(home["embedding"], width) @ _matrix(other["embedding"], width).T >= least) & (left[:, None] != right[None, :])
        visitor = other["visitor"].to_numpy()
        counts = np.concatenate([linked @ other["copies"].to_numpy(), (home["copies"].to_numpy() @ linked) * visitor])
        ids, a_b = np.concatenate([left, right]), _joined(linked, left, right)
        found = counts > 0
        return pa.table({
            "node": pa.array(np.concatenate([ids[found], a_b[0]]), pa.int64()),
            "links": pa.array(np.concatenate([counts[found], np.zeros(len(a_b[0]), np.int64)]), pa.int64()),
            "low": pa.array(np.concatenate([ids[found], a_b[1]]), pa.int64()),
        })

    found = residents.union(others).groupBy("cell", "home_block", "block").applyInArrow(compare, "node long, links long, low long")
    found = stored(found, "vector-links")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = unique.select("k1", "k2", "node", "copies").join(totals, "node", "left").join(connected_components(found.select("node", "low")), "node", "left")
    groups = groups.select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = rows.withColumn("k1", F.when(F.col("embedding").isNotNull(), F.col("k1"))).select("vec_id", "k1", "k2").join(groups, ["k1", "k2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and verdict of every stored vector at a cosine of 0.95."""
    return embedding_groups(read_table(spark, tables_dir, "embeddings"))
