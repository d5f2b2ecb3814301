"""Near-duplicate search among embedding vectors, by an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own, so that k centroids a
half divide the space into a grid of k x k cells. A vector lies in the cell of its nearest
centroids and is compared with the vectors of all cells near it. These are taken in the
order of their distance, a sum over both halves, until the target recall is reached: the
distance at which to stop is learned on sampled vectors, from where their neighbours at the
very threshold lie. Whatever is found this way is verified by its exact cosine.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.operators.components import connected_components
from climate_spells.plans.workspace import materialize

THRESHOLD = 0.98
TARGET_RECALL = 0.99

#: About so many vectors, or all if there are fewer, train the codebooks.
TRAINING_VECTORS = 20_000
#: The grid has a cell for so many vectors of a label.
VECTORS_PER_CELL = 200
#: More members or visitors of one cell than this are dealt to several tasks.
BLOCK = 16_384

_STEP = 512
_ITERATIONS = 10


class ProductGrid(NamedTuple):
    """A codebook for each half of the vectors, and the squared distance to search up to."""

    codebooks: list[np.ndarray]
    reach: float

    def bounds(self, units: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, the nearest centroid, and the squared distance from there to each
        centroid's region."""
        found, start = [], 0
        for book in self.codebooks:
            half = units[:, start : start + book.shape[1]]
            start += book.shape[1]
            far = (half**2).sum(1)[:, None] + (book**2).sum(1) - 2 * half @ book.T
            nearest = far.argmin(1)
            apart = np.sqrt(np.maximum(((book[:, None] - book[None]) ** 2).sum(2), 1e-12))
            border = (far - far[np.arange(len(half)), nearest][:, None]) / (2 * apart[nearest])
            border[np.arange(len(half)), nearest] = 0
            found.append((nearest, np.maximum(border, 0) ** 2))
        return found

    def home(self, bounds: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        (first, _), (second, _) = bounds
        return first * len(self.codebooks[1]) + second

    def near_cells(self, bounds: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for every cell within reach of each row, its own cell included.

        Both halves' centroids are walked from the nearest on. For each of the first half,
        those of the second count as far as the sum of both distances is within reach.
        """
        orders = [np.argsort(far, axis=1) for _, far in bounds]
        first, second = (np.take_along_axis(far, order, 1) for (_, far), order in zip(bounds, orders))
        rows, cells = [], []
        for i in range(first.shape[1]):
            count = (second <= (self.reach - first[:, i])[:, None]).sum(1)
            if not count.any():
                break
            row = np.repeat(np.arange(len(first)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            rows.append(row)
            cells.append(orders[0][row, i] * second.shape[1] + orders[1][row, at])
        return np.concatenate(rows), np.concatenate(cells)


def unit_vectors(column: pa.Array | pa.ChunkedArray, size: int | None = None) -> np.ndarray:
    """The rows of a list column at length one, in double precision; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    size = size or int(lengths.max(initial=1))
    rows = np.zeros((len(column), size))
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, initial=0)[:, None]
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def _codebook(sample: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """k-means over the sample; a centroid that loses all its vectors stays."""
    book = sample[rng.choice(len(sample), size, replace=False)].copy()
    for _ in range(_ITERATIONS):
        nearest = ((book**2).sum(1) - 2 * sample @ book.T).argmin(1)
        count = np.bincount(nearest, minlength=size)
        total = np.stack([np.bincount(nearest, column, size) for column in sample.T], axis=1)
        book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
    return book


def train_grid(sample: np.ndarray, size: int, threshold: float, recall: float) -> ProductGrid:
    """Codebooks of ``size`` centroids, and the reach that finds ``recall`` of all neighbours.

    Each sampled vector gets a neighbour with exactly the threshold's cosine, in a direction
    in which two other sampled vectors differ, as data vary more in some directions.
    """
    rng = np.random.default_rng(0)
    cut = (sample.shape[1] + 1) // 2
    grid = ProductGrid([_codebook(half, size, rng) for half in (sample[:, :cut], sample[:, cut:])], 0.0)
    if size == 1:
        return grid
    move = sample[rng.permutation(len(sample))] - sample[rng.permutation(len(sample))]
    move -= (move * sample).sum(1)[:, None] * sample
    length = np.sqrt((move**2).sum(1))
    sample, move = sample[length > 1e-9], move[length > 1e-9] / length[length > 1e-9][:, None]
    neighbours = threshold * sample + math.sqrt(1 - threshold**2) * move
    rows = np.arange(len(sample))
    there = grid.bounds(neighbours)
    far = sum(bound[rows, centroid] for (_, bound), (centroid, _) in zip(grid.bounds(sample), there))
    return grid._replace(reach=float(np.quantile(far, recall)) if len(far) else 0.0)


def _comparable(vector: Column) -> Column:
    """True for vectors with a direction: only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _place(nodes: DataFrame, grid: ProductGrid, size: int) -> DataFrame:
    """Add each vector's own cell and the cells that it visits."""
    names = nodes.columns

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _STEP):
                part = batch.slice(start, _STEP)
                bounds = grid.bounds(unit_vectors(part.column("embedding"), size))
                rows, cells = grid.near_cells(bounds)
                cells = cells[np.argsort(rows, kind="stable")]
                ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=part.num_rows))])
                visited = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cells, pa.int64()))
                yield pa.record_batch([*part.columns, pa.array(grid.home(bounds), pa.int64()), visited], [*names, "home", "visited"])

    schema = nodes.select("*", F.lit(0).cast("long").alias("home"), F.array().cast("array<long>").alias("visited")).schema
    return nodes.mapInArrow(run, schema)


def _compare(members: pa.Table, visitors: pa.Table, threshold: float) -> pa.Table:
    """Links of a cell's members with visitors of smaller number: (node, links, hub).

    ``links`` counts a node's links here, copies included. Nodes with links, and only they,
    lead from hub to hub to every node that links here connect them with.
    """
    ids, copies = (members.column(c).to_numpy() for c in ("node", "copies"))
    guests, guest_copies = (visitors.column(c).to_numpy() for c in ("node", "copies"))
    width = max([*(int(t.column("size")[0].as_py()) for t in (members, visitors) if len(t)), 1])
    cell = unit_vectors(members.column("embedding"), width)
    group = np.arange(len(ids))
    links, guest_links, met = np.zeros(len(ids)), np.zeros(len(guests)), np.full(len(guests), -1)
    for start in range(0, len(guests) if len(ids) else 0, _STEP):
        some = slice(start, start + _STEP)
        near = unit_vectors(visitors.column("embedding").slice(start, _STEP), width) @ cell.T >= threshold
        rows, columns = np.nonzero(near & (guests[some][:, None] < ids))
        links += np.bincount(columns, guest_copies[some][rows], len(ids))
        guest_links[some] = np.bincount(rows, copies[columns], len(near))
        found, first = np.unique(rows, return_index=True)
        met[start + found] = columns[first]
        for linked in np.split(columns, first[1:]) if len(found) else []:
            groups = np.unique(group[linked])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    here, there = links > 0, guest_links > 0
    return pa.table({
        "node": np.concatenate([ids[here], guests[there]]),
        "links": np.concatenate([links[here], guest_links[there]]).astype(np.int64),
        "hub": np.concatenate([ids[group[here]], ids[group[met[there]]]]),
    })


def _links(placed: DataFrame, threshold: float) -> DataFrame:
    """Compare every vector with those of the cells that it visits.

    Members and visitors of a crowded cell are both cut into blocks, and each block of the one
    meets each of the other in a task of its own, so no task holds more than two blocks.
    """
    key = ["label", "size", "cell"]
    members = placed.drop("visited").withColumnRenamed("home", "cell")
    visits = placed.drop("home").withColumn("cell", F.explode("visited")).drop("visited")
    counts = members.groupBy(*key).agg(F.count("*").alias("m")).join(visits.groupBy(*key).agg(F.count("*").alias("v")), key)
    blocks = [F.ceil(F.col(c) / BLOCK).alias(f"{c}_blocks") for c in "mv"]
    crowded = materialize(placed.sparkSession, counts.where(f"v > {BLOCK}").select(*key, *blocks), "embedding-links")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        number = lambda c: F.coalesce(f"{c}_blocks", F.lit(1))
        rows = rows.join(crowded, key, "left").withColumn(own, F.pmod(F.xxhash64("node"), number(own)))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), number(other) - 1)))
        # Both sides stem from one table, so their columns need identities of their own.
        return rows.select(*[F.col(c).alias(c) for c in (*key, "m", "v", "node", "copies", "embedding")])

    pairs = dealt(members, "m", "v").groupBy(*key, "m", "v").cogroup(dealt(visits, "v", "m").groupBy(*key, "m", "v"))
    return pairs.applyInArrow(lambda a, b: _compare(a, b, threshold), "node long, links long, hub long")


def near_duplicate_vectors(
    spark: SparkSession, vectors: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL,
    per_cell: int = VECTORS_PER_CELL,
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if their labels and lengths are equal and their cosine is at least
    ``threshold``. n_links counts a row's links, component_id is the smallest vec_id that
    links lead to, and kept is true for the row that has it. Equal vectors are searched once
    and count each. Null, zero and non-finite vectors, null labels and rows without an id have
    no links. Rows that share an id count as one node. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = rows.where("vec_id is not null and label is not null").where(_comparable(F.col("embedding")))
    grouped = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = materialize(spark, grouped.withColumn("size", F.size("embedding")), "embedding-nodes")
    total = nodes.agg(F.count("*").alias("n"), F.approx_count_distinct("label").alias("labels"), F.max("size").alias("size")).first()
    none = F.lit(0).cast("long")
    if not total.n:
        return rows.select("vec_id", none.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    chosen = F.pmod(F.xxhash64("node", "embedding"), F.lit(total.n)) < TRAINING_VECTORS
    sample = unit_vectors(nodes.where(chosen).select("embedding").toArrow().column(0), total.size)
    centroids = min(math.ceil(math.sqrt(total.n / (per_cell * total.labels))), max(len(sample) // 20, 1))
    grid = train_grid(sample, centroids, threshold, recall) if len(sample) else None
    placed = materialize(spark, _place(nodes, grid, total.size), "embedding-cells")
    found = materialize(spark, _links(placed, threshold), "embedding-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(spark, found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    known = nodes.drop("size").join(links, "node", "left").join(components, "node", "left").select(
        "label", "embedding", (F.coalesce("links", none) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    known = materialize(spark, known, "embedding-results").withColumn("has_id", F.lit(True))
    result = rows.withColumn("has_id", F.col("vec_id").isNotNull()).join(known, ["label", "embedding", "has_id"], "left")
    component = F.coalesce("component_id", "vec_id")
    kept = F.coalesce(F.col("vec_id") == component, F.lit(True))
    return result.select("vec_id", F.coalesce("n_links", none).alias("n_links"), component.alias("component_id"), kept.alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicate_vectors(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))
