"""Approximate nearest neighbours with balanced posting lists.

The vectors are split into lists, each around a centroid.  Centroids are few
and stay in memory, linked to their neighbours in a graph that a search walks
greedily.  A vector near the border of its list is copied to the lists next to
it, so that a search needs to read few lists: the nearest that together hold
enough vectors, and those whose centroids are at most ``SEARCH_RATIO`` times as
far.  So a vector far from all others finds neighbours too.

Equal vectors are stored once, with the smallest ids they have.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kwhouse.llm.common import map_slices, materialize, share_package

NEIGHBOURS = 10
LIST_ROWS = 100  # aimed at for each list
MAX_CENTROIDS = 16_384
SAMPLE_ROWS = 50_000  # vectors that the centroids are fitted on, at most
PART_ROWS = 2_000  # longer lists are read in parts

COPIES = 6  # lists that a vector may be in
COPY_RATIO = 1.15
SEARCH_LISTS = 64
SEARCH_RATIO = 1.6
DEGREE = 24  # neighbours of a centroid in the graph


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows, fast and near enough to choose by."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class CentroidGraph:
    points: np.ndarray
    links: np.ndarray  # the neighbours of each point
    entries: np.ndarray  # where searches start

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` near centroids of each vector, nearest first, and
        their distances; found by moving to neighbours until none is nearer."""
        width = min(width, len(self.points))
        ids = np.empty((len(vectors), width), np.int64)
        found = np.empty((len(vectors), width))
        starts = distances(vectors, self.points[self.entries])
        for row, vector in enumerate(vectors):
            seen = np.zeros(len(self.points), bool)
            best = self.entries[np.argsort(starts[row])[:width]]
            seen[best] = True
            away = np.linalg.norm(self.points[best] - vector, axis=1)
            fresh = best
            while len(fresh):
                near = np.unique(self.links[fresh])
                near = near[~seen[near]]
                seen[near] = True
                best = np.concatenate([best, near])
                away = np.concatenate([away, np.linalg.norm(self.points[near] - vector, axis=1)])
                order = np.argsort(away, kind="stable")[:width]
                best, away = best[order], away[order]
                fresh = best[np.isin(best, near)]
            missing = width - len(best)
            ids[row] = np.concatenate([best, np.full(missing, -1)])
            found[row] = np.concatenate([away, np.full(missing, np.inf)])
        return ids, found


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8) -> CentroidGraph:
    """Balanced k-means: a centroid's distance grows with the size of its
    list, so that lists stay alike in size."""
    count = max(1, min(count, len(sample)))
    rng = np.random.default_rng(0)
    points = sample[rng.choice(len(sample), count, replace=False)].astype(np.float64)
    penalty = np.zeros(count)
    for _ in range(rounds):
        nearest = np.concatenate([
            (distances(x, points) * (1 + penalty)).argmin(1) for x in np.array_split(sample, 1 + len(sample) // 2048)
        ])
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(points)
        np.add.at(sums, nearest, sample)
        points = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], points)
        penalty = np.clip(penalty + 0.02 * (sizes * count / len(sample) - 1), 0, 0.2)
    links = np.concatenate([
        np.argsort(distances(x, points), axis=1)[:, : DEGREE + 1] for x in np.array_split(points, 1 + count // 1024)
    ])
    entries = rng.choice(count, min(count, max(SEARCH_LISTS, math.isqrt(count))), replace=False)
    return CentroidGraph(points, links, entries)


def matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64) if len(column) else np.zeros((0, 1))


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: finite and not zero."""
    values = F.col("embedding")
    limit = float("inf")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return vectors.select("vec_id", "embedding").where(finite & F.exists(values, lambda x: x != 0) & F.col("vec_id").isNotNull())


def lists_to_store(graph: CentroidGraph, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors (by row) and their lists: the nearest first, which is the
    vector's home, and those within ``COPY_RATIO`` of it."""
    ids, away = graph.search(vectors, COPIES)
    chosen = (away <= COPY_RATIO * away[:, :1]) & (ids >= 0)
    return np.nonzero(chosen)[0], ids[chosen]


def lists_to_search(graph: CentroidGraph, vectors: np.ndarray, homes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors (by row) and the lists to search for them.  ``homes`` has the
    number of vectors at home in each list; those of the lists chosen add up to
    ``least`` or to all there are."""
    ids, away = graph.search(vectors, SEARCH_LISTS)
    enough = np.where(ids >= 0, homes[ids], 0).cumsum(axis=1) >= least
    reach = np.take_along_axis(away, enough.argmax(axis=1)[:, None], axis=1)
    chosen = (away <= SEARCH_RATIO * reach) & (ids >= 0)
    rows, lists = [np.nonzero(chosen)[0]], [ids[chosen]]
    for row in np.flatnonzero(~enough[:, -1]):  # go on through all lists
        order = np.argsort(np.linalg.norm(graph.points - vectors[row], axis=1), kind="stable")
        order = order[homes[order] > 0]
        more = order[: np.searchsorted(homes[order].cumsum(), least) + 1]
        more = np.setdiff1d(more, ids[row][chosen[row]])
        rows.append(np.full(len(more), row))
        lists.append(more)
    return np.concatenate(rows), np.concatenate(lists)


def _assign(points: DataFrame, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """A row for each point and list that ``choose`` gives it; ``home`` marks
    the point's first."""

    def run(batch: pa.RecordBatch) -> dict:
        rows, lists = choose(matrix(batch["embedding"]))
        home = np.zeros(len(rows), bool)
        home[np.unique(rows, return_index=True)[1]] = True
        return {
            "list": pa.array(lists), "home": pa.array(home),
            "point": batch["point"].take(pa.array(rows)), "embedding": batch["embedding"].take(pa.array(rows)),
        }

    return map_slices(points.select("point", "embedding"), run, "list long, home boolean, point long, embedding array<float>")


def _search_lists(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The nearest points of each search in a part of a list.  A row has the
    searches and the points that meet there."""
    for batch in batches:
        for k in range(batch.num_rows):
            searches, points = (batch[name][k].values for name in ("searches", "points"))
            vectors, ids = matrix(points.field("embedding")), points.field("point").to_numpy()
            wanted, names = matrix(searches.field("embedding")), searches.field("point").to_numpy()
            for start in range(0, len(names), 64):
                exact = np.stack([np.sqrt(((vectors - x) ** 2).sum(1)) for x in wanted[start : start + 64]])
                order = np.lexsort((np.broadcast_to(ids, exact.shape), exact), axis=1)[:, :count]
                yield pa.RecordBatch.from_pydict({
                    "search": pa.array(np.repeat(names[start : start + 64], order.shape[1])),
                    "point": pa.array(ids[order].ravel()),
                    "score": pa.array(np.take_along_axis(exact, order, 1).ravel()),
                })


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest other vectors of each query, as found in the
    posting lists: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance.  Ties go to the smaller ``vec_id``.

    ``queries`` holds the ``vec_id`` of the vectors to search for.  Vectors
    that are null or zero, or hold null or non-finite numbers, take no part;
    with fewer others than ``count`` all are returned.  Vectors of another
    length are no neighbours, so each length is searched by itself.
    """
    good, size = usable(vectors), F.size("embedding")
    asked = queries.select("vec_id").distinct()
    lengths = [r.size for r in good.join(asked, "vec_id").select(size.alias("size")).distinct().collect()]
    found = [_nearest(good.where(size == x), asked, count) for x in sorted(lengths)]
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found) if found else none


def _nearest(good: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """``nearest`` among vectors of one length, at least one of them a query."""
    # Of equal vectors the first count + 1 ids suffice: one may be the query.
    ranked = good.withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
    firsts = materialize(ranked.where(F.col("copy") <= count + 1))
    points = firsts.where("copy = 1").select(F.col("vec_id").alias("point"), "embedding")
    total = points.count()
    share_package(good)
    sample = points.orderBy(F.xxhash64("point")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    size = min(MAX_CENTROIDS, math.ceil(total / LIST_ROWS))
    centroids = fit_centroids(matrix(sample), size)
    graph = good.sparkSession.sparkContext.broadcast(centroids)

    lists = materialize(_assign(points, lambda x: lists_to_store(graph.value, x)))
    homes = np.zeros(len(centroids.points), np.int64)
    for row in lists.where("home").groupBy("list").count().collect():
        homes[row["list"]] = row["count"]
    parts = F.ceil(F.count("*") / PART_ROWS).cast("int")
    sizes = lists.groupBy("list").agg(parts.alias("parts"))
    part = F.pmod(F.xxhash64("point"), F.col("parts")).cast("int").alias("part")
    entry = F.struct("point", "embedding")
    stored = lists.join(sizes, "list").groupBy("list", part).agg(F.collect_list(entry).alias("points"))

    asked = queries.select(F.col("vec_id").alias("query_id")).distinct().join(good, F.col("query_id") == F.col("vec_id")).select("query_id", "embedding")
    asked = materialize(asked.join(points, "embedding").select("query_id", "point", "embedding"))
    searches = _assign(asked.dropDuplicates(["point"]), lambda x: lists_to_search(graph.value, x, homes, count + 1))
    block = F.pmod(F.xxhash64("point"), F.lit(max(1, total // 100_000)))
    searches = searches.groupBy("list", block.alias("block")).agg(F.collect_list(entry).alias("searches"))
    found = searches.join(stored, "list").select("searches", "points").mapInArrow(
        lambda batches: _search_lists(batches, count + 1), "search long, point long, score double"
    )
    best = Window.partitionBy("search").orderBy("score", "point")
    found = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)

    ids = firsts.join(points, "embedding").select("point", "vec_id")
    near = found.join(ids, "point").select(F.col("search").alias("point"), "vec_id", "score")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        asked.select("query_id", "point").join(near, "point").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
