"""Nearest neighbours by inner product, through a kd-tree of stable projections.

Vectors are first lengthened by one component that gives all of them the same
norm, which turns the largest inner product into the smallest distance. A few
Gaussian projections keep distances on average: the squared distance of two
projections, divided by that of the vectors, follows a chi-square distribution.

* A kd-tree over projections splits the table into cells of similar size; it is
  fitted on a bounded sample, and every vector is indexed in its cell. A cell that
  holds more than a task should is dealt over several.
* A query first searches its own cell. The distance of its k-th neighbour there
  tells which other cells can still matter: those that the chi-square test does
  not rule out at the ``miss`` probability. It is then sent to these.
* Inside a cell a finer kd-tree gives the neighbours of the projected query leaf
  by leaf, nearest first. Their true products are computed until the same test
  says that a closer vector further out is improbable.

Equal vectors would fall into one cell however often they occur. Only as many of
each as an answer can show are indexed, which changes no result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetables.llm.skew import deal
from pagetables.session import checkpoint_root, ship_package

PROJECTIONS = 4
# Vectors in a cell, rows of the sample that places the cells, and vectors in a leaf
# of a cell's own tree.
CELL = 8192
SAMPLE = 50_000
LEAF = 64
# Queries that advance through a cell together, and the share of the largest
# product by which a matrix product may differ from an exact one.
ABREAST = 256
ROUNDING = 1e-12

FOUND = "query bigint, vec bigint, score double"


def chi_square_quantile(chance: float, degrees: int = PROJECTIONS) -> float:
    """The value that a chi-square variable exceeds with probability ``chance``,
    for an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        terms = np.cumprod(np.append(1.0, middle / 2 / np.arange(1, degrees // 2)))
        low, high = (middle, high) if np.exp(-middle / 2) * terms.sum() > chance else (low, middle)
    return high


class Tree(NamedTuple):
    """Boxes of a kd-tree's leaves and the splits that lead to them: a node's
    children are 2i + 1 and 2i + 2."""

    axis: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(int(np.log2(len(self.low)))):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.split[node])
        return node - len(self.axis)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance of a point from every leaf's box."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (gap * gap).sum(axis=-1)


def grow(points: np.ndarray, leaves: int) -> Tree:
    """A kd-tree with ``leaves`` (a power of two) leaves, split at medians of
    the widest axis. The outer boxes are unbounded."""
    axis, split = np.zeros(leaves - 1, np.int64), np.zeros(leaves - 1)
    parts, boxes = [points], [(np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    for node in range(leaves - 1):
        own, (low, high) = parts[node], boxes[node]
        if len(own):
            axis[node] = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
            split[node] = np.median(own[:, axis[node]])
        left = own[:, axis[node]] <= split[node]
        parts += [own[left], own[~left]]
        below, above = high.copy(), low.copy()
        below[axis[node]] = above[axis[node]] = split[node]
        boxes += [(low, below), (above, high)]
    return Tree(axis, split, np.array([b[0] for b in boxes[leaves - 1 :]]), np.array([b[1] for b in boxes[leaves - 1 :]]))


class Space(NamedTuple):
    """The projections of a table: the norm that all vectors are given, and the
    Gaussian directions."""

    norm2: float
    directions: np.ndarray

    def project(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Queries get no extra component: their products stay as they are."""
        extra = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.norm2 - (vectors**2).sum(axis=1), 0))
        return vectors @ self.directions[:-1] + extra[:, None] * self.directions[-1]


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, the same for equal vectors."""
    return (vectors * query).sum(axis=1)


def search_cell(space: Space, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int, limit: float) -> pd.DataFrame:
    """The ``count`` best vectors of a cell for each query, fewer where it holds
    fewer. A vector is no neighbour of its own id."""
    points = space.project(vectors)
    tree = grow(points, 1 << max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF)))))
    leaf = tree.leaf_of(points)
    order = np.lexsort([ids, leaf])
    ids, vectors = ids[order], vectors[order]
    first = np.searchsorted(leaf[order], np.arange(len(tree.low) + 1))
    found = []
    for at in range(0, len(queries), ABREAST):
        asked, names = queries[at : at + ABREAST], query_ids[at : at + ABREAST]
        scores = _verified_scores(space, tree, first, ids, vectors, asked, names, count, limit)
        border = np.partition(scores, max(0, len(ids) - count), axis=1)[:, max(0, len(ids) - count)]
        for name, query, score, least in zip(names, asked, scores, border, strict=True):
            rows = np.flatnonzero((score >= least - ROUNDING * space.norm2) & (score > -np.inf))
            exact = products(vectors[rows], query)
            top = np.lexsort([ids[rows], -exact])[:count]
            found.append((np.full(len(top), name), ids[rows][top], exact[top]))
    query, vec, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else ([], [], [])
    return pd.DataFrame({"query": query, "vec": vec, "score": score})


def _verified_scores(
    space: Space, tree: Tree, first: np.ndarray, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, names: np.ndarray, count: int, limit: float
) -> np.ndarray:
    """Products of queries (rows) and vectors (columns), minus infinity for a
    vector that was not verified. Each round takes the next nearest leaves of every
    query that the chi-square test still leaves open."""
    places = space.project(queries, queries=True)
    away = np.stack([tree.distances(place) for place in places])
    nearest = np.argsort(away, axis=1, kind="stable")
    sorted_away = np.take_along_axis(away, nearest, axis=1)
    size2 = space.norm2 + (queries**2).sum(axis=1)
    scores, reach = np.full((len(queries), len(ids)), -np.inf), np.full(len(queries), np.inf)
    own, self_ = np.nonzero(names[:, None] == ids[None, :])
    at, step = 0, 4
    while at < nearest.shape[1] and (open_ := np.flatnonzero(sorted_away[:, at] <= reach)).size:
        visits = np.zeros(away.shape, bool)
        visits[open_[:, None], nearest[open_, at : at + step]] = True
        for leaf in np.flatnonzero(visits.any(axis=0)):
            rows, here = np.flatnonzero(visits[:, leaf]), slice(first[leaf], first[leaf + 1])
            scores[rows, here] = queries[rows] @ vectors[here].T
        scores[own, self_] = -np.inf
        if len(ids) > count:
            worst = np.partition(scores[open_], len(ids) - count, axis=1)[:, len(ids) - count]
            reach[open_] = limit * np.maximum(size2[open_] - 2 * worst, 0)
        at, step = at + step, step * 2
    return scores


def _usable(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) in double precision, without vectors that are null or zero
    or have a null, infinite or undefined component."""
    rows = table.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter("id is not null and vector is not null").filter(finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def nearest(
    table: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", count: int = 20, miss: float = 0.02
) -> DataFrame:
    """(query_id, rank, vec id, score): for each row that ``is_query`` (a
    condition on the id column) selects, its ``count`` neighbours with the largest
    inner product, nearest first, ties to the smaller id; all, if there are fewer.

    Each true neighbour is missed with a probability of at most about ``miss``.
    Vectors that are null or zero or have a null or non-finite component take no
    part. All vectors have the same number of components. Rows that repeat both
    id and vector count once. Other columns are ignored, whatever their names. An
    empty table gives an empty result.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = _usable(table, key, vector).distinct()
    # The limit is pushed before the shuffle, so a very common vector does not gather.
    alike = Window.partitionBy("vector").orderBy("id")
    kept = rows.withColumn("turn", F.row_number().over(alike)).filter(F.col("turn") <= count + 1).drop("turn").checkpoint()
    norm2, total, width = kept.agg(
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.count("*"), F.max(F.size("vector"))
    ).first()
    empty = spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    if not total:
        return empty
    space = Space(norm2, np.random.default_rng(5).standard_normal((width + 1, PROJECTIONS)))
    limit = chi_square_quantile(miss)
    sample = kept.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()
    tree = grow(space.project(_matrix(sample["vector"])), 1 << int(np.ceil(np.log2(max(1.0, total / CELL)))))

    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(space.project(_matrix(vectors)))) if len(vectors) else pd.Series([], dtype=int)

    @F.pandas_udf("int")
    def home_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(space.project(_matrix(vectors), queries=True))) if len(vectors) else pd.Series([], dtype=int)

    @F.pandas_udf("array<int>")
    def cells_left(vectors: pd.Series, home: pd.Series, worst: pd.Series) -> pd.Series:
        """The cells beyond its own that the test does not rule out."""
        found = []
        for query, own, score in zip(vectors, home, worst, strict=True):
            away = tree.distances(space.project(query[None, :], queries=True)[0])
            reach = np.inf if np.isnan(score) else limit * max(norm2 + query @ query - 2 * score, 0)
            open_cells = np.flatnonzero(away <= reach)
            found.append(open_cells[open_cells != own].astype(np.int32))
        return pd.Series(found)

    indexed = kept.withColumn("cell", cell_of("vector")).checkpoint()
    asked = rows.filter(is_query(F.col("id"))).select("id", F.col("vector").alias("asked"))
    asked = asked.withColumn("home", home_of("asked")).checkpoint()

    def answers(queries: DataFrame) -> DataFrame:
        """The best of each (query, cell) for queries with a ``cell``."""

        def searched(cell: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
            if not len(cell) or not len(own):
                return pd.DataFrame({"query": [], "vec": [], "score": []})
            return search_cell(space, cell["id"].to_numpy(), _matrix(cell["vector"]), own["id"].to_numpy(), _matrix(own["asked"]), count, limit)

        # A cell travels only to queries that search it.
        cells, sent = deal(indexed, queries, "cell", 2 * CELL)
        place = ("cell", "side", "turn")
        return cells.groupBy(*place).cogroup(sent.groupBy(*place)).applyInPandas(searched, FOUND)

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec")

    def top(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)

    at_home = top(answers(asked.select("id", "asked", F.col("home").alias("cell")))).checkpoint()
    worst = at_home.filter(F.col("rank") == count).select(F.col("query").alias("id"), "score")
    open_cells = cells_left("asked", "home", F.coalesce("score", F.lit(float("nan"))))
    further = asked.join(worst, "id", "left").select("id", "asked", F.explode(open_cells).alias("cell"))
    every = top(at_home.drop("rank").unionByName(answers(further)))
    return every.select(F.col("query").alias("query_id"), "rank", F.col("vec").alias(key), "score")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours, among all ``embeddings``, of every vector whose
    id is divisible by 20."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), lambda vec_id: vec_id % 20 == 0)
