"""Near-duplicate vectors through an inverted multi-index.

Vectors are scaled to length one and cut into halves, each with a codebook of its
own. The two codebooks span a grid of cells, and a vector lies in the cell of its
nearest codewords. A multi-sequence traversal visits the cells around a vector by
the sum of the squared distances of its halves from the codewords, nearest first.

It stops where the target recall is reached. That sum is calibrated on pairs whose
cosine is exactly the threshold, made from a sample of the table: ``recall`` of them
lie in cells visited by then, and closer pairs do more often. Every vector in a
visited cell is verified in double precision.

* Equal vectors are one class, found by an aggregation, so a vector that a third of
  all rows repeat is compared once.
* Vectors travel once for each codeword of the first half that they visit. The cells
  behind it are searched in one task, and a crowded codeword is dealt over several.
* A task returns one row for each vector that it has seen: how many links it found, and
  one vector of the same connected part. Pairs are never listed, so a family of
  thousands of near copies returns thousands of rows, not millions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.skew import deal, join_groups
from pagetables.operators.components import connected_components
from pagetables.session import checkpoint_root, ship_package

# Vectors in a cell, most codewords of a half, rows of the sample on which the index
# is fitted, vectors of each side that meet in a task, and those compared at once.
CELL = 128
CODEWORDS = 256
SAMPLE = 20_000
TOGETHER = 4096
ABREAST = 512
# Cosines this close to the threshold are computed again, the same way for any pair.
ROUNDING = 1e-9


def _squares(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of points (rows) from codewords (columns)."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ words.T + (words**2).sum(axis=1)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """``size`` codewords by k-means."""
    words = points[np.random.default_rng(2).choice(len(points), size, replace=len(points) < size)]
    for _ in range(rounds):
        nearest = _squares(points, words).argmin(axis=1)
        count = np.bincount(nearest, minlength=size)
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(count)
        words[used] = np.add.reduceat(points[order], (np.cumsum(count) - count)[used]) / count[used, None]
    return words


class Index(NamedTuple):
    """The codebooks of both halves, and the sum up to which cells are visited."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of both halves, beyond those of the nearest codewords."""
        half = self.first.shape[1]
        found = _squares(vectors[:, :half], self.first), _squares(vectors[:, half:], self.second)
        return tuple(d - d.min(axis=1, keepdims=True) for d in found)


def fit_index(sample: np.ndarray, total: int, least: float, recall: float) -> Index:
    """An index for ``total`` vectors of length one that resemble ``sample``."""
    size = int(np.clip(2 ** np.round(np.log2(max(1.0, total / CELL)) / 2), 1, CODEWORDS))
    half = (sample.shape[1] + 1) // 2
    index = Index(fit_codebook(sample[:, :half], size), fit_codebook(sample[:, half:], size), 0.0)
    rng, reach = np.random.default_rng(3), 0.0
    # Near copies may differ by noise or towards other vectors of the table.
    for other in (rng.standard_normal(sample.shape), sample[rng.permutation(len(sample))]):
        across = other - (other * sample).sum(axis=1, keepdims=True) * sample
        length = np.linalg.norm(across, axis=1, keepdims=True)
        copies = least * sample + np.sqrt(1 - least**2) * np.divide(across, length, out=np.zeros_like(across), where=length > 1e-9)
        place = [d.argmin(axis=1) for d in index.distances(copies)]
        visited = sum(d[np.arange(len(sample)), p] for d, p in zip(index.distances(sample), place, strict=True))
        reach = max(reach, float(np.quantile(visited, recall)))
    return index._replace(reach=reach)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / largest / np.linalg.norm(vectors / largest, axis=1, keepdims=True)


def similar(one: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """Which vectors of length one (rows and columns) have a cosine of ``least``."""
    cosine = one @ other.T
    linked = cosine >= least
    for a, b in zip(*np.nonzero(np.abs(cosine - least) <= ROUNDING), strict=True):
        linked[a, b] = (one[a] * other[b]).sum() >= least
    return linked


def search_codeword(index: Index, cells: pd.DataFrame, asked: pd.DataFrame, code: int, least: float) -> pd.DataFrame:
    """(id, part, links) of the vectors behind one codeword of the first half and of
    those that visit it; ``part`` is a vector of the same connected part."""
    ids, size, queries = cells["id"].to_numpy(), cells["size"].to_numpy(), asked["id"].to_numpy()
    vectors, wanted = _unit(_matrix(cells["vector"])), _unit(_matrix(asked["vector"]))
    place = index.distances(vectors)[1].argmin(axis=1)
    first, second = index.distances(wanted)
    visits = first[:, code, None] + second <= index.reach
    # Vectors of a part point to one of them; ``anchor`` is one that a query links to.
    part, anchor, links = np.arange(len(ids)), np.full(len(queries), -1), np.zeros(len(queries), np.int64)
    for cell in np.unique(place):
        there, here = np.flatnonzero(place == cell), np.flatnonzero(visits[:, cell])
        for at in range(0, len(here), ABREAST):
            rows = here[at : at + ABREAST]
            linked = similar(wanted[rows], vectors[there], least) & (queries[rows, None] != ids[there])
            links[rows] += linked @ size[there]
            for row in np.flatnonzero(linked.any(axis=1)):
                mine = part[there[linked[row]]]
                if anchor[rows[row]] >= 0:
                    mine = np.append(mine, part[anchor[rows[row]]])
                anchor[rows[row]] = there[linked[row].argmax()]
                if (mine != mine[0]).any():
                    part[np.isin(part, mine)] = mine[0]
    found = anchor >= 0
    held = part != np.arange(len(ids))
    return pd.DataFrame({
        "id": np.concatenate([queries[found], ids[held]]),
        "part": np.concatenate([ids[part[anchor[found]]], ids[part[held]]]),
        "links": np.concatenate([links[found], np.zeros(int(held.sum()), np.int64)]),
    })


def _links(classes: DataFrame, least: float, recall: float) -> DataFrame:
    """(id, part, links) over all (id, vector, size) classes of equal vectors."""
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()
    if not total:
        return classes.sparkSession.createDataFrame([], "id bigint, part bigint, links bigint")
    index = fit_index(_unit(_matrix(sample["vector"])), total, least, recall)

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(index.distances(_unit(_matrix(vectors)))[0].argmin(axis=1) if len(vectors) else [], dtype="int32")

    @F.pandas_udf("array<int>")
    def visited(vectors: pd.Series) -> pd.Series:
        """Codewords of the first half with a visited cell behind them."""
        near = index.distances(_unit(_matrix(vectors)))[0] <= index.reach if len(vectors) else []
        return pd.Series([np.flatnonzero(row).astype(np.int32) for row in near], dtype=object)

    def searched(key: tuple, cells: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(cells) or not len(asked):
            return pd.DataFrame({"id": [], "part": [], "links": []})
        return search_codeword(index, cells, asked, int(key[0]), least)

    cells, asked = deal(classes.withColumn("code", home("vector")), classes.drop("size").withColumn("code", F.explode(visited("vector"))), "code", TOGETHER)
    place = ("code", "side", "turn")
    return cells.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(searched, "id bigint, part bigint, links bigint")


def near_duplicate_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95, recall: float = 0.999
) -> DataFrame:
    """(key, n_links, component_id, kept), one row for each integer key.

    ``n_links`` counts the other vectors found with a cosine of at least ``least``,
    ``component_id`` is the smallest key that links lead to, and ``kept`` marks the
    rows that bear it. Of the pairs at the threshold about ``recall`` are found, of
    closer ones more.

    Vectors that are null or zero, hold a null or non-finite component, or have
    another number of components than most link with nothing. Rows that repeat key
    and vector count once; the links of different vectors under one key add up. Rows
    without a key are left out. Other columns are ignored, whatever their names. An
    empty table gives an empty result.
    """
    checkpoint_root(table.sparkSession)
    ship_package(table.sparkSession)
    rows = table.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.select("id", F.when(finite, F.col("vector")).alias("vector")).distinct().checkpoint()
    width = rows.filter("vector is not null").agg(F.mode(F.size("vector"))).first()[0]
    usable = rows.filter(F.size("vector") == F.lit(width or 0))
    classes = usable.groupBy("vector").agg(F.min("id").alias("leader"), F.count("*").alias("size")).checkpoint()
    found = _links(classes.select(F.col("leader").alias("id"), "vector", "size"), least, recall).checkpoint()
    links = found.groupBy(F.col("id").alias("leader")).agg(F.sum("links").alias("links"))
    counted = classes.join(links, "leader", "left").select("vector", "leader", "size", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("links"))
    members = join_groups(usable, counted, "vector", "size").select("id", "leader", "links").checkpoint()
    edges = found.select("id", "part").unionByName(members.select("id", F.col("leader").alias("part")))
    parts = connected_components(edges, "id", "part").withColumnsRenamed({"node": "id", "component": "component_id"})
    every = rows.select("id").distinct().join(members.groupBy("id").agg(F.sum("links").alias("n_links")), "id", "left").join(parts, "id", "left")
    component = F.coalesce("component_id", "id")
    return every.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all vectors of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
