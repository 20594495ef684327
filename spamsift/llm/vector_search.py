"""Nearest neighbours by a hierarchical k-means tree, searched best bin first.

The tree is fitted on a bounded sample of the vectors: k-means splits the
sample, then each part again, until the leaves are small. Every vector is then
filed in the leaf that its centres lead to. A query walks the tree with a
priority queue: the branch whose centre is nearest is opened first, wherever in
the tree it hangs, so leaves come out roughly from best to worst. How many
leaves a search must visit is calibrated: for some sample queries the leaves of
their true neighbours are looked up, and the visit is widened until the wanted
share of those neighbours is reached.

Nearness is the inner product. Vectors get one more component that brings them
all to the length of the longest, which makes the largest inner product and the
smallest distance the same, so k-means may split by distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.tables import materialise
from spamsift.sources.tables import read

NEIGHBOURS = 20
# Vectors that the tree and the calibration are fitted on, at most about so many.
SAMPLE_ROWS = 50_000
BRANCHES = 8
# Vectors of the whole table that a leaf should hold.
LEAF_ROWS = 1_000
LEAST_SAMPLE_LEAF = 16
CALIBRATION_QUERIES = 200
# Share of true neighbours that a search must reach; the rest of the way to
# certainty leaves room for queries unlike the calibration's.
RECALL = 0.97
# Rows, and queries, of one leaf that are compared at a time.
PART_ROWS, PART_QUERIES = 20_000, 2_000
# Leaves whose best give the score that rows of the other leaves must reach.
FIRST_LEAVES = 8
QUERY_EVERY = 20


class Node(NamedTuple):
    centres: np.ndarray
    children: list  # of Node, or of leaf numbers


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings them to length `longest`."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    return np.hstack([vectors, rest[:, None]])


def split(vectors: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """k-means: centres, and the centre of each vector."""
    distinct = np.unique(vectors, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:k]]
    for _ in range(12):
        nearest = distances(vectors, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres, distances(vectors, centres).argmin(1)


def distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, but for the vectors' own lengths."""
    return (centres ** 2).sum(1) - 2 * vectors @ centres.T


def grow(vectors: np.ndarray, leaf_rows: int, rng: np.random.Generator, leaves: list[int]) -> Node | int:
    """A tree over the sample; `leaves` gets the size of each leaf."""
    if len(vectors) > leaf_rows:
        centres, nearest = split(vectors, BRANCHES, rng)
        if (parts := np.bincount(nearest, minlength=len(centres))).max() < len(vectors):
            used = np.flatnonzero(parts)
            return Node(centres[used], [grow(vectors[nearest == k], leaf_rows, rng, leaves) for k in used])
    leaves.append(len(vectors))
    return len(leaves) - 1


def leaf_of(tree: Node | int, vectors: np.ndarray) -> np.ndarray:
    """The leaf that the nearest centres lead to, for each vector."""
    if isinstance(tree, int):
        return np.full(len(vectors), tree)
    out, nearest = np.empty(len(vectors), dtype=int), distances(vectors, tree.centres).argmin(1)
    for k, child in enumerate(tree.children):
        out[nearest == k] = leaf_of(child, vectors[nearest == k])
    return out


def best_leaves(tree: Node | int, query: np.ndarray) -> Iterator[int]:
    """All leaves, best bin first."""
    queue = [(0.0, 0, tree)]
    opened = 0
    while queue:
        _, _, node = heapq.heappop(queue)
        if isinstance(node, int):
            yield node
            continue
        for far, child in zip(distances(query[None], node.centres)[0], node.children):
            opened += 1
            heapq.heappush(queue, (far, opened, child))


class Index(NamedTuple):
    tree: Node | int
    longest: float
    visits: int


def calibrated_visits(tree: Node | int, sample: np.ndarray, queries: np.ndarray, neighbours: int, recall: float) -> int:
    """Leaves to visit so that the searches of the sample `queries`, taken
    together, reach `recall` of their true neighbours."""
    leaf, needed = leaf_of(tree, sample), []
    for query in queries:
        # A query is itself one of the sample and counts as found.
        true = np.argsort(-(sample @ query), kind="stable")[:neighbours + 1]
        order = {leaf: k for k, leaf in enumerate(best_leaves(tree, query))}
        needed += [order[leaf[k]] + 1 for k in true]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def fit_index(vectors: DataFrame, neighbours: int = NEIGHBOURS, sample_rows: int = SAMPLE_ROWS, recall: float = RECALL) -> Index:
    """Fits on vectors (id, vector, length) of one dimension."""
    rows, longest = vectors.agg(F.count("*"), F.max("length")).first()
    share = min(1.0, sample_rows / max(1, rows))
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= share * 1_000_003).select("vector").toPandas()
    if not len(drawn):
        return Index(0, 1.0, 1)
    sample = lengthened(np.stack(drawn["vector"].to_numpy()).astype(float), longest)
    rng = np.random.default_rng(7)
    tree = grow(sample, max(LEAST_SAMPLE_LEAF, int(LEAF_ROWS * share)), rng, [])
    queries = sample[rng.permutation(len(sample))[:CALIBRATION_QUERIES]].copy()
    queries[:, -1] = 0  # a query keeps its own length
    return Index(tree, longest, calibrated_visits(tree, sample, queries, neighbours, recall))


def usable(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector, length) of the vectors that have a direction."""
    values = F.col("vector")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size(values) > 0) & good)
            .withColumn("length", F.sqrt(F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x))).where("length > 0"))


def leaves_column(index: Index, visits: int, query: bool):
    """The leaf of each vector, or the leaves that each query visits."""
    @F.pandas_udf("array<int>")
    def found(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        values = np.stack(vectors.to_numpy()).astype(float)
        if query:
            values = np.hstack([values, np.zeros((len(values), 1))])
            return pd.Series([[leaf for _, leaf in zip(range(visits), best_leaves(index.tree, q))] for q in values])
        return pd.Series([[int(leaf)] for leaf in leaf_of(index.tree, lengthened(values, index.longest))])

    return found


def compare(neighbours: int):
    """The best of one part of a leaf for each of the leaf's queries."""
    def compared(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            ids, values = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float)
            wanted = np.stack(queries["wanted"].to_numpy()).astype(float)
            for start in range(0, len(wanted), 256):
                # One product finds who may be among the nearest. They are then
                # summed row by row, so that equal vectors have equal scores.
                rough = wanted[start:start + 256] @ values.T
                last = max(0, rough.shape[1] - neighbours - 1)
                least = np.partition(rough, last, axis=1)[:, last]
                least = np.maximum(least, queries["bound"].to_numpy()[start:start + 256])
                slack = 1e-9 * (1 + np.abs(rough).max(axis=1))
                for k, query in enumerate(queries["query_id"][start:start + 256]):
                    near = np.flatnonzero((rough[k] >= least[k] - slack[k]) & (ids != query))
                    score = (values[near] * wanted[start + k]).sum(1)
                    best = np.lexsort((ids[near], -score))[:neighbours]
                    out += zip([query] * len(best), ids[near[best]], score[best])
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return compared


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that `is_query` picks, the
    nearest of all other rows by inner product, ties to the smaller id.

    Vectors that are null, empty, zero or hold a null or a value that is not
    finite take no part, nor do rows without an id. Vectors of another length
    than most are compared among themselves. Repeated rows are one vector.
    """
    marked = usable(vectors.where(is_query), vec_id, vector).select("id").distinct()
    rows = materialise(usable(vectors, vec_id, vector).dropDuplicates(["id"]))
    sizes = [r["n"] for r in rows.select(F.size("vector").alias("n")).distinct().collect()]
    out = None
    for size in sorted(sizes):
        found = nearest_of_size(rows.where(F.size("vector") == size), marked, neighbours)
        out = found if out is None else out.unionAll(found)
    return out if out is not None else vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")


def nearest_of_size(rows: DataFrame, marked: DataFrame, neighbours: int) -> DataFrame:
    index = fit_index(rows, neighbours)
    # Of equal vectors only those with the smallest ids can be among the
    # nearest, one more than are wanted as a query may be one of them.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    filed = materialise(rows.select("id", "vector", copy.alias("copy")).where(F.col("copy") <= neighbours + 1)
                        .select("id", "vector", leaves_column(index, 1, False)("vector")[0].alias("leaf")))
    visits = materialise(rows.join(marked, "id", "left_semi").select(
        F.col("id").alias("query_id"), F.col("vector").alias("wanted"), F.posexplode(leaves_column(index, index.visits, True)("vector")).alias("turn", "leaf")))

    # Crowded leaves are compared in parts, of their rows and of their queries.
    def parts(df: DataFrame, name: str, most: int) -> DataFrame:
        return df.groupBy("leaf").agg((F.floor(F.count("*") / most) + 1).cast("int").alias(name))

    leaves = parts(filed, "row_parts", PART_ROWS).join(parts(visits, "query_parts", PART_QUERIES), "leaf")

    def every(part: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{part}s") - 1)).alias(part)

    def one(part: str, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(f"{part}s")).cast("int").alias(part)

    keys = ["leaf", "row_part", "query_part"]
    placed = filed.join(leaves, "leaf").select("leaf", one("row_part", "id"), every("query_part"), "id", "vector")

    def best(visited: DataFrame) -> DataFrame:
        asked = visited.join(leaves, "leaf").select("leaf", every("row_part"), one("query_part", "query_id"), "query_id", "wanted", "bound")
        return asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(compare(neighbours), "query_id bigint, vec_id bigint, score double")

    def ranked(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)

    first = materialise(ranked(best(visits.where(F.col("turn") < FIRST_LEAVES).withColumn("bound", F.lit(float("-inf"))))))
    bounds = first.where(F.col("rank") == neighbours).select("query_id", F.col("score").alias("bound"))
    later = visits.where(F.col("turn") >= FIRST_LEAVES).join(bounds, "query_id", "left").fillna(float("-inf"), ["bound"])
    return ranked(first.drop("rank").unionByName(best(later)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
