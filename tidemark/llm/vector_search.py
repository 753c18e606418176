"""Nearest neighbours by inner product through a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.lineage import stored


@dataclass
class Tree:
    """Nodes of a k-means tree: each inner node's children and their centres; leaves are numbered."""

    children: list[list[int]] = field(default_factory=list)
    centres: list[np.ndarray | None] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, vectors: np.ndarray, branching: int, leaf_rows: int, seed: int = 3) -> Tree:
        tree, rng = cls(), np.random.default_rng(seed)
        tree._grow(vectors, branching, leaf_rows, rng)
        return tree

    def _grow(self, x: np.ndarray, branching: int, leaf_rows: int, rng) -> int:
        node = len(self.leaf)
        self.children.append([])
        self.centres.append(None)
        self.leaf.append(-1)
        if len(x) > leaf_rows:
            centres = x[rng.choice(len(x), branching, replace=False)]
            for _ in range(10):
                near = _nearest(x, centres)
                centres = np.stack([x[near == c].mean(0) if (near == c).any() else centres[c] for c in range(len(centres))])
            near = _nearest(x, centres)
            used = np.unique(near)
            if len(used) > 1:
                self.centres[node] = centres[used]
                self.children[node] = [self._grow(x[near == c], branching, leaf_rows, rng) for c in used]
                return node
        self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by always taking the closest child."""
        out, todo = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
                continue
            near = _nearest(x[rows], self.centres[node])
            todo += [(child, rows[near == c]) for c, child in enumerate(self.children[node]) if (near == c).any()]
        return out

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a priority queue of all branches seen so far yields them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
                continue
            for score, child in zip(self.centres[node] @ query, self.children[node], strict=True):
                heapq.heappush(queue, (-float(score), child))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, 1)


def _top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k best rows of one block, ties to smaller ids; a few million scores are held at a time."""
    order = np.argsort(ids, kind="stable")
    ids, vectors, found = ids[order], vectors[order], []
    step = max(1, 2_000_000 // max(1, len(ids)))
    for a in range(0, len(queries), step):
        # einsum adds up every pair in the same order, so equal vectors get equal scores in any block
        scores = np.einsum("ij,kj->ik", queries[a : a + step], vectors)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found.append(pd.DataFrame({
            "query_class": np.repeat(query_ids[a : a + step], best.shape[1]),
            "vec_id": ids[best].ravel(),
            "score": np.take_along_axis(scores, best, 1).ravel(),
        }))
    return pd.concat(found)


def _matrix(lists) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in lists])


def _best(partition: str) -> Column:
    return F.row_number().over(Window.partitionBy(partition).orderBy(F.desc("score"), "vec_id"))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors that can be compared: finite, not zero, and of the commonest length."""
    v = F.col("vector")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).where(
        F.col("vec_id").isNotNull() & v.isNotNull()).where(sound)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length.length if length else 0))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    recall: float = 0.97, fit_rows: int = 20_000, leaf_rows: int = 64, branching: int = 8,
                    calibration_queries: int = 100, block_rows: int = 5_000) -> DataFrame:
    """Each query's k rows of largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vec_id``; every other row is a
    candidate.  The tree is fitted on at most ``fit_rows`` vectors and every
    row is filed under one of its leaves.  A query opens leaves best bin
    first.  How many is calibrated: up to ``calibration_queries`` queries are
    compared with all rows, and the search widens until it would have found
    the share ``recall`` of their true neighbours.  It always opens enough
    leaves for k candidates.

    Equal vectors score alike, so only the k + 1 smallest ids of each can be
    among anyone's neighbours, and each distinct query is searched once.
    Leaves are gathered in, or split into, blocks of about ``block_rows`` rows,
    and a query travels once to each block that holds any of its leaves.

    Scores are double precision, ties go to the smaller id.  Null, zero and
    non-finite vectors, those with null components and those whose length
    isn't the commonest take no part, nor do null ids.  A repeated id counts
    once per distinct vector.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_col, vector_col).distinct()
    in_class = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.withColumn("place", F.row_number().over(in_class)).where(F.col("place") <= k + 1)
    sample = candidates.where("place = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).select("vector").toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree.fit(_matrix(sample["vector"]), branching, leaf_rows)
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.leaf_of(_matrix(batch.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "vector", "leaf"])

    kind = candidates.schema["vector"].dataType.simpleString()
    filed = stored(candidates.select("vec_id", "vector").mapInArrow(file, f"vec_id long, vector {kind}, leaf int"), "vector-index")
    held = np.zeros(tree.leaves, np.int64)
    for leaf, n in filed.groupBy("leaf").count().collect():
        held[leaf] = n

    asking = rows.where(is_query).groupBy("vector").agg(F.min("vec_id").alias("query_class"))
    some = asking.orderBy(F.xxhash64("query_class")).limit(calibration_queries).toPandas()
    if some.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    visits = _calibrated_visits(filed, some, tree, k, recall)

    bins = _bins(held, block_rows)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            opened = []
            for vector in batch["vector"]:
                seen, leaves = 0, defaultdict(list)
                for n, leaf in enumerate(shared.value.best_first(np.asarray(vector, np.float64))):
                    if n >= visits and seen > k:
                        break
                    seen += held[leaf]
                    for b in bins[leaf]:
                        leaves[b].append(leaf)
                opened.append([{"bin": b, "leaves": x} for b, x in leaves.items()])
            yield batch.assign(opened=opened)

    routed = asking.select("query_class", "vector").mapInPandas(
        route, f"query_class long, vector {kind}, opened array<struct<bin:int,leaves:array<int>>>")
    query_blocks = 1 + asking.count() // block_rows
    left = routed.select("query_class", "vector", F.inline("opened")).withColumn("query_block", F.pmod(F.xxhash64("query_class"), F.lit(query_blocks)))
    first = F.get(F.array(*[F.lit(b[0]) for b in bins]), F.col("leaf"))
    many = F.get(F.array(*[F.lit(len(b)) for b in bins]), F.col("leaf"))
    right = filed.withColumn("bin", (first + F.pmod(F.xxhash64("vec_id"), many)).cast("int")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_class": [], "vec_id": [], "score": []})]
        if len(queries) and len(block):
            ids, vectors = queries["query_class"].to_numpy(), _matrix(queries["vector"])
            asker = np.repeat(np.arange(len(queries)), queries["leaves"].map(len))
            asked = np.concatenate(queries["leaves"].to_list())
            for leaf, rows in block.groupby("leaf"):
                here = asker[asked == leaf]
                if len(here):
                    found.append(_top(ids[here], vectors[here], rows["vec_id"].to_numpy(), _matrix(rows["vector"]), k + 1))
        best = pd.concat(found).sort_values(["query_class", "score", "vec_id"], ascending=[True, False, True])
        return best.groupby("query_class").head(k + 1)

    key = ["bin", "query_block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "query_class long, vec_id long, score double")
    best = found.withColumn("place", _best("query_class")).where(F.col("place") <= k + 1).drop("place")
    members = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").join(asking, "vector").select("query_id", "query_class")
    return (
        members.join(best, "query_class").where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", _best("query_id")).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _bins(held: np.ndarray, block_rows: int) -> list[list[int]]:
    """The blocks of each leaf: neighbouring small leaves share one, large leaves have several of their own."""
    bins, bin_no, filled = [], 0, 0
    for n in held.tolist():
        if filled and filled + n > block_rows:
            bin_no, filled = bin_no + 1, 0
        bins.append(list(range(bin_no, bin_no + max(1, -(-n // block_rows)))))
        bin_no, filled = bins[-1][-1], filled + n
    return bins


def _calibrated_visits(filed: DataFrame, some: pd.DataFrame, tree: Tree, k: int, recall: float) -> int:
    """The number of leaves that finds the wanted share of some queries' true neighbours among all rows."""
    ids, queries = some["query_class"].to_numpy(), _matrix(some["vector"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaf = dict(zip(batch["vec_id"], batch["leaf"], strict=True))
                best = _top(ids, queries, batch["vec_id"].to_numpy(), _matrix(batch["vector"]), k + 1)
                yield best.assign(leaf=best["vec_id"].map(leaf))

    scanned = filed.mapInPandas(scan, "query_class long, vec_id long, score double, leaf int")
    true = scanned.withColumn("place", _best("query_class")).where(F.col("place") <= k + 1).select("query_class", "leaf").toPandas()
    turn = {q: {leaf: n for n, leaf in enumerate(tree.best_first(v), 1)} for q, v in zip(ids, queries, strict=True)}
    needed = np.sort([turn[q][leaf] for q, leaf in zip(true["query_class"], true["leaf"], strict=True)])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])
