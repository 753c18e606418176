"""Near-duplicate documents by b-bit MinHash, confirmed on their whole sets of shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components, local_roots
from tidemark.llm.groups import group_values
from tidemark.llm.lineage import stored
from tidemark.llm.shingles import batch_parts, mixed, shingle_sets, text_blocks

#: Minima per document: 25 bands of 5 find a pair of similarity 0.85 with a chance of all but one in a million.
MINIMA, BANDS, ROWS = 128, 25, 5
#: Low bits kept of each minimum; 32 of them fill one 64-bit word.
BITS = 2
WORDS = MINIMA * BITS // 64
_PAIRS_OF_BITS = np.uint64(0x5555555555555555)
_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, (2, MINIMA), dtype=np.uint64) | np.uint64(1)


def sketch(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of a set's minima."""
    lowest = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 2_048):
        part = (shingles[a : a + 2_048, None] ^ _MULTIPLIERS[0]) * _MULTIPLIERS[1]
        lowest = np.minimum(lowest, part.min(0))
    bands = lowest[: BANDS * ROWS].reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        keys = mixed(keys + bands[:, r])
    low = ((lowest >> np.uint64(32)) & np.uint64((1 << BITS) - 1)).reshape(WORDS, -1)
    packed = (low << np.arange(0, 64, BITS, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return keys, packed


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of rows of packed minima: the share that agrees, less the agreements expected by chance."""
    differ = a ^ b
    differ = (differ | (differ >> np.uint64(1))) & _PAIRS_OF_BITS
    agree = 1 - np.bitwise_count(differ).sum(1, dtype=np.int64) / MINIMA
    chance = 0.5**BITS
    return (agree - chance) / (1 - chance)


def _whole_groups(df: DataFrame, work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str, most_rows: int, most_bytes: int) -> DataFrame:
    """Applies ``work`` to runs of whole groups of the column ``group``: a table and each group's first row.

    Groups are small and many, so a call takes as many as fit the limits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(table):
            group = table.column("group").to_numpy()
            yield from work(table, np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))).to_batches()

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < most_rows and sum(b.nbytes for b in held) < most_bytes:
                continue
            table = pa.Table.from_batches(held)
            group = table.column("group").to_numpy()
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield from done(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield from done(pa.Table.from_batches(held))

    return df.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)


def _in_blocks(df: DataFrame, key: Column, n: str, block_rows: int) -> DataFrame:
    """Adds ``group``: a key's rows together, or for large keys once for every pair of blocks they take part in."""
    blocks = F.ceil(F.col(n) / block_rows).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    return df.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn(
        "group", F.when(blocks == 1, key).otherwise(F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
    ).drop("_own", "_other")


class _Connected:
    """Ids of rows, joined by pairs of rows that are added a few at a time and never kept for long."""

    def __init__(self, ids: np.ndarray) -> None:
        self.nodes, self.at = np.unique(ids, return_inverse=True)
        self.root = np.arange(len(self.nodes))
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        left, right = self.at[left], self.at[right]
        fresh = self.root[left] != self.root[right]
        self.pairs.append((left[fresh], right[fresh]))
        self.held += int(fresh.sum())
        if self.held > 500_000:
            self._join()

    def _join(self) -> None:
        if self.held:
            left, right = (np.concatenate(side) for side in zip(*self.pairs, strict=True))
            self.root = local_roots(len(self.root), left, right, self.root)
        self.pairs, self.held = [], 0

    def links(self) -> pa.Table:
        """One link from every id to the smallest that it is connected with."""
        self._join()
        moved = np.flatnonzero(self.root != np.arange(len(self.root)))
        return pa.table({"a": self.nodes[moved], "b": self.nodes[self.root[moved]]})


def near_duplicates(docs: DataFrame, similarity: float = 0.85, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, block_rows: int = 2_000) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similarity``.

    A document's set holds its distinct shingles of ``words`` words.

    1. Documents with equal sets are one class, shown by its smallest id.
    2. Classes that agree in a whole band of minima are candidates.  The packed
       low bits estimate their similarity, and pairs more than five standard
       errors below the bound are dropped.  What stays connected is a cluster.
    3. Within each cluster every pair is compared on the full sets.
    4. Links that hold are joined to components.

    Large bands and clusters are split into blocks of ``block_rows``, and each
    pair of blocks is a task of its own; only links travel, one per document
    and block.

    Returns per input row the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable) and ``kept`` (whether that is the row's own).  Null
    or blank texts have no shingles and link with nothing.  Rows with a null id
    link with nothing else unless their set equals another's.  Rows that repeat
    an id with other texts are linked with whatever one of them is linked with;
    other columns are not read; an empty input gives no rows.
    """
    least = similarity - 5 * np.sqrt(similarity * (1 - similarity) / MINIMA) / (1 - 0.5**BITS)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_parts(batch):
                sets = shingle_sets(part.column(1).to_pylist(), words)
                made = [sketch(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([k.view(np.int64) for k, _ in made], pa.list_(pa.int64())),
                    pa.array([p.tobytes() for _, p in made], pa.binary()),
                ], names=["doc_id", "n_shingles", "set_id", "keys", "packed"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    all_docs = stored(texts.mapInArrow(
        sketches, "doc_id long, n_shingles long, set_id binary, keys array<long>, packed binary"), "shingle-sketches")
    in_class = Window.partitionBy("set_id").orderBy("doc_id")
    classes = all_docs.where("n_shingles > 0 AND doc_id IS NOT NULL").withColumn("place", F.row_number().over(in_class)).where("place = 1")

    bands = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(shared, "key").join(all_docs.select("doc_id", "packed").dropDuplicates(["doc_id", "packed"]), "doc_id")

    def estimate(table: pa.Table, first: np.ndarray) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        packed = np.frombuffer(b"".join(table.column("packed").to_pylist()), np.uint64).reshape(-1, WORDS)
        end = np.repeat(np.append(first[1:], len(ids)), np.diff(np.append(first, len(ids))))
        connected = _Connected(ids)
        rows, apart = np.arange(len(ids)), 1
        while len(rows := rows[rows + apart < end[rows]]):
            near = rows[estimated_similarity(packed[rows], packed[rows + apart]) >= least]
            connected.add(near, near + apart)
            apart += 1
        return connected.links()

    likely = _whole_groups(_in_blocks(members, F.col("key"), "n", block_rows).select("group", "doc_id", "packed"),
                           estimate, "a long, b long", 200_000, 16 << 20)
    clusters = components(likely)
    _, sized = group_values(clusters, "component", "node", "n", F.count("*"), F.sum)
    candidates = texts.join(sized.withColumnRenamed("node", "doc_id"), "doc_id")

    def confirm(table: pa.Table, first: np.ndarray) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        texts = table.column("text").to_pylist()
        sets = [s for a, b in text_blocks(texts) for s in shingle_sets(texts[a:b], words)]
        connected = _Connected(ids)
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(ids)], strict=True):
            x, y = np.nonzero(np.triu(similar_sets(sets[a:b], similarity), 1))
            connected.add(a + x, a + y)
        return connected.links()

    confirmed = _whole_groups(_in_blocks(candidates, F.col("component"), "n", block_rows // 4).select("group", "doc_id", "text"),
                              confirm, "a long, b long", 5_000, 8 << 20)
    linked = components(confirmed).withColumnsRenamed({"node": "class_id", "component": "linked_id"})
    class_of = classes.select("set_id", F.col("doc_id").alias("class_id"))
    component = F.coalesce("linked_id", "class_id", "doc_id")
    return (
        all_docs.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
        .join(class_of.join(linked, "class_id", "left"), "set_id", "left")
        .select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"),
                F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def similar_sets(sets: list[np.ndarray], similarity: float, cells: int = 8_000_000) -> np.ndarray:
    """Which pairs of sets reach a Jaccard similarity, from exact counts of what they share.

    Counts come from products of the sets' membership matrix, a slice of its
    columns at a time.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    place = np.cumsum(times > 1) - 1
    owner, column = owner[common], place[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    width = max(1, cells // len(sets))
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [a, a + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - a)), np.float32)
        part[owner[low:high], column[low:high] - a] = 1
        both += part @ part.T
    hundredths = round(100 * similarity)
    return 100 * both >= hundredths * (sizes[:, None] + sizes - both)
