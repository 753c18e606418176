"""Removal of byte strings that an earlier document holds, by longest-previous-factor search in suffix arrays.

A suffix array of a whole corpus fits no machine, and most strings of a corpus
stand in one document only.  So every string of the least length is filed under
its anchor, the 16 bytes in it that hash lowest: equal strings have equal
anchors wherever they stand.  Neighbouring strings mostly share their anchor and
travel as one piece.  Pieces whose anchor stands in a single document can't
repeat and never travel; the others meet in buckets, each with a suffix array of
its own.

Documents are kept in blocks, and whatever travels between blocks and buckets is
packed in parcels: all that one sends to the other, as compressed columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import stored

GRAM = 16
#: Bytes of text whose anchors, and whose pieces, share a bucket.
ANCHOR_BUCKET, PIECE_BUCKET = 32 << 20, 2 << 20
#: Bytes of text in a block.
BLOCK = 4 << 20

#: All entries that a block and a bucket exchange: the bucket, the block, and the entries' number, size in bytes and compressed columns.
PARCEL = "bucket long, block long, n int, size int, body binary"


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """The lowest hash of any 16 bytes within the string of ``length`` bytes at every place."""
    parts, wide = [], length - GRAM + 1
    for at in range(0, len(data) - length + 1, 1 << 20):
        part = np.ascontiguousarray(data[at : at + (1 << 20) + length - 1])
        n = len(part) - GRAM + 1
        low = np.ndarray((n,), "<u8", part, 0, (1,)) ^ np.ndarray((n,), "<u8", part, 8, (1,)) * np.uint64(0x9E3779B97F4A7C15)
        low *= np.uint64(0xBF58476D1CE4E5B9)
        low ^= low >> np.uint64(32)
        low *= np.uint64(0x94D049BB133111EB)
        low ^= low >> np.uint64(29)
        covered = 1
        while covered < wide:
            step = min(covered, wide - covered)
            low = np.minimum(low[:-step], low[step:])
            covered += step
        parts.append(low)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: the anchor, the text's number, and where in the text the run's bytes begin and end."""
    size = np.array([len(t) for t in texts], np.int64)
    end = np.cumsum(size)
    begin = end - size
    low = anchors(np.frombuffer(b"".join(texts), np.uint8), length)
    edge = np.ones(len(low), bool)
    edge[1:] = low[1:] != low[:-1]
    whole = size >= length
    edge[begin[whole]] = True
    after = end[whole] - length + 1  # the first string that would run into the next text
    edge[after[after < len(low)]] = True
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(low)) - 1
    text = np.searchsorted(end, first, "right")
    inside = first + length <= end[text]
    first, last, text = first[inside], last[inside], text[inside]
    return low[first], text, first - begin[text], last + length - begin[text]


def nearest_smaller(values: np.ndarray, run: np.ndarray) -> np.ndarray:
    """For every place the nearest one before it, within its run, that holds a smaller value; -1 if none does."""
    before = np.arange(len(values)) - 1
    before[np.diff(run, prepend=-1) != 0] = -1
    open_ = np.flatnonzero(before >= 0)
    while len(open_ := open_[values[before[open_]] >= values[open_]]):
        before[open_] = before[before[open_]]
        open_ = open_[before[open_] >= 0]
    return before


def has_earlier_match(data: bytes, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest factor that each suffix shares with a smaller owner's reaches ``length`` bytes.

    In suffix order that longest match is next to the suffix: it is the
    previous or the next one of a smaller owner.  Both lie within the run of
    suffixes that agree in ``length`` bytes, or none does.
    """
    strings = np.ndarray((len(data) - length + 1,), f"S{length}", data, 0, (1,))[starts]
    order = np.argsort(strings, kind="stable")
    strings = strings[order]
    run = np.cumsum(np.append(True, strings[1:] != strings[:-1]))
    owners = owner[order]
    earlier = nearest_smaller(owners, run) >= 0
    earlier |= nearest_smaller(owners[::-1], run[::-1].max(initial=0) - run[::-1])[::-1] >= 0
    found = np.empty(len(starts), bool)
    found[order] = earlier
    return found


def _parcels(bucket: np.ndarray, block: np.ndarray, columns: list[np.ndarray], strings: list[bytes] | None = None) -> pa.RecordBatch:
    """Entries packed by bucket and block."""
    order = np.lexsort((block, bucket))
    new = (np.diff(bucket[order], prepend=-1) != 0) | (np.diff(block[order], prepend=-1) != 0)
    edges, rows = np.flatnonzero(new).tolist(), []
    for a, b in zip(edges, [*edges[1:], len(order)], strict=True) if edges else ():
        here = order[a:b]
        raw = b"".join([*(c[here].tobytes() for c in columns), *([strings[i] for i in here.tolist()] if strings else [])])
        rows.append((int(bucket[here[0]]), int(block[here[0]]), b - a, len(raw), pa.compress(raw, "zstd", asbytes=True)))
    kinds = {"bucket": pa.int64(), "block": pa.int64(), "n": pa.int32(), "size": pa.int32(), "body": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def _opened(parcels: list[dict], *kinds: str) -> tuple[list[np.ndarray], list[bytes]]:
    """The columns of all parcels, one after the other, and the strings of each."""
    columns, strings = [[np.zeros(0, k)] for k in kinds], []
    for p in parcels:
        raw, at = pa.decompress(p["body"], p["size"], "zstd", asbytes=True), 0
        for column, kind in zip(columns, kinds, strict=True):
            column.append(np.frombuffer(raw, kind, p["n"], at))
            at += column[-1].nbytes
        strings.append(raw[at:])
    return [np.concatenate(c) for c in columns], strings


def _answered(parcels: DataFrame, work: Callable[[list[dict]], pa.RecordBatch]) -> DataFrame:
    """What ``work`` returns for all parcels of each bucket, gathered by block; parcels to buckets below zero are answers already."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for at in range(batch.num_rows):
                parcel = batch.slice(at, 1)
                bucket = parcel.column(0)[0].as_py()
                if bucket < 0:
                    yield parcel
                    continue
                if held and held[0]["bucket"] != bucket:
                    yield work(held)
                    held = []
                held += parcel.to_pylist()
        if held:
            yield work(held)

    met = parcels.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, PARCEL)
    return met.groupBy("block").agg(F.collect_list(F.struct("n", "size", "body")).alias("answers"))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as blocks: ids, whether each is null, sizes in bytes, and the compressed texts; smaller ids first, null ones last."""
    for batch in batches:
        batch = batch.take(pa.compute.sort_indices(batch.column(0), null_placement="at_end"))
        texts, begin, size = batch.column(1).cast(pa.binary()).to_pylist(), 0, 0
        for at, text in enumerate(texts, 1):
            size += len(text)
            if size >= BLOCK or at == len(texts):
                here = texts[begin:at]
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0)[begin:at].to_pylist()], pa.list_(pa.int64())), pa.array([[len(t) for t in here]], pa.list_(pa.int32())),
                    pa.array([pa.compress(b"".join(here), "zstd", asbytes=True)], pa.binary())], names=["ids", "sizes", "body"])
                begin, size = at, 0


def _texts(block: dict) -> list[bytes]:
    ends = np.cumsum(block["sizes"]).tolist()
    whole = pa.decompress(block["body"], ends[-1], "zstd", asbytes=True) if ends[-1] else b""
    return [whole[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _ranks(ids: list[int | None]) -> np.ndarray:
    """Ids as numbers to compare; null ones come last and are alike."""
    return np.array([(1 << 63) - 1 if i is None else i for i in ids], np.int64)


def remove_earlier_strings(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that any string of ``length`` bytes covers which a document of a smaller id holds too.

    Texts are compared as UTF-8 and as they were before anything is removed;
    strings never run from one text into the next, and one that repeats within
    its own document only stays.

    Returns per row the id, ``kept`` (the bytes that remain, as binary, since a
    cut may fall within a character) and ``removed`` (an array of start and end,
    in bytes, end exclusive).  A null text counts as empty.  Null ids count as
    the largest; rows that share an id, or have none, don't affect each other.
    Other columns are not read; an empty table gives no rows.

    A passage that very many documents hold is sent once by each block that
    holds it.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings need {2 * GRAM} bytes or more")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(_gather, "ids array<long>, sizes array<int>, body binary").withColumn("block", F.monotonically_increasing_id()), "document-blocks")
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    anchor_buckets, piece_buckets = np.uint64(1 + total // ANCHOR_BUCKET), np.uint64(1 + total // PIECE_BUCKET)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor of a block once."""
        for block in _each(batches):
            key = np.unique(pieces(_texts(block), length)[0])
            yield _parcels((key % anchor_buckets).astype(np.int64), np.full(len(key), block["block"]), [key])

    def repeated(parcels: list[dict]) -> pa.RecordBatch:
        """To each block those of its anchors that another one has too."""
        (key,), _ = _opened(parcels, "u8")
        block = np.repeat([p["block"] for p in parcels], [p["n"] for p in parcels])
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        found = order[np.append(same, False) | np.append(False, same)]
        return _parcels(np.zeros(len(found), np.int64), block[found], [key[found]])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces with a repeated anchor; of equal ones in a block the first, for the others are known to be repeated."""
        for block in _each(batches):
            texts, ids = _texts(block), _ranks(block["ids"])
            key, text, begin, end = pieces(texts, length)
            (elsewhere,), _ = _opened(block["answers"] or [], "u8")
            _, group = np.unique(key, return_inverse=True)
            lowest, highest = np.full(len(key), len(texts)), np.full(len(key), -1)
            np.minimum.at(lowest, group, text)
            np.maximum.at(highest, group, text)
            chosen = np.flatnonzero((lowest < highest)[group] | np.isin(key, elsewhere))
            first, strings, fresh = {}, [], np.ones(len(chosen), bool)
            for i, (t, a, b) in enumerate(zip(text[chosen].tolist(), begin[chosen].tolist(), end[chosen].tolist(), strict=True)):
                string = texts[t][a:b]
                if ids[first.setdefault(string, t)] < ids[t]:
                    fresh[i] = False
                else:
                    strings.append(string)
            sent, known = chosen[fresh], chosen[~fresh]
            number = np.full(len(chosen), block["block"])
            yield _parcels((key[sent] % piece_buckets).astype(np.int64), number[: len(sent)], [
                ids[text[sent]], text[sent].astype(np.int32), begin[sent].astype(np.int32), end[sent].astype(np.int32)], strings)
            back = np.full(len(known), -1 - block["block"] % int(piece_buckets))
            yield _parcels(back, number[: len(known)], [c[known].astype(np.int32) for c in (text, begin, end)])

    def match(parcels: list[dict]) -> pa.RecordBatch:
        """The parts of pieces that strings of smaller ids cover."""
        (ids, text, begin, end), strings = _opened(parcels, "i8", "i4", "i4", "i4")
        block = np.repeat([p["block"] for p in parcels], [p["n"] for p in parcels])
        size = end - begin
        places = size - length + 1
        piece = np.repeat(np.arange(len(size)), places)
        inner = np.arange(len(piece)) - np.repeat(np.cumsum(places) - places, places)
        covered = has_earlier_match(b"".join(strings), np.repeat(np.cumsum(size, dtype=np.int64) - size, places) + inner, ids[piece], length)
        piece, inner = piece[covered], inner[covered]
        apart = (np.diff(piece, prepend=-1) != 0) | (np.diff(inner, prepend=-2) != 1)
        first = np.flatnonzero(apart)
        last = np.append(first[1:], len(piece))[: len(first)] - 1
        of = piece[first]
        return _parcels(np.zeros(len(of), np.int64), block[of], [
            text[of], (begin[of] + inner[first]).astype(np.int32), (begin[of] + inner[last] + length).astype(np.int32)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each(batches):
            texts = _texts(block)
            (text, begin, end), _ = _opened(block["answers"] or [], "i4", "i4", "i4")
            spans: list[list[dict]] = [[] for _ in texts]
            order = np.lexsort((begin, text))
            for t, a, b in zip(text[order].tolist(), begin[order].tolist(), end[order].tolist(), strict=True):
                if spans[t] and a <= spans[t][-1]["end"]:
                    spans[t][-1]["end"] = max(b, spans[t][-1]["end"])
                else:
                    spans[t].append({"start": a, "end": b})
            kept = [b"".join(whole[a:b] for a, b in zip([0, *(s["end"] for s in cuts)], [*(s["start"] for s in cuts), len(whole)], strict=True))
                    for whole, cuts in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(block["ids"], pa.int64()), pa.array(kept, pa.binary()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], names=[id_col, "kept", "removed"])

    anchored = _answered(blocks.mapInArrow(ask, PARCEL), repeated)
    found = _answered(blocks.join(anchored, "block", "left").mapInArrow(send, PARCEL), match)
    return blocks.join(found, "block", "left").mapInArrow(cut, f"{id_col} long, kept binary, removed array<struct<start:int,end:int>>")
