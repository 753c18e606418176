"""Personal data in text, and the words of the same text that give it away.

Hiding an address is not enough when other words of its text occur nowhere else.
How much a word reveals is measured in bits: the pointwise mutual information
of word and entity over the whole corpus, relative to the information of the
entity itself.  A word that is only ever seen together with an entity reveals
nearly all of it, a common word next to nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import stored
from tidemark.llm.shingles import text_blocks, word_hashes

#: Kinds in the order in which spans that start together are listed; the last two mark revealing words.
KINDS = ("email", "ip", "card", "phone", "generalise", "remove")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number is tried only from its first digit, which keeps very long runs of digits cheap.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
FILTER_BITS = 20

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, 0, found.end()
            last = found.end()
        at = text.find("@", found.end() if found else at + 1)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers: (start, number of the kind, end), in order."""
    spans = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def other_words(text: str, spans: list[Span]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of a text that touches none of its entities, which are in order."""
    places = np.array([m.span() for m in WORD.finditer(text)], np.int64).reshape(-1, 2)
    start, end = places.T
    # The last entity that begins up to a word's end decides, if ends are taken as the furthest so far.
    before = np.searchsorted([s for s, _, _ in spans], end, side="right")
    free = np.concatenate([[-1], np.maximum.accumulate([e for _, _, e in spans])])[before] < start
    return word_hashes([text])[0].view(np.int64)[free], start[free], end[free]


def _hashes(words: list[str]) -> np.ndarray:
    return word_hashes(words)[0].view(np.int64) if words else np.zeros(0, np.int64)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       generalise_from: float = 0.8, remove_from: float = 0.95) -> DataFrame:
    """Every document's personal data and revealing words: id and ``found``, an array of (start, kind_no, end, kind).

    Entities are found by their shape.  For every other word of their
    documents, the share of an entity's information that the word discloses is
    estimated from how many documents hold the word, the entity, and both
    together, over the whole corpus.  Half a document is added to those that
    hold the word, so that a pair seen once says less than one seen often.
    From ``generalise_from`` on a word is to be generalised, from
    ``remove_from`` on removed; documents without an entity are never touched.

    Positions count code points, ends are exclusive, spans are ordered by
    start and kind.  A null text counts as empty.  Repeated rows are kept and
    count as documents; other columns are not read; an empty input gives no
    rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    place = pa.struct([("word", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
    span = pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, entities, words = [], [], []
            for text in batch.column(2).to_pylist():
                spans = find_entities(text)
                found.append([{"start": s, "kind_no": k, "end": e} for s, k, e in spans])
                # Blanks inside an entity would make several words of it.
                entities.append(np.unique(_hashes([re.sub(r"\s", "", text[s:e]) for s, _, e in spans])))
                words.append([{"word": w, "start": s, "end": e} for w, s, e in zip(*[x.tolist() for x in other_words(text, spans)], strict=True)] if spans else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(span)), pa.array(entities, pa.list_(pa.int64())), pa.array(words, pa.list_(place))],
                names=["row", "id", "spans", "entities", "words"])

    kind = docs.schema[id_col].dataType.simpleString()
    scanned = stored(texts.mapInArrow(scan, f"row long, id {kind}, spans array<struct<start:int,kind_no:int,end:int>>, "
                                            "entities array<bigint>, words array<struct<word:bigint,start:int,end:int>>"), "personal-data")
    # Entities of the same documents disclose alike and count as one, or long lists of addresses would pair each with every word.
    holders = scanned.select("row", F.explode("entities").alias("entity"))
    alike = holders.groupBy("entity").agg(F.bit_xor(F.xxhash64("row")).alias("group"), F.count("*").alias("with_entity"))
    groups = holders.join(alike, "entity").groupBy("row").agg(F.collect_set(F.struct("group", "with_entity")).alias("groups"))
    held = scanned.select("row", F.array_distinct(F.col("words.word")).alias("words")).join(groups, "row")
    seen = held.select("row", "words", F.inline("groups")).select("row", "group", "with_entity", F.explode("words").alias("word"))
    together = seen.groupBy("group", "with_entity", "word").agg(F.count("*").alias("both"))

    # A bitmap of fixed size keeps words away from the shuffle that never share a document with an entity.
    wanted = np.zeros(1 << FILTER_BITS, bool)
    for r in scanned.select(F.explode("words.word").alias("word")).select((F.col("word").bitwiseAND((1 << FILTER_BITS) - 1)).alias("slot")).distinct().toLocalIterator():
        wanted[r.slot] = True
    wanted = spark.sparkContext.broadcast(np.packbits(wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in text_blocks(texts):
                words, ends = word_hashes(texts[a:b])
                owner = np.repeat(np.arange(b - a), np.diff(ends))
                hit = slots[(words & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)]
                words, owner = words[hit].view(np.int64), owner[hit]
                order = np.lexsort([owner, words])
                words, owner = words[order], owner[order]
                new = np.ones(len(words), bool)
                new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
                distinct, times = np.unique(words[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(times)], names=["word", "n"])

    with_word = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("with_word"))
    documents = float(max(1, scanned.count()))
    disclosed = F.log(documents * F.col("both") / (F.col("with_entity") * (F.col("with_word") + 0.5))) / F.log(F.lit(documents) / F.col("with_entity"))
    revealing = (
        together.join(with_word, "word").where(F.col("with_entity") < documents)
        .select("group", "with_entity", "word", disclosed.alias("share")).where(F.col("share") >= generalise_from)
    )
    shares = seen.join(revealing, ["group", "with_entity", "word"]).groupBy("row", "word").agg(F.max("share").alias("share"))
    extra = (
        scanned.select("row", F.inline("words")).join(shares, ["row", "word"])
        .groupBy("row").agg(F.collect_list(F.struct(
            "start", F.when(F.col("share") >= remove_from, 5).otherwise(4).alias("kind_no"), "end")).alias("extra"))
    )
    names = F.array(*map(F.lit, KINDS))
    marked = F.array_sort(F.concat("spans", F.coalesce("extra", F.array().cast("array<struct<start:int,kind_no:int,end:int>>"))))
    return scanned.join(extra, "row", "left").select(F.col("id").alias(id_col), F.transform(marked, lambda s: F.struct(
        s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"), F.get(names, s["kind_no"]).alias("kind"))).alias("found"))


def sanitised(text: str, spans: list[tuple[int, int, str]]) -> str:
    """A text with each (start, end, kind) hidden: removed, or replaced by what kind of thing stood there."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            word = text[start:end]
            label = {"remove": "", "generalise": "[number]" if any(c.isdigit() for c in word) else "[word]"}.get(kind, f"[{kind}]")
            out += [text[at:start], label]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitised_documents(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their personal data hidden.  Rows that repeat an id must have the same text."""
    @F.pandas_udf("string")
    def hide(text, spans):
        import pandas as pd

        return pd.Series([t if t is None or s is None else sanitised(t, [(x["start"], x["end"], x["kind"]) for x in s])
                          for t, s in zip(text, spans, strict=True)], dtype=object)

    spans = found.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col("found").alias("_found")).dropDuplicates(["_id"])
    whole = docs.select(F.col(id_col).alias("_id"), F.struct("*").alias("doc")).join(spans, "_id", "left")
    hidden = hide(F.col("doc").getField(text_col), "_found").alias("hidden")
    return whole.select("doc", hidden).select(F.col("doc").withField(f"`{text_col}`", F.col("hidden")).alias("doc")).select("doc.*")
