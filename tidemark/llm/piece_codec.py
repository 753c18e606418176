"""SentencePiece encoding by suffix-array matching, and decoding.

A batch's texts are cut into units that no piece crosses, and the distinct
units are concatenated and indexed by a suffix array.  Every piece of the
vocabulary is located by binary search, the occurrences become edges between
text positions, and the edges are relaxed in the order of their end position.

The vocabularies read here are byte-pair vocabularies, for which the right
path isn't the one of the highest total score.  The relaxation uses that the
encoding of a prefix ends in the one piece that is compatible with the piece
before it: merging both pieces' characters by rank gives back exactly these
two.  The ids are therefore those of the SentencePiece library itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import batch_parts

SPACE = "▁"
UNIT = re.compile(" *[^ ]+| +")


@dataclass(eq=False)
class Vocabulary:
    """Pieces by id as bytes, scores of the pieces that text can match, and the id of byte 0."""

    pieces: list[bytes]
    scores: dict[str, float]
    ids: dict[str, int]
    first_byte: int

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Reads a byte-pair model with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("the model needs byte fallback, so that every text can be encoded")
        pieces, scores, ids = [], {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                pieces.append(b"")
            else:
                pieces.append(piece.encode())
                scores[piece], ids[piece] = model.get_score(i), i
        return cls(pieces, scores, ids, model.piece_to_id("<0x00>"))

    @cached_property
    def encoder(self) -> Encoder:
        """Lives as long as a Python worker's copy of the vocabulary: later tasks find the units of earlier ones, other jobs get the memory back."""
        return Encoder(self)

    def merged(self, text: str, least: int = 1) -> list[str]:
        """A short text's pieces: the best-scored pair merges first, the leftmost of equals, while more than ``least`` are left."""
        parts, low = list(text), float("-inf")
        while len(parts) > least:
            gains = [self.scores.get(a + b, low) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(gains)
            if best == low:
                break
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


class Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


@dataclass
class Encoder:
    """Encodes batches, keeping the encodings of units seen before, up to ``max_units``."""

    vocabulary: Vocabulary
    max_units: int = 150_000
    slots: int = 1 << 20
    index: Numbered = field(default_factory=Numbered)

    def __post_init__(self):
        self.words = sorted(p for p in self.vocabulary.ids if len(p) == 1 or self.vocabulary.merged(p) == [p])
        self.word_ids = np.array([self.vocabulary.ids[p] for p in self.words], np.int64)
        self.word_lengths = np.array([len(p) for p in self.words], np.int64)
        self.longest = int(self.word_lengths.max())
        self.word_codes = np.zeros((len(self.words), self.longest), np.uint32)
        for i, p in enumerate(self.words):
            self.word_codes[i, : len(p)] = [ord(c) for c in p]
        self.text_of = dict(zip(self.word_ids.tolist(), self.words, strict=True))
        self.size = len(self.vocabulary.pieces)
        self.known_pairs = np.full(self.slots, -1, np.int64)
        self._order_merges()
        self._forget()

    def _order_merges(self) -> None:
        """Ranks all pieces by when they are merged, and notes what each was merged from and what every pair merges to.

        A character has rank 0.  A piece is regular if it was merged after its
        parts and these are regular too.
        """
        ids, scores = self.vocabulary.ids, self.vocabulary.scores
        long = [p for p in self.words if len(p) > 1]
        order = {score: i for i, score in enumerate(sorted({scores[p] for p in long}, reverse=True), 1)}
        self.rank, self.regular = np.zeros(self.size, np.int64), np.ones(self.size, bool)
        self.first_part, self.last_part = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        pairs = {}
        for p in sorted(long, key=len):
            i, (a, b) = ids[p], (ids.get(x, 0) for x in self.vocabulary.merged(p, least=2))
            self.rank[i], self.first_part[i], self.last_part[i] = order[scores[p]], a, b
            self.regular[i] = a and b and self.regular[a] and self.regular[b] and max(self.rank[a], self.rank[b]) < self.rank[i]
            for k in range(1, len(p)):
                if p[:k] in ids and p[k:] in ids:
                    pairs[ids[p[:k]] * self.size + ids[p[k:]]] = order[scores[p]]
        self.merging = np.array([*sorted(pairs), np.iinfo(np.int64).max], np.int64)
        self.merging_rank = np.array([*(pairs[x] for x in self.merging[:-1].tolist()), 0], np.int64)

    def _forget(self) -> None:
        self.index.clear()
        self.tokens, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids end (from 0)."""
        cut = [UNIT.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.index) > self.max_units:
            self._forget()
        known = len(self.index)
        units = np.fromiter(map(self.index.__getitem__, chain.from_iterable(cut)), np.int64, sum(map(len, cut)))
        if len(self.index) > known:
            tokens, ends = self._encode_units([u.replace(" ", SPACE) for u in islice(self.index, known, None)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
            self.tokens = np.concatenate([self.tokens, tokens])
        counts = self.ends[units + 1] - self.ends[units]
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = self.tokens[np.repeat(self.ends[units] - upto[:-1], counts) + np.arange(upto[-1])]
        return ids, upto[np.concatenate([[0], np.cumsum([len(c) for c in cut])]).astype(np.int64)]

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and word number of every occurrence of every piece, from a suffix array of the text.

        Suffixes are compared by as many characters as the longest piece has,
        several packed into one integer.
        """
        alphabet = np.unique(codes)
        bits = int(len(alphabet) + 1).bit_length()
        each = 63 // bits
        width = -(-self.longest // each)

        def packed(columns, filler):
            keys = []
            for k in range(width):
                key = np.zeros(len(columns[0]), np.uint64)
                for c in range(k * each, (k + 1) * each):
                    key = (key << np.uint64(bits)) | (columns[c] if c < self.longest else np.uint64(filler))
                keys.append(key)
            return keys

        def as_text(keys):
            return np.stack(keys, 1).astype(">u8").view(f"S{8 * width}").ravel()

        rank_of = np.zeros(max(int(alphabet[-1]), int(self.word_codes.max())) + 1, np.int32)
        rank_of[alphabet] = np.arange(1, len(alphabet) + 1)
        ranks = rank_of[codes].astype(np.uint64)
        padded = np.concatenate([ranks, np.zeros(self.longest, np.uint64)])
        keys = packed([padded[c : c + len(codes)] for c in range(self.longest)], 0)
        # Sixteen bits at a time, for which sorting takes linear time.
        suffixes = np.lexsort([k.astype("<u8", copy=False).view("<u2")[part::4] for k in keys[::-1] for part in range(4)])
        ordered = as_text([k[suffixes] for k in keys])

        word_ranks, blank = rank_of[self.word_codes], self.word_codes == 0
        usable = np.flatnonzero(((word_ranks > 0) | blank).all(1))
        word_ranks, blank = word_ranks[usable].astype(np.uint64), blank[usable]
        top = (1 << bits) - 1
        low = packed(list(np.where(blank, np.uint64(0), word_ranks).T), 0)
        high = packed(list(np.where(blank, np.uint64(top), word_ranks).T), top)
        first, last = np.searchsorted(ordered, as_text(low), "left"), np.searchsorted(ordered, as_text(high), "right")
        counts = last - first
        upto = np.cumsum(counts) - counts
        starts = suffixes[np.repeat(first - upto, counts) + np.arange(counts.sum())]
        return starts, np.repeat(usable, counts)

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the pieces stay as they are when their joined characters are merged; answers are kept in a table."""
        free = (left >= self.size) | (right >= self.size) | (left == 0)
        pairs = np.where(free, -2, left * self.size + right)
        slot = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % self.slots
        known = self.known_pairs[slot]
        out = (known == 2 * pairs + 1) | free
        new = np.flatnonzero((known >> 1 != pairs) & ~free)
        if len(new):
            out[new] = self._stay_apart(left[new], right[new])
            self.known_pairs[slot[new]] = 2 * pairs[new] + out[new]
        return out

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border of two pieces.

        Their merges are undone, the latest first.  At each step the parts at
        the border would have merged if their piece comes before the merge
        that was undone last.  Pieces that aren't regular are merged anew.
        """
        out = np.ones(len(left), bool)
        odd = ~(self.regular[left] & self.regular[right])
        for i in np.flatnonzero(odd).tolist():
            a, b = self.text_of[int(left[i])], self.text_of[int(right[i])]
            out[i] = self.vocabulary.merged(a + b) == [a, b]
        live = np.flatnonzero(~odd)
        a, b, before = left[live], right[live], np.full(len(live), np.iinfo(np.int64).max)
        while len(live):
            pairs = a * self.size + b
            at = np.searchsorted(self.merging, pairs)
            crossed = (self.merging[at] == pairs) & (self.merging_rank[at] < before)
            out[live[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            more = ~crossed & (rank_a + rank_b > 0)
            live, a, b, rank_a, rank_b = live[more], a[more], b[more], rank_a[more], rank_b[more]
            undo_a = rank_a > rank_b  # of equal merges the left one comes first
            before = np.where(undo_a, rank_a, rank_b + 1)
            a, b = np.where(undo_a, self.last_part[a], a), np.where(undo_a, b, self.first_part[b])
        return out

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(u) for u in units], np.int64)
        begins = np.cumsum(lengths) - lengths
        unit_of = np.repeat(np.arange(len(units)), lengths)

        starts, words = self._occurrences(codes)
        sizes, ids = self.word_lengths[words], self.word_ids[words]
        alone = np.ones(len(codes), bool)
        alone[starts[sizes == 1]] = False
        odd = np.flatnonzero(alone)  # characters without a piece stand for themselves, as size + code point
        starts = np.concatenate([starts, odd])
        sizes = np.concatenate([sizes, np.ones(len(odd), np.int64)])
        ids = np.concatenate([ids, self.size + codes[odd].astype(np.int64)])
        ends = starts - begins[unit_of[starts]] + sizes
        inside = np.flatnonzero(ends <= lengths[unit_of[starts]])
        order = inside[np.argsort(ends[inside].astype(np.min_scalar_type(int(lengths.max()))), kind="stable")]
        starts, sizes, ids, ends = starts[order], sizes[order], ids[order], ends[order]

        # One place before each character and one at the end of each unit; 0 marks a unit's begin.
        place = starts + unit_of[starts]
        last, back = np.full(len(codes) + len(units), -1, np.int64), np.zeros(len(codes) + len(units), np.int64)
        last[begins + np.arange(len(units))] = 0
        bounds = np.searchsorted(ends, np.arange(1, int(lengths.max()) + 2))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            fits = a + np.flatnonzero(self._compatible(last[place[a:b]], ids[a:b]))
            to = place[fits] + sizes[fits]
            last[to], back[to] = ids[fits], sizes[fits]

        at = begins + np.arange(len(units)) + lengths
        live, found, owner = np.arange(len(units)), [], []
        while len(live):
            found.append(last[at])
            owner.append(live)
            at = at - back[at]
            more = last[at] != 0
            at, live = at[more], live[more]
        found, owner = np.concatenate(found[::-1]), np.concatenate(owner[::-1])
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(found[order], owner[order], len(units))

    def _with_bytes(self, tokens: np.ndarray, owner: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray]:
        odd = np.flatnonzero(tokens >= self.size)
        spelled = [chr(c - self.size).encode() for c in tokens[odd].tolist()]
        width = np.ones(len(tokens), np.int64)
        width[odd] = [len(s) for s in spelled]
        out, owner = np.repeat(tokens, width), np.repeat(owner, width)
        out[out >= self.size] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64) + self.vocabulary.first_byte
        return out.astype(np.int32), np.cumsum(np.bincount(owner, minlength=units))


def decode_ids(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text of a list of ids; the space that encoding puts in front is taken off."""
    text = b"".join(map(vocabulary.pieces.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
    return text[1:] if text.startswith(" ") else text


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = 400_000, read_back: bool = False) -> DataFrame:
    """Every document's ids: id and ``token_ids``.

    With ``read_back``, the ids are decoded too, and ``comes_back`` says
    whether they give the same text.

    Whole texts are encoded, in blocks of about ``block_chars`` characters.
    Null and empty texts have no ids.  The character U+2581 stands for a
    space, as in the vocabulary, and reads back as one.  Repeated rows are
    kept; other columns are not read; an empty input gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            for part in batch_parts(batch, block_chars):
                texts = part.column(1).to_pylist()
                ids, ends = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                columns = {id_col: part.column(0), "token_ids": lists}
                if read_back:
                    split = np.split(ids, ends[1:-1])
                    columns["comes_back"] = pa.array([decode_ids(shared.value, x.tolist()) == t for x, t in zip(split, texts, strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_col}` {kind}, token_ids array<int>" + ", comes_back boolean" * read_back)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Every document's text from its ids: the kept columns and ``decoded``.  Null ids give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(shared.value, ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "decoded"])

    rows = encoded.select(id_col, ids_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(decode, f"`{id_col}` {kind}, decoded string")
