"""Token ids in directly addressable codes.

An id is cut into 8-bit chunks.  Level 0 holds the lowest chunk of every id, a
bitmap says which ids go on, level 1 holds the next chunk of those, and so on.
A directory of running bit counts finds an id's chunk on the next level at
once, so any token can be read without decoding a block.

A token table is a Parquet folder with one row per segment of documents:
``part`` and ``segment`` order the segments, ``first_token`` counts the ids of
earlier segments of the part, ``doc_ids`` and ``lengths`` describe the
documents, and ``codes`` holds all their ids, packed by :func:`pack`.
"""

from __future__ import annotations

import functools
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.words import pieces, split

MAGIC = b"DAC1"
#: Bits of a bitmap between two entries of its rank directory.
RANK_STEP = 512
#: A segment ends with the document that brings it to so many ids.
SEGMENT_TOKENS = 1 << 20
#: A worker remembers the ids of words in so many bytes, then starts afresh.
KNOWN_BYTES = 1 << 26

SEGMENT_SCHEMA = "part int, segment int, first_token long, doc_ids array<long>, lengths array<long>, codes binary"


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ``ids``."""
    rest, sizes, body = ids.astype("<u4"), [], []
    while True:
        high = rest >> 8
        more = high > 0
        bitmap = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64) if len(more) else []
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4") if len(ones) else np.zeros(0, "<u4")
        sizes.append(len(rest))
        body += [(rest & 0xFF).astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.tobytes()]
        rest = high[more]
        if not len(rest):
            return MAGIC + struct.pack(f"<I{len(sizes)}Q", len(sizes), *sizes) + b"".join(body)


def _levels(codes: bytes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Views of (chunks, bitmap, ranks) for each level."""
    if codes[:4] != MAGIC:
        raise ValueError("not a block of directly addressable codes")
    (n,) = struct.unpack_from("<I", codes, 4)
    at, out = 8 + 8 * n, []
    for size in struct.unpack_from(f"<{n}Q", codes, 8):
        views = []
        for kind, length in ((np.uint8, size), (np.uint8, -(-size // 8)), ("<u4", -(-size // RANK_STEP))):
            views.append(np.frombuffer(codes, kind, length, at))
            at += views[-1].nbytes
        out.append(tuple(views))
    return out


def unpack(codes: bytes) -> np.ndarray:
    """All ids of :func:`pack`."""
    higher = np.zeros(0, "<u4")
    for chunks, bitmap, _ in reversed(_levels(codes)):
        ids = chunks.astype("<u4")
        ids[np.unpackbits(bitmap, count=len(ids), bitorder="little").view(bool)] |= higher << 8
        higher = ids
    return higher


def token_at(codes: bytes, index: int) -> int:
    """The id at ``index``, read through the rank directories alone."""
    value = 0
    for level, (chunks, bitmap, ranks) in enumerate(_levels(codes)):
        value |= int(chunks[index]) << (8 * level)
        if not bitmap[index >> 3] >> (index & 7) & 1:
            return value
        start = index - index % RANK_STEP
        before = np.unpackbits(bitmap[start >> 3 : (index >> 3) + 1], count=index - start, bitorder="little")
        index = int(ranks[start // RANK_STEP]) + int(before.sum())
    return value


class TextEncoder:
    """Encode whole texts, for any tokenizer."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def one_by_one(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Ids of each text."""
        return self.one_by_one(texts.to_pylist())


def _stays_letter(character: str) -> bool:
    """Whether a tokenizer sees only letters; normal form or lower case can add a mark, which sticks to what follows."""
    return character.isalpha() and (character.isascii() or unicodedata.normalize("NFC", character).lower()[-1].isalpha())


class WordEncoder(TextEncoder):
    """Encode texts word by word, remembering the ids of words seen before.

    This gives a tokenizer's own result only if it drops white space and never
    joins characters across it, nor letters with the punctuation behind them.
    Words end at ASCII white space; many new ones are known but for their
    punctuation.  Words are remembered by a 64-bit hash, in about 25 bytes each;
    the few million that fit leave a chance below one in a million that any two
    are confused.
    """

    #: New words are encoded in one go with this between them.
    MARK = "\x01"
    ENDINGS = ".,;:!?*#%&$"

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.mark = self.one_by_one([self.MARK])[0]
        self._forget()

    def _forget(self) -> None:
        """Hashes of known words, in order, with the place and number of each word's ids in ``ids``."""
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.starts, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.uint32)

    def _keep(self, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        starts = len(self.ids) + np.cumsum(counts) - counts
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.ids = hashes[order], np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, starts.astype(np.uint32)])[order]
        self.counts = np.concatenate([self.counts, counts.astype(np.uint32)])[order]

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each word's hash stands, after learning the new ones."""
        hashes = self._hashes(words)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if not new.any():
            return at
        self._learn([words[i] for i in np.flatnonzero(new)])
        return np.searchsorted(self.hashes, hashes)

    def _learn(self, words: list[str]) -> None:
        """Add new, different words: those that end in punctuation from their parts, the others from the tokenizer."""
        plain, ended, parts = [], [], []
        for word in words:
            stem = word.rstrip(self.ENDINGS)
            if stem and len(stem) < len(word) and _stays_letter(stem[-1]):
                ended.append(word)
                parts += [stem, word[len(stem) :]]
            else:
                plain.append(word)
        self._encode(plain)
        if ended:
            different = list(dict.fromkeys(parts))
            place = dict(zip(different, self._places(different).tolist()))
            ids, counts = self._gather(np.array([place[part] for part in parts]))
            self._keep(self._hashes(ended), counts.reshape(-1, 2).sum(axis=1), ids)

    @staticmethod
    def _hashes(words: list[str]) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)

    def _encode(self, new: list[str]) -> None:
        """Add words by the tokenizer's ids."""
        marked = [self.MARK in word or len(self.mark) != 1 for word in new]
        apart, together = ([word for word, m in zip(new, marked) if m is kind] for kind in (True, False))
        ids = self.one_by_one(apart)
        counts = [len(own) for own in ids]
        for some in (together[i : i + 1000] for i in range(0, len(together), 1000)):
            (joined,) = self.one_by_one([f" {self.MARK} ".join(some)])
            between = joined == self.mark[0]
            ends = np.flatnonzero(np.append(between, True))
            if len(ends) != len(some):
                raise ValueError("the tokenizer joins words across white space")
            counts += (np.diff(ends, prepend=-1) - 1).tolist()
            ids.append(joined[~between])
        if new:
            self._keep(self._hashes(apart + together), np.array(counts), np.concatenate(ids))

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places``, one after another, and how many each has."""
        counts = self.counts[places].astype(np.int64)
        ends = np.cumsum(counts)
        first = np.repeat(self.starts[places] - (ends - counts), counts)
        return self.ids[first + np.arange(len(first))], counts

    def __call__(self, texts: pa.StringArray) -> list[np.ndarray]:
        if sum(a.nbytes for a in (self.hashes, self.starts, self.counts, self.ids)) > KNOWN_BYTES:
            self._forget()
        words = split(texts)
        flat, counts = self._gather(self._places(words.distinct.to_pylist())[words.codes])
        bounds = np.concatenate([[0], np.cumsum(counts)])[words.offsets]
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]


@functools.lru_cache(maxsize=2)
def _encoder(kind: type, tokenizer_json: str):
    """One encoder per worker process, kept from task to task."""
    return kind(tokenizer_json)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    words_apart: bool = False,
) -> None:
    """Encode ``docs`` (doc_id, text) into a token table at ``path``, in ascending doc_id order.

    ``end_id`` follows every document.  A null text is empty; a null doc_id
    comes first; repeated rows are all written.  ``words_apart`` is for
    tokenizers that drop white space, see :class:`WordEncoder`.  The rows are
    range-partitioned by doc_id, so each task writes one run of documents.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        shared = spark.sparkContext.broadcast(source.read())
    kind = WordEncoder if words_apart else TextEncoder

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(kind, shared.value)
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4")
        segment, first, held, names, lengths, ids = 0, 0, 0, [], [], []

        def flush() -> pa.RecordBatch:
            codes = pack(np.concatenate(ids))
            row = {"part": part, "segment": segment, "first_token": first, "doc_ids": names, "lengths": lengths, "codes": codes}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            encoded = (own for piece in pieces(pc.fill_null(batch.column(1), "")) for own in encoder(piece))
            for doc_id, own in zip(batch.column(0).to_pylist(), encoded):
                names.append(doc_id)
                lengths.append(len(own) + 1)
                ids += [own, end]
                held += lengths[-1]
                if held >= SEGMENT_TOKENS:
                    yield flush()
                    segment, first, held, names, lengths, ids = segment + 1, first + held, 0, [], [], []
        if names:
            yield flush()

    arrow = pa.schema(
        [
            ("part", pa.int32()),
            ("segment", pa.int32()),
            ("first_token", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())),
            ("codes", pa.binary()),
        ]
    )
    tie = F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: (doc_id, start, ids).

    ``start`` counts the ids of all documents before it in the whole table;
    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    One total per writing task is summed on the driver.
    """
    table = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = table.groupBy("part").agg(F.max(F.col("first_token") + length).alias("n")).orderBy("part").collect()
    before = dict(zip((r["part"] for r in totals), np.cumsum([0, *(r["n"] for r in totals)]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["codes"]).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + before[row["part"]] + row["first_token"], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return table.mapInArrow(decode, "doc_id long, start long, ids binary")
