"""Find passages of benchmark items in documents by a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document holds a window only if it holds
every shingle of the window, so it is enough to look for one: the shingle that is rarest in the
corpus (the necessary prefix for full containment).  Each place where that shingle occurs fixes
where the window would have to lie; the position and length must fit inside the document, and
then all words of the window are compared.

The documents are only scanned, never shuffled.  The windows of the benchmark are sent to the
executors in blocks of bounded size; a larger benchmark takes more blocks, each applied to the
documents in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.words import Words, letters_and_digits, list_array, windows, words_of

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Distinct windows sent to the executors at once (about 100 bytes each).
BLOCK_WINDOWS = 200_000

_SPANS = "array<struct<start:int,end:int>>"


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``words`` (hashes) and the ``items`` that hold them.

    An item shorter than a window is one window; an item without words has none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, w in words_of(batch.column(1), letters_and_digits(), lower=True):
                items, found = [], []
                ids = batch.column(0).slice(at, to - at).to_pylist()
                values = w.hashes.view(np.int64)
                for i, item in enumerate(ids):
                    own = values[w.first[i]:w.first[i + 1]]
                    for k in range(max(1, len(own) - window_words + 1) if len(own) else 0):
                        items.append(item)
                        found.append(own[k:k + window_words])
                flat = np.concatenate(found) if found else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items, pa.string()),
                     list_array(flat, np.array([len(x) for x in found], np.int64), pa.int64())],
                    ["item_id", "words"])

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return (rows.filter(F.col("item_id").isNotNull())
            .mapInArrow(cut, "item_id string, words array<bigint>")
            .groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("items")))


class Block:
    """Windows of one block and the shingle by which each is looked up."""

    def __init__(self, rows: list, shingle_words: int):
        self.items = [r["items"] for r in rows]
        self.sizes = np.array([len(r["words"]) for r in rows], np.int64)
        self.words = np.zeros((len(rows), max(self.sizes, default=1)), np.uint64)
        for i, r in enumerate(rows):
            self.words[i, :len(r["words"])] = np.array(r["words"], np.int64).view(np.uint64)
        #: By shingle length: hashes, window and offset of every shingle.
        self.shingles: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in np.unique(np.minimum(self.sizes, shingle_words)).tolist():
            own = np.flatnonzero(np.minimum(self.sizes, shingle_words) == size)
            parts = [windows(self.words[i, :self.sizes[i]], size) for i in own]
            self.shingles[size] = (np.concatenate(parts), np.repeat(own, [len(p) for p in parts]),
                                   np.concatenate([np.arange(len(p)) for p in parts]))
        self.prefix: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def order(self, counts: dict[tuple[int, int], int]) -> None:
        """Keep for each window its rarest shingle (ties: smaller hash, then smaller offset)."""
        for size, (hashes, window, offset) in self.shingles.items():
            often = np.array([counts.get((size, h), 0) for h in hashes.view(np.int64).tolist()])
            by = np.lexsort((offset, hashes, often, window))
            first = by[np.concatenate(([True], window[by][1:] != window[by][:-1]))]
            first = first[np.argsort(hashes[first], kind="stable")]
            self.prefix[size] = (hashes[first], window[first], offset[first])
        self.shingles = {}


def _occurrences(wanted: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``found`` whose value is among the sorted ``wanted``, with the place of the
    first equal value there; a bit table rules out most positions before the binary search."""
    bits = np.zeros(1 << 20, bool)
    bits[(wanted >> np.uint64(44)).astype(np.int64)] = True
    at = np.flatnonzero(bits[(found >> np.uint64(44)).astype(np.int64)])
    place = np.searchsorted(wanted, found[at])
    same = wanted[np.minimum(place, len(wanted) - 1)] == found[at]
    return at[same], place[same]


def _shingle_counts(documents: DataFrame, shared, shingle_words: int) -> DataFrame:
    """How often each shingle of the block occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {n: np.unique(s[0]) for n, s in shared.value.shingles.items()}
        totals = {n: np.zeros(len(w), np.int64) for n, w in wanted.items()}
        for batch in batches:
            for _, _, w in words_of(batch.column(0), letters_and_digits(), lower=True):
                for size, hashes in wanted.items():
                    at, place = _occurrences(hashes, windows(w.hashes, size))
                    totals[size] += np.bincount(place, minlength=len(hashes))
        for size, hashes in wanted.items():
            seen = totals[size] > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(seen.sum(), size, np.int32)),
                 pa.array(hashes[seen].view(np.int64)), pa.array(totals[size][seen])],
                ["size", "shingle", "n"])

    return (documents.select("text").mapInArrow(count, "size int, shingle bigint, n bigint")
            .groupBy("size", "shingle").agg(F.sum("n").alias("n")))


def _find(block: Block, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence in a run of texts."""
    starts, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    last = w.first[1:]
    for size, (hashes, window, offset) in block.prefix.items():
        at, place = _occurrences(hashes, windows(w.hashes, size))
        many = np.searchsorted(hashes, hashes[place], "right") - place
        at, place = np.repeat(at, many), np.repeat(place, many) + _ramp(many)
        owner = np.searchsorted(w.first, at, "right") - 1
        start, which = at - offset[place], window[place]
        fits = (start >= w.first[owner]) & (start + block.sizes[which] <= last[owner])
        start, which = start[fits], which[fits]
        same = np.ones(len(start), bool)
        for k in range(block.words.shape[1]):  # all words of the window, one column at a time
            used = k < block.sizes[which]
            same &= ~used | (w.hashes[np.minimum(start + k, len(w.hashes) - 1)]
                             == block.words[which, k])
        starts.append(start[same])
        found.append(which[same])
    return np.concatenate(starts), np.concatenate(found)


def _ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each group of the given sizes."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def _search(rows: DataFrame, shared, keep_text: bool) -> DataFrame:
    """Add one block's occurrences to each document's spans and items."""
    schema = f"doc_id bigint, text string, n_words bigint, spans {_SPANS}, items array<string>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            text = batch.column(1)
            for at, to, w in words_of(text, letters_and_digits(), lower=True):
                covered = np.zeros(len(w.hashes) + 1, np.int32)
                items: list[set] = [set(x or ()) for x in batch.column(4).slice(at, to - at).to_pylist()]
                for i, spans in enumerate(batch.column(3).slice(at, to - at).to_pylist()):
                    for s in spans or ():
                        covered[w.first[i] + s["start"]] += 1
                        covered[w.first[i] + s["end"]] -= 1
                start, which = _find(block, w)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + block.sizes[which], -1)
                owner = np.searchsorted(w.first, start, "right") - 1
                for i, k in set(zip(owner.tolist(), which.tolist())):
                    items[i].update(block.items[k])
                hit = np.cumsum(covered[:-1]) > 0
                before = np.concatenate(([False], hit[:-1]))
                after = np.concatenate((hit[1:], [False]))
                before[w.first[:-1][w.counts() > 0]] = False
                after[w.first[1:][w.counts() > 0] - 1] = False
                opens, closes = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after) + 1
                owner = np.searchsorted(w.first, opens, "right") - 1
                base = w.first[owner]
                spans = pa.StructArray.from_arrays(
                    [pa.array((opens - base).astype(np.int32)), pa.array((closes - base).astype(np.int32))],
                    ["start", "end"])
                ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=to - at))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at),
                     text.slice(at, to - at).cast(pa.string()) if keep_text else pa.nulls(to - at, pa.string()),
                     pa.array(w.counts().astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), spans),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "spans", "items"])

    return rows.mapInArrow(search, schema)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame,
                            window_words: int = WINDOW_WORDS,
                            shingle_words: int = SHINGLE_WORDS,
                            block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Where benchmark items occur: one row per document row with ``doc_id``, ``n_words``,
    ``spans`` (word ranges inside any occurrence of a window, merged) and ``items`` (ids, sorted).

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z lower-cased.
    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored.  A null or empty text has no words and no spans; items without an id or
    words are never found; repeated document rows are answered one by one; repeated items count
    once.  With an empty benchmark every document has no spans.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.col("text").cast("string").alias("text"))
    found = item_windows(benchmark, window_words).withColumn("size", F.size("words"))
    blocks = max(1, -(-found.count() // block_windows))
    out = rows.select("*", F.lit(0).cast("bigint").alias("n_words"),
                      F.lit(None).cast(_SPANS).alias("spans"),
                      F.lit(None).cast("array<string>").alias("items"))
    for i in range(blocks):
        own = found.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i)
        block = Block(own.select("words", "items").collect(), shingle_words)
        shared = spark.sparkContext.broadcast(block)
        counts = _shingle_counts(rows, shared, shingle_words).collect() if block.items else []
        block.order({(r["size"], r["shingle"]): r["n"] for r in counts})
        out = _search(out, spark.sparkContext.broadcast(block), keep_text=i < blocks - 1)
    return out.drop("text")


def contamination_report(passages: DataFrame) -> DataFrame:
    """Per document the number of words inside benchmark passages and a digest of the items."""
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return passages.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
