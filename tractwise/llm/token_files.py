"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Every id is replaced by its rank among all ids of the corpus, the most frequent first, so that
frequent tokens take one byte.  Each document is one row of a Parquet folder: ``control`` holds
two bits per id (its length in bytes less one, four ids to a byte) and ``data`` the bytes of the
ranks, lowest first; ``start`` counts the ids before it in its file.  Control bytes are separate, so a reader finds all lengths with one table
lookup per control byte and then gathers all ranks at once.  Files are ordered by document id;
``ranks`` (ids by rank) lies beside them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractwise.llm.words import between_spaces, list_array, words_of

END_ID = 1
#: Words that one Python worker remembers between batches (some 40 bytes each); then it starts afresh.
REMEMBERED_WORDS = 1_500_000
#: Words that the tokenizer library gets at once.
AT_ONCE = 10_000
#: Rows to a file, so that a file stays near 100 MB of text.
FILE_ROWS = 30_000

_LENGTHS = np.array([[(b >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for b in range(256)], np.int64)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of a row of ranks below 2**32."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks back from their bytes: lengths by table lookup, values by one gather."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths) - lengths
    raw = np.concatenate((np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)))
    out = raw[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        if len(longer):
            out[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _letters_and_signs() -> np.ndarray:
    """1 for ASCII letters, 2 for ASCII signs but the apostrophe, else 0: words are cut between a letter and a
    sign, which leaves far fewer distinct ones."""
    kinds = np.zeros(256, np.uint8)
    for code in range(0x21, 0x7F):
        kinds[code] = 1 if chr(code).isalpha() else 0 if chr(code).isdigit() or chr(code) == "'" else 2
    return kinds


class WordTokenizer:
    """Token ids of words, each distinct one encoded once.

    For tokenizers that drop white space and never join text across it, nor a letter with a sign other than an
    apostrophe."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        #: Hashes of known words, sorted, with their numbers: many old ones and a few recent ones.
        self.known = [(np.empty(0, np.uint64), np.empty(0, np.int32)) for _ in range(2)]
        self.begin = np.empty(0, np.int64)
        self.count = np.empty(0, np.int32)
        self.ids = np.empty(0, np.int32)

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, -1 where it is unknown."""
        out = np.full(len(hashes), -1)
        for known, number in self.known:
            if len(known):
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                same = known[place] == hashes
                out[same] = number[place[same]]
        return out

    def learn(self, words) -> np.ndarray:
        """Encode the new distinct words; returns the number of every word."""
        distinct, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.begin) > REMEMBERED_WORDS:
            self._forget()
        number = self._numbers(distinct)
        new = np.flatnonzero(number < 0)
        if len(new):
            counts, ids = [], []
            for at in range(0, len(new), AT_ONCE):
                encoded = [e.ids for e in self.tokenizer.encode_batch_fast(
                    [words.word(i) for i in first[new[at:at + AT_ONCE]].tolist()], add_special_tokens=False)]
                counts.append(np.fromiter(map(len, encoded), np.int32, len(encoded)))
                ids.append(np.fromiter(chain.from_iterable(encoded), np.int32, int(counts[-1].sum())))
            count = np.concatenate(counts)
            number[new] = len(self.begin) + np.arange(len(new))
            self.begin = np.concatenate((self.begin, len(self.ids) + np.cumsum(count, dtype=np.int64) - count))
            self.count = np.concatenate((self.count, count))
            self.ids = np.concatenate((self.ids, *ids))
            old, recent = self.known
            recent = _merged(recent, (distinct[new], number[new].astype(np.int32)))
            if len(recent[0]) * 4 > len(old[0]):
                old, recent = _merged(old, recent), (recent[0][:0], recent[1][:0])
            self.known = [old, recent]
        return number[back]

    def encode(self, words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts in a row, ``end_id`` after each, and the number per text."""
        place = self.learn(words)
        count = self.count[place]
        before = np.concatenate(([0], np.cumsum(count)))
        per_text = before[words.first[1:]] - before[words.first[:-1]]
        ids = self.ids[np.repeat(self.begin[place] - before[:-1], count) + np.arange(before[-1])]
        return np.insert(ids, before[words.first[1:]], end_id), per_text + 1


def _merged(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted tables of hashes and numbers as one."""
    place = np.searchsorted(a[0], b[0])
    return np.insert(a[0], place, b[0]), np.insert(a[1], place, b[1])


_WORKER: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept while the worker lives."""
    if path not in _WORKER:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _WORKER[path] = WordTokenizer(path)
    return _WORKER[path]


def _with_tokenizer(documents: DataFrame, column: int, tokenizer_path: str,
                    rows: Callable[..., pa.RecordBatch | None], end: Callable | None,
                    schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            for at, to, words in words_of(batch.column(column), between_spaces(), most=2 << 20, kinds=_letters_and_signs()):
                out = rows(batch, at, to, tokenizer, words, state)
                if out is not None:
                    yield out
        if end is not None:
            yield end(state)

    return documents.mapInArrow(run, schema)


def ranked_ids(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> list[int]:
    """All ids that occur, the most frequent first (ties: smaller id): at most a vocabulary."""

    def count(batch, at, to, tokenizer, words, state):
        place, n = np.unique(tokenizer.learn(words), return_counts=True)
        length = tokenizer.count[place]
        before = np.cumsum(length) - length
        ids = tokenizer.ids[np.repeat(tokenizer.begin[place] - before, length) + np.arange(length.sum())]
        seen = np.bincount(ids, weights=np.repeat(n, length))
        total = state.get("n", np.zeros(end_id + 1))
        if len(seen) > len(total):
            total, seen = seen, total
        total[:len(seen)] += seen
        total[end_id] += to - at
        state["n"] = total

    def end(state):
        total = state.get("n", np.zeros(1)).astype(np.int64)
        ids = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int32)), pa.array(total[ids])], ["id", "n"])

    counts = (_with_tokenizer(documents.select("text"), 0, tokenizer_path, count, end, "id int, n bigint")
              .groupBy("id").agg(F.sum("n").alias("n")).collect())
    return [r["id"] for r in sorted(counts, key=lambda r: (-r["n"], r["id"]))]


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every text and write the files under ``path`` (a new folder).

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text
    holds the end id alone.  Rows that share a ``doc_id`` are written one after another; rows
    without one come first.  An empty table gives empty files.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.col("text").cast("string").alias("text"))
    ids = ranked_ids(rows, tokenizer_path, end_id)
    rank = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(rank)

    def encode(batch, at, to, tokenizer, words, state):
        found, counts = tokenizer.encode(words, end_id)
        ranks = shared.value[found]
        ends = np.cumsum(counts)
        pairs = [encode_ranks(ranks[e - n:e]) for e, n in zip(ends.tolist(), counts.tolist())]
        start = state.get("written", 0) + ends - counts
        state["written"] = state.get("written", 0) + int(counts.sum())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).slice(at, to - at), pa.array(start), pa.array(counts),
             pa.array([c for c, _ in pairs], pa.binary()), pa.array([d for _, d in pairs], pa.binary())],
            ["doc_id", "start", "n_tokens", "control", "data"])

    parts = max(1, -(-rows.count() // FILE_ROWS), spark.sparkContext.defaultParallelism)
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    encoded = _with_tokenizer(ordered, 1, tokenizer_path, encode, None, "doc_id bigint, start bigint, "
                              "n_tokens bigint, control binary, data binary")
    (encoded.withColumn("file", F.spark_partition_id()).write.option("compression", "none").parquet(f"{path}/tokens"))
    (spark.createDataFrame([(ids,)], T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))]))
     .coalesce(1).write.parquet(f"{path}/ranks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents back from the files: ``doc_id``, ``start`` (ids of all documents before it) and
    the token ``ids``."""
    return _decoded(spark, path, "ids array<int>", lambda ids, counts: list_array(
        ids.astype(np.int32), counts, pa.int32()))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_token_files`, with ``n_tokens`` and ``ids_crc32`` (over the ids as
    little-endian unsigned 32-bit integers) in place of the ids."""

    def digest(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        body, ends = memoryview(ids.astype("<u4").view(np.uint8)), np.cumsum(counts)
        return pa.array([zlib.crc32(body[4 * (e - n):4 * e]) for e, n in
                         zip(ends.tolist(), counts.tolist())], pa.int64())

    return _decoded(spark, path, "ids_crc32 bigint", digest)


def _decoded(spark: SparkSession, path: str, column: str, values: Callable) -> DataFrame:
    ranks = spark.read.parquet(f"{path}/ranks").first()
    shared = spark.sparkContext.broadcast(np.array(ranks["ids"] if ranks else [], np.uint32))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column(2).to_numpy()
            step = max(1, min(len(counts), 500))
            for at in range(0, len(counts), step):
                n = counts[at:at + step]
                parts = [decode_ranks(c.as_buffer(), d.as_buffer(), k) for c, d, k in zip(
                    batch.column(3).slice(at, step), batch.column(4).slice(at, step), n.tolist())]
                ids = shared.value[np.concatenate(parts)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(at, step) for i in range(3)), values(ids, n)],
                    ["doc_id", "start", "n_tokens", column.split()[0]])

    rows = spark.read.parquet(f"{path}/tokens")
    starts, before = [], 0  # one total per file
    for r in rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect():
        starts.append((r["file"], before))
        before += r["n"]
    files = F.broadcast(spark.createDataFrame(starts, "file int, before bigint"))
    return (rows.join(files, "file")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "control", "data")
            .mapInArrow(decode, f"doc_id bigint, start bigint, n_tokens bigint, {column}"))
