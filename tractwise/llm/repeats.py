"""Remove passages that an earlier text already holds, with automata of repeated phrases.

1. In every window of words the phrase with the smallest hash is chosen, so equal windows choose
   equal phrases.  Phrases chosen in more than one place recur.
2. Documents are dealt into shards.  Each shard receives the recurring phrases that it holds,
   compiles them into an Aho-Corasick automaton and streams its documents through it, which
   locates every occurrence.  A word is one character there, so automata stay small.
3. Windows around these occurrences are compared across all shards; of equal ones the first
   (smallest document id, then position) stays, and the words of the others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractwise.llm.storage import stored
from tractwise.llm.words import Words, between_spaces, windows, words_of

WINDOW_WORDS = 20
#: Characters of text to a shard: what one automaton and its documents take in memory follows.
SHARD_CHARS = 12_000_000


def _window_starts(w: Words, window: int) -> np.ndarray:
    """Whether a whole window of one text starts at each word."""
    out = np.zeros(len(w.hashes), bool)
    if len(out) >= window:
        owner = w.owners()
        out[:len(out) - window + 1] = owner[:len(out) - window + 1] == owner[window - 1:]
    return out


def _chosen(w: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the phrases chosen by any window."""
    starts = np.flatnonzero(_window_starts(w, window))
    hashes = windows(w.hashes, phrase)
    if not len(starts):
        return starts, hashes[:0]
    span = window - phrase + 1
    least = np.lib.stride_tricks.sliding_window_view(hashes, span).argmin(axis=1)
    at = np.unique(starts + least[starts])
    return at, hashes[at]


#: Characters to a word, and values of each.  An automaton looks for a character among all that may follow, so
#: alphabets are small; each place in a word has its own, so that phrases match at whole words only.
SYMBOLS, VALUES = 2, 200


def _codes(w: Words) -> np.ndarray:
    """A few characters per word, clear of surrogates."""
    places = np.arange(SYMBOLS, dtype=np.uint64)
    digits = (w.hashes >> np.uint64(32))[:, None] // np.uint64(VALUES) ** places % np.uint64(VALUES)
    return (0x100 + digits + places * np.uint64(VALUES)).astype("<u2").reshape(-1)


def _locate(w: Words, recurring: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Starts of all windows that hold an occurrence of a recurring phrase."""
    import ahocorasick

    at, hashes = _chosen(w, window, phrase)
    known = np.isin(hashes, recurring)
    at = at[known][np.unique(hashes[known], return_index=True)[1]]
    covered = np.zeros(len(w.hashes) + 1, np.int32)
    if len(at):
        text = _codes(w)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for i in at.tolist():
            automaton.add_word(text[i * SYMBOLS:(i + phrase) * SYMBOLS].tobytes().decode("utf-16-le"))
        automaton.make_automaton()
        found = np.fromiter((end for end, _ in automaton.iter(text.tobytes().decode("utf-16-le"))), np.int64)
        begin = found // SYMBOLS - phrase + 1
        np.add.at(covered, np.maximum(begin - (window - phrase), 0), 1)
        np.add.at(covered, begin + 1, -1)
    return np.flatnonzero((np.cumsum(covered[:-1]) > 0) & _window_starts(w, window))


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document the starts (``repeats``) of its windows that also start earlier."""
    phrase = max(1, window // 2)
    size = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_CHARS))
    dealt = documents.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = batch.column(0).to_numpy()
            for at, _, w in words_of(batch.column(1), between_spaces(), most=2 << 20):
                where, hashes = _chosen(w, window, phrase)
                owner = np.searchsorted(w.first, where, "right") - 1 + at
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(shard[owner])],
                                                 ["phrase", "shard"])

    # per phrase only the shards that hold it, however often they do
    phrases = (dealt.select("shard", "text").mapInArrow(choose, "phrase bigint, shard int")
               .groupBy("phrase", "shard").agg(F.count("*").alias("n"))
               .groupBy("phrase").agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards"))
               .filter("n > 1").select("phrase", F.explode("shards").alias("shard")))

    def locate(key, texts: pa.Table, recurring: pa.Table) -> pa.Table:
        wanted = recurring["phrase"].to_numpy().view(np.uint64)
        ids, out = texts["doc_id"].to_numpy(), []
        for at, _, w in words_of(texts["text"].combine_chunks(), between_spaces()) if len(wanted) else ():
            starts = _locate(w, wanted, window, phrase)
            owner = np.searchsorted(w.first, starts, "right") - 1
            out.append((windows(w.hashes, window)[starts].view(np.int64), ids[at + owner],
                        (starts - w.first[owner]).astype(np.int32)))
        found, doc_id, start = (np.concatenate([o[i] for o in out] + [np.empty(0, kind)])
                                for i, kind in enumerate((np.int64, np.int64, np.int32)))
        # of equal windows in one shard only the first can be the first of all
        by = np.lexsort((start, doc_id, found))
        later = np.zeros(len(by), bool)
        later[1:] = found[by][1:] == found[by][:-1]
        return pa.table({"window": found[by], "doc_id": doc_id[by], "start": start[by], "later": later})

    phrases = stored(phrases, "phrases")
    found = stored(dealt.groupBy("shard").cogroup(phrases.groupBy("shard"))
                   .applyInArrow(locate, "window bigint, doc_id bigint, start int, later boolean"), "windows")
    # a window has at most one such row per shard, so no key is hot here
    same = Window.partitionBy("window")
    others = (found.filter("not later").select("window", "doc_id", "start")
              .withColumn("first", F.min(F.struct("doc_id", "start")).over(same))
              .filter(F.struct("doc_id", "start") != F.col("first")))
    return (found.filter("later").select("doc_id", "start").union(others.select("doc_id", "start"))
            .groupBy("doc_id").agg(F.collect_list("start").alias("repeats")))


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All columns of ``documents``, with the kept words of ``text`` joined by one space, and
    ``n_words`` and ``n_removed`` (columns so named are replaced).

    Words are split at ASCII white space.  A word goes if a window of ``window`` words covers it
    whose words also start earlier, in a document with a smaller id or before in the same one;
    windows are judged on the texts as given.  A null text has no words and becomes an empty one;
    texts shorter than a window stay.  ``doc_id`` has to be unique; rows without one are left
    as they are.  An empty table stays empty."""
    texts = documents.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(repeated_windows(texts, window), "repeats").withColumnRenamed("doc_id", "__repeats_of")
    names = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    rows = (documents.join(found, F.col("doc_id") == F.col("__repeats_of"), "left")
            .select(F.col("text").cast("string").alias("text"), "repeats", *[F.col(f"`{c}`") for c in names]))
    schema = T.StructType([*rows.schema.fields[2:], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, w in words_of(batch.column(0), between_spaces()):
                covered = np.zeros(len(w.hashes) + 1, np.int32)
                for i, starts in enumerate(batch.column(1).slice(at, to - at)):
                    if starts.is_valid and len(starts):
                        own = starts.values.to_numpy() + w.first[i]
                        np.add.at(covered, own, 1)
                        np.add.at(covered, own + window, -1)
                gone = np.cumsum(covered[:-1]) > 0
                texts, data = [], w.data.copy()
                spaced = w.ends < w.bounds[1:][w.owners()]  # a space follows, unless the text ends
                data[w.ends[spaced]] = 0x20
                stays = np.zeros(len(data) + 1, np.int8)
                np.add.at(stays, w.starts[~gone], 1)
                after = w.ends + spaced
                np.add.at(stays, after[~gone], -1)
                stays = np.cumsum(stays[:-1], dtype=np.int8) > 0
                removed = np.concatenate(([0], np.cumsum(gone)))
                for i in range(to - at):
                    a, b = w.first[i], w.first[i + 1]
                    if a == b:
                        texts.append("")
                        continue
                    low, high = w.starts[a], w.ends[b - 1]
                    texts.append(data[low:high][stays[low:high]].tobytes().decode("utf-8", "replace").rstrip(" "))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, to - at) for c in batch.columns[2:]), pa.array(texts, pa.string()),
                     pa.array(w.counts().astype(np.int64)),
                     pa.array((removed[w.first[1:]] - removed[w.first[:-1]]).astype(np.int64))],
                    [*batch.schema.names[2:], "text", "n_words", "n_removed"])

    return rows.mapInArrow(keep, schema).select(*[F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "n_removed")],
                                                "n_words", "n_removed")
