"""Find passages that repeat themselves, such as a phrase said over and over, and cut them to one period.

A run with period q matches itself shifted by q words, over a stretch whose least length follows from
the least length of a run.  So, document by document:

1. All word n-grams of that guaranteed length are indexed, and each occurrence is paired with the next
   one of the same n-gram.  Their distance is the lag of a diagonal.
2. A pair is a seed: its match is extended along the diagonal to both sides.  A table keeps for each lag
   how far it is covered, so that no later seed repeats an extension.
3. Longer periods guarantee longer matches, so each doubling of the period has its own n-grams, twice
   as long.  Such an n-gram is at least as long as the period, hence no occurrence within the period
   lies between a pair, and no pairs other than neighbouring ones are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractwise.llm.words import between_spaces, list_array, mix, windows, words_of

LEAST_WORDS = 24
LEAST_PERIODS = 3
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _matched(words: np.ndarray, a: int, lag: int, step: int, end: int) -> int:
    """Words from ``a`` on, going by ``step`` (1 or -1) and stopping at ``end``, that equal the ones
    ``lag`` later; compared in growing blocks."""
    done, block = 0, 32
    while (left := abs(end - a) - done) > 0:
        size = min(block, left)
        low = a + done if step > 0 else a - done - size + 1
        differ = np.flatnonzero(words[low:low + size] != words[low + lag:low + lag + size])
        if len(differ):
            return done + int(differ[0] if step > 0 else size - 1 - differ[-1])
        done, block = done + size, block * 2
    return done


def runs(words: np.ndarray, first: np.ndarray, least_words: int = LEAST_WORDS,
         least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int, int]]:
    """Runs as (text, start, length, period), for word hashes of texts that begin at ``first``."""
    if least_periods < 3:
        raise ValueError("least_periods must be 3 or more")
    size = min(max(least_words - q, (least_periods - 1) * q) for q in range(1, least_words + 1))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams, at, shortest = windows(words, size), np.arange(max(len(words) - size + 1, 0)), 1
    found, covered = [], {}
    while len(at):
        whole = owner[at] == owner[at + size - 1]
        at, grams = at[whole], grams[whole]
        keys = mix(grams + owner[at].astype(np.uint64) * _ODD)
        by = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[by][1:] == keys[by][:-1])
        a, b = at[by[same]], at[by[same + 1]]
        lags = b - a
        near = (lags >= shortest) & (lags <= size)
        a, lags = a[near], lags[near]
        by_place = np.lexsort((a, lags))
        a, lags = a[by_place], lags[by_place]
        new = np.ones(len(a), bool)  # a pair right after another one on its diagonal is covered by it
        new[1:] = (a[1:] != a[:-1] + 1) | (lags[1:] != lags[:-1])
        for begin, lag in zip(a[new].tolist(), lags[new].tolist()):
            if begin < covered.get(lag, 0):
                continue
            text = owner[begin]
            low = begin - _matched(words, begin - 1, lag, -1, int(first[text]) - 1)
            high = begin + _matched(words, begin, lag, 1, int(first[text + 1]) - lag)
            covered[lag] = high
            if high + lag - low >= max(least_words, least_periods * lag):
                found.append((int(text), low - int(first[text]), high + lag - low, lag))
        # only where both halves recur can an n-gram twice as long recur
        again = np.zeros(len(words) + 1, bool)
        again[at[by[same]]] = again[at[by[same + 1]]] = True
        hashes = np.zeros(len(words) + 1, np.uint64)
        hashes[at] = grams
        at = np.flatnonzero(again)
        at = at[again[np.minimum(at + size, len(words))]]
        grams = mix(hashes[at] * _ODD + hashes[at + size])
        shortest, size = size + 1, size * 2
    return sorted(found)


def collapse_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """All columns of ``documents``, with runs in ``text`` cut to their first period (kept words joined by
    one space), ``n_words`` (before) and ``runs``: a list of start (word number from 0), length and
    period, by start and period.  Columns so named are replaced.

    Words are split at ASCII white space.  A run is a stretch of words that repeats with a smallest
    period, at least ``least_periods`` (3 or more) times and over ``least_words`` words, and can't be
    extended.  Runs are judged on the text as given; a word goes if any run contains it after that
    run's first period.  A null text has no words and becomes an empty one.  Rows are independent, so
    repeated rows, null ids and ties give equal results; an empty table stays empty."""
    names = [c for c in documents.columns if c not in ("text", "n_words", "runs")]
    rows = documents.select(documents["text"].cast("string").alias("text"), *[documents[f"`{c}`"] for c in names])
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    schema = T.StructType([*rows.schema.fields[1:], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run))])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, w in words_of(batch.column(0), between_spaces()):
                found = np.array(runs(w.hashes, w.first, least_words, least_periods), np.int64).reshape(-1, 4)
                found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
                begin = w.first[found[:, 0]] + found[:, 1]
                gone = np.zeros(len(w.hashes) + 1, np.int32)
                np.add.at(gone, begin + found[:, 3], 1)
                np.add.at(gone, begin + found[:, 2], -1)
                values = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, to - at) for c in batch.columns[1:]), w.joined(np.cumsum(gone[:-1]) == 0).cast(pa.string()),
                     pa.array(w.counts().astype(np.int64)), list_array(values, np.bincount(found[:, 0], minlength=to - at))],
                    [*batch.schema.names[1:], "text", "n_words", "runs"])

    return rows.mapInArrow(collapse, schema).select(
        *[f"`{c}`" for c in documents.columns if c not in ("n_words", "runs")], "n_words", "runs")


def run_report(collapsed: DataFrame) -> DataFrame:
    """Digest of :func:`collapse_runs`: per document the number of runs, the run with most periods (the first,
    then the shortest period, of equal ones; nulls without runs), and SHA-256 of all runs and of the kept words."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"),
                                                    r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    top = F.col("top")
    return collapsed.withColumn("top", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"),
        top["period"].alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
