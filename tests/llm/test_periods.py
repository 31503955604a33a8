"""Periodic runs against a search of every start and period."""

import hashlib
import re

import numpy as np
import pytest

from tractwise.llm import periods

SCHEMA = "doc_id bigint, text string, runs string, n_words string, period int"


def every_run(words, least_words, least_periods):
    """Runs by the definition: for each period, maximal stretches that match themselves shifted by it."""
    found, numbers = [], np.unique(words, return_inverse=True)[1] if words else np.empty(0)
    for q in range(1, len(words) // least_periods + 1):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], numbers[:-q] == numbers[q:], [0]))))
        for start, end in edges.reshape(-1, 2).tolist():
            length, part = end + q - start, numbers[start:end + q]
            if length >= max(least_words, least_periods * q) and not any(
                    q % p == 0 and (part[p:] == part[:-p]).all() for p in range(1, q)):
                found.append((start, length, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts():
    rng = np.random.default_rng(11)
    word = lambda k: f"w{k}"
    out = [None, "", " \n", "one", "go " * 23, "go\t" * 24, "ja nein " * 11 + "ja ja", "漢字 ß " * 13, "x" * 70_000 + " y"]
    for period in (1, 2, 7, 8, 9, 15, 16, 17, 31, 32, 33, 34, 70):
        phrase = rng.integers(0, 9 if period > 8 else 900, period)
        length = 3 * period + int(rng.integers(0, period + 20))
        body = np.concatenate([rng.integers(0, 900, 13), np.resize(phrase, length), rng.integers(0, 900, 8)])
        out += [" ".join(map(word, body)), " ".join(map(word, np.resize(phrase, max(24, 3 * period)))),
                " ".join(map(word, np.resize(phrase, max(24, 3 * period) - 1)))]
    for _ in range(120):  # few different words: many short, nested and touching runs
        parts = [np.resize(rng.integers(0, 2, int(rng.integers(1, 14))), int(rng.integers(1, 60))) for _ in range(4)]
        out.append(" ".join(map(word, np.concatenate(parts))))
    inner = np.concatenate([np.resize([1, 2], 30), [3, 4, 5]])
    return [*out, " ".join(map(word, np.resize(inner, 33 * 4 + 5))), "same again " * 20, "same again " * 20]


@pytest.mark.parametrize("least_words,least_periods", [(24, 3), (6, 3), (10, 5)])
def test_runs_equal_a_full_search(spark, least_words, least_periods):
    given = texts()
    docs = spark.createDataFrame([(i, t, "kept out", None, i) for i, t in enumerate(given)], SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in periods.collapse_runs(docs, least_words, least_periods).collect()}
    assert len(found) == len(given)
    for i, text in enumerate(given):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words, least_words, least_periods)
        assert [tuple(r) for r in found[i]["runs"]] == runs, (i, text)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert found[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i]["n_words"], found[i]["period"]) == (len(words), i)


def test_empty_table(spark):
    assert periods.collapse_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_very_long_text():
    """A hundred thousand words with long periods, and one word said a hundred thousand times."""
    rng = np.random.default_rng(5)
    long = np.concatenate([rng.integers(0, 1 << 60, 1000), np.resize(rng.integers(0, 1 << 60, 30_000), 99_000)]).astype(np.uint64)
    assert periods.runs(long, np.array([0, len(long)])) == [(0, 1000, 99_000, 30_000)]
    assert periods.runs(np.full(100_000, 7, np.uint64), np.array([0, 100_000])) == [(0, 0, 100_000, 1)]


def test_report(spark):
    phrase = " ".join(f"p{k}" for k in range(10))
    given = [None, "no run here", "go " * 30 + (phrase + " ") * 4, "ja " * 24 + "x " + "no " * 24]
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id bigint, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in periods.run_report(periods.collapse_runs(docs)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    nothing = (0, None, None, None, None, digest(""))
    assert found == {0: (*nothing, digest("")), 1: (*nothing, digest("no run here")),
                     2: (2, 0, 30, 1, 30_000, digest("0,30,1\n30,40,10\n"), digest("go " + phrase)),
                     3: (2, 0, 24, 1, 24_000, digest("0,24,1\n25,24,1\n"), digest("ja x no"))}
