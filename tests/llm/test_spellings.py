"""Spelling variants against a comparison of all pairs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractwise.llm import spellings


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def grouped(counts, least_length, least_count, times):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    found = {w: [x for x in words if abs(len(x) - len(w)) < 2 and near(w, x)] for w in words}
    form = {}
    for w, others in found.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best is not None and words[best] >= times * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (words[w], len(found[w]), form[w], words.get(form[w]), root)
    return out


def invented(seed, size, letters, longest):
    """Made-up words with many near ones, and how often each occurs."""
    rng = np.random.default_rng(seed)
    words = {"".join(rng.choice(list(letters), int(rng.integers(1, longest)))) for _ in range(size)}
    words |= {w[:k] + w[k + 1:] for w in list(words)[::5] for k in range(0, len(w), 3)} | {"a" * k for k in range(1, 12)}
    words |= {"a" * 5000, "a" * 4999, "b" * 4999 + "a", "𝒳" * 6, "𝒳" * 5 + "ÿ", "￿" * 6, "x" * 5 + "𝒳"}
    return {w: int(n) for w, n in zip(sorted(words - {""}), (rng.pareto(0.7, len(words)) + 1).clip(max=60))}


@pytest.mark.parametrize("letters,longest,limits", [("ab", 10, (5, 3, 2.0)), ("abcdeß", 8, (2, 1, 1.5)), ("aé", 13, (6, 2, 3.0))])
@pytest.mark.parametrize("size", [40, 50_000])
def test_variants_equal_all_pairs(spark, monkeypatch, letters, longest, limits, size):
    monkeypatch.setattr(spellings, "RANGE_WORDS", size)
    counts = invented(len(letters), 500, letters, longest)
    rows = spark.createDataFrame([*counts.items(), (None, 9)], "word string, k int").select("word", F.explode(F.sequence(F.lit(1), "k")).alias("n"))
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spellings.spelling_variants(rows, *limits).collect()}
    assert found == grouped(counts, *limits)


def test_letter_runs_lower_only_ascii_capitals(spark):
    texts = [None, "", "12 ,;", "Hello WORLD", "ÀB×ÿ-ŒUVRE İSTANBUL Kelvin", "a" * 70_000, "Hello WORLD"]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [(i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, spellings.letter_runs(docs).collect())) == sorted(want)


def test_empty_vocabulary(spark):
    for words in ([], [("once",), (None,)]):
        assert spellings.spelling_variants(spark.createDataFrame(words, "word string")).collect() == []
