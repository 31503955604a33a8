"""Source mixing against targets worked out by hand, and on odd rows."""

import re

import numpy as np
import pytest

from tractwise.llm import mixing

SCHEMA = "doc_id bigint, source string, text string, copies string, rate int"


def corpus(spark, rows):
    return spark.createDataFrame([(i, s, t, "kept out", 7) for i, s, t in rows], SCHEMA).repartition(3)


def shared(sizes, weights, wanted, most):
    """Targets by pouring: share among the sources that are not full, again and again."""
    targets, open_, left = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] and sizes[s]}, wanted
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level >= most * sizes[s]}
        if not full:
            return targets | {s: weights[s] * level for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_ -= full
    return targets


@pytest.mark.parametrize("share,most", [(1.5, 2.0), (0.3, 1.0), (5.0, 3.0)])
def test_targets_and_taken_words(spark, share, most):
    rng = np.random.default_rng(3)
    sources = ["hot"] * 400 + ["b"] * 90 + ["c"] * 60 + [None] * 50 + ["left out"] * 20 + ["no words"] * 5
    rows = [(i, s, "" if s == "no words" else " ".join(["w"] * int(rng.pareto(1.5) * 20 + 1))) for i, s in enumerate(sources)]
    rows += [(1000, "b", None), (1001, "b", " \n\t"), (1002, "c", "x " * 3000), (None, "c", "a\x0bb\x85c"), (5, "hot", "twice"), (5, "hot", "twice")]
    given = {"hot": 3.0, "b": 1.0, "c": 2.0, None: 0.5, "left out": 0.0, "no words": 9.0}
    weights = spark.createDataFrame([("c", 1.5), ("c", 0.5), *[(s, w) for s, w in given.items() if s != "c"],
                                     ("left out", None), ("left out", float("nan")), ("unknown", 4.0)], "source string, weight double")
    found = mixing.draw_copies(corpus(spark, rows), weights, share, most).collect()
    assert found[0].asDict().keys() == {"doc_id", "source", "text", "rate", "n_words", "source_words", "target_words", "copies"}
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, mixing.draw_copies(corpus(spark, rows[::-1]), weights, share, most).collect()))
    sizes = dict.fromkeys(given, 0)
    for _, s, t in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    want, taken = shared(sizes, given, share * sum(sizes.values()), most), dict.fromkeys(given, 0)
    for r in found:
        s, rate = r["source"], want[r["source"]] / max(sizes[r["source"]], 1)
        assert r["n_words"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert (r["source_words"], r["target_words"]) == (sizes[s], pytest.approx(want[s]))
        assert int(rate) <= r["copies"] <= int(np.ceil(rate - 1e-9))
        taken[s] += r["n_words"] * r["copies"]
    longest = {s: max(r["n_words"] for r in found if r["source"] == s) for s in given}
    for s in given:
        assert abs(taken[s] - want[s]) <= max(0.02 * want[s], longest[s] / 2), s


def test_copies_are_written_out(spark):
    rows = [(i, "a" if i % 3 else "b", f"text {i}") for i in range(60)]
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    docs = corpus(spark, rows)
    drawn = {r["doc_id"]: r["copies"] for r in mixing.draw_copies(docs, weights, 1.5).collect()}
    mixed = mixing.mix_sources(docs, weights, 1.5).collect()
    assert sorted((r["doc_id"], r["copy"]) for r in mixed) == sorted((i, k + 1) for i, n in drawn.items() for k in range(n))
    assert all(r["text"] == f"text {r['doc_id']}" for r in mixed)


def test_empty_tables(spark):
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mixing.mix_sources(corpus(spark, []), weights).count() == 0
    found = mixing.draw_copies(corpus(spark, [(1, "a", "b c")]), weights.limit(0)).collect()
    assert [(r["copies"], r["target_words"]) for r in found] == [(0, 0.0)]
