"""Near-duplicate classes of one large, widely spread group of copies, against brute force."""

import numpy as np
import pytest

from tractwise.llm import similarity


def _spread_copies(seed, count):
    """Copies of one text, made up for the test: words replaced, cut or inserted, some edits common to many."""
    rng = np.random.default_rng(seed)
    base = [f"w{k}" for k in rng.integers(0, 3000, 130)]
    texts = []
    for i in range(count):
        words = list(base)
        for at in rng.choice(130, rng.integers(1, 9), replace=False):
            words[at] = f"common{at}" if rng.random() < 0.5 else f"own{i}x{at}"
        if rng.random() < 0.3:
            words = words[:rng.integers(90, 130)]
        if rng.random() < 0.3:
            words[40:40] = [f"inserted{k}" for k in range(rng.integers(1, 15))]
        texts.append(" ".join(words))
    return texts


def _classes(texts, size, percent):
    sets = [{tuple(w[k:k + size]) for k in range(len(w) - size + 1)} for w in map(str.split, texts)]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 100 * both >= percent * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("seed", [1, 2])
def test_one_large_group_equals_brute_force(spark, seed):
    texts = _spread_copies(seed, 400)
    want = _classes(texts, 4, 85)
    assert 20 < len(set(want)) < 380  # both links and strangers within the group
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = {r["doc_id"]: r["component_id"] for r in similarity.similar_classes(rows, 4, 85).collect()}
    assert [found[i] for i in range(len(texts))] == want
