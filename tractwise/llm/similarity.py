"""Exact near-duplicate classes by a Jaccard join over word n-grams with a token-group matrix.

1. Each document becomes a set of hashed word n-grams; documents with equal sets are one entry.
2. Of each set a short prefix in a global order (rare n-grams first, common ones last) is enough
   to meet every similar set, see :func:`_prefix_length`; a slightly longer sketch in the same
   order bounds the overlap of two sets.
3. The entries that share a prefix n-gram form its list.  Each is compared with the list's centre,
   the entry with the fewest n-grams of its own, so a list costs as many comparisons as it has
   members.  Most copies of a text are linked by this.
4. Entries of a short list that are still apart are compared with each other.
5. Long lists are partitioned into groups, one round each centre.  The token-group matrix stores the
   union of what the members of a group have or lack against its centre.  The overlap with it
   bounds the overlap with every member, and only members that pass are compared,
   see :func:`_within_groups`.

Links, groups and sets stay distributed throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.components import connected_components
from tractwise.llm.storage import stored
from tractwise.llm.words import Words, between_spaces, list_array, mix, windows, words_of

SHINGLE_WORDS = 5
PERCENT = 80
#: An n-gram in so many documents is common; of these the most frequent are sent to the executors.
COMMON_LEAST = 16
COMMON_MOST = 2_000_000
#: A similar pair is missed with a probability below 2 ** -MISS_BITS, as rare as a hash collision.
MISS_BITS = 64
#: Leading n-grams kept per document, and how many of them two similar documents share at least
#: (fewer has a probability below 2 ** -64 when four fifths of the rare ones are shared).
SKETCH = 48
SKETCH_SHARED = 11
#: Entries of a list up to this length are compared with each other, of a longer one through the matrix.
SHORT_LIST = 32
#: The set of a centre is sent to so many tasks, which share the members of its group.
CENTRE_COPIES = 32


def _sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, text by text in ascending order, and their counts.

    A text with fewer words than ``size`` has its whole sequence as its only n-gram."""
    counts = w.counts()
    owner = w.owners()
    found = windows(w.hashes, size)
    keep = owner[:len(found)] == owner[size - 1:] if len(found) else np.empty(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.array([windows(w.hashes[w.first[i]:w.first[i + 1]], int(counts[i]))[0] for i in short], np.uint64)
    full = np.maximum(counts - size + 1, 0)
    full[short] = 1
    ends = np.cumsum(full)
    values = np.empty(int(full.sum()), np.uint64)
    single = np.zeros(len(values), bool)
    single[ends[short] - 1] = True
    values[single], values[~single] = extra, found[keep]
    owner = np.repeat(np.arange(len(counts)), full)
    for e, n in zip(ends.tolist(), full.tolist()):
        if n > 1:
            values[e - n:e].sort()
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[first], np.bincount(owner[first], minlength=len(counts))


def _prefix_length(size: int, rare: int, percent: int) -> int:
    """N-grams of a set, in global order, that a similar set must share one of.

    A set with at least ``percent`` similarity lacks at most ``most = size - needed`` of them, so
    ``most + 1`` always suffice.  Rare ones come first and in random order; if there are more
    rare ones than can be lacking, k of them are all lacking with probability (most / rare) ** k."""
    most = size - -(-size * percent // 100)
    if most == 0:
        return 1
    if rare > most:
        return min(most + 1, math.ceil(MISS_BITS * math.log(2) / math.log(rare / most)))
    return most + 1


def _common(documents: DataFrame, size: int) -> np.ndarray:
    """N-grams in many documents.  Equal sets count once per slice of a task, and n-grams met only
    once in a slice are not counted, which keeps the exchange small."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, w in words_of(batch.column(0), between_spaces(), lower=True):
                values, counts = _sets(w, size)
                ends = np.cumsum(counts)
                sums = np.concatenate(([np.uint64(0)], np.cumsum(values)))
                _, once = np.unique(sums[ends] - sums[ends - counts], return_index=True)
                mask = np.zeros(len(counts), bool)
                mask[once] = True
                found, often = np.unique(values[np.repeat(mask, counts)], return_counts=True)
                found, often = found[often > 1], often[often > 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(often.astype(np.int64))], ["ngram", "n"])

    rows = (documents.select("text").mapInArrow(count, "ngram bigint, n bigint")
            .groupBy("ngram").agg(F.sum("n").alias("n")).filter(F.col("n") >= COMMON_LEAST)
            .orderBy(F.desc("n"), "ngram").limit(COMMON_MOST).select("ngram").toArrow())
    return np.sort(rows["ngram"].to_numpy().view(np.uint64))


def ngram_sketches(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document ``doc_id``, ``n_ngrams``, ``signature`` of the set, the first n-grams of it in
    global order (``sketch``), how many of these are its ``prefix``, how many of them a similar
    document ``shares`` at least, and the share of n-grams that are rare (``own``)."""
    shared = documents.sparkSession.sparkContext.broadcast(_common(documents, size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            for at, to, w in words_of(batch.column(1), between_spaces(), lower=True):
                values, counts = _sets(w, size)
                place = np.minimum(np.searchsorted(common, values), max(0, len(common) - 1))
                often = common[place] == values if len(common) else np.zeros(len(values), bool)
                signature, sketch, prefix, shares, single = [], [], [], [], []
                for e, n in zip(np.cumsum(counts).tolist(), counts.tolist()):
                    own, late = values[e - n:e], often[e - n:e]
                    rare = own[~late]
                    k = _prefix_length(n, len(rare), percent) if n else 0
                    plain = len(rare) >= SKETCH and (n - -(-n * percent // 100)) <= 0.18 * len(rare)
                    kept = max(k, SKETCH) if plain else k
                    sketch.append(rare[:kept] if len(rare) >= kept else np.concatenate((rare, own[late][:kept - len(rare)])))
                    prefix.append(k)
                    shares.append(SKETCH_SHARED if plain else 1)
                    single.append(len(rare) / max(n, 1))
                    # two 64-bit sums over the set
                    signature.append(int(own.sum()).to_bytes(8, "big") + int(mix(own ^ np.uint64(n)).sum()).to_bytes(8, "big"))
                flat = np.concatenate(sketch) if sketch else np.empty(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(counts.astype(np.int64)), pa.array(signature, pa.binary()),
                     list_array(flat.view(np.int64), np.array([len(p) for p in sketch], np.int64), pa.int64()),
                     pa.array(prefix, pa.int32()), pa.array(shares, pa.int32()), pa.array(single, pa.float32())],
                    ["doc_id", "n_ngrams", "signature", "sketch", "prefix", "shares", "own"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, n_ngrams bigint, signature binary, sketch array<bigint>, prefix int, shares int, own float")


def _ngrams_of(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``entry`` and its whole set ``ngrams`` for the documents in ``ids``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, w in words_of(batch.column(1), between_spaces(), lower=True):
                values, counts = _sets(w, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), list_array(values.view(np.int64), counts, pa.int64())],
                    ["entry", "ngrams"])

    rows = documents.join(ids.select(F.col("entry").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return rows.select("doc_id", "text").mapInArrow(cut, "entry bigint, ngrams array<bigint>")


def _verified(pairs: DataFrame, entries: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets are similar enough: sketches first, then whole sets."""
    a = entries.select(F.col("entry").alias("a"), F.col("sketch").alias("sa"), F.col("shares").alias("na"))
    b = entries.select(F.col("entry").alias("b"), F.col("sketch").alias("sb"), F.col("shares").alias("nb"))
    likely = stored(pairs.join(a, "a").join(b, "b").filter(
        F.size(F.array_intersect("sa", "sb")) >= F.least("na", "nb")).select("a", "b"), "pairs")
    sets = stored(_ngrams_of(documents, likely.select(F.col("a").alias("entry")).union(likely.select("b")), size), "sets")
    left = sets.select(F.col("entry").alias("a"), F.col("ngrams").alias("own"))
    right = sets.select(F.col("entry").alias("b"), F.col("ngrams").alias("other"))
    both = F.size(F.array_intersect("own", "other"))
    return (likely.join(right, "b").join(left, "a")
            .filter(100 * both >= percent * (F.size("own") + F.size("other") - both)).select("a", "b"))


def similar_classes(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Classes of documents linked by n-gram similarity: one row per document row with
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (smallest linked doc_id).

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` over their sets of
    ``shingle_words``-word n-grams; a shorter text has its whole word sequence as its only one.
    Words are split at ASCII white space, with A-Z lower-cased.  A null text, or one without
    words, has an empty set and is linked with nothing.  ``doc_id`` has to be unique; rows without one
    are left out.  Other columns are ignored; an empty table gives no rows.
    """
    rows = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = stored(ngram_sketches(rows, shingle_words, percent), "sketches")
    first = (cut.filter("n_ngrams > 0").groupBy("signature", "n_ngrams").agg(F.min("doc_id").alias("entry")))
    entries = stored(cut.join(first.select(F.col("entry").alias("doc_id")), "doc_id", "left_semi")
                     .withColumnRenamed("doc_id", "entry").drop("signature"), "entries")
    found = entries.select("entry", "n_ngrams", "own", F.explode(F.slice("sketch", F.lit(1), F.col("prefix"))).alias("ngram"))
    lists = (found.groupBy("ngram").agg(F.min(F.struct("own", (-F.col("n_ngrams")).alias("size"), "entry")).alias("centre"),
                                        F.count("*").alias("n"))
             .filter("n > 1").select("ngram", "n", F.col("centre.entry").alias("centre"), (-F.col("centre.size")).alias("n_centre")))
    listed = stored(found.drop("own").join(lists, "ngram"), "lists")
    pairs = (listed.filter((F.col("entry") != F.col("centre")) & _sizes_allow("n_ngrams", "n_centre", percent))
             .select(F.col("entry").alias("a"), F.col("centre").alias("b")).distinct())
    groups = connected_components(_verified(pairs, entries, rows, shingle_words, percent))
    listed = (listed.filter("n > 2").join(groups, F.col("entry") == F.col("node"), "left")
              .select("ngram", "n", "entry", "n_ngrams", "centre", F.coalesce("component", "entry").alias("class")))
    apart = _within_lists(listed.filter(F.col("n") <= SHORT_LIST), percent).union(
        _within_groups(listed.filter(F.col("n") > SHORT_LIST), rows, shingle_words, percent)).distinct()
    more = _verified(apart, entries, rows, shingle_words, percent)
    classes = connected_components(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    return (cut.select("doc_id", "n_ngrams", "signature").join(first, ["signature", "n_ngrams"], "left")
            .join(classes, F.col("entry") == F.col("node"), "left")
            .select("doc_id", F.col("n_ngrams").alias("n_shingles"),
                    F.coalesce("component", "entry", "doc_id").alias("component_id")))


def _sizes_allow(n: str, other: str, percent: int) -> F.Column:
    """Whether sets of these sizes can be similar enough."""
    return (F.col(n) * 100 >= F.col(other) * percent) & (F.col(other) * 100 >= F.col(n) * percent)


def _within_lists(listed: DataFrame, percent: int) -> DataFrame:
    """Pairs of entries that share an n-gram and are not yet in one class."""
    a = listed.select("ngram", F.col("entry").alias("a"), F.col("n_ngrams").alias("na"), F.col("class").alias("ca"))
    b = listed.select("ngram", F.col("entry").alias("b"), F.col("n_ngrams").alias("nb"), F.col("class").alias("cb"))
    return (a.join(b, "ngram").filter((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & _sizes_allow("na", "nb", percent))
            .select("a", "b").distinct())


def _within_groups(listed: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of entries round one centre, not yet in one class, that the token-group matrix cannot rule out.

    Let D(x) be the n-grams that x has and the centre lacks, or the reverse.  Similar entries a and b
    differ in at most T = (100 - percent) / percent * |a| n-grams, and these are where D(a) and D(b) differ.

    * If D(a) and D(b) share nothing, |D(a)| + |D(b)| is at most T, and both are similar to the
      centre itself: they are in one class already.
    * Otherwise the larger of D(a) and D(b) has at most T n-grams that the other lacks, and the smaller at most
      T / 2.  With the rarest of the group first, they share one among the first T + 1 and T / 2 + 1.

    The edits of most copies are their own, so these first n-grams seldom meet."""
    members = stored(listed.select("entry", "n_ngrams", "class", "centre").distinct(), "members")
    sets = stored(_ngrams_of(documents, members.select("entry").union(members.select("centre")), size), "sets")
    part = F.pmod(F.xxhash64("entry"), F.lit(CENTRE_COPIES)).cast("int")
    centres = (sets.join(members.select(F.col("centre").alias("entry")).distinct(), "entry")
               .select(F.col("entry").alias("centre"), F.col("ngrams").alias("middle"),
                       F.explode(F.sequence(F.lit(0), F.lit(CENTRE_COPIES - 1))).alias("part")))
    differing = stored(
        members.join(sets, "entry").withColumn("part", part).join(centres, ["centre", "part"])
        .select("centre", "entry", "n_ngrams", "class",
                F.concat(F.array_except("ngrams", "middle"), F.array_except("middle", "ngrams")).alias("differs")), "differing")
    tokens = differing.select("centre", "entry", F.explode("differs").alias("ngram"))
    matrix = tokens.groupBy("centre", "ngram").agg(F.count("*").alias("n")).filter("n > 1")
    # an n-gram of one member only meets nothing, but takes its place among the first
    met = (tokens.join(matrix, ["centre", "ngram"]).groupBy("centre", "entry")
           .agg(F.sort_array(F.collect_list(F.struct("n", "ngram"))).alias("shared")))
    most = F.floor(F.col("n_ngrams") * (100 - percent) / percent).cast("int")
    alone = F.size("differs") - F.size("shared")
    opened = stored(
        differing.join(met, ["centre", "entry"])
        .select("centre", "entry", "n_ngrams", "class", F.size("differs").alias("n_differs"),
                F.floor(most / 2).cast("int").alias("half"), alone.alias("alone"),
                F.posexplode(F.slice("shared", F.lit(1), F.greatest(F.lit(0), most + 1 - alone))).alias("at", "token"))
        .select("centre", F.col("token.ngram").alias("ngram"), "entry", "n_ngrams", "class", "n_differs",
                (F.col("at") + F.col("alone") <= F.col("half")).alias("early")), "opened")
    a = opened.select("centre", "ngram", F.col("entry").alias("a"), F.col("n_ngrams").alias("na"),
                      F.col("class").alias("ca"), F.col("n_differs").alias("da"))
    b = opened.filter("early").select("centre", "ngram", F.col("entry").alias("b"), F.col("n_ngrams").alias("nb"),
                                      F.col("class").alias("cb"), F.col("n_differs").alias("db"))
    return (a.join(b, ["centre", "ngram"])
            .filter((F.col("ca") != F.col("cb"))
                    & ((F.col("da") > F.col("db")) | (F.col("da") == F.col("db")) & (F.col("a") > F.col("b")))
                    & _sizes_allow("na", "nb", percent)
                    & ((F.col("da") - F.col("db")) * (100 + percent) <= (100 - percent) * (F.col("na") + F.col("nb"))))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
