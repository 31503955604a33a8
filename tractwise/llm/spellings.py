"""Group spelling variants: words one edit apart, each led to a much more frequent neighbour.

1. The vocabulary is sorted and cut into ranges of equal size.  One edit leaves either the first or the
   last half of a word intact, so each word visits the few ranges that hold its first half, and those of
   a second list, sorted by the reversed words, that hold its last half.
2. A range is scanned as a sorted list: words that begin alike share the rows of their edit matrices up to
   their common prefix, so each row is worked out once for all of them, from the row before it.  Rows are
   banded (three cells hold all distances up to one), and a part of the list whose shared prefix already
   needs more than one edit is skipped.
3. Chains of forms are followed to their ends by joins that double their reach.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.storage import stored

#: Words in a range of the sorted vocabulary, and words looked up in it at once.
RANGE_WORDS, AT_ONCE = 50_000, 10_000
_PAD = 0xFFFFFFFF


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters (A-Z, a-z and U+00C0 to U+00FF) in ``text``,
    with A-Z in lower case.  A null or empty text has none."""
    found = F.regexp_extract_all(F.col("text").cast("string"), F.lit("([A-Za-zÀ-ÿ]+)"), F.lit(1))
    words = documents.select("doc_id", F.explode(found).alias("word"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"  # lower() would also change accented capitals
    return words.withColumn("word", F.when(F.col("word").rlike("[À-Þ]"), F.translate("word", capitals, capitals.lower()))
                            .otherwise(F.lower("word")))


class _Codes:
    """Words as code points in a row, each between padding: one before it and two after it."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.first = np.cumsum(self.lengths + 3) - self.lengths - 2
        self.flat = np.full(int(self.lengths.sum()) + 3 * len(words), _PAD, np.uint32)
        self.flat[np.arange(len(flat)) + 3 * owner + 1] = flat


def _shared(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """Of code points at ``i`` in ``a`` and ``j`` in ``b``, how many are equal in a row, up to ``most``."""
    out, left, k = np.zeros(len(i), np.int64), np.flatnonzero(most > 0), 0
    while len(left):
        left = left[a[i[left] + step * k] == b[j[left] + step * k]]
        k += 1
        out[left] = k
        left = left[most[left] > k]
    return out


def one_edit_pairs(listed: _Codes, wanted: _Codes, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (wanted, listed) of words exactly one edit apart that share at least the first ``kept``
    code points of the wanted word.  ``listed`` is sorted and without repeats."""
    n = len(listed.lengths)
    common = np.zeros(n, np.int64)  # with the word before
    common[1:] = _shared(listed.flat, listed.flat, listed.first[:-1], listed.first[1:],
                         np.minimum(listed.lengths[:-1], listed.lengths[1:]))
    # A state is a wanted word, a shared prefix of the list (by its first word), and the cells of its row for
    # wanted prefixes that are one shorter, as long and one longer.
    word, prefix = np.arange(len(wanted.lengths)), np.zeros(len(wanted.lengths), np.int64)
    short, equal, long = (np.full(len(word), v, np.int8) for v in (2, 0, 1))
    starts, longer, depth, out = np.zeros(1, np.int64), np.arange(n), 0, []
    while len(word) and n:
        longer = longer[listed.lengths[longer] > depth]
        following = longer[common[longer] <= depth]
        parts = np.searchsorted(np.searchsorted(starts, following, "right") - 1, np.arange(len(starts) + 1))
        count = np.diff(parts)[prefix]
        state = np.repeat(np.arange(len(word)), count)
        prefix = np.arange(len(state)) - np.repeat(np.cumsum(count) - count - parts[prefix], count)
        word, short, equal, long = word[state], short[state], equal[state], long[state]
        letter, at = listed.flat[listed.first[following[prefix]] + depth], wanted.first[word] + depth
        short = np.minimum(short + (letter != wanted.flat[at - 1]), equal + 1)
        equal = np.minimum(np.minimum(equal + (letter != wanted.flat[at]), long + 1), short + 1)
        long = np.minimum(long + (letter != wanted.flat[at + 1]), equal + 1)
        alive = np.where(depth < kept[word], equal == 0, np.minimum(np.minimum(short, equal), long) <= 1)
        word, prefix, short, equal, long = word[alive], prefix[alive], short[alive], equal[alive], long[alive]
        starts, depth = following, depth + 1
        more = wanted.lengths[word] - depth
        whole = listed.lengths[starts[prefix]] == depth
        near = whole & (((more == -1) & (short == 1)) | ((more == 0) & (equal == 1)) | ((more == 1) & (long == 1)))
        out.append((word[near], starts[prefix[near]]))
        on = more >= 0
        word, prefix, short, equal, long = word[on], prefix[on], short[on], equal[on], long[on]
    return tuple(np.concatenate([o[k] for o in out] + [np.empty(0, np.int64)]) for k in (0, 1))


def _search(backwards: bool):
    """For words that visit a range: how many of its words are near, and the most frequent of these."""

    def search(key, listed: pa.Table, visiting: pa.Table) -> pa.Table:
        listed = listed.combine_chunks().sort_by("key")
        visiting = visiting.combine_chunks()
        rank = np.empty(len(listed), np.int64)
        rank[pc.sort_indices(listed, [("n", "descending"), ("word", "ascending")]).to_numpy()] = np.arange(len(listed))
        codes, out = _Codes(_only(listed["key"])), []
        for at in range(0, len(visiting), AT_ONCE):
            wanted = _Codes(_only(visiting["key"].slice(at, AT_ONCE)))
            a, b = one_edit_pairs(codes, wanted, _kept(wanted.lengths, backwards))
            # a pair belongs to the first list if it shares the first half of its shorter word, else to the second
            half = np.minimum(wanted.lengths[a], codes.lengths[b]) // 2
            i, j = ((x.first[k] + (x.lengths[k] - 1 if backwards else 0)) for x, k in ((wanted, a), (codes, b)))
            own = (_shared(wanted.flat, codes.flat, i, j, half, -1 if backwards else 1) == half) != backwards
            a, b = a[own], b[own]
            by = np.lexsort((rank[b], a))
            found, first, count = np.unique(a[by], return_index=True, return_counts=True)
            best = listed.take(b[by][first])
            out.append(pa.table({"word": visiting["word"].take(found + at), "n_near": count, "form": best["word"], "form_n": best["n"]}))
        return pa.concat_tables(out) if out else pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                                                           "form": pa.array([], pa.string()), "form_n": pa.array([], pa.int64())})

    return search


def _only(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _kept(lengths, backwards: bool):
    """Code points that a pair of a list must share at its start, for words of these lengths."""
    return (lengths + 1) // 2 if backwards else (lengths - 1) // 2


def _near_in_list(vocabulary: DataFrame, size: int, backwards: bool) -> DataFrame:
    keyed = vocabulary.withColumn("key", F.reverse("word") if backwards else F.col("word"))
    ranges = stored(keyed.repartitionByRange(max(1, -(-size // RANGE_WORDS)), "key")
                    .withColumn("range", F.spark_partition_id()), "sorted-words")
    # one row for each range
    firsts = sorted(tuple(r) for r in ranges.groupBy("range").agg(F.min("key")).select("min(key)", "range").collect())
    keys, ids = [r[0] for r in firsts], np.array([r[1] for r in firsts], np.int32)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = [], []
            for key in batch.column("key").to_pylist():
                half = key[:_kept(len(key), backwards)]
                low.append(max(bisect_right(keys, half) - 1, 0))
                high.append(bisect_right(keys, half + "\U0010FFFF"))
            count = np.maximum(np.subtract(high, low), 0)
            rows = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count - np.array(low, np.int64), count)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([taken.column("word"), taken.column("key"), pa.array(ids[place])], ["word", "key", "range"])

    visiting = ranges.select("word", "key").mapInArrow(visit, "word string, key string, range int")
    return (ranges.groupBy("range").cogroup(visiting.groupBy("range"))
            .applyInArrow(_search(backwards), "word string, n_near bigint, form string, form_n bigint"))


def _ends(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts with its ``form``."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("via"), F.col("root").alias("next"))
        moved = stored(reached.join(further, F.col("root") == F.col("via"), "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times: float = 2.0) -> DataFrame:
    """Groups the distinct values of ``word`` (one row per occurrence) by spelling.

    Words shorter than ``least_length`` (2 or more) code points or met fewer than ``least_count`` times
    are left out, as are nulls.  Two words are near if one inserted, deleted or replaced code point turns
    one into the other.  Returned per word: ``n``, its occurrences; ``n_near``, its near words; ``form``, the most
    frequent near word (of equally frequent ones the first in code-point order), and its ``form_n``, both null
    unless ``form_n`` is at least ``times`` ``n``; ``root``, the last word met on following forms, or the word
    itself.  ``times`` must exceed 1, so that chains end.  An empty table gives an empty one."""
    if times <= 1 or least_length < 2:
        raise ValueError("times must exceed 1 and least_length be 2 or more")
    vocabulary = stored(words.groupBy("word").agg(F.count("*").alias("n"))
                        .filter((F.length("word") >= least_length) & (F.col("n") >= least_count)), "vocabulary")
    size = vocabulary.count()
    near = _near_in_list(vocabulary, size, False).union(_near_in_list(vocabulary, size, True))
    best = F.min(F.struct(-F.col("form_n"), "form", "form_n"))
    near = near.groupBy(F.col("word").alias("near_of")).agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    leads = F.col("best.form_n") >= times * F.col("n")
    joined = stored(vocabulary.join(near, F.col("word") == F.col("near_of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"),
        F.when(leads, F.col("best.form_n")).alias("form_n")), "forms")
    roots = _ends(joined.filter("form is not null")).withColumnRenamed("word", "variant")
    return joined.join(roots, F.col("word") == F.col("variant"), "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
