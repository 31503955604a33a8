"""Mix sources to target weights: repeat or thin out each source's documents.

1. Words are summed per source.  Each source's target is its share by weight of the words wanted;
   targets stop at a number of repetitions, and what they leave is shared again by weight.
2. Target over size is the source's repetition rate.  A document is taken floor(rate) times, and
   once more if a hash of it falls below the rest of the rate.
3. That last draw is made with several seeds at once, and each source keeps the seed whose words
   come nearest to its target, so that a few long documents do not spoil it.

Only sums over sources leave the documents: texts are read in place and never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.storage import stored

#: Draws tried for each source.
SEEDS = 32
_STEPS = 1 << 40
_ADDED = ("n_words", "source_words", "target_words", "copies")


def word_count(text: str) -> Column:
    """Words of a text column, split at ASCII white space; none if it is null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _identity() -> Column:
    return F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string"))


def _copies(rate: Column, identity: Column, seed: Column) -> Column:
    draw = F.pmod(F.xxhash64(identity, seed), F.lit(_STEPS)) / _STEPS
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")


def source_targets(sizes: DataFrame, wanted: float, most_copies: float) -> DataFrame:
    """``sizes`` (source, source_words, weight) with ``target_words``: ``wanted`` words shared by
    weight, none above ``most_copies`` times the source's size.

    Each round finds the sources that their share would overfill and shares the rest among the
    others, until no further source is overfilled; one row of sums a round reaches this program."""
    limit, share = F.col("source_words") * float(most_copies), F.col("weight")
    level, full = 0.0, -1
    while True:
        over = limit <= share * level
        n, taken, weight = sizes.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, share))).first()
        if n == full or not weight:
            break
        full, level = n, (wanted - (taken or 0.0)) / weight
    target = F.least(limit, share * level) if full >= 0 else F.lit(0.0)
    return sizes.withColumn("target_words", target)


def draw_copies(documents: DataFrame, weights: DataFrame, share: float = 1.0, most_copies: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and ``weight``.
    The mix wants ``share`` times the words of all documents.  Returned are all columns of
    ``documents`` with ``n_words``, ``source_words``, ``target_words`` (of the source) and ``copies``
    (columns so named are replaced); no document has more than ``most_copies`` copies, rounded up.

    A null source is a source like any other.  Weights given twice for a source are added; a source
    without a weight, or with one that is null, not a number or below zero, is left out of the mix
    (no copies), as is a source without words.  A null or empty text has no words and is drawn like
    any other of its source.  Rows equal in id and text are drawn alike.  An empty table stays empty."""
    given = F.col("weight").cast("double")
    known = (weights.groupBy("source").agg(F.sum(F.when((given > 0) & (given < math.inf), given)).alias("weight"))
             .withColumnRenamed("source", "__source"))
    sized = stored(documents.select("source", word_count("text").alias("n_words"), _identity().alias("identity")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("n_words").alias("source_words"))
    sizes = stored(sizes.join(known, F.col("source").eqNullSafe(F.col("__source")), "left")
                   .select("source", "source_words", F.coalesce("weight", F.lit(0.0)).alias("weight")), "sources")
    words = sizes.agg(F.sum("source_words")).first()[0] or 0
    rates = source_targets(sizes, words * share, most_copies).select(
        F.col("source").alias("__source"), "source_words", "target_words",
        F.when(F.col("source_words") > 0, F.col("target_words") / F.col("source_words")).otherwise(0.0).alias("rate"))

    same = F.col("source").eqNullSafe(F.col("__source"))
    tried = [F.sum(F.col("n_words") * _copies(F.col("rate"), F.col("identity"), F.lit(k))).alias(f"taken_{k}") for k in range(SEEDS)]
    drawn = sized.join(rates, same).groupBy("__source", "source_words", "target_words", "rate").agg(*tried)
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target_words")), F.lit(k).alias("seed"))
                                    for k in range(SEEDS)]))["seed"]
    plan = stored(drawn.select("__source", "source_words", "target_words", F.col("rate").alias("__rate"), nearest.alias("__seed")), "rates")

    kept = [F.col(f"`{c}`") for c in documents.columns if c not in _ADDED]
    return documents.select(*kept).join(plan, same).select(
        *kept, word_count("text").alias("n_words"), "source_words", "target_words",
        _copies(F.col("__rate"), _identity(), F.col("__seed")).alias("copies"))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.0, most_copies: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as often as :func:`draw_copies` takes it, with all its
    columns and ``copy``, numbered from 1 (a column so named is replaced)."""
    drawn = draw_copies(documents.drop("copy"), weights, share, most_copies).filter("copies > 0")
    names = [c for c in documents.columns if c not in (*_ADDED, "copy")]
    return drawn.select(*[F.col(f"`{c}`") for c in names], F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
