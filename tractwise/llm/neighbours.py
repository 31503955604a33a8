"""Nearest neighbours by cosine through multiprobe p-stable hashing.

Unit vectors are projected on random Gaussian directions and each projection is cut into steps,
which gives every vector one bucket per table.  A query visits buckets in the order of their
estimated success: the probability that a neighbour at the expected distance lies there, given
how far the query is from each border.  It goes on until these add up to the wanted success of a
table.  Vectors met in any table are ranked by their exact distance.  A query that meets too few is
compared with all vectors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.llm.storage import stored

TABLES = 3
#: Wanted chance, per table, that a neighbour lies in a visited bucket.
SUCCESS = 0.9
#: Distinct vectors looked at to learn the distance of a neighbour, and the share of them whose
#: neighbours lie within it.
SAMPLE = 2_000
WITHIN = 0.9
#: Vectors that a bucket should hold, and how many go to one task at most.
BUCKET_ROWS = 200
TASK_ROWS = 20_000
_STEPS = (-1, 0, 1)


@dataclass
class Hashing:
    """Directions and offsets of every table, the step width and a neighbour's spread."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float
    spread: float

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in steps: tables x vectors x directions."""
        return np.einsum("nd,tdk->tnk", vectors, self.directions) / self.width + self.offsets[:, None, :]


def _hashing(sample: np.ndarray, rows: int, k_neighbours: int, seed: int = 11) -> Hashing:
    rng = np.random.default_rng(seed)
    near = sample[:200] @ sample.T
    near = np.sort(near, axis=1)[:, ::-1][:, min(k_neighbours, sample.shape[0] - 1)]
    distance = math.sqrt(max(1e-6, 2 - 2 * float(np.quantile(near, 1 - WITHIN))))
    # few vectors share one bucket, so all of them are compared
    count = max(0, round(math.log(max(1, rows / BUCKET_ROWS), 3)))
    # a neighbour's projections differ by a normal amount with this deviation
    return Hashing(rng.normal(size=(TABLES, sample.shape[1], count)), rng.uniform(0, 1, (TABLES, count)),
                   3 * distance, distance)


def _normal(x: np.ndarray) -> np.ndarray:
    """Distribution function of the normal law (within 1e-4)."""
    return 1 / (1 + np.exp(-np.clip(x * (1.5976 + 0.070566 * x * x), -60, 60)))


def _probes(place: np.ndarray, hashing: Hashing) -> tuple[np.ndarray, np.ndarray]:
    """Buckets to visit for queries of one table: index of the query, bucket coordinates."""
    cell = np.floor(place)
    inside, scale = place - cell, hashing.width / hashing.spread
    chance = np.stack([_normal((s + 1 - inside) * scale) - _normal((s - inside) * scale) for s in _STEPS], axis=2)
    moves = np.array(list(itertools.product(range(len(_STEPS)), repeat=place.shape[1])), int)
    queries, cells = [], []
    for i in range(len(place)):
        success = np.prod(chance[i][np.arange(place.shape[1]), moves], axis=1)
        order = np.argsort(-success, kind="stable")
        enough = int(np.searchsorted(np.cumsum(success[order]), SUCCESS)) + 1
        chosen = moves[order[:enough]]
        queries.append(np.full(len(chosen), i))
        cells.append(cell[i] + np.array(_STEPS)[chosen])
    return np.concatenate(queries), np.concatenate(cells)


def _keys(table: int, cells: np.ndarray) -> np.ndarray:
    """One number per bucket (two buckets that share one are merely searched together)."""
    key = np.full(len(cells), table + 1, np.int64)
    for k in range(cells.shape[1]):
        key = key * np.int64(1_000_003) + cells[:, k].astype(np.int64)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _bucketed(vectors: DataFrame, hashing: Hashing, probe: bool) -> DataFrame:
    """Every vector with its bucket per table, or with all buckets that it visits."""
    shared = vectors.sparkSession.sparkContext.broadcast(hashing)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                own = _matrix(part.column(1))
                own /= np.linalg.norm(own, axis=1, keepdims=True)
                for table, found in enumerate(shared.value.places(own)):
                    rows, cells = (_probes(found, shared.value) if probe
                                   else (np.arange(len(own)), np.floor(found)))
                    taken = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(_keys(table, cells)), *taken.columns],
                                                     ["bucket", "entry", "vector"])

    return vectors.select("entry", "vector").mapInArrow(place, "bucket bigint, entry bigint, vector array<float>")


def _nearest_in_bucket(most: int):
    def search(key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({"query": pa.array([], pa.int64()), "entry": pa.array([], pa.int64()),
                          "near": pa.array([], pa.float64())})
        if not queries.num_rows or not rows.num_rows:
            return empty
        q, v = (_matrix(t["vector"].combine_chunks()) for t in (queries, rows))
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        q /= np.linalg.norm(q, axis=1, keepdims=True)
        q_ids, ids = queries["entry"].to_numpy(), rows["entry"].to_numpy()
        out, lowest = [], max(0, len(v) - most)
        for at in range(0, len(q), 256):
            near = q[at:at + 256] @ v.T
            least = np.partition(near, lowest, axis=1)[:, lowest, None]
            i, j = np.nonzero(near >= least - 1e-9)  # with all that tie
            out.append((q_ids[at + i], ids[j], near[i, j]))  # the products themselves would fill the memory
        return pa.table(dict(zip(("query", "entry", "near"), map(np.concatenate, zip(*out)))))

    return search


def _compared_with_all(queries: DataFrame, base: DataFrame, n_queries: int, n_base: int, most: int) -> DataFrame:
    """The nearest vectors of each query among all, found block by block."""
    query_blocks, blocks = (math.ceil(max(1, n) / TASK_ROWS) for n in (n_queries, n_base))
    own, block = F.pmod(F.xxhash64("entry"), F.lit(query_blocks)), F.pmod(F.xxhash64("entry"), F.lit(blocks))
    queries = queries.select(own.cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                             "entry", "vector")
    base = base.select(F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("own"), block.cast("int").alias("block"),
                       "entry", "vector")
    return (queries.groupBy("own", "block").cogroup(base.groupBy("own", "block"))
            .applyInArrow(_nearest_in_bucket(most), "query bigint, entry bigint, near double"))


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest found rows of each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (cosine in double precision), nearest first, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding`` (arrays of one length); ``is_query`` is a condition
    on ``vec_id``.  A query is never its own neighbour.  Rows whose id or vector is null, whose
    vector is empty, zero or holds null or non-finite values, or has another length than most, take
    no part.  Equal vectors are searched once: of each, the k + 1 smallest ids can be results.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                          F.col("embedding").cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
                       & F.exists("vector", lambda x: x != 0))
    digest = F.xxhash64("vector")
    lengths = (rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("count"), F.approx_count_distinct(digest).alias("distinct"))
               .orderBy(F.desc("count"), "n").limit(1).collect())
    size, total = (lengths[0]["n"], lengths[0]["distinct"]) if lengths else (1, 0)
    rows = rows.filter(F.size("vector") == size)
    order = Window.partitionBy("vector").orderBy("vec_id")
    ids = rows.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
    distinct = ids.groupBy("vector").agg(F.min("vec_id").alias("entry"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.filter(is_query)
    queries = asked.groupBy("vector").agg(F.min("vec_id").alias("entry"))
    # copies would make neighbours look nearer than the distinct vectors of the index are
    lowest = rows.select(digest.alias("digest")).distinct().orderBy("digest").limit(SAMPLE).agg(F.max("digest")).first()[0]
    sample = rows.filter(digest <= F.lit(lowest)).select("vector").distinct().orderBy(digest).toArrow()
    unit = _matrix(sample["vector"].combine_chunks()) if sample.num_rows else np.ones((1, size))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hashing = _hashing(unit, total, k)

    base, probes = _bucketed(distinct, hashing, probe=False), _bucketed(queries, hashing, probe=True)
    # a full bucket is dealt to several tasks, and its queries visit all of them
    parts = base.groupBy("bucket").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("parts"))
    base = base.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("entry"), F.col("parts")).cast("int"))
    probes = probes.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["bucket", "part", "entry", "vector"]
    found = (probes.select(columns).groupBy("bucket", "part").cogroup(base.select(columns).groupBy("bucket", "part"))
             .applyInArrow(_nearest_in_bucket(k + 1), "query bigint, entry bigint, near double")
             # the products of one pair can differ in the last digit between buckets
             .groupBy("query", "entry").agg(F.max("near").alias("near")))

    def nearest(met: DataFrame) -> DataFrame:
        placed = met.withColumn("n", F.rank().over(Window.partitionBy("query").orderBy(F.desc(F.round("near", 9)))))
        return placed.filter(F.col("n") <= k + 1).select("query", "entry")

    found = stored(nearest(found), "neighbours")
    # a query meets itself, so k neighbours are k + 1 rows
    rows_met = (found.join(distinct.select("entry", F.size("ids").alias("rows")), "entry")
                .groupBy(F.col("query").alias("entry")).agg(F.sum("rows").alias("rows")))
    short = stored(queries.join(rows_met, "entry", "left").filter(F.coalesce("rows", F.lit(0)) <= k)
                   .select("entry", "vector"), "short")
    n_short = short.count()
    if n_short:
        every = _compared_with_all(short, distinct, n_short, total, k + 1)
        found = found.join(short.select(F.col("entry").alias("query")), "query", "left_anti").union(nearest(every))

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                           F.lit(0.0), lambda s, x: s + x)

    scored = (found.join(queries.select(F.col("entry").alias("query"), F.col("vector").alias("asked")), "query")
              .join(distinct, "entry")
              .select("query", "ids", (dot("asked", "vector") / F.sqrt(dot("asked", "asked")) / F.sqrt(dot("vector", "vector"))).alias("score")))
    names = asked.join(queries, "vector").select(F.col("vec_id").alias("query_id"), F.col("entry").alias("query"))
    ranked = (names.join(scored, "query").select("query_id", "score", F.explode("ids").alias("vec_id"))
              .filter(F.col("vec_id") != F.col("query_id")))
    by = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (ranked.withColumn("rank", F.row_number().over(by)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
