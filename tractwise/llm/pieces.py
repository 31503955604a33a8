"""SentencePiece encoding and decoding with a relational lattice.

A piece never spans two neighbouring characters that stand side by side in no piece, so texts are
cut there (before spaces, for example) and each distinct word is encoded once for the whole corpus:

1. explode all substrings of a word up to the longest piece and join them to the piece table;
   the matches are the edges of the word's lattice;
2. group the edges by word, best score first;
3. fold them with ``aggregate``: the state is the set of borders that still stand, and an edge that
   joins two neighbouring pieces takes out the border between them.

For a unigram model the fold would keep the best path to each place (Viterbi).  A byte-pair model
is defined by its order of merges and not by a best path, hence the fold over merges.  One pass is
enough, as such a model scores every piece below the two that it is made of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.storage import stored
from tractwise.llm.words import Words, buffers, list_array, slices

#: The borders of a word are bits of one number; longer words go to the SentencePiece library.
LONGEST_WORD = 60
SHARD_CHARS = 24_000_000
#: Distinct words whose lattices one task holds.
TASK_WORDS = 20_000
_SPACE = 0x20


def piece_table(spark: SparkSession, model_path: str) -> DataFrame:
    """``piece``, ``id`` and ``rank`` (0: best score) of the model's ordinary pieces (a space reads as a space)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    found = [(model.id_to_piece(i).replace("\u2581", " "), i, float(model.get_score(i))) for i in range(model.vocab_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ranks = {score: rank for rank, score in enumerate(sorted({score for _, _, score in found}, reverse=True))}
    return spark.createDataFrame([(piece, i, ranks[score]) for piece, i, score in found], "piece string, id int, rank bigint")


def _neighbours(spelled: np.ndarray) -> np.ndarray:
    """Table of the byte pairs that stand side by side in some piece or character."""
    table = np.zeros((256, 256), bool)
    table[:, 0x80:0xC0] = True  # within a character
    for piece in spelled:
        data = np.frombuffer(piece, np.uint8)
        table[data[:-1], data[1:]] = True
    return table


def _cut(data: np.ndarray, bounds: np.ndarray, neighbours: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of a run of texts and the number per text.  Each text gets the leading space that the
    model expects."""
    full = np.flatnonzero(np.diff(bounds))
    data = np.insert(data, bounds[full], _SPACE)
    sizes = np.diff(bounds) + (np.diff(bounds) > 0)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    begins = np.zeros(len(data), bool)
    begins[1:] = ~neighbours[data[:-1], data[1:]]
    begins[bounds[:-1][sizes > 0]] = True
    starts = np.flatnonzero(begins)
    words = Words.cut(data, starts, np.append(starts[1:], len(data)) if len(starts) else starts)
    return words, np.diff(np.searchsorted(starts, bounds))


def encode_words(words: DataFrame, model_path: str) -> DataFrame:
    """``ids`` of each distinct ``word`` by the lattice."""
    spark = words.sparkSession
    pieces = piece_table(spark, model_path)
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    # the edges of a word are made and grouped in one task, in tasks that fit in memory
    tasks = max(1, -(-words.count() // TASK_WORDS))
    short = words.filter(F.length("word") <= LONGEST_WORD).repartition(tasks, "word")
    # an edge is one number of rank, start, size and id, so that sorting puts the best and leftmost first
    edges = (short.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("word") - 1)))
             .withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("start")))))
             .withColumn("piece", F.expr("substring(word, start + 1, size)"))
             # the piece table is as large as the model's vocabulary, whatever the corpus
             .join(F.broadcast(pieces), "piece", "left").filter("id is not null or size = 1")
             .select("word", F.expr("shiftleft(coalesce(rank, 0L), 40) | shiftleft(start * 64L + size, 28) | coalesce(id, 0)").alias("edge")))
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    # bit i of the state is the border before character i; an edge over two neighbouring pieces removes the one between them
    size, start = "cast(shiftright(e, 28) & 63 as int)", "cast(shiftright(e, 34) & 63 as int)"
    ends, whole_edge = f"shiftleft(shiftleft(1L, {size}) + 1, {start})", f"shiftleft(shiftleft(2L, {size}) - 1, {start})"
    # a piece that stands in the end has both borders and none between; a character without a piece gives its bytes
    placed = lattice.select("word", F.expr(f"""sort_array(aggregate(edges, shiftleft(2L, length(word)) - 1,
        (state, e) -> if(bit_count(state & {whole_edge}) = 3 and (state & {ends}) = {ends}, state & ~{whole_edge} | {ends}, state),
        state -> transform(filter(edges, e -> (state & {whole_edge}) = {ends}), e -> e & 1099511627775)))""").alias("placed"))
    ids = F.expr("""
        if(exists(placed, p -> (p & 268435455) = 0),
           flatten(transform(placed, p -> if((p & 268435455) > 0, array(cast(p & 268435455 as int)),
               transform(sequence(1, octet_length(substring(word, cast(shiftright(p, 34) as int) + 1, 1))), i -> 3 + cast(conv(
                   substring(hex(substring(word, cast(shiftright(p, 34) as int) + 1, 1)), 2 * i - 1, 2), 16, 10) as int))))),
           transform(placed, p -> cast(p & 268435455 as int)))""")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        marker = model.encode("a\n")[:-1]
        for batch in batches:
            texts = batch.column(0).to_pylist()
            # after a line end the model adds no space of its own
            found = [model.encode("a\n" + t)[len(marker) + 1:] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["word", "ids"])

    long = words.filter(F.length("word") > LONGEST_WORD).mapInArrow(whole, "word string, ids array<int>")
    return placed.select("word", ids.alias("ids")).union(long)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each ``shard`` in a compressed block: together, texts take about half the space that they take one by one."""
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        rows = batch.select(["doc_id", "text"]).take(pa.array(np.argsort(shard, kind="stable")))
        shards, counts = np.unique(shard, return_counts=True)
        blocks = []
        for end, count in zip(np.cumsum(counts).tolist(), counts.tolist()):
            block = pa.BufferOutputStream()
            with pa.ipc.new_stream(block, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(rows.slice(end - count, count))
            blocks.append(block.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(blocks, pa.binary())], ["shard", "block"])


def _unpacked(blocks: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks])


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, the piece ``ids`` of the whole text and the text ``decoded`` from them.

    A null text gives null for both, an empty one no ids.  Repeated rows are answered one by one;
    an empty table stays empty; other columns are ignored.  Control characters, emoji and anything else without a
    piece are spelled as bytes, so decoding gives back the very text."""
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_CHARS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)).cast("int"))

    table = _piece_bytes(model_path)
    neighbours = _neighbours(table)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = batch.column(0).to_numpy()
            data, offsets = buffers(batch.column(1))
            for at, to in slices(offsets):
                words, counts = _cut(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], neighbours)
                owner = np.repeat(shard[at:to], counts)
                _, first = np.unique(words.hashes + owner.astype(np.uint64), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words.word(i) for i in first.tolist()], pa.string()), pa.array(words.hashes[first].view(np.int64)),
                     pa.array(owner[first])], ["word", "hash", "shard"])

    found = stored(dealt.select("shard", "text").mapInArrow(distinct, "word string, hash bigint, shard int")
                   .groupBy("word").agg(F.first("hash").alias("hash"), F.collect_set("shard").alias("shards")), "words")
    # texts are put together from hashes and ids alone, so no word is written again
    encoded = stored(encode_words(found.select("word"), model_path).join(found, "word").select("hash", "ids", "shards"), "encoded")
    encoded = encoded.select("hash", "ids", F.explode("shards").alias("shard"))

    def assemble(key, packed: pa.Table, known: pa.Table) -> pa.Table:
        if not packed.num_rows:
            return pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())]).empty_table()
        texts = _unpacked(packed["block"])
        hashes = known["hash"].to_numpy().view(np.uint64)
        lists = known["ids"].combine_chunks()
        flat, count = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        begin = np.cumsum(count) - count
        by = np.argsort(hashes)
        hashes = hashes[by]
        data, offsets = buffers(texts["text"])
        out_ids, out_texts, lengths = [], [], []
        for at, to in slices(offsets):
            words, counts = _cut(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], neighbours)
            place = by[np.searchsorted(hashes, words.hashes)] if len(by) else np.empty(0, np.int64)
            n = count[place]
            before = np.concatenate(([0], np.cumsum(n)))
            ids = flat[np.repeat(begin[place] - before[:-1], n) + np.arange(before[-1])]
            ends = before[np.concatenate(([0], np.cumsum(counts)))]
            out_ids.append(ids)
            lengths.append(np.diff(ends))
            spelled = table[ids]
            out_texts += [b"".join(spelled[a:b].tolist())[1:].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
        ids = list_array(np.concatenate(out_ids) if out_ids else np.empty(0, np.int32),
                         np.concatenate(lengths) if lengths else np.empty(0, np.int64), pa.int32())
        return pa.table({"doc_id": texts["doc_id"], "ids": ids, "decoded": pa.array(out_texts, pa.string())})

    texts = dealt.filter(F.col("text").isNotNull()).mapInArrow(_packed, "shard int, block binary")
    done = (texts.groupBy("shard").cogroup(encoded.groupBy("shard"))
            .applyInArrow(assemble, "doc_id bigint, ids array<int>, decoded string"))
    return done.union(rows.filter(F.col("text").isNull()).select(
        "doc_id", F.lit(None).cast("array<int>"), F.lit(None).cast("string")))


def _piece_bytes(model_path: str) -> np.ndarray:
    """The bytes that each id spells."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    out = np.empty(model.vocab_size(), object)
    for i in range(len(out)):
        piece = model.id_to_piece(i)
        out[i] = (bytes([int(piece[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                  else piece.replace("\u2581", " ").encode())
    return out
