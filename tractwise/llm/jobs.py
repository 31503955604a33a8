"""Training-data jobs over the tables of a folder: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import (
    decontamination,
    licences,
    mixing,
    neighbours,
    pieces,
    privacy,
    quality,
    repeats,
    secrets,
    similarity,
    token_files,
)
from tractwise.operators.keys import assign_surrogate_keys
from tractwise.session import new_run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = decontamination.find_benchmark_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return decontamination.contamination_report(found)


def _held_out(doc_id) -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learnt from two thirds of the labels; the rest is held out."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").filter(~_held_out("doc_id"))
    scored = quality.score(documents.select("doc_id", "text"), quality.fit(documents, labels))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back and give each document's place,
    length and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer)
    return token_files.token_digests(spark, path)




def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents linked by 85 percent similarity of their 4-word n-grams."""
    return similarity.similar_classes(_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier text holds their passage, and a digest
    of the words kept."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_surrogates(spark: SparkSession, tables_dir: str, key: str = "tractwise") -> DataFrame:
    """All documents with personal data replaced by keyed surrogates."""
    return privacy.replace_personal_data(_table(spark, tables_dir, "documents"), key)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with their family."""
    return licences.find_licences(_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents, each with the forest's probability."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"), secrets.fit(spark))


def sentence_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(_table(spark, tables_dir, "documents"), model)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a corpus half as large again takes from each document, with its sources weighted
    3, 1, 2 in turn by name."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sources = documents.select(F.col("source").isNull().alias("unnamed"), "source").distinct()
    weights = assign_surrogate_keys(sources, ["unnamed", "source"], "place", start=0).select(
        "source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("place") % 3 + 1).cast("int")).alias("weight"))
    return mixing.draw_copies(documents, weights, share=1.5, most_copies=2.0).select(
        "doc_id", F.col("n_words").alias("size"), F.col("source_words").alias("source_size"),
        F.col("target_words").alias("target"), (F.col("n_words") * F.col("copies")).alias("taken"))
