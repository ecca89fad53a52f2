"""The corpus operators applied to whole tables, one function of (spark, folder) each.

Results carry ids, sizes and digests instead of the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    alignment,
    archive,
    digest,
    language_id,
    language_model,
    licenses,
    mixing,
    neighbours,
    packing,
    sharding,
    simhash,
)
from starloom.llm.common import fold
from starloom.sources.tables import read_table


def balanced_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("same_text"))
    placed = sharding.balanced_shards(docs, "doc_id", "same_text", "size", shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document when sources weigh 1, 2, 3 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.words("text").alias("size"))
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every tokenised document lies in training sequences of 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(pieces, ["doc_id", "start"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their SimHash over four-word shingles and the group of their near copies."""
    found = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they survive the loss of a third of the text."""
    return digest.edit_robustness(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four folds in five."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(fold("doc_id", 5), F.lit(0)) == 0)
    samples = language_id.language_samples(docs.filter(~F.col("held_out")))
    return language_id.with_language(docs, samples, keep=["doc_id", "held_out"])


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice found in the documents, with its place and how much of it is there."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, read back and merged into one history by URL."""
    archives = archive.write_archives(read_table(spark, folder, "pages"), archive.archive_folder(spark))
    return archive.capture_history(archive.read_captures(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model learned from six folds in seven."""
    docs = read_table(spark, folder, "documents").withColumn("_train", F.coalesce(fold("doc_id", 7), F.lit(0)) != 2)
    scored = language_model.score_documents(docs, "_train")
    held_out = F.coalesce(fold("doc_id", 7), F.lit(0)) == 2
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary meet in every document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    byte_level, pieces = (os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.aligned_documents(read_table(spark, folder, "documents"), byte_level, pieces)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
