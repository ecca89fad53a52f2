"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that the step
before kept and the folder of tables, and returns documents with the same columns; the last
returns packed token sequences. ``run`` applies them to the ``documents`` table and writes
what each step keeps to the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language_id, mixing, packing, quality, simhash
from starloom.llm.common import saved
from starloom.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike text in their language."""
    rows = docs.select(F.struct("*").alias("row"), "text", "lang")
    return quality.with_quality(rows, quality.fit_quality(docs), keep=["row"]).filter("kept").select("row.*")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language from its text; drop documents without any.

    Where no document tells its language there is nothing to learn from, and all with letters stay as they are.
    """
    samples = language_id.language_samples(docs)
    if not samples:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    known = language_id.with_language(rows, samples, keep=["row"])
    known = known.filter(F.col("lang_pred") != language_id.UNKNOWN)
    return known.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if it is repeated.

    Documents with null ids come after all others in their group, in order of a hash of their text.
    """
    key = ["unnamed", "id", "digest"]
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                       F.xxhash64("text").alias("digest"))
    groups = simhash.near_duplicate_groups(rows.select(F.struct(*key).alias("ident"), F.col("row.text").alias("text")), doc_id="ident")
    leaders = groups.filter("ident = component_id").select("ident.*").distinct()
    # Plain columns as keys: the join's partitioning then serves the removal of repeated rows, so texts are shuffled once.
    return rows.join(leaders, key).dropDuplicates(key).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until every source has its share of words; equal rows are treated alike."""
    key = F.xxhash64("doc_id", "source", "text")
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "source", mixing.words("text").alias("size"))
    mixed = mixing.with_copies(rows, mixing.copy_limits(rows, doc_id="key"), doc_id="key").filter("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The workers have run the stages before and still hold their memory, so they remember fewer words here.
    return packing.pack_in_place(packing.token_pieces(docs, tokenizer, known_words=300_000))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
