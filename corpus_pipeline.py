"""A documents table made ready for training: five stages, each written as Parquet and read again.

Each stage takes (spark, docs, folder) and returns the rows it keeps, with the
columns of ``documents``; the last one returns token ids. Null texts don't pass
the first stage, and an empty table passes all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlog.llm import bpe, language, lines, mixing, near
from rotorlog.llm.storage import saved
from rotorlog.sources.feeds import read_input

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; a missing ``lang`` is filled in."""
    found = language.with_language(docs, language.train(*language.sample_stretches(docs)))
    return (found.filter(F.col("lang_pred") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the lines that a document with a smaller doc_id holds; emptied documents go."""
    kept = lines.deduplicate(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return kept.filter(~emptied).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates by five-word shingles."""
    kept = near.near_duplicates(docs, width=5, percent=80).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources uses them; one that the cut halves counts from its middle on."""
    uses = (mixing.mix(docs).groupBy("row_hash")
            .agg((F.count_if((F.col("size") > 0) & (2 * F.col("taken") >= F.col("size")))
                  / F.count_if(F.col("copy") == 0)).alias("uses")).filter("uses > 0"))
    return (docs.withColumn("row_hash", F.xxhash64("doc_id", "text")).join(uses, "row_hash")
            .withColumn("use", F.explode(F.sequence(F.lit(1), F.ceil("uses").cast("int")))).select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to."""
    return (bpe.encode_documents(docs, bpe.read_tokenizer())
            .select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
