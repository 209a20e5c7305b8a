"""The corpus operators applied to whole tables: each job takes (spark, folder) and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlog.llm import (bpe, fingerprints, language, lines, lm, mixing, near, negatives, neighbours, prefixes, ranking,
                          rans, toxicity)
from rotorlog.llm.storage import new_folder
from rotorlog.sources.feeds import read_input


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of what stays once repeated lines are gone."""
    kept = lines.deduplicate(read_input(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose two-word shingles agree to at least 80 percent."""
    return near.near_duplicates(read_input(spark, folder, "documents"), width=2, percent=80)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and score of every document, learned from three quarters of the labelled ones."""
    docs = read_input(spark, folder, "documents")
    held_out = language.held_out(4, 2)
    network = language.train(*language.sample_stretches(docs.filter(~held_out)))
    found = language.with_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness to each other and to the next."""
    docs = read_input(spark, folder, "documents")
    return fingerprints.fingerprint_documents(docs, max(8, docs.rdd.getNumPartitions()))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return bpe.digest_documents(read_input(spark, folder, "documents"), bpe.read_tokenizer())


def score_toxic_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = (read_input(spark, folder, name) for name in ("documents", "labels"))
    held_out = language.held_out(5, 0)
    found = toxicity.score_toxicity(docs, labels, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", F.size("passages").alias("n_passages"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at 5, 2 and 1 parts in turn."""
    used = mixing.mix(read_input(spark, folder, "documents"))
    # Uses of one row share its hash; equal rows fall together and are dealt out again.
    return (used.groupBy("doc_id", "row_hash", "source", "size", "source_size", "target")
            .agg(F.sum("taken").alias("together"), F.count_if(F.col("copy") == 0).alias("rows"))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", "size", "source_size", "target",
                    (F.floor(F.col("together") * F.col("row") / F.col("rows"))
                     - F.floor(F.col("together") * (F.col("row") - 1) / F.col("rows"))).cast("long").alias("taken")))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learned from four fifths of them."""
    held_out = language.held_out(5, 1)
    found = lm.score_documents(read_input(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the token files written here."""
    docs, path = read_input(spark, folder, "documents"), new_folder(spark, "token-files")
    rans.write_documents(docs, bpe.read_tokenizer(), path, max(8, docs.rdd.getNumPartitions()))
    return rans.read_ids(spark, path)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vec_id, among all vectors."""
    return neighbours.nearest(read_input(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def mine_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh one counts as of the next label, as a wrong label would."""
    vectors = read_input(spark, folder, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)


#: Tokens that a model reads at once.
CONTEXT_TOKENS = 2048


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds what a model reads at once."""
    counted = prefixes.count_tokens(read_input(spark, folder, "documents"), prefixes.read_tokenizer(), CONTEXT_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "n_fitting")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best, to find where its text has leaked into the corpus."""
    docs, items = (read_input(spark, folder, name) for name in ("documents", "benchmark"))
    return ranking.search(docs, items, k=50)
