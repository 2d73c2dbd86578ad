"""The operators of this subpackage, applied to a folder's ``documents`` table.

Each function takes the session and the folder, reads whole tables and returns
the operator's result with digests in place of bulky values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.llm import (bpe, decontamination, exact_dedup, hmm, language_id, lexical_search, order_minhash,
                        packing, sharding, simhash_dedup, toxicity)
from evlens.llm.staging import documents


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie close together."""
    return simhash_dedup.near_duplicates(documents(spark, root))


def exact_dedup_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and the row of each that stays."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    return bpe.encode_documents(documents(spark, root)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(documents(spark, root))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes."""
    return sharding.shard_by_bytes(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def held_out(folds: int) -> Column:
    """Whether a document is kept out of training: one fold in ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, root)
    identify = language_id.language_identifier(docs.where(~held_out(4)))
    return docs.select("doc_id", held_out(4).alias("held_out"), identify("text").alias("found")).select(
        "doc_id", "held_out", "found.*")


def toxicity_chain(spark: SparkSession, root: str) -> toxicity.ToxicityChain:
    """Models of quality, then toxicity, learned from the folder's ``labels``."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return toxicity.ToxicityChain.fit(documents(spark, root), labels, ["quality", "toxic"])


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The probability of good quality and of toxicity for every document, and the verdicts."""
    judge = toxicity.toxicity_judge(toxicity_chain(spark, root))
    return documents(spark, root).select("doc_id", judge("text").alias("found")).select("doc_id", "found.*")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability by a language model trained on six sevenths of them."""
    return hmm.score_documents(documents(spark, root), ~held_out(7)).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order MinHash fingerprints of every text and of an edited form of it."""
    return order_minhash.fingerprint_edits(documents(spark, root)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The ``benchmark`` table of an input folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")


def documents_by_item(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(documents(spark, root), benchmark_items(spark, root))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten successive words of a benchmark item, and how many of their words do."""
    return decontamination.find_items(documents(spark, root), benchmark_items(spark, root)).select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
