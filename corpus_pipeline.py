"""A cleaning pipeline for training text, from documents to packed sequences.

Each stage takes the documents that the one before it kept and stores its
result. All stages but the last return the columns of ``documents``:

1. toxic documents go;
2. documents in no language known from the corpus go;
3. lines that nearly repeat a line elsewhere are removed from the texts;
4. of each group of near-duplicate documents, the one with the smallest id stays
   (one without an id only if none in its group has any);
5. the rest is tokenised and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.llm import language_id, line_dedup, packing, simhash_dedup, toxicity
from evlens.llm.queries import toxicity_chain
from evlens.llm.staging import documents, keyed_rows, kept


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain, learned from the folder's labels, lets pass."""
    judge = toxicity.toxicity_judge(toxicity_chain(spark, sf_dir))
    return docs.where(~judge("text")["toxic"])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have something in common with a language profile of the corpus.

    Texts without letters and texts in a script that no profile knows have score 0.
    """
    identify = language_id.language_identifier(docs)
    return docs.where(identify("text")["score"] > 0)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that nearly repeat one kept elsewhere."""
    left = line_dedup.dedupe_lines(docs).select("row.*")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with similar SimHash fingerprints."""
    rows = keyed_rows(docs)
    groups = simhash_dedup.near_duplicates(rows.select("row_id", "row.text"), id_col="row_id")
    named = rows.select("row_id", "row.doc_id").join(groups.select(F.col("doc_id").alias("row_id"), "component_id"), "row_id")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first"))
    return rows.join(first.select("first.row_id"), "row_id", "left_semi").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stored before the next begins."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
