"""From raw documents to packed training sequences.

Five stages run one after the other; each reads what the one before has written:

1. ``toxicity``: documents that score as toxic go.
2. ``language``: documents without a recognisable language go.
3. ``exact_dedup``: of equal texts, the document with the largest id stays.
4. ``near_dedup``: of documents that SimHash connects, the one with the smallest id stays; where
   different texts share that id, the one with the smallest SHA-256.
5. ``packing``: the rest becomes sequences of 2048 tokens.

Stages 1 to 4 return the columns they get.  A document is known by its id and text: rows that
repeat both count as one document in stages 3 and 4.  A row without an id stays there only if no
row with an id is a copy of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.exact import exact_duplicates
from recordflow.llm.language import identify_languages, language_model
from recordflow.llm.packing import pack_documents
from recordflow.llm.simhash import first_of_components
from recordflow.llm.toxicity import score_toxicity, toxicity_model
from recordflow.runtime import checkpoint_dir


def _row_and_text(docs: DataFrame) -> DataFrame:
    """The whole row beside its text, so that no column of the row can clash with a new one."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def _named(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``keys`` names by ``id`` (which may be null), ``digest`` and ``copies``, one for each.

    Only rows of which there are several copies are compared with each other.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").alias("id"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    found = rows.join(keys, rows["id"].eqNullSafe(keys["id"]) & (rows["digest"] == keys["digest"])).select("row", rows["id"], rows["digest"], "copies")
    single = found.where("copies = 1").select("row.*")
    several = found.where("copies > 1").dropDuplicates(["id", "digest"]).select("row.*")
    return single.union(several)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return score_toxicity(_row_and_text(docs), toxicity_model(spark, sf_dir)).where("predicted = 0").select("row.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return identify_languages(_row_and_text(docs), language_model(spark, sf_dir)).where("not rejected").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = exact_duplicates(docs)
    keys = found.groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest")).agg(
        F.count("*").alias("copies"), F.max("kept").alias("kept")).where("kept").drop("kept")
    return _named(docs, keys)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _named(docs, first_of_components(docs).withColumnRenamed("doc_id", "id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is a Parquet table in the shared folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
