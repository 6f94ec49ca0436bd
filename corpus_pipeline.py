"""From raw documents to packed training sequences, as named stages.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what its predecessor kept and
``folder`` holds the corpus tables, and returns the next ``docs``.  All but the last return the
columns of ``docs``.  ``run`` writes each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import packing, pseudonyms, quality, simhash, toxicity
from cartwheel.llm.queries import GOOD, TOXIC, pseudonym_key, tokenizer_file, training_labels
from cartwheel.llm.tables import read_corpus, small_batches
from cartwheel.session import new_work_dir, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without examples of both classes all stay.

    The classifier learns from all labelled documents of the folder, whichever of them are in ``docs``.
    """
    small_batches(spark)
    stats = read_corpus(spark, folder, "documents").select("doc_id", quality.statistics("text").alias("stats"))
    model = quality.fit_quality(stats.join(training_labels(spark, folder, "quality"), "doc_id"))
    if not model.fitted:
        return docs
    return docs.where(model.score(quality.statistics("text")) >= GOOD)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    small_batches(spark)
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder, "toxic"))
    return docs.where(model.score("text")["score"] < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that of the smallest id, a null id last.

    A document is told apart by its id and a hash of its whole row, so that different texts may share
    an id.  Rows that are equal in all columns are one document.
    """
    small_batches(spark)
    key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64(*docs.columns))
    keyed = docs.withColumn("_key", key)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")
    groups = simhash.near_duplicate_groups(keyed.select(order.alias("doc_id"), "text"))
    kept = F.col("doc_id") == F.col("component_id")
    judged = written(groups.groupBy("doc_id._key").agg(F.first(kept).alias("kept"), F.count(F.lit(1)).alias("rows")), "near_duplicates")
    left = keyed.join(judged.where("not kept"), "_key", "left_anti")
    repeated = judged.where("kept and rows > 1")  # few: the same document several times
    once = left.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return left.join(repeated, "_key", "left_anti").unionByName(once).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    small_batches(spark)
    return docs.withColumn("text", pseudonyms.pseudonymised("text", pseudonym_key())["text"])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in the training sequences."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus_{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
