"""The corpus operators applied to the tables of an input folder.

Each function takes ``(spark, folder)`` and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import host_rules, main_text, packing, pseudonyms, quality, simhash, source_audit, subwords, token_files, toxicity, url_filter
from cartwheel.llm.tables import read_corpus
from cartwheel.session import new_work_dir, written

log = logging.getLogger(__name__)

#: Scores from which a document counts as good, or as toxic.
GOOD, TOXIC = 0.7, 0.3

#: Listed URL prefixes as host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The quarter of the documents whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """``doc_id, label`` of the rows that models may learn from."""
    labels = read_corpus(spark, folder, "labels").select("doc_id", F.col(label).cast("int").alias("label"))
    return labels.where(~held_out())


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret that pseudonyms depend on; set PSEUDONYM_KEY to keep them from being undone."""
    if "PSEUDONYM_KEY" not in os.environ:
        log.warning("PSEUDONYM_KEY is not set: anyone who has this library can undo the pseudonyms")
    return os.environ.get("PSEUDONYM_KEY", "a key for trial runs")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    return simhash.near_duplicate_groups(read_corpus(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document's tokens lies in the training sequences."""
    docs = read_corpus(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the labels outside the held-out quarter."""
    docs = read_corpus(spark, folder, "documents")
    stats = written(docs.select("doc_id", quality.statistics("text").alias("stats")), "quality")
    model = quality.fit_quality(stats.join(training_labels(spark, folder, "quality"), "doc_id"))
    scored = stats.select("doc_id", held_out().alias("held_out"), model.score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score with the labelled examples nearest to it."""
    docs = read_corpus(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder, "toxic"))
    judged = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("found"))
    return judged.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.evidence"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_corpus(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text.extracted("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it and its source pass."""
    return host_rules.judge_documents(read_corpus(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format.

    ``replaced`` counts the values replaced; it takes the place of a column of that name.
    """
    docs = read_corpus(spark, folder, "documents").drop("replaced")
    found = docs.select(F.struct("*").alias("doc"), pseudonyms.pseudonymised("text", pseudonym_key()).alias("new"))
    return found.select(*[F.col("new.text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns], "new.replaced")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled subword segmentation of every document, and whether it decodes to the same text."""
    docs, model = read_corpus(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")
    cut = docs.select("doc_id", "text", subwords.sampled_pieces("text", "doc_id", model).alias("pieces"))
    return cut.select("doc_id", "pieces", subwords.decoded("pieces", model).eqNullSafe(F.col("text")).alias("lossless"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL lists allow or block every page, and the entry that decides."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_corpus(spark, folder, "pages"), listed)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use is from that of the others in its language, and by which words."""
    return source_audit.source_divergence(read_corpus(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as flat files of token ids, and where the files have each of them."""
    path = new_work_dir(spark, "token_files")
    shards = token_files.write_token_files(read_corpus(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    found = token_files.read_token_files(shards, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
