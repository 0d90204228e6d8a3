"""The corpus operations with their production parameters, over a folder of tables.

Each job takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlink.llm.extraction import main_text, train_extraction_model
from cohortlink.llm.hosts import judge_urls, shown_document
from cohortlink.llm.labelled_pages import labelled_examples
from cohortlink.llm.mixing import mix_sources
from cohortlink.llm.neighbours import nearest_vectors, scaled
from cohortlink.llm.packing import pack_batches
from cohortlink.llm.periodic import collapse_runs
from cohortlink.llm.quality import quality_score, train_quality_model
from cohortlink.llm.repeats import cut_repeats, readable
from cohortlink.llm.simhash import near_duplicates
from cohortlink.llm.tokens import read_token_records, token_index, write_token_records
from cohortlink.llm.whitening import whiten
from cohortlink.session import output_root
from cohortlink.sources.tables import read_table

# Documents are kept from this score on.
LEAST_QUALITY = 0.3
# One document in so many is held out of training, to measure the classifier on.
HOLD_OUT = 5
# One vector in so many is a query.
QUERY_STEP = 100
# Host, path and verdict of pages that are judged whatever their host's reputation.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
# Pages of the corpus that teach the main text's layout, and the most characters of one.
LAYOUT_PAGES = 100
LAYOUT_CHARS = 1 << 20
VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, next to its source's target."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT == 0


def _trained(docs: DataFrame, labels: DataFrame):
    return train_quality_model(docs, labels.filter(~_held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is a good one, and whether it passes."""
    docs = read_table(spark, folder, "documents")
    score = quality_score(_trained(docs, read_table(spark, folder, "labels")))
    return (docs.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def drop_low_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` that pass a classifier trained on the texts in ``labelled``; columns stay."""
    return docs.filter(quality_score(_trained(labelled, labels)) >= LEAST_QUALITY)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that occur elsewhere are cut."""
    return cut_repeats(read_table(spark, folder, "documents"), length=400).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), readable("kept").alias("text"))


def batch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The length bucket and batch of every document."""
    return pack_batches(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % QUERY_STEP == 0, k=10)


def token_records(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records in the shared folder and read them back.

    ``tokenizer_dir`` holds the vocabulary file; it defaults to ``TOKENIZER_DIR``.
    """
    target = f"{output_root(spark)}/token_records/{uuid.uuid4().hex}"
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_token_records(read_table(spark, folder, "documents"), target, vocabulary, END_ID)
    return read_token_records(token_index(spark, target), target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page; one that shows a document of low quality or a toxic one is bad for its host."""
    pages = read_table(spark, folder, "pages")
    outcomes = (pages.select("url", shown_document("url").alias("doc_id")).join(read_table(spark, folder, "labels"), "doc_id")
                .select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")))
    return judge_urls(pages, outcomes, URL_RULES)


def text_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document (``doc_id, text``) and its text without their repeats, as digests."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_runs(docs.select("doc_id", "text"), min_words=24, min_repeats=3).select(
        "doc.doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four leading principal components of all distinct ones."""
    return whiten(read_table(spark, folder, "embeddings").select("vec_id", scaled("embedding", 256).alias("vector")), k=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page.

    The extractor learns from made-up layouts and from a few pages whose document is known.
    """
    pages, docs = read_table(spark, folder, "pages"), read_table(spark, folder, "documents")
    picked = (pages.select("page_id", "html", shown_document("url").alias("doc_id"))
              .filter(F.col("doc_id").isNotNull() & (F.length("html") <= LAYOUT_CHARS))
              .orderBy(F.xxhash64("page_id"), "page_id").limit(LAYOUT_PAGES))
    known = (docs.select("doc_id", "text").filter(F.length("text") <= LAYOUT_CHARS)
             .join(F.broadcast(picked), "doc_id")  # no more than LAYOUT_PAGES rows
             .select("html", "text").orderBy(F.xxhash64("html", "text")).limit(LAYOUT_PAGES).collect())
    model = train_extraction_model([*labelled_examples(), *map(tuple, known)])
    return pages.select("page_id", "url", main_text(model).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
