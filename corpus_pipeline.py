"""Turn raw documents into training batches, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns what the next one reads.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlink.llm.jobs import drop_low_quality
from cohortlink.llm.mixing import mixed_documents
from cohortlink.llm.packing import packed_texts
from cohortlink.llm.repeats import drop_repeats
from cohortlink.llm.simhash import drop_near_duplicates
from cohortlink.session import Scratch
from cohortlink.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return drop_low_quality(docs, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


# In UTF-8, a passage of 50 words rarely has fewer bytes than this.
PASSAGE_BYTES = 240


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return drop_repeats(docs, length=PASSAGE_BYTES)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the order and as often as the target weights of their sources ask."""
    return mixed_documents(docs)


def pack_into_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts in sequences, each with its training batch."""
    return packed_texts(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources", mix_to_target_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written and read again by the next.

    Only the last stage's result stays in the shared folder.
    """
    docs = read_table(spark, folder, "documents")
    with Scratch(spark) as pipeline:
        for _, stage in STAGES:
            with Scratch(spark) as scratch:
                docs = scratch.keep(stage(spark, docs, folder))
        return pipeline.keep(docs)
