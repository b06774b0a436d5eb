"""Prepares a table of documents for training a language model, in five stored stages.

Every stage takes (spark, docs, folder) and returns a DataFrame.  Its rows are written
and read again before the next stage, so a lost executor never repeats an earlier one.
The first four keep the columns of the documents; the last one turns texts into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fileintake.llm import byte_pairs, mixing, quality, secrets, similar_texts
from fileintake.llm.queries import document_weights, table
from fileintake.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that pass the fixed limits and the classifier trained on the folder's labels."""
    return quality.keep_good(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of similar texts."""
    return similar_texts.keep_first(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts by their kind."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and samples documents until every source has its target weight."""
    return mixing.repeat_documents(docs, document_weights(table(spark, folder, "labels")))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_pairs.encode(docs, byte_pairs.default_rank_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder; one row (doc_id, ids) per document of the mix."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "pipeline")
    return docs
