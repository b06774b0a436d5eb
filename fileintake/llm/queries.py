"""The corpus operators applied to the tables of a folder.

Every function takes (spark, folder) and returns a DataFrame with one row per document, or per
query and neighbour.  Tables are read as ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fileintake.llm import (
    byte_pairs, divergence, filter_order, languages, likelihood, mixing, neighbours, quality, repeats, secrets, sharding, similar_texts, web_archive,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fixed limits and the trained verdict for every document."""
    docs = table(spark, folder, "documents")
    return quality.assess(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar sets of four-word runs."""
    return similar_texts.link_similar(table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    samples = languages.collect_samples(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = languages.identify(docs, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_pairs.default_rank_file()
    decoded = byte_pairs.decode(byte_pairs.encode(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of those spans, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[_count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_weights(labels: DataFrame) -> DataFrame:
    """Quality weights for sampling: labelled good documents count double, bad ones half."""
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often, and with how many words, every document enters the mix."""
    return mixing.mix(table(spark, folder, "documents"), document_weights(table(spark, folder, "labels")))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Places documents in 16 shards, and shows their places once a shard is added."""
    tree = sharding.even_tree(16)
    placed = sharding.assign_shards(table(spark, folder, "documents"), tree, sharding.with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document's words are predicted from their neighbours."""
    docs = table(spark, folder, "documents")
    return likelihood.score(docs, likelihood.train(docs))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is found in web archives written from the pages."""
    archives = web_archive.write_archives(table(spark, folder, "pages"))
    return web_archive.read_records(archives)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of every other and of their language."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return filter_order.audit_orders(table(spark, folder, "documents"), table(spark, folder, "labels"))
