"""One job for each operator, over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (embedding_dedup, fill_middle, lexical_search, licenses, line_dedup, near_duplicates, packing,
                          personal_data, pii_examples, quality, secret_scan, segmentation, sharding, vector_search)
from tickloom.sources.tables import read_table

GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in training sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and where the naming phrases stand."""
    found = licenses.scan(read_table(spark, folder, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(phrases, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"), "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a fifth of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts by kind, all spans, and a digest of those of the base kinds."""
    found = secret_scan.scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"), width=2)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly equal an earlier line of any document."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with equally many documents, where documents with equal texts share a shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), F.unhex(F.md5("text")).alias("link"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.balanced_shards(docs).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled vectors linked by a cosine of at least 0.93."""
    return embedding_dedup.link_near_vectors(read_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    rows = read_table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(rows, rows.where("vec_id % 50 = 0"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct segmentations of every document, for training that varies the tokens of a text."""
    return segmentation.sample_segmentations(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The form of every document as a fill-in-the-middle example, with digests of it and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("example")).alias("output_sha256"),
        digest(fill_middle.original(F.col("example"), F.col("form"))).alias("restored_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts by kind, all spans, and a digest of those found by rules."""
    field = personal_data.train(pii_examples.labelled(spark))
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), field)
    ruled = F.filter("spans", lambda s: s["by_rule"])
    count = lambda kind: F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, personal_data.RULES), F.sha2(joined(ruled).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
