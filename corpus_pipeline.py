"""Prepare a corpus of documents for training, stage by stage.

Low-quality documents go first, then repeated lines, near duplicates and secrets; what
is left is tokenized and packed. Each stage takes (spark, docs, folder), where ``folder``
holds the other input tables, and returns a DataFrame. ``run`` writes the result of each
stage to the shared folder and hands it to the next, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import line_dedup, near_duplicates, packing, quality, queries, secret_scan
from tickloom.session import work_dir
from tickloom.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with characters counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return quality.score(docs.select(COLUMNS), model).where(F.col("score") >= queries.GOOD_FROM).select(COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out repeated lines, and documents of which no line with a letter or digit is left."""
    return _documents(line_dedup.drop_repeated_lines(docs).where("n_dropped = 0 or n_lines > 0"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    gone = near_duplicates.group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return _documents(secret_scan.redact(secret_scan.scan(docs.select(COLUMNS))))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs, out = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
