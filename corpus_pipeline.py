"""Cleans a corpus of documents and encodes it for training a language model.

Every stage takes a session, documents and the folder of input tables, and returns a
DataFrame.  ``run`` writes what each stage returns and gives it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.bpe import encode_decode
from starload.llm.decontaminate import benchmark_leaks
from starload.llm.language import identify_language, train_on
from starload.llm.near_dedup import near_duplicates
from starload.llm.repeated_passages import drop_passages, repeated_passages
from starload.session import cut_lineage


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; others go."""
    return identify_language(docs, train_on(docs)).where("not rejected").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def passages_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has too."""
    left = drop_passages(docs, repeated_passages(docs))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids and the text these stand for."""
    return encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("repeated_passages", passages_once),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
