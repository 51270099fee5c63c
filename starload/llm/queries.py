"""Named queries of the corpus operators over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.bpe import encode_decode
from starload.llm.collocations import collocations
from starload.llm.decontaminate import benchmark_leaks
from starload.llm.fingerprints import edited_fingerprints
from starload.llm.language import identify_language, train_on
from starload.llm.licenses import license_notices
from starload.llm.main_text import main_text
from starload.llm.near_dedup import near_duplicates
from starload.llm.pitman_yor import language_model_scores
from starload.llm.quality import judge_quality, learn_references
from starload.llm.repeated_passages import repeated_passages
from starload.llm.toxicity import score_toxicity
from starload.llm.toxicity import train_on as train_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a similarity of at least 0.85."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in documents, for deciding which texts may be used."""
    return license_notices(_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of documents, with digests of their ids and of the decoded text."""
    coded = encode_decode(_table(spark, folder, "documents").select("doc_id", "text"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def _remainder(divisor: int) -> Column:
    """Remainder that decides which documents are held out from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    learned = _remainder(5) != 0
    model = train_toxicity(docs.where(learned), _table(spark, folder, "labels").where(learned))
    return score_toxicity(docs, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def word_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document by a word model learned from four fifths of them."""
    scores = language_model_scores(_table(spark, folder, "documents"), _remainder(5) != 1)
    return scores.withColumn("held_out", _remainder(5) == 1)


def passages_in_earlier_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(_table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder(4) == 2
    model = train_on(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, footers and comments."""
    return main_text(_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", "n_chars")


def half_edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents and of half-replaced versions, to see how likeness follows edits."""
    return edited_fingerprints(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items and would spoil an evaluation."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def prose_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document is prose of its language, with the measures behind the verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs, learn_references(docs)).drop("text", "lang")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))
