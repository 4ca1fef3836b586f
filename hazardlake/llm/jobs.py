"""The text operators applied to stored tables, one function of (spark, tables_dir) per job.

Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm import decontaminate, exact_dedup, inner_products, languages, near_dedup, pieces, quality, repeated_passages, token_files, toxicity, url_rules
from hazardlake.llm.tables import outside_fold, read


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, one row per document and item."""
    return decontaminate.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded, written to binary token files and read back."""
    return token_files.stored_tokens(read(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), end_id=2)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, ignoring the case of A-Z."""
    return exact_dedup.exact_copies(read(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's sentence-piece ids and of the text decoded from them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.encode_documents(docs, vocabulary("piece_bpe_32k.model"), ids=False, digests=True).drop("text")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"), words=3, percent=85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; learned from two of three folds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    dictionaries = languages.learn_dictionaries(docs.where(outside_fold(docs["doc_id"], 3, 1)))
    found = languages.identify(docs.select("doc_id", "text"), dictionaries, min_margin=languages.LEAST_MARGIN)
    return found.select("doc_id", (~outside_fold(found["doc_id"], 3, 1)).alias("held_out"), "lang_pred", "score", "margin", "accepted")


def predicted(scores: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    """Scores with the fold that was not learned from, and the decision."""
    return scores.select("doc_id", (~outside_fold(scores["doc_id"], folds, held_out)).alias("held_out"), "score",
                         (scores["score"] >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; learned from four of five folds of the labels."""
    labels = read(spark, tables_dir, "labels")
    return predicted(toxicity.toxicity_scores(read(spark, tables_dir, "documents"), labels.where(outside_fold(labels["doc_id"], 5, 0))), 5, 0, 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; learned from three of four folds of the labels."""
    labels = read(spark, tables_dir, "labels")
    return predicted(quality.quality_scores(read(spark, tables_dir, "documents"), labels.where(outside_fold(labels["doc_id"], 4, 2))), 4, 2, 0.7)


URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's URL against a small set of host and path rules."""
    return url_rules.judge(read(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, action string"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere too."""
    return repeated_passages.repeated_passages(read(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256 per component."""
    x = F.col("embedding")
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * 256))
    vectors = read(spark, tables_dir, "embeddings").where(~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    vectors = vectors.select("vec_id", whole.alias("vector"))
    return inner_products.largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
