"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; it is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.llm import decontaminate, exact_dedup, languages, near_dedup, pieces
from hazardlake.llm.jobs import vocabulary
from hazardlake.llm.tables import keep, read


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the rest goes."""
    # Numbered names keep the documents' columns apart from the findings.
    names = {column: f"column_{k}" for k, column in enumerate(docs.columns)}
    found = languages.identify(docs.toDF(*names.values()), languages.learn_dictionaries(docs), text=names["text"],
                               min_margin=languages.LEAST_MARGIN)
    return found.where("accepted").select(*[found[number].alias(column) for column, number in names.items()])


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return exact_dedup.without_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_contaminated(docs, read(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sentence-piece ids of each document, and the text they decode to."""
    return pieces.encode_documents(docs, vocabulary("piece_bpe_32k.model")).select("doc_id", "lang", "source", "piece_ids", "piece_text")


STAGES = [
    ("language", known_language),
    ("exact_copies", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("decontamination", free_of_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
