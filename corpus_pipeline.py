"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
kept, and returns documents with the same columns; the last returns sequences.
Documents without an id go in the first stage, as the others tell documents apart
by it. A null text counts as empty, and the quality rules reject it. Rows that
repeat an id are one document to the rules and stay or go together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, packing, quality, repeated_spans, similar_texts
from tidemark.llm.queries import documents, tokenizer_path
from tidemark.llm.storage import stored


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _keep(docs, stored(quality.judge(docs).where("kept").select("doc_id"), "kept-documents"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies."""
    return _keep(docs, stored(similar_texts.similar_texts(docs).where("doc_id = component_id").select("doc_id"), "first-copies"))


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go."""
    kept = repeated_spans.without_repeats(docs).where(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of up to 2048 token ids."""
    return packing.packed_sequences(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near copies", one_of_each_group),
    ("repeated passages", new_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written before the next begins."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
