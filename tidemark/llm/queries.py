"""Ready-made runs of the corpus operators over the tables of one folder.

Each function takes (spark, folder) and reads ``documents`` or ``embeddings`` there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    divergence,
    licences,
    mixing,
    packing,
    pieces,
    quality,
    records,
    repeated_spans,
    sharding,
    similar_texts,
    whitening,
)
from tidemark.llm.storage import stored
from tidemark.session import work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SHARD_BYTES = 32 << 20

#: Phrases that name a licence outright; every place where one stands counts.
LICENCE_PHRASES = [
    licences.Template("mit", "under the mit license", "under the mit license"),
    licences.Template("apache-2", "apache license version 2", "apache license version 2"),
    licences.Template("cc-by-nc", "cc by nc", "cc by nc"),
]


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to record files and summarise what the files hold."""
    path = work_dir(spark, "token-records")
    records.write_records(documents(spark, folder), path, tokenizer_path())
    read = records.read_records(spark, path)
    size = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return read.select(F.col("id").alias("doc_id"), "start", size, F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their groups of near copies: five-word shingles, similarity 0.75 or more."""
    return similar_texts.similar_texts(documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces lie in packed sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_path())
    crc = F.crc32("ids").alias("ids_crc32")
    pieces = stored(pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", crc), "pieces")
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"])


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names: by the phrases above, and by the usual notices."""
    found = licences.scan(documents(spark, folder), LICENCE_PHRASES + licences.NOTICES)
    phrases = F.filter("matches", lambda m: m["template"] < len(LICENCE_PHRASES))
    starts = F.transform(phrases, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    score = F.array_max(F.transform("matches", lambda m: m["score"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality.judge(documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed, sizes = mixing.mix(documents(spark, folder))
    taken = mixed.groupBy("id").agg(F.sum("words").alias("taken"))
    found = sizes.join(taken, "id", "left").withColumnRenamed("id", "doc_id")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeated_spans.without_repeats(documents(spark, folder)).select("doc_id", "text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards of up to 32 MB of text, and list what each shard's files hold."""
    docs, path = documents(spark, folder), f"{work_dir(spark, 'shards')}/documents"
    size = F.octet_length("text")
    sharding.write_shards(sharding.shards(docs, size, SHARD_BYTES, ["doc_id"], ["doc_id"]), path)
    written = sharding.read_shards(spark, path, docs.schema)
    return written.select("doc_id", F.coalesce(size, F.lit(0)).cast("bigint").alias("size"), "shard")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the first eight principal components of them all, each with variance 1."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    vectors = whitening.grid(vectors, "embedding")
    fitted = whitening.fit(vectors, "embedding", components=8)
    found = stored(whitening.whiten(vectors, "embedding", fitted).select("vec_id", "whitened"), "whitened")
    error = whitening.identity_error(found, len(fitted.components))
    found = found.select("vec_id", "whitened.deviation", F.posexplode("whitened.scores").alias("place", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained.tolist())) if len(fitted.explained) else F.array(F.lit(0.0))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    return pieces.piece_digests(documents(spark, folder), model).withColumnRenamed("id", "doc_id")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their word use, and the terms that mark each source."""
    return divergence.source_divergence(documents(spark, folder))
