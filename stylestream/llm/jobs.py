"""One job per training-data operator, each ``job(spark, data_dir)`` over the tables in ``data_dir``.

Every job applies its operator to the whole table with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stylestream.llm import (
    byte_bpe,
    fill_in_middle,
    importance_sample,
    language_id,
    language_model,
    mixing,
    personal_data,
    sharding,
    shingle_join,
    vector_links,
)
from stylestream.sources.tables import read_input


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizer files, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of ids and of the text decoded from them, for every document."""
    return byte_bpe.token_digests(read_input(spark, data_dir, "documents"), vocabulary_file())


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    return language_id.predict_held_out(read_input(spark, data_dir, "documents"))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the standard source mix takes of every document."""
    return mixing.taken_words(read_input(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.span_digests(read_input(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word 3-gram sets are at least 90% equal."""
    return shingle_join.similar_documents(read_input(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return vector_links.similar_vectors(read_input(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of the documents not held out."""
    return language_model.score_held_out(read_input(spark, data_dir, "documents"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents an importance sample towards the labelled good ones takes."""
    return importance_sample.select_quality(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document among 24 shards that each hold the same mixture of sources."""
    return sharding.shard_places(read_input(spark, data_dir, "documents"))


def rearranged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, as digests."""
    return fill_in_middle.rearranged_digests(read_input(spark, data_dir, "documents"))
