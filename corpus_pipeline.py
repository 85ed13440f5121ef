"""Turns a table of raw documents into a de-duplicated, mixed and tokenised training corpus.

Each stage takes the documents its predecessor kept and returns a table of the same columns; the
last one adds the piece ids. Results are written between stages, so a
restart or a lost executor never repeats more than one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripscope.llm.language_id import UNKNOWN, fit_languages, identify_languages
from tripscope.llm.mixing import label_domains, mix_domains
from tripscope.llm.pieces import encode, load_piece_model
from tripscope.llm.repeats import remove_repeats
from tripscope.llm.similar_texts import similar_documents
from tripscope.session import work_dir

LEAST_LANGUAGE_SCORE = 0.5
TOKEN_SHARES = {"good": 0.90, "poor": 0.08, "toxic": 0.02}


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those that no known language explains better than all others together."""
    scored = identify_languages(docs, fit_languages(docs))
    return scored.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows that share an id stay or go together."""
    groups = similar_documents(docs, shingle=5, percent=80)
    dropped = groups.where("id <> component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    cut = remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("text", F.col("kept_text")).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_to_target_shares(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until good, poor and toxic ones have their shares of all tokens; none is dropped.

    The shares of poor and toxic documents fall only as good ones are repeated, so how much is written depends on the shares there are.
    """
    labels = label_domains(spark.read.parquet(f"{data_dir}/labels.parquet"))
    mixed = mix_domains(docs, labels, TOKEN_SHARES, least_rate=1.0, growth=None)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document, ready for training."""
    return encode(docs, load_piece_model()).select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_target_shares),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
