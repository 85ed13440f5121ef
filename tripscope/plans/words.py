"""Word counts of a long text, and its most frequent words.

Lines are tokenised in place and exploded, then counted with a partial
aggregate per task, so a very common word (``the``) is combined before the
shuffle.  Ranking sorts only the distinct words, with a per-task top-k.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.text import WORD_SPLIT_PATTERN, word_tokens
from tripscope.operators.ranking import top_rows
from tripscope.sources.tables import CORPUS_LINES, read_table

def tokenize_words(lines: DataFrame, col: str = "value",
                   pattern: str = WORD_SPLIT_PATTERN) -> DataFrame:
    """One row per word occurrence, in column ``word``."""
    return lines.select(F.explode(word_tokens(col, pattern)).alias("word"))


def word_counts(lines: DataFrame, col: str = "value",
                pattern: str = WORD_SPLIT_PATTERN) -> DataFrame:
    """Occurrences per distinct lower-case word."""
    return tokenize_words(lines, col, pattern).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 20, exclude: Iterable[str] = ()) -> DataFrame:
    """The ``n`` most frequent words, ties by word, after removing ``exclude``."""
    excluded = sorted(set(exclude))
    kept = counts.where(~F.col("word").isin(excluded)) if excluded else counts
    return top_rows(kept, [F.col("count").desc(), F.col("word")], n)


def run_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(read_table(spark, data_dir, CORPUS_LINES))


def run_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(word_counts(read_table(spark, data_dir, CORPUS_LINES)), 20)


def run_top_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent words other than Spark ML's English stopwords."""
    stopwords = StopWordsRemover.loadDefaultStopWords("english")
    return top_words(word_counts(read_table(spark, data_dir, CORPUS_LINES)), 20, stopwords)
