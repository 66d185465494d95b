"""From raw documents to token files: the corpus pipeline.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
with their columns; the last returns one row per encoded document.  Between
stages the documents are written and read again.  Stages that compare documents
give every row a key and join their decisions back by it, so rows whose doc_id
is null or repeated are judged one by one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import decontaminate, language, mixing, queries, simhash, tokens
from pluvio.llm.storage import stage, unused_name
from pluvio.session import fresh_folder
from pluvio.sources.tables import read_source

#: Texts of which a smaller share fits any known language are rejected, if the share is
#: lower by so many standard errors; the fewer letters a text has, the larger these are.
LEAST_LANGUAGE_SCORE, STANDARD_ERRORS = 0.5, 2.0


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the known languages; keep all if none has a label."""
    filters = language.train(docs)
    if not filters.languages:
        return docs
    found = unused_name(docs, "found")
    judged = docs.withColumn(found, language.predict(docs, filters))
    letters = F.greatest(F.length(F.regexp_replace("text", r"\P{L}+", "")), F.lit(1))
    error = F.sqrt(LEAST_LANGUAGE_SCORE * (1 - LEAST_LANGUAGE_SCORE) / letters)
    score = F.col(f"{found}.score")
    foreign = (score < LEAST_LANGUAGE_SCORE) & (score < LEAST_LANGUAGE_SCORE - STANDARD_ERRORS * error)
    return judged.where((F.col(f"{found}.lang_pred") != language.UNDETERMINED) & ~foreign).drop(found)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for every row that further reads give again, and the key's name.

    Rows of Parquet files are known by file and place; other tables are written first.
    """
    key = unused_name(docs, "row_key")
    try:
        return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(key)), key
    except AnalysisException:
        return stage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id."""
    keyed, key = _keyed(docs)
    groups = simhash.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words=4, max_distance=4)
    members = groups.select(F.col("doc_id").alias(key), "component_id").join(keyed.select(key, "doc_id"), key)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first"))
    return keyed.join(first.select(f"first.{key}"), key, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed, key = _keyed(docs)
    leaks = decontaminate.find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), read_source(spark, data_dir, "benchmark"))
    leaks = stage(leaks.select(F.col("doc_id").alias(key)).distinct(), "leaks")
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    keyed, key = _keyed(docs)
    copies, copy = (unused_name(docs, name) for name in ("copies", "copy"))
    mix = mixing.mix_sources(keyed.select(F.col(key).alias("doc_id"), "text", "source"))
    mix = mix.select(F.col("doc_id").alias(key), F.col("copies").alias(copies)).where(F.col(copies) > 0)
    return keyed.join(mix.hint("merge"), key).withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files in doc_id order, read them back and describe each document in them."""
    path = fresh_folder(spark, "tokens")
    tokens.write_tokens(docs, path, queries.tokenizer_file(), queries.END_ID, words_apart=True)
    return queries.token_summary(tokens.read_tokens(spark, path))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = read_source(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name)
    return docs
