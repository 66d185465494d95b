"""The operators applied to the tables of a data folder.

Every function takes (spark, data_dir), reads the whole table it needs and
returns one compact row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import (
    decontaminate,
    jaccard,
    language,
    licenses,
    mixing,
    negatives,
    periodic,
    secrets,
    sharding,
    simhash,
    tokens,
    topk,
    urls,
)
from pluvio.session import fresh_folder
from pluvio.sources.tables import read_source

#: Shards that the documents are cut into.
SHARDS = 16
#: Id that ends every document in a token table.
END_ID = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 in turn takes from each document."""
    mix = mixing.mix_sources(read_source(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash.near_duplicates(read_source(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and slot along a curve through source, language and length.

    ``law`` says what the shards hold equally: rows.  ``grown_shard`` is null,
    as one more shard would move rows between the others.
    """
    docs = read_source(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select("doc_id", "source", "lang", size.alias("size"), crc.alias("text_crc32"))
    rows = rows.withColumn("length", F.log2("size"))
    plan = sharding.assign_shards(rows, ["source", "lang", "length"], ["text_crc32", "doc_id"], SHARDS)
    return plan.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and give each document's place and checksum."""
    path = fresh_folder(spark, "tokens")
    tokens.write_tokens(read_source(spark, data_dir, "documents"), path, tokenizer_file(), END_ID, words_apart=True)
    return token_summary(tokens.read_tokens(spark, path))


def token_summary(read: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents read from a token table."""
    length = (F.octet_length("ids") / 4).cast("long")
    return read.select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and checksum of the pattern findings, and all spans."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.KINDS],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def in_held_out_fold() -> Column:
    """Whether a document is in the fifth that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_source(spark, data_dir, "documents")
    filters = language.train(docs.where(~in_held_out_fold()))
    return docs.select("doc_id", in_held_out_fold().alias("held_out"), language.predict(docs, filters).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the highest inner product for every hundredth vector."""
    vectors = read_source(spark, data_dir, "embeddings").select("vec_id", topk.scaled(F.col("embedding"), 1024).alias("vector"))
    vectors = vectors.where("vector is not null")
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0, 10)


#: Verdict for each host and path; the longest rule that fits wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the URL models."""
    judged = urls.filter_urls(read_source(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    return decontaminate.find_leaks(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that state a known licence, as a whole, in a paragraph or in a line."""
    return licenses.find_licenses(read_source(spark, data_dir, "documents"), licenses.known_licenses(spark))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth of ``vectors`` (vec_id, label, embedding)."""
    rows = vectors.select("vec_id", "label", topk.scaled(F.col("embedding"), 256).alias("vector"))
    return negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def repetition_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest of them, and checksums of all runs and of the rest."""
    found = periodic.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    found = found.withColumn("longest", longest).withColumn("start", -F.col("longest.col2")).withColumn("period", -F.col("longest.col3"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "start",
        F.col("longest.length").alias("length"),
        "period",
        F.floor(F.col("longest.length") * 1000 / F.col("period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by nine tenths."""
    return jaccard.similar_documents(read_source(spark, data_dir, "documents"), width=3, percent=90)
