"""Each operator of this package applied to the whole document tables of a data folder.

Every function takes the session and the folder that holds the tables and returns its result lazily.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import benchmark_overlap
from strata.llm.language_id import identify_languages, learn_prototypes
from strata.llm.language_model import score_texts
from strata.llm.lines import clean_lines
from strata.llm.manifest import leaf_digest, verify_rows
from strata.llm.mixing import mix_sources
from strata.llm.personal_data import LABELS, find_personal_data, learn_field
from strata.llm.repeats import remove_repeats
from strata.llm.secrets import PATTERNS, count_kind, find_secrets, spans_text
from strata.llm.shingle_join import similarity_groups
from strata.llm.token_counts import count_line_tokens
from strata.llm.toxicity import learn_toxicity, score_toxicity
from strata.llm.vector_codes import compress
from strata.sources.tables import read_table


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % alike."""
    return similarity_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item, and those items."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred before."""
    left = remove_repeats(read_table(spark, data_dir, "documents"), length=100, digest=True)
    return left.withColumnRenamed("kept", "kept_sha256")


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by a trigram model of four fifths of them."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out="crc32(cast(doc_id AS string)) % 5 = 1", order=3)


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats of each document, and whether enough of its lines are text."""
    return clean_lines(read_table(spark, data_dir, "documents")).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys, digests and random tokens in each document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(count_kind("spans", kind).alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes of each, by source weight."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    found = identify_languages(docs, learn_prototypes(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_line_tokens(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document, repeated mentions included."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, learn_field(docs)).withColumn("known", F.filter("spans", lambda s: s["known"]))
    return found.select("doc_id", *(count_kind("known", kind).alias(f"n_{kind}") for kind in LABELS[1:]),
                        F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents against the root of their manifest, after a third of them had its letters changed."""
    docs = read_table(spark, data_dir, "documents")
    recorded = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("tree"), leaf_digest(*recorded).alias("leaf"), leaf_digest(*recorded[:-1], changed).alias("claimed"))
    return verify_rows(rows).withColumnRenamed("id", "doc_id")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what they lose of each vector and of each label."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return compress(vectors, parts=4, entries=256, rounds=4, scale=1024).withColumnRenamed("id", "vec_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic and its toxic words, learnt from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    field = learn_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", "toxic"))
    return score_toxicity(docs, field).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
