"""Prepares the documents of a data folder as language-model training text, stage by stage.

Each stage takes all documents that the one before kept and returns the columns of ``documents``, extra
ones included; the last adds how often the mix takes each document. Names that begin with two underscores
are the pipeline's own. Between stages the documents are written as Parquet,
so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import benchmark_overlap
from strata.llm.language_id import keep_identified, learn_prototypes
from strata.llm.mixing import mix_sources
from strata.llm.personal_data import learn_field, redact
from strata.llm.prefilter import without
from strata.llm.shingle_join import similarity_groups
from strata.session import work_dir
from strata.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language is found: those without any letter."""
    return keep_identified(docs, learn_prototypes(docs))


def numbered(spark: SparkSession, docs: DataFrame, purpose: str) -> DataFrame:
    """``docs`` with a number ``__row`` for each row, written first so that a row keeps its number."""
    path = f"{work_dir(spark, purpose)}/rows"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies (five words, 80 %).

    Rows are compared by their texts alone: ids may be NULL or occur twice. Texts without words stay.
    """
    rows = numbered(spark, docs, "near-copies")
    groups = similarity_groups(rows, words=5, percent=80, id_column="__row")
    return without(rows, "__row", groups.filter("component_id != __row").select("__row")).drop("__row")


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat ten consecutive words of a benchmark item.

    Items of fewer words drop nothing, as ordinary texts have them too. The text alone decides, so its
    digest is the key: ids may be NULL or occur twice.
    """
    told = docs.withColumn("__digest", F.sha2("text", 256))
    found = benchmark_overlap(told.select(F.col("__digest").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"), window=10, short_items=False)
    return without(told, "__digest", found.filter("n_hit > 0").select("doc_id")).drop("__digest")


def redacted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return redact(docs, learn_field(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``copies``, how often the mix takes a document; those that it doesn't take go.

    Each row gets its own copies whatever its id. A column ``copies`` of the input is replaced.
    """
    rows = numbered(spark, docs.drop("copies"), "mix")
    return rows.join(mix_sources(rows, row_column="__row").filter("copies > 0").select("__row", "copies"), "__row").drop("__row")


STAGES = [
    ("language identification", identified),
    ("near copies", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("personal data", redacted),
    ("source mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages; each stage's result is kept in the shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
