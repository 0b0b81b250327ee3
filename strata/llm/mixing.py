"""Mixes sources to target weights by Pareto order sampling.

Each document gets an expected number of copies. Its whole part is taken for certain; for the rest the
documents of a source are ranked by random odds divided by inclusion odds, and the first are taken
until the source's words are reached. The size of each sample is thus fixed, while inclusion chances
differ. Everything is column expressions, and ranks are found by counting, so that no source is
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.lines import words_of
from strata.session import checkpoint_root

#: Ranges of ranks counted for each source; only documents of the range at the border are sorted.
_RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row for each source.

    Sources in code point order, NULL last, take ``weights`` in turn and share ``share`` times all
    sizes. A target stops at ``most`` times its source's size, and what is over goes to the others by
    weight. That ends at one level: a source has the smaller of its limit and level times weight.
    Sources are few, so one task orders them.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = limits.withColumn("level", F.struct(F.row_number().over(by_limit).alias("place"), (left / open_weight).alias("value")))
    # The first source below its limit sets the level for all after it.
    final = F.min(F.when(F.col("level.value") * F.col("weight") <= F.col("limit"), F.col("level"))).over(every).getField("value")
    return level.withColumn("final", final).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, favour: float = 0.5,
                seed: int = 11, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                row_column: str | None = None) -> DataFrame:
    """``(id_column, size, source, source_size, target, copies, taken)``, one row for each row of ``documents``.

    ``size`` is the number of words and ``taken`` is ``copies`` times it. Short documents of a source
    are expected somewhat more often than long ones, by ``favour`` (0: all alike), so that a source's
    share doesn't rest on a few long texts. No document is taken more than ``most`` times. The choice depends on ids and ``seed``
    only, so it repeats. NULL texts have size 0 and are not taken; a NULL source is one of its own.
    ``row_column``, if given, comes last in the result and tells rows of one id apart.
    """
    checkpoint_root(documents.sparkSession)
    row = F.col(row_column) if row_column else F.lit(0)
    docs = documents.select(F.col(id_column).alias("id"), row.alias("row"), F.col(source_column).alias("source"),
                            F.size(words_of(F.col(text_column))).cast("long").alias("size")).checkpoint()
    # A document's appeal falls from 1 to 0 with its size.
    appeal = F.lit(1.0) / (1 + F.col("size") / 500.0)
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(appeal * F.col("size")).alias("appeal_size"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    rates = (targets.join(sources.select(F.col("source").alias("own"), "appeal_size"), F.col("source").eqNullSafe(F.col("own"))).drop("own")
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
             .withColumn("mean", F.when(F.col("source_size") > 0, F.col("appeal_size") / F.col("source_size")).otherwise(0.0))
             .withColumnRenamed("source", "own"))
    swing = favour * F.least(F.col("rate"), most - F.col("rate"))
    chance = F.col("expected") - F.col("sure")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = draw / (1 - draw) * (1 - chance) / chance
    ranked = (docs.join(rates, F.col("source").eqNullSafe(F.col("own"))).drop("own")
              .withColumn("expected", F.least(F.greatest(F.col("rate") + swing * (appeal - F.col("mean")), F.lit(0.0)), F.lit(most)))
              .withColumn("sure", F.floor("expected"))
              .withColumn("odds", F.when((chance > 0) & (F.col("size") > 0), odds))
              .withColumn("range", F.floor(F.col("odds") / (1 + F.col("odds")) * _RANGES))
              .select("id", "row", "source", "size", "source_size", "target", "sure", "odds", "range"))
    before = Window.partitionBy("source").orderBy(F.col("range").asc_nulls_first())
    ranges = (ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.sum(F.col("sure") * F.col("size")).alias("certain"), F.first("target").alias("goal"))
              .withColumn("need", F.col("goal") - F.sum("certain").over(Window.partitionBy("source")))
              .filter(F.col("range").isNotNull())
              .withColumn("done", F.sum("words").over(before) - F.col("words"))
              .select(F.col("source").alias("own"), F.col("range").alias("own_range"), (F.col("need") - F.col("done")).alias("room"), "words"))
    placed = ranked.join(ranges, F.col("source").eqNullSafe(F.col("own")) & (F.col("range") == F.col("own_range")), "left")
    border = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    inside = Window.partitionBy("source", "range", border).orderBy("odds", "id", "size", "row")
    at_border = placed.filter(border).withColumn("sum", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    # The document at the border is taken if that comes nearer to the target.
    chosen = at_border.withColumn("more", (F.col("sum") - F.col("size") / 2 <= F.col("room")).cast("long"))
    others = placed.filter(~F.coalesce(border, F.lit(False))).withColumn("more", F.coalesce((F.col("room") >= F.col("words")).cast("long"), F.lit(0)))
    copies = F.when(F.col("size") > 0, F.col("sure") + F.col("more")).otherwise(0).cast("long")
    columns = [F.col("id").alias(id_column), "size", F.col("source").alias("source"), "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")]
    columns += [F.col("row").alias(row_column)] if row_column else []
    return others.select(*columns).union(chosen.select(*columns))
