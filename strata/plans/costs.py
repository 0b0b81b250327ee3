"""What care costs: claims per member month, claims still to come, and claims that may bill one service twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, RunConfig
from strata.operators.history import join_as_of
from strata.plans.layers import Layers
from strata.sources.tables import CLAIM_FEED


def member_costs(history: DataFrame, claims: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Members of each insurance plan and region in every month that ended by ``as_of``, and the cost of their claims.

    A month's last instant decides who is a member, and under which plan. Claims of patients who are none then
    have a row of their own, without plan and region. Members and claims are summed up apart, so that no claim
    is multiplied by a member's versions.
    """
    now, month = F.lit(as_of).cast("timestamp"), F.expr("INTERVAL 1 MONTH")
    # Each version counts for the ends of months that lie in it: from its start, and before its end.
    start = F.date_trunc("month", "effective_from")
    first = F.when(start == F.col("effective_from"), start).otherwise(start + month)
    last = F.date_trunc("month", F.least(F.col("effective_to") - F.expr("INTERVAL 1 MICROSECOND"), now))
    spans = history.select("insurance_plan", "region", first.alias("first"), last.alias("last")).filter("first <= last")
    members = spans.select(F.explode(F.sequence("first", "last", month)).alias("end"), "insurance_plan", "region", F.lit(1).alias("members"),
                           F.lit(0).alias("claims"), F.lit(0.0).alias("amount"))

    dated = claims.filter(F.col("claim_date").isNotNull()).withColumn("end", F.date_trunc("month", "claim_date") + month).filter(F.col("end") <= now)
    versions = history.select("patient_id", "effective_from", "effective_to", "insurance_plan", "region")
    billed = join_as_of(dated.select("patient_id", "end", "claim_amount"), versions, "patient_id", F.col("end")).select(
        "end", "__h_insurance_plan", "__h_region", F.lit(0), F.lit(1), F.coalesce("claim_amount", F.lit(0.0)))

    sums = members.union(billed).groupBy(F.date_format(F.col("end") - month, "yyyy-MM").alias("month"), "insurance_plan", "region").agg(
        F.sum("members").alias("member_months"), F.sum("claims").alias("claims"), F.sum("amount").alias("claim_total"))
    return sums.withColumn("cost_per_member_month", F.when(F.col("member_months") > 0, F.col("claim_total") / F.col("member_months")))


def double_billing(claims: DataFrame) -> DataFrame:
    """Claims of one patient, day and procedure under several claim ids, and what all but the dearest of them cost."""
    billed = claims.filter(F.col("claim_date").isNotNull() & (F.col("claim_status") != "denied") & (F.trim("procedure_code") != ""))
    groups = billed.groupBy("patient_id", "claim_date", F.upper(F.trim("procedure_code")).alias("procedure")).agg(
        F.sort_array(F.collect_list("claim_id")).alias("claim_ids"), F.size(F.collect_set("provider_id")).cast("bigint").alias("providers"),
        (F.sum("claim_amount") - F.max("claim_amount")).alias("excess_amount"))
    return groups.filter(F.size("claim_ids") > 1)


def cost_completion(claims: DataFrame, deliveries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What each month's claims will cost when late ones have come, by how late those of earlier months came.

    ``deliveries`` has ``claim_id`` and ``_ingested_at`` of every delivery. Claims are summed up by month and delay
    first; all later steps work on that table, which has a row at most for each pair of months.
    """
    last_month = F.add_months(F.lit(as_of.date().replace(day=1)), -1)
    reported = deliveries.groupBy("claim_id").agg(F.trunc(F.min("_ingested_at"), "month").alias("reported"))
    dated = claims.filter(F.col("claim_date").isNotNull()).withColumn("month", F.trunc("claim_date", "month")).join(reported, "claim_id")
    told = dated.filter((F.col("month") <= last_month) & (F.col("reported") <= last_month))

    def months(start: Column, end: Column) -> Column:
        return F.round(F.months_between(end, start)).cast("int")

    delay = F.greatest(months(F.col("month"), F.col("reported")), F.lit(0))
    sums = told.groupBy("month", delay.alias("delay")).agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("amount"))
    totals = sums.groupBy("month").agg(F.sum("claims").alias("claims"), F.sum("amount").alias("reported_total")).withColumn("age", months(F.col("month"), last_month))

    by_delay = Window.partitionBy("month").orderBy("delay")
    grid = totals.select("month", F.explode(F.sequence(F.lit(0), "age")).alias("delay")).join(sums, ["month", "delay"], "left")
    known = grid.select("month", "delay", F.sum(F.coalesce("amount", F.lit(0.0))).over(by_delay).alias("so_far"))
    known = known.withColumn("earlier", F.lag("so_far").over(by_delay))
    growth = known.groupBy("delay").agg(F.sum("so_far").alias("to"), F.sum("earlier").alias("from"))
    factor = F.when(F.col("from") > 0, F.col("to") / F.col("from")).otherwise(1.0)
    later = Window.orderBy(F.col("delay").desc()).rowsBetween(Window.unboundedPreceding, -1)
    still = growth.select(F.col("delay").alias("age"), F.coalesce(F.product(factor).over(later), F.lit(1.0)).alias("completion_factor"))
    return totals.join(still, "age").select(F.date_format("month", "yyyy-MM").alias("claim_month"), "claims", "reported_total", "completion_factor",
                                            (F.col("reported_total") * F.col("completion_factor")).alias("estimated_total"))


def member_month_costs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members and cost per member month, by month, insurance plan and region."""
    layers = Layers(spark, data_dir, RunConfig(as_of=as_of))
    return member_costs(layers.dimension, layers.claims_fact, layers.cfg.as_of)


def double_billing_groups(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Groups of gold claims that may bill the same service twice."""
    return double_billing(Layers(spark, data_dir, RunConfig(as_of=as_of)).claims_fact)


def claim_cost_completion(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reported and estimated final claim costs of each month."""
    layers = Layers(spark, data_dir, RunConfig(as_of=as_of))
    return cost_completion(layers.claims_fact, layers.table(CLAIM_FEED).select("claim_id", "_ingested_at"), layers.cfg.as_of)
