"""Costs per member month and double billing, on small rows that are made up for these tests."""

from __future__ import annotations

import datetime as dt

from strata.plans.costs import cost_completion, double_billing, member_costs

UTC = dt.timezone.utc


def test_members_and_their_claims_by_month(spark):
    def at(month, day=1):
        return dt.datetime(2024, month, day, tzinfo=UTC)

    # p changes plan in February; q joins at the very end of January; r joins in March, after a claim.
    history = spark.createDataFrame(
        [("p", at(1, 5), at(2, 10), "basic", "west"), ("p", at(2, 10), None, "plus", "west"), ("q", at(2, 1), None, "basic", "west"), ("r", at(3, 9), None, "basic", "east")],
        "patient_id string, effective_from timestamp, effective_to timestamp, insurance_plan string, region string")
    claims = spark.createDataFrame(
        [("p", dt.date(2024, 1, 2), 10.0), ("p", dt.date(2024, 2, 1), 20.0), ("r", dt.date(2024, 2, 29), 40.0), ("r", dt.date(2024, 3, 1), 80.0), ("p", dt.date(2024, 4, 1), 5.0), ("p", None, 7.0)],
        "patient_id string, claim_date date, claim_amount double")
    got = sorted(map(tuple, member_costs(history, claims, at(4, 15)).collect()), key=str)
    assert got == sorted([
        ("2024-01", "basic", "west", 2, 1, 10.0, 5.0),
        ("2024-02", "plus", "west", 1, 1, 20.0, 20.0), ("2024-02", "basic", "west", 1, 0, 0.0, 0.0), ("2024-02", None, None, 0, 1, 40.0, None),
        ("2024-03", "plus", "west", 1, 0, 0.0, 0.0), ("2024-03", "basic", "west", 1, 0, 0.0, 0.0), ("2024-03", "basic", "east", 1, 1, 80.0, 80.0)], key=str)


def test_double_billing_leaves_out_the_dearest_claim(spark):
    day = dt.date(2024, 1, 2)
    rows = [("c1", "p", day, "g0439", "paid", "d1", 100.0), ("c2", "p", day, " G0439", "paid", "d2", 80.0), ("c3", "p", day, "G0439", "approved", None, 100.0),
            ("c4", "p", day, "G0439", "denied", "d1", 500.0), ("c5", "p", day, "99213", "paid", "d1", 1.0), ("c6", "q", day, "  ", "paid", "d1", 1.0),
            ("c7", "q", day, "  ", "paid", "d1", 1.0), ("c8", "q", None, "G0439", "paid", "d1", 1.0), ("c9", "q", None, "G0439", "paid", "d1", 1.0)]
    claims = spark.createDataFrame(rows, "claim_id string, patient_id string, claim_date date, procedure_code string, claim_status string, provider_id string, claim_amount double")
    assert [tuple(r) for r in double_billing(claims).collect()] == [("p", day, "G0439", ["c1", "c2", "c3"], 2, 180.0)]


def test_late_claims_complete_the_last_months(spark):
    # Half of each month's amount arrives one month late, so the last month has half of it to come.
    def claim(month, late):
        return f"{month}-{late}", dt.date(2024, month, 20), 50.0

    rows = [claim(m, late) for m in (1, 2, 3) for late in (0, 1)] + [("undated", None, 9.0)]
    claims = spark.createDataFrame(rows, "claim_id string, claim_date date, claim_amount double")
    first = [(f"{m}-{late}", dt.datetime(2024, m + late, 25, tzinfo=UTC)) for m in (1, 2, 3) for late in (0, 1)]
    deliveries = spark.createDataFrame(first + [(c, t + dt.timedelta(days=60)) for c, t in first], "claim_id string, _ingested_at timestamp")
    got = sorted(map(tuple, cost_completion(claims, deliveries, dt.datetime(2024, 4, 15, tzinfo=UTC)).collect()))
    assert got == [("2024-01", 2, 100.0, 1.0, 100.0), ("2024-02", 2, 100.0, 1.0, 100.0), ("2024-03", 1, 50.0, 2.0, 100.0)]
