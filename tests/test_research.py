"""The research extract and discharge features, on small rows that are made up for these tests."""

from __future__ import annotations

import datetime as dt
import hashlib

from strata.plans.research import discharge_features, pseudonymous_facts

UTC = dt.timezone.utc


def day(n):
    return n and dt.date(2024, 1, 1) + dt.timedelta(days=n - 1)


def test_extract_shifts_all_dates_of_a_patient_alike_and_masks_rare_groups(spark):
    claims = spark.createDataFrame([("c1", "p", day(5), "I10", 10.0), ("c2", "q", None, None, 20.0)], "claim_id string, patient_id string, claim_date date, diagnosis_code string, claim_amount double")
    events = spark.createDataFrame([("e1", "p", day(9), "admission")], "event_id string, patient_id string, event_date date, event_type string")
    current = spark.createDataFrame([("p", 40, "F", None), ("r", 40, "F", None), ("q", 41, "F", None)], "patient_id string, age_years int, sex string, region string")

    def key(*texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    moved = dt.timedelta(days=1 + int(key("p", "salt", "date")[:8], 16) % 365)
    got = sorted(map(tuple, pseudonymous_facts(claims, events, current, "salt", 2).collect()), key=str)
    assert got == sorted([("claim", key("c1", "salt"), key("p", "salt"), day(5) - moved, "I10", 10.0, 40, "F", None),
                          ("claim", key("c2", "salt"), key("q", "salt"), None, None, 20.0, None, None, None),
                          ("event", key("e1", "salt"), key("p", "salt"), day(9) - moved, "admission", None, 40, "F", None)], key=str)


def test_discharge_features_know_nothing_of_later_days(spark):
    stays = spark.createDataFrame([("p", "a0", day(-400), day(-398), 2), ("p", "a1", day(1), day(3), 2), ("p", "a2", day(20), day(22), 2), ("p", "a3", day(80), None, None), ("q", "b1", day(90), day(95), 5)],
                                  "patient_id string, admission_event_id string, admission_date date, discharge_date date, stay_days int")
    history = spark.createDataFrame([("p", dt.datetime(2024, 1, 2, tzinfo=UTC), dt.datetime(2024, 1, 22, tzinfo=UTC), "basic", "west"), ("p", dt.datetime(2024, 1, 22, tzinfo=UTC), None, "plus", "west")],
                                    "patient_id string, effective_from timestamp, effective_to timestamp, insurance_plan string, region string")
    claims = spark.createDataFrame([("p", day(-362), 1.0), ("p", day(-363), 2.0), ("p", day(3), 4.0), ("p", day(4), 8.0)], "patient_id string, claim_date date, claim_amount double")
    readings = spark.createDataFrame([("p", "e1", day(2), 120, 80), ("p", "e2", day(2), 130, 80), ("p", "e3", day(23), 140, 80)],
                                     "patient_id string, event_id string, event_date date, systolic int, diastolic int")
    got = {r.admission_event_id: tuple(r)[4:] for r in discharge_features(stays, history, claims, readings, day(106)).collect()}
    assert got == {"a0": (None, None, 0, 0.0, None, False), "a1": ("basic", "west", 0, 5.0, 130, True), "a2": ("plus", "west", 1, 12.0, 130, False),
                   "b1": (None, None, 0, 0.0, None, None)}
