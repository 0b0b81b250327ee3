"""Episodes of care and lab values, on small rows that are made up for these tests."""

from __future__ import annotations

import datetime as dt

from strata.plans.care import episodes, inpatient_census, lab_trends, readmissions


def day(n):
    return n and dt.date(2024, 1, 1) + dt.timedelta(days=n - 1)


def test_episodes_end_after_the_gap_and_take_the_claims_within(spark):
    events = [("p", 1, "admission"), ("p", 1, "vitals"), ("p", 31, "discharge"), ("p", 62, "admission"), ("q", 5, "vitals"), ("p", None, "vitals")]
    claims = [("p", 1, 1.0), ("p", 20, 2.0), ("p", 20, None), ("p", 31, 4.0), ("p", 40, 8.0), ("p", 62, 16.0), ("p", 70, 32.0), ("r", 5, 1.0), ("q", 4, 1.0), ("p", None, 1.0)]
    e = spark.createDataFrame([(p, day(n), t) for p, n, t in events], "patient_id string, event_date date, event_type string")
    c = spark.createDataFrame([(p, day(n), a) for p, n, a in claims], "patient_id string, claim_date date, claim_amount double")
    assert sorted(map(tuple, episodes(e, c).collect())) == [
        ("p", day(1), day(31), 3, 1, 4, 7.0), ("p", day(62), day(62), 1, 1, 1, 16.0), ("q", day(5), day(5), 1, 0, 0, 0.0)]
    assert episodes(e, c, 31).count() == 2


def test_lab_values_and_their_changes(spark):
    texts = [("e1", 1, "GLUCOSE fasting 105 MG/DL"), ("e2", 2, "hemoglobin a1c 6.9%"), ("e3", 2, "Lipid panel pending"), ("e4", 3, "Glucose 7, glucose: 99.5mg/dL; Cholesterol 180 mg/dL"),
             ("e5", 3, "glucose 101.25  mg/dl and hemoglobin 13.5 g/dL"), ("e6", None, "glucose 90 mg/dL"), ("e7", 1, None)]
    df = spark.createDataFrame([(e, "p", day(n), "lab_result", t) for e, n, t in texts] + [("e8", "p", day(2), "vitals", "glucose 1 mg/dL")],
                               "event_id string, patient_id string, event_date date, event_type string, clinical_results string")
    found = sorted((r.event_id, r.test, r.value, r.previous_value, r.value_change) for r in lab_trends(df).collect())
    assert found == [("e1", "glucose", 105.0, None, None), ("e4", "cholesterol", 180.0, None, None), ("e4", "glucose", 99.5, 105.0, -5.5),
                     ("e5", "glucose", 101.25, 99.5, 1.75), ("e5", "hemoglobin", 13.5, None, None), ("e6", "glucose", 90.0, 101.25, -11.25)]


def made_up_stays(spark):
    rows = [("p", "a1", 1, 3), ("p", "a2", 3, 5), ("p", "a3", 35, None), ("p", "a4", 70, 70), ("q", "b1", 2, 4), ("q", "b2", 35, 36)]
    return spark.createDataFrame([(p, a, day(s), day(e)) for p, a, s, e in rows],
                                 "patient_id string, admission_event_id string, admission_date date, discharge_date date")


def test_readmissions_follow_within_days(spark):
    stays = made_up_stays(spark)
    assert sorted(map(tuple, readmissions(stays).collect())) == [("2024-01", 3, 2, 200 / 3), ("2024-02", 1, 0, 0.0), ("2024-03", 1, 0, 0.0)]
    assert {r.discharge_month: r.readmissions for r in readmissions(stays, 31).collect()} == {"2024-01": 3, "2024-02": 0, "2024-03": 0}


def test_census_counts_each_day(spark):
    stays = made_up_stays(spark)
    got = {r.day: tuple(r)[1:] for r in inpatient_census(stays, day(36)).collect()}
    assert sorted(got) == [day(n) for n in range(1, 37)]
    rows = [(r.admission_date, r.discharge_date) for r in stays.collect()]
    for n in range(1, 37):
        assert got[day(n)] == (sum(s == day(n) for s, _ in rows), sum(e == day(n) for _, e in rows),
                               sum(e is not None and s <= day(n) < e for s, e in rows), sum(e is None and s <= day(n) for s, e in rows)), n
    assert inpatient_census(stays.limit(0), day(9)).count() == inpatient_census(stays, dt.date(2023, 1, 1)).count() == 0
