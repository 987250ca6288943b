"""Drop and fill policies on rows made up for these tests."""

import math

from starforge.models import arrivals as A
from starforge.operators.fills import FILLED, fill_report
from starforge.specs import ARRIVALS, DEMOGRAPHICS, TEMPERATURES


def frame(spark, types, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in types.fieldNames()) for r in rows], types)


def test_population_figures_follow_from_each_other(spark):
    figures = [("1", "2", " "), (" 1", None, "3"), ("", "2", "3"), ("", "", "3"), ("x", "", "3"), ("1", "2", "9"), ("1", "2", " ")]
    names = ("male_population", "female_population", "total_population")
    raw = frame(spark, DEMOGRAPHICS, [dict(zip(names, f)) | {"city": "Town"} for f in figures])
    cleaned = A.clean_demographics(raw)
    got = sorted((tuple(r[c] for c in names), r[FILLED]) for r in cleaned.collect())
    assert got == sorted([
        (("1", "2", "3"), ["total_population"]), ((" 1", "2", "3"), ["female_population"]), (("1", "2", "3"), ["male_population"]),
        (("", "", "3"), []), (("x", "", "3"), []), (("1", "2", "9"), []),
    ])
    assert {r["city"] for r in cleaned.collect()} == {"TOWN"}
    again = fill_report(A.clean_demographics(cleaned.drop(FILLED)), "d").collect()
    assert len(again) == len(DEMOGRAPHICS) and not any(r["filled"] for r in again)


def test_unlisted_states_and_missing_modes(spark):
    states = spark.createDataFrame([("CA", "California"), ("99", "Others"), ("CA", "again")], "code string, state string")
    values = [("CA", 1.0), ("ca", math.nan), (None, None), ("99", 9.0), ("CA", 1.0)]
    raw = frame(spark, ARRIVALS, [{"i94addr": a, "i94mode": m} for a, m in values])
    got = sorted((r["i94addr"], r["i94mode"], r[FILLED]) for r in A.clean_records(raw, states).collect())
    both = ["i94addr", "i94mode"]
    assert got == [("99", 9.0, []), ("99", 9.0, both), ("99", 9.0, both), ("CA", 1.0, [])]


def test_temperatures_need_a_date_and_a_mean(spark):
    values = [("2001-02-03", "1"), ("2001-02-30", "1"), ("2001-02-03", " "), (None, "1"), ("2001-02-03", "1")]
    raw = frame(spark, TEMPERATURES, [{"dt": d, "average_temperature": t, "city": "é"} for d, t in values])
    assert [(r["dt"], r["city"]) for r in A.clean_temperatures(raw).collect()] == [("2001-02-03", "É")]
