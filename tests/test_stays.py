"""How stays end, on records worked out by hand."""

from starforge.models.arrivals import stay_outcomes

# 2016-01-10 is day 20463 after 1960-01-01.
DAY = 20463.0


def test_stay_outcomes(spark):
    rows = [
        (1, "01102016", DAY, "on_time", None),
        (2, "01102016", DAY + 3.9, "late", 3),
        (2, "01102016", DAY + 3.9, "late", 3),  # a repeated record counts once
        (3, "01102016", None, "no_departure", None),
        (4, "01102016", float("nan"), "no_departure", None),
        (5, "D/S", DAY, "no_limit", None),
        (6, "02302016", DAY, "no_limit", None),  # no such day
        (7, "1102016", None, "no_limit", None),
        (8, None, DAY, "no_limit", None),
        (9, "01102016\n", DAY, "no_limit", None),
    ]
    raw = spark.createDataFrame([r[:3] for r in rows], "cicid int, dtaddto string, depdate double")
    got = sorted((r.cicid, r.outcome, r.days_late) for r in stay_outcomes(raw).collect())
    assert got == sorted({(r[0], r[3], r[4]) for r in rows})
