"""Time-dependent queries give the same rows whatever the session time zone."""

import os

import pytest

from starforge.plans import music
from tests.compare import diff
from tests.conftest import data_dir

QUERIES = ["time_keyed", "time_periodic", "late_event_report", "plays_by_hour_weekday", "daily_listeners"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_another_zone(spark, name):
    root = os.path.join(data_dir(), "sf0.001")
    fn = getattr(music, name)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [tuple(r) for r in fn(spark, root).collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = [tuple(r) for r in fn(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert not diff(utc, other), diff(utc, other)
