"""The recurring refresh of the arrivals lake, over files made up for these tests."""

import pytest

from starforge.specs import ARRIVALS, DEMOGRAPHICS, TEMPERATURES
from starforge.streaming import lake

NAMES = {"arrivals": ARRIVALS, "temperatures": TEMPERATURES, "demographics": DEMOGRAPHICS}


def add_file(spark, folder, name, rows):
    types = NAMES[name]
    full = [tuple(r.get(c) for c in types.fieldNames()) for r in rows]
    spark.createDataFrame(full, types).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def arrival(cic, month, port="P1", airline="AA"):
    return {"cicid": float(cic), "i94yr": 2016.0, "i94mon": float(month), "i94port": port, "airline": airline, "visatype": "B2"}


def refresh(spark, folder):
    paths = {name: f"{folder}/{name}" for name in NAMES}
    found = lake.refresh_arrivals_lake(spark, paths, f"{folder}/lake", f"{folder}/checkpoints").collect()
    return {(r["table_name"], r["period"]): r["rows_added"] for r in found}


def test_each_refresh_appends_only_new_rows(spark, tmp_dir, monkeypatch):
    city = {"city": "Town", "state": "S", "state_code": "SS", "male_population": "1", "race": "White", "race_count": "5"}
    # The same flight in two months counts for the first; the fact has the month among its columns.
    add_file(spark, tmp_dir, "arrivals", [arrival(1, 2), arrival(1, 1), arrival(1, 1), arrival(2, 2)])
    heat = {"average_temperature": "1", "city": "Town", "country": "United States"}
    add_file(spark, tmp_dir, "temperatures", [heat | {"dt": "2001-02-01"}, heat | {"dt": "junk"}, heat | {"country": "US"}])
    add_file(spark, tmp_dir, "demographics", [city | {"survey_year": "2011"}, city | {"survey_year": "2010"}])
    assert refresh(spark, tmp_dir) == {
        ("f_immi", 201601): 1, ("f_immi", 201602): 2,
        ("dim_immi_person", 201601): 1, ("dim_immi_person", 201602): 1,
        ("dim_immi_flight", 201601): 1, ("dim_immi_flight", 201602): 1,
        ("dim_temp", 200102): 1, ("dim_temp", None): 1,
        **{(t, y): int(y == 2010) for t in ("dim_demo_pop", "dim_demo_race", "dim_demo_stats") for y in (2010, 2011)},
    }
    assert refresh(spark, tmp_dir) == {}

    # The next run stops between two tables; the one after it finishes the same load.
    add_file(spark, tmp_dir, "arrivals", [arrival(2, 2), arrival(2, 3, "P2"), arrival(3, 3)])
    whole = lake.append_new_rows

    def stopped(batch, table, *rest):
        if table.name == "dim_immi_flight":
            raise RuntimeError("stopped")
        return whole(batch, table, *rest)

    monkeypatch.setattr(lake, "append_new_rows", stopped)
    with pytest.raises(Exception, match="stopped"):
        refresh(spark, tmp_dir)
    monkeypatch.setattr(lake, "append_new_rows", whole)
    got = refresh(spark, tmp_dir)
    assert got == {
        ("f_immi", 201602): 0, ("f_immi", 201603): 2, ("dim_immi_person", 201602): 0, ("dim_immi_person", 201603): 1,
        ("dim_immi_flight", 201602): 0, ("dim_immi_flight", 201603): 1,
    }
    fact = lake.read_lake_table(spark, f"{tmp_dir}/lake", "f_immi").collect()
    assert len(fact) == len({r["case_id"] for r in fact}) == 5
    assert sorted(r["cic_id"] for r in lake.read_lake_table(spark, f"{tmp_dir}/lake", "dim_immi_flight").collect()) == [1, 2, 3]
