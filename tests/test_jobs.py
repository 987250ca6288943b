"""End-to-end jobs over a small raw folder built by the test."""

import os
from starforge.plans import jobs
from tests.conftest import data_dir

ROOT = os.path.join(data_dir(), "sf0.001")


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_lake_rerun_replaces(spark, tmp_dir):
    first = counts(jobs.build_music_lake(spark, ROOT, out=tmp_dir))
    second = counts(jobs.build_music_lake(spark, ROOT, out=tmp_dir))
    assert first == second


def test_many_song_folders_are_written_by_several_tasks(spark, tmp_dir):
    jobs.build_music_lake(spark, ROOT, out=tmp_dir)
    tasks = {name.split("-")[1] for _, _, files in os.walk(f"{tmp_dir}/songs") for name in files if name.startswith("part-")}
    assert len(tasks) > 1


def test_arrivals_lake_checks(spark, tmp_dir):
    report = {r["table_name"]: r for r in jobs.build_arrivals_lake(spark, ROOT, out=tmp_dir).collect()}
    assert len(report) == 10
    assert all(r["passed"] for r in report.values())
    again = {r["table_name"]: r["row_count"] for r in jobs.build_arrivals_lake(spark, ROOT, out=tmp_dir).collect()}
    assert again == {k: v["row_count"] for k, v in report.items()}


def test_staged_load_counts(spark, tmp_dir):
    got = counts(jobs.build_music_staged(spark, ROOT, out=tmp_dir))
    assert set(got) == {"staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"}
    assert all(v > 0 for v in got.values())


def plan_text(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_staged_fact_and_users_join_without_shuffle(spark, tmp_dir):
    jobs.build_music_staged(spark, ROOT, out=tmp_dir, database="starforge_test_staged")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plays = spark.table("starforge_test_staged.songplays")
        users = spark.table("starforge_test_staged.users")
        joined = plays.join(users.withColumnRenamed("level", "user_level"), "user_id")
        plan = plan_text(joined)
        assert "SortMergeJoin" in plan
        assert "Exchange hashpartitioning" not in plan
        assert joined.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.sql("DROP DATABASE starforge_test_staged CASCADE")


def test_check_lake_finds_every_table(spark, tmp_dir):
    import pytest

    from starforge.operators.quality import DataQualityError

    jobs.build_arrivals_lake(spark, ROOT, out=f"{tmp_dir}/lake")
    report = jobs.check_lake(spark, f"{tmp_dir}/lake").collect()
    assert {r["table_name"] for r in report} == {
        "f_immi", "dim_immi_person", "dim_immi_flight", "country_code", "city_code", "state_code",
        "dim_temp", "dim_demo_pop", "dim_demo_race", "dim_demo_stats",
    }
    assert all(r["passed"] for r in report)
    # An empty table under the root fails the gate.
    spark.createDataFrame([], "a int").write.parquet(f"{tmp_dir}/lake/empty_table")
    with pytest.raises(DataQualityError):
        jobs.check_lake(spark, f"{tmp_dir}/lake")


def test_arrivals_lake_from_raw_files(spark, tmp_dir):
    from starforge.sources.files import read_delimited_as, read_text_lines
    from starforge.specs import ARRIVALS, DEMOGRAPHICS, TEMPERATURES

    # Made-up raw inputs in their original file formats.
    with open(f"{tmp_dir}/labels.sas", "w") as f:
        f.write("/* lists */\r\nvalue i94cntyl\r\n 100 = 'ALPHA' ;\r\nvalue $i94prtl\r\n\t'P1'\t=\t'TOWN, AB'\r\n;\r\n"
                "value i94addrl\r\n\t'AB'='ABLAND'\r\n\t'99'='All Other Codes' ;\r\n")
    with open(f"{tmp_dir}/temps.csv", "w") as f:
        f.write("dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude\n"
                "2013-08-01,20.5,0.3,Town,United States,1N,2W\n2013-08-01,20.5,0.3,Town,United States,1N,2W\n")
    with open(f"{tmp_dir}/demo.csv", "w") as f:
        f.write("City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
                "Foreign-born;Average Household Size;State Code;Race;Count\n"
                "Town;Abland;33.5;100;120;220;7;9;2.5;AB;White;150\n")
    values = {f.name: None for f in ARRIVALS.fields}
    values.update(cicid=1.0, i94yr=2016.0, i94mon=4.0, i94cit=100.0, i94port="P1", i94addr="AB", arrdate=20545.0,
                  admnum=1.0, source_file="s")
    raw = spark.createDataFrame([tuple(values[f.name] for f in ARRIVALS.fields)], ARRIVALS)
    lines = read_text_lines(spark, f"{tmp_dir}/labels.sas")
    assert lines.where("line_no = 3").first()["line"] == " 100 = 'ALPHA' ;\r"
    temps = read_delimited_as(spark, f"{tmp_dir}/temps.csv", TEMPERATURES)
    demo = read_delimited_as(spark, f"{tmp_dir}/demo.csv", DEMOGRAPHICS, sep=";")
    assert demo.first()["median_age"] == "33.5" and demo.first()["survey_year"] is None
    report = {r["table_name"]: r["row_count"] for r in jobs.build_arrivals_lake_from(spark, raw, lines, temps, demo, f"{tmp_dir}/lake").collect()}
    assert report == {
        "f_immi": 1, "dim_immi_person": 1, "dim_immi_flight": 1, "country_code": 1, "city_code": 1,
        "state_code": 2, "dim_temp": 1, "dim_demo_pop": 1, "dim_demo_race": 1, "dim_demo_stats": 1,
    }
