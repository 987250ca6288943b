"""Queries over the arrivals inputs (``arrivals``, ``label_lines``,
``temperatures``, ``demographics``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.calendar import month_index
from starforge.functions.cleaning import (
    double_to_int,
    is_blank,
    parse_int_text,
    text_to_date,
    text_to_double,
    text_to_int,
)
from starforge.models import arrivals as A
from starforge.operators.joins import decode
from starforge.operators.quality import describe, foreign_key_orphans, missing_values, union_all
from starforge.operators.tables import load_staging, read_table, replace_table
from starforge.sources import code_lists as cl
from starforge.session import run_dir, shared_dir
from starforge.sources.tables import read_raw
from starforge.specs import F_IMMI, STAGING_TEMPERATURES

log = logging.getLogger(__name__)


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "arrivals")


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return cl.extract_code_lists(read_raw(spark, root, "label_lines"))


def _temps(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "temperatures")


def _demo(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "demographics")


# ------------------------------------------------------------------ star tables


def arrivals_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the arrivals fact, one folder per state of address, and return the stored rows.

    Distinct records, SAS day numbers as dates, unique ``case_id``.
    """
    out = out or f"{run_dir(spark, 'arrivals_fact')}/f_immi"
    replace_table(A.arrivals_fact(_arrivals(spark, root)), out, ["state_code"])
    return read_table(spark, out, F_IMMI)


def stage_temperatures(
    spark: SparkSession, root: str, out: str | None = None, append: bool = False, allow_rejects: bool = True
) -> DataFrame:
    """Load the staging table of city temperatures and return it; rows that do not convert are stored beside it."""
    out = out or f"{run_dir(spark, 'staging')}/temperatures"
    load_staging(*A.stage_temperatures(_temps(spark, root)), out, append, allow_rejects)
    return read_table(spark, out, STAGING_TEMPERATURES)


def person_dim(spark: SparkSession, root: str) -> DataFrame:
    """Traveller dimension of the arrivals star."""
    return A.person_dim(_arrivals(spark, root))


def flight_dim(spark: SparkSession, root: str) -> DataFrame:
    """Flight dimension of the arrivals star."""
    return A.flight_dim(_arrivals(spark, root))


def temperature_dim(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperatures of United States cities with date, year and month."""
    return A.temperature_dim(_temps(spark, root))


def population_dim(spark: SparkSession, root: str) -> DataFrame:
    """City population dimension (male, female, veteran and foreign-born counts)."""
    return A.population_dim(_demo(spark, root))


def race_dim(spark: SparkSession, root: str) -> DataFrame:
    """People per city and race."""
    return A.race_dim(_demo(spark, root))


def city_stats_dim(spark: SparkSession, root: str) -> DataFrame:
    """Median age and household size per city, names upper-cased after de-duplication."""
    return A.city_stats_dim(_demo(spark, root))


def extract_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """``(format_name, code, label)`` rows of every list in the code-list text."""
    return _lists(spark, root)


def country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Country code table ``(code, country)`` from the country list."""
    return cl.country_codes(_lists(spark, root))


def port_codes(spark: SparkSession, root: str) -> DataFrame:
    """Port-of-entry code table ``(code, city)`` from the port list."""
    return cl.port_codes(_lists(spark, root))


def state_codes(spark: SparkSession, root: str) -> DataFrame:
    """State code table ``(code, state)`` from the address list, catch-all code included."""
    return cl.state_codes(_lists(spark, root))


def mode_codes(spark: SparkSession, root: str) -> DataFrame:
    """Mode-of-travel code table ``(code, mode)``."""
    return cl.mode_codes(_lists(spark, root))


def decode_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rows with readable country, port, state, mode and visa labels."""
    return A.decode_arrivals(_arrivals(spark, root), _lists(spark, root))


def record_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Record ids used by several distinct records (or NULL): the key check before joins."""
    return A.record_id_conflicts(_arrivals(spark, root))


def arrivals_wide(spark: SparkSession, root: str) -> DataFrame:
    """Fact widened with traveller and flight rows by record id.

    Record ids that are not unique make the joins fan out; their number is
    reported (logged) before the joined plan is returned.
    """
    raw = _arrivals(spark, root)
    conflicts = A.record_id_conflicts(raw).count()
    if conflicts:
        log.warning("arrivals_wide: %d record ids are not unique; joins on cic_id fan out", conflicts)
    return A.arrivals_wide(A.arrivals_fact(raw), A.person_dim(raw), A.flight_dim(raw))


# ------------------------------------------------------------------ enrichment

# A port label of the form 'CITY, ST'.
_PLACE = r"^([^,]+),[ \t]*([A-Za-z]{2})$"


def enrich_ports_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Each port with its city's population and mean temperature.

    Ports are matched by upper-cased city name and state code; labels that do
    not read ``CITY, ST`` match nothing.  ``shared_name`` flags city names
    found in the demographics of more than one state.  Every side is first
    aggregated to one row per join key, so no join can fan out.
    """
    parsed = _port_places(spark, root)
    demo = _demo(spark, root).select(
        F.upper("city").alias("city"),
        "state_code",
        parse_int_text(F.col("survey_year")).alias("year"),
        text_to_int(F.col("total_population")).alias("pop"),
    )
    latest = demo.groupBy("city", "state_code").agg(F.max(F.struct("year", "pop")).alias("latest"))
    population = latest.select("city", "state_code", F.col("latest.pop").alias("population"))
    shared = demo.groupBy("city").agg((F.count_distinct("state_code") > 1).alias("shared_name"))
    temps = (
        A.temperature_dim(_temps(spark, root))
        .groupBy(F.upper("city").alias("city"))
        .agg(F.avg("avg_temp").alias("avg_temp"))
    )
    out = (
        parsed.join(population, ["city", "state_code"], "left")
        .join(temps, "city", "left")
        .join(shared, "city", "left")
    )
    return out.select(
        "port_code", "city", "state_code", "population", "avg_temp",
        F.when(F.col("city").isNotNull(), F.coalesce("shared_name", F.lit(False))).alias("shared_name"),
    )


def _port_places(spark: SparkSession, root: str) -> DataFrame:
    """``(port_code, city, state_code)`` of ports whose label reads ``CITY, ST``; others get NULLs."""
    label = F.trim("city")
    return cl.port_codes(_lists(spark, root)).select(
        F.col("code").alias("port_code"),
        F.when(label.rlike(_PLACE), F.upper(F.trim(F.regexp_extract(label, _PLACE, 1)))).alias("city"),
        F.when(label.rlike(_PLACE), F.upper(F.regexp_extract(label, _PLACE, 2))).alias("state_code"),
    )


def arrivals_vs_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and calendar month next to the port city's usual temperature then.

    ``arrivals`` counts distinct arrival records of that port in that calendar
    month over all years; ``avg_temp`` is the mean of the city's monthly
    temperatures for that calendar month over all years (NULL when the port
    label names no city or the city has no temperatures).  Both sides are
    aggregated to one row per (city or port, month) before the join.
    """
    recs = A.arrival_records(_arrivals(spark, root))
    per_port = recs.groupBy(F.col("city_code").alias("port_code"), "month").agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    climate = (
        A.temperature_dim(_temps(spark, root))
        .where(F.col("month").isNotNull())
        .groupBy(F.upper("city").alias("city"), "month")
        .agg(F.avg("avg_temp").alias("avg_temp"))
    )
    placed = per_port.join(_port_places(spark, root), "port_code", "left")
    return placed.join(climate, ["city", "month"], "left").select("port_code", "city", "month", "arrivals", "avg_temp")


def arrivals_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per port with the port city's population and arrivals per 1,000 residents.

    Population is the latest survey year's total for the city and state code
    (as in :func:`enrich_ports_by_place`); the rate is NULL without a
    population or with a population of 0.
    """
    recs = A.arrival_records(_arrivals(spark, root))
    per_port = recs.groupBy(F.col("city_code").alias("port_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    places = enrich_ports_by_place(spark, root).select("port_code", "city", "state_code", "population")
    joined = per_port.join(places, "port_code", "left")
    rate = F.when(F.col("population") > 0, F.col("arrivals") * 1000.0 / F.col("population"))
    return joined.select(
        "port_code", "city", "state_code", "arrivals", "population", rate.cast("double").alias("arrivals_per_1000")
    )


# ------------------------------------------------------------------ reports


def arrivals_code_domain_report(spark: SparkSession, root: str) -> DataFrame:
    """Per coded column: rows valid, invalid, collapsed, unlisted or missing."""
    return A.code_domain_report(_arrivals(spark, root), _lists(spark, root))


def arrivals_by_month_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct arrival records per month and state of address, with the state's name."""
    return A.arrivals_by_month_state(A.arrival_records(_arrivals(spark, root)), _lists(spark, root))


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Records, departures, mean stay and negative stays per visa category."""
    return A.stay_length_by_visa(A.arrival_records(_arrivals(spark, root)))


def describe_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary statistics of the temperature figures (interpolated quartiles)."""
    return describe(A.temperature_dim(_temps(spark, root)), ["avg_temp", "avg_temp_uncertainty"], exact=True)


def describe_arrivals_approx(spark: SparkSession, root: str) -> DataFrame:
    """Summary of age, birth year and stay length; quartiles approximate, bounded memory."""
    raw = _arrivals(spark, root).select(
        "i94bir", "biryear", (F.col("depdate") - F.col("arrdate")).alias("stay_days")
    )
    return describe(raw, ["i94bir", "biryear", "stay_days"], exact=False)


def _rank(order: list) -> F.Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def top_ports(spark: SparkSession, root: str, year: int = 2016, k: int = 3) -> DataFrame:
    """The k busiest ports of a year over raw records (ties: lower code, NULL last)."""
    return _top_ports(_arrivals(spark, root), year, k)


def _top_ports(raw: DataFrame, year: int, k: int) -> DataFrame:
    counts = (
        raw.where(F.col("i94yr") == F.lit(float(year)))
        .groupBy(F.col("i94port").alias("port_code"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    order = [F.desc("arrivals"), F.asc_nulls_last("port_code")]
    top = counts.orderBy(*order).limit(k)
    return top.select(_rank(order).alias("rank"), "port_code", "arrivals")


def top_port_trend(spark: SparkSession, root: str, year: int = 2016, k: int = 5) -> DataFrame:
    """Monthly entries through the year's k busiest ports, over the whole span,
    with the change from the previous calendar month."""
    raw = _arrivals(spark, root)
    ports = _top_ports(raw, year, k).select(F.col("port_code").alias("__p"))
    # At most k rows: a broadcast of proven size.
    chosen = raw.join(F.broadcast(ports), F.col("i94port").eqNullSafe(F.col("__p")), "left_semi")
    monthly = chosen.groupBy(
        F.col("i94port").alias("port_code"),
        double_to_int(F.col("i94yr")).alias("year"),
        double_to_int(F.col("i94mon")).alias("month"),
    ).agg(F.count(F.lit(1)).alias("entries"))
    monthly = monthly.withColumn("__idx", month_index(F.col("year"), F.col("month")))
    prev = monthly.select(
        F.col("port_code").alias("__pp"), (F.col("__idx") + 1).alias("__idx"), F.col("entries").alias("__prev")
    )
    joined = monthly.join(
        prev, F.col("port_code").eqNullSafe(F.col("__pp")) & (monthly["__idx"] == prev["__idx"]), "left"
    )
    return joined.select(
        "port_code", "year", "month", "entries", (F.col("entries") - F.col("__prev")).alias("change")
    )


def top_citizenships(spark: SparkSession, root: str, year: int = 2016, k: int = 5) -> DataFrame:
    """Countries whose citizens arrive most in a year, with country names."""
    raw = _arrivals(spark, root)
    cit = double_to_int(F.col("i94cit"))
    counts = (
        raw.where((F.col("i94yr") == F.lit(float(year))) & cit.isNotNull())
        .groupBy(cit.alias("country_code"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    order = [F.desc("arrivals"), F.asc("country_code")]
    top = counts.orderBy(*order).limit(k)
    named = decode(top, F.col("country_code"), cl.country_codes(_lists(spark, root)), "country")
    return named.select(_rank(order).alias("rank"), "country_code", "country", "arrivals")


def arrivals_by_state_and_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per state of address and citizenship, with both labels; unlisted states take the catch-all label."""
    lists = _lists(spark, root)
    codes = [F.col("i94addr").alias("state_code"), double_to_int(F.col("i94cit")).alias("country_code")]
    counts = _arrivals(spark, root).groupBy(*codes).agg(F.count(F.lit(1)).alias("arrivals"))
    named = decode(counts, F.col("state_code"), cl.state_codes(lists), "state", fallback_code=A.CATCH_ALL_STATE)
    named = decode(named, F.col("country_code"), cl.country_codes(lists), "country")
    return named.select("state_code", "state", "country_code", "country", "arrivals")


def overstays_by_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """Visitors who left late or have no departure on record, per citizenship and visa type."""
    stays = A.stay_outcomes(_arrivals(spark, root))
    outcomes = ["no_limit", "on_time", "late", "no_departure"]
    counts = stays.groupBy(double_to_int(F.col("i94cit")).alias("country_code"), F.col("visatype").alias("visa_type")).agg(
        F.count(F.lit(1)).alias("records"),
        *(F.count_if(F.col("outcome") == o).alias(o) for o in outcomes),
        F.avg("days_late").alias("mean_days_late"),
    )
    named = decode(counts, F.col("country_code"), cl.country_codes(_lists(spark, root)), "country")
    return named.select("country_code", "country", "visa_type", "records", *outcomes, "mean_days_late")


def population_growth(
    spark: SparkSession, root: str, y0: int = 2010, y1: int = 2013, k: int = 5
) -> DataFrame:
    """States ranked by population growth between two survey years.

    Per city (and state code) and year the largest total population counts;
    only cities present in both years contribute.
    """
    d = _demo(spark, root).select(
        "city", "state_code",
        parse_int_text(F.col("survey_year")).alias("year"),
        text_to_int(F.col("total_population")).alias("pop"),
    ).where(F.col("pop").isNotNull() & F.col("year").isin(y0, y1))
    per_city = d.groupBy("city", "state_code").agg(
        F.max(F.when(F.col("year") == y0, F.col("pop"))).alias("p0"),
        F.max(F.when(F.col("year") == y1, F.col("pop"))).alias("p1"),
    ).where(F.col("p0").isNotNull() & F.col("p1").isNotNull())
    per_state = per_city.groupBy("state_code").agg(
        F.sum("p0").cast("long").alias("pop_y0"), F.sum("p1").cast("long").alias("pop_y1")
    ).withColumn("growth", F.col("pop_y1") - F.col("pop_y0"))
    order = [F.desc("growth"), F.asc("state_code")]
    top = per_state.orderBy(*order).limit(k)
    return top.select(
        _rank(order).alias("rank"), "state_code", "pop_y0", "pop_y1", "growth",
        F.when(F.col("pop_y0") != 0, F.col("growth") / F.col("pop_y0")).cast("double").alias("growth_rate"),
    )


# Text columns and the model type each must convert to.
CONFORMANCE_TARGETS = {
    "temperatures": [
        ("dt", "DATE"),
        ("average_temperature", "DOUBLE"),
        ("average_temperature_uncertainty", "DOUBLE"),
    ],
    "demographics": [
        ("median_age", "DOUBLE"),
        ("male_population", "INT"),
        ("female_population", "INT"),
        ("total_population", "INT"),
        ("number_of_veterans", "INT"),
        ("foreign_born", "INT"),
        ("average_household_size", "DOUBLE"),
        ("race_count", "INT"),
        ("survey_year", "INT"),
    ],
}
_CONVERTERS = {"DATE": text_to_date, "DOUBLE": text_to_double, "INT": text_to_int}


def schema_conformance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per text column: values that fail conversion to the model type, and blanks."""
    parts = []
    for table, targets in CONFORMANCE_TARGETS.items():
        df = read_raw(spark, root, table)
        aggs = []
        for col, typ in targets:
            c = F.col(col)
            aggs.append(F.count_if(c.isNotNull() & ~is_blank(c) & _CONVERTERS[typ](c).isNull()).alias(f"{col}__f"))
            aggs.append(F.count_if(is_blank(c)).alias(f"{col}__b"))
        one = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(typ).alias("target_type"),
                F.col(f"{col}__f").cast("long").alias("failed"), F.col(f"{col}__b").cast("long").alias("blank"),
            )
            for col, typ in targets
        ]
        parts.append(one.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return union_all(parts)


RAW_INPUTS = ["song_data", "log_events", "arrivals", "temperatures", "demographics"]


def missing_values_report(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, blank strings and NaNs per column of every raw input table."""
    return union_all(missing_values(read_raw(spark, root, t), t) for t in RAW_INPUTS)


def arrivals_orphans(spark: SparkSession, root: str) -> list[DataFrame]:
    """Orphan counts of the arrivals fact's port and state references."""
    raw = _arrivals(spark, root)
    lists = _lists(spark, root)
    fact = A.arrival_records(raw)
    refs = [
        ("city_code", "port_codes", cl.port_codes(lists)),
        ("state_code", "state_codes", cl.state_codes(lists)),
    ]
    return [
        foreign_key_orphans(fact, col, dim, "code").select(
            F.lit("arrivals_fact").alias("fact_table"),
            F.lit(col).alias("column_name"),
            F.lit(dim_name).alias("dim_table"),
            F.col("orphans").cast("long").alias("orphans"),
            (F.col("orphans") == 0).alias("passed"),
        )
        for col, dim_name, dim in refs
    ]


def star_tables(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, list[str], str | None]]:
    """The ten lake tables from the raw tables under ``root``."""
    return star_tables_from(
        _arrivals(spark, root), read_raw(spark, root, "label_lines"), _temps(spark, root), _demo(spark, root)
    )


def star_tables_from(
    raw: DataFrame, label_lines: DataFrame, temps: DataFrame, demo: DataFrame
) -> dict[str, tuple[DataFrame, list[str], str | None]]:
    """The ten lake tables: ``name -> (rows, partition columns, surrogate key)``.

    Inputs carry the raw schemas of ``starforge.specs`` (arrival records, code-list
    lines, temperature and demographics text rows), from tables or from files.
    """
    # Three code tables come from the lists: extract the text once.
    shared_dir(raw.sparkSession)
    lists = cl.extract_code_lists(label_lines).checkpoint(eager=True)
    return {
        "f_immi": (A.arrivals_fact(raw), ["state_code"], "case_id"),
        "dim_immi_person": (A.person_dim(raw), [], "immi_person_id"),
        "dim_immi_flight": (A.flight_dim(raw), [], "immi_flight_id"),
        "country_code": (cl.country_codes(lists), [], None),
        "city_code": (cl.port_codes(lists), [], None),
        "state_code": (cl.state_codes(lists), [], None),
        "dim_temp": (A.temperature_dim(temps), [], None),
        "dim_demo_pop": (A.population_dim(demo), [], "demo_pop_id"),
        "dim_demo_race": (A.race_dim(demo), [], "demo_race_id"),
        "dim_demo_stats": (A.city_stats_dim(demo), [], "demo_stats_id"),
    }
