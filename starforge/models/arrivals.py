"""Border-arrivals star: arrivals fact, traveller and flight dimensions, code
tables, city temperature and demographics dimensions.

Raw numbers arrive as doubles and raw figures as text; every builder takes the
distinct raw rows first (NULLs compare equal) and converts afterwards, so two
raw rows that differ only in a way the conversion hides stay two rows.
Generated surrogate keys are unique but their values are left open
(``monotonically_increasing_id``: no shuffle, no single task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.calendar import from_sas_date
from starforge.functions.cleaning import (
    blanks_to_null,
    double_to_int,
    double_to_long,
    nan_to_null,
    strip_ws,
    text_to_date,
    text_to_double,
    text_to_int,
)
from starforge.functions.keys import unique_key
from starforge.operators.fills import drop_missing, fill, is_missing, missing_part
from starforge.operators.joins import broadcast_bounded, decode, fits_broadcast
from starforge.session import shared_dir
from starforge.sources import code_lists as cl

# Raw columns that tell the rows of each table apart.
FACT_SOURCE = ["cicid", "i94yr", "i94mon", "i94port", "i94addr", "arrdate", "depdate", "i94mode", "i94visa"]
PERSON_SOURCE = ["cicid", "i94cit", "i94res", "biryear", "gender", "insnum", "visatype"]
FLIGHT_SOURCE = ["cicid", "airline", "admnum", "fltno"]
TEMPERATURE_SOURCE = ["dt", "average_temperature", "average_temperature_uncertainty", "city", "country"]
POPULATION_SOURCE = ["city", "state", "state_code", "male_population", "female_population", "number_of_veterans", "foreign_born"]
RACE_SOURCE = ["city", "state", "race", "race_count"]
CITY_STATS_SOURCE = ["city", "state", "median_age", "average_household_size"]
FACT_COLUMNS = [
    "cic_id", "year", "month", "city_code", "state_code", "arrival_date", "departure_date", "mode", "visa_type_code",
]

US = "United States"
CATCH_ALL_STATE = "99"
MODE_NOT_REPORTED = 9


def fact_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert the fact's raw columns (doubles, SAS day numbers) to their model types.

    Columns named in ``keep`` are carried through unchanged after the fact columns.
    """
    return raw.select(
        double_to_long(F.col("cicid")).alias("cic_id"),
        double_to_int(F.col("i94yr")).alias("year"),
        double_to_int(F.col("i94mon")).alias("month"),
        F.col("i94port").alias("city_code"),
        F.col("i94addr").alias("state_code"),
        from_sas_date(F.col("arrdate")).alias("arrival_date"),
        from_sas_date(F.col("depdate")).alias("departure_date"),
        double_to_int(F.col("i94mode")).alias("mode"),
        double_to_int(F.col("i94visa")).alias("visa_type_code"),
        *keep,
    )


def arrival_records(raw: DataFrame) -> DataFrame:
    """Distinct arrival records with model types, without the surrogate key."""
    return fact_columns(raw.select(*FACT_SOURCE).distinct())


def arrivals_fact(raw: DataFrame) -> DataFrame:
    """The arrivals fact: distinct records, converted, with a unique ``case_id``."""
    return unique_key(arrival_records(raw), "case_id").select("case_id", *FACT_COLUMNS)


def _keyed(rows: DataFrame, key: str) -> DataFrame:
    return unique_key(rows, key).select(key, *rows.columns)


def person_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert the traveller dimension's raw columns; those in ``keep`` follow unchanged."""
    return raw.select(
        double_to_long(F.col("cicid")).alias("cic_id"),
        double_to_int(F.col("i94cit")).alias("citizen_country"),
        double_to_int(F.col("i94res")).alias("residence_country"),
        double_to_int(F.col("biryear")).alias("birth_year"),
        "gender",
        F.col("insnum").alias("ins_num"),
        F.col("visatype").alias("visa_type"),
        *keep,
    )


def person_dim(raw: DataFrame) -> DataFrame:
    """Traveller dimension: one row per distinct (record id, citizenship, residence, birth year,
    gender, INS number, visa type), with a unique key.
    """
    return _keyed(person_columns(raw.select(*PERSON_SOURCE).distinct()), "immi_person_id")


def flight_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert the flight dimension's raw columns; those in ``keep`` follow unchanged."""
    return raw.select(
        double_to_long(F.col("cicid")).alias("cic_id"),
        "airline",
        double_to_long(F.col("admnum")).alias("admin_num"),
        F.col("fltno").alias("flight_number"),
        *keep,
    )


def flight_dim(raw: DataFrame) -> DataFrame:
    """Flight dimension: one row per distinct (record id, airline, admission number, flight number);
    admission numbers as BIGINT, flight numbers keep leading zeros.
    """
    return _keyed(flight_columns(raw.select(*FLIGHT_SOURCE).distinct()), "immi_flight_id")


def temperature_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert the temperature dimension's raw text; columns in ``keep`` follow unchanged."""
    dt = text_to_date(F.col("dt"))
    return raw.select(
        dt.alias("dt"),
        text_to_double(F.col("average_temperature")).alias("avg_temp"),
        text_to_double(F.col("average_temperature_uncertainty")).alias("avg_temp_uncertainty"),
        "city",
        "country",
        F.year(dt).cast("int").alias("year"),
        F.month(dt).cast("int").alias("month"),
        *keep,
    )


def temperature_dim(raw: DataFrame, country: str = US) -> DataFrame:
    """Monthly temperatures of one country's cities with date, year and month."""
    return temperature_columns(raw.where(F.col("country") == country).select(*TEMPERATURE_SOURCE).distinct())


def stage_temperatures(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """City temperatures in staging types, repeats kept, and the rows that do not convert.

    Blank text becomes NULL. A row is rejected when its date is not a valid ``yyyy-mm-dd`` or a figure
    is not a decimal number, white space around them aside; ``bad_columns`` names the failing ones.
    """
    typed = {
        "dt": text_to_date(strip_ws(F.col("dt"))),
        "average_temperature": text_to_double(F.col("average_temperature")),
        "average_temperature_uncertainty": text_to_double(F.col("average_temperature_uncertainty")),
    }
    bad = [F.when(blanks_to_null(F.col(c)).isNotNull() & value.isNull(), F.lit(c)) for c, value in typed.items()]
    tagged = raw.withColumn("bad_columns", F.concat_ws(",", *bad))
    places = [blanks_to_null(F.col(c)).alias(c) for c in ("city", "country", "latitude", "longitude")]
    rows = tagged.where("bad_columns = ''").select(*(value.alias(c) for c, value in typed.items()), *places)
    return rows, tagged.where("bad_columns != ''")


def population_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert the population dimension's raw text; columns in ``keep`` follow unchanged."""
    return raw.select(
        "city",
        "state",
        "state_code",
        text_to_int(F.col("male_population")).alias("num_male"),
        text_to_int(F.col("female_population")).alias("num_female"),
        text_to_int(F.col("number_of_veterans")).alias("num_veterans"),
        text_to_int(F.col("foreign_born")).alias("num_foreign_born"),
        *keep,
    )


def population_dim(raw: DataFrame) -> DataFrame:
    """City population dimension: male, female, veteran and foreign-born counts per distinct text row,
    each under its own name; empty text gives NULL.
    """
    return _keyed(population_columns(raw.select(*POPULATION_SOURCE).distinct()), "demo_pop_id")


def race_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert the race dimension's raw text; columns in ``keep`` follow unchanged."""
    return raw.select("city", "state", "race", text_to_int(F.col("race_count")).alias("num"), *keep)


def race_dim(raw: DataFrame) -> DataFrame:
    """People per city and race: one row per distinct (city, state, race, count) text row, the count as
    INT.
    """
    return _keyed(race_columns(raw.select(*RACE_SOURCE).distinct()), "demo_race_id")


def city_stats_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert the city figures' raw text, names upper-cased; columns in ``keep`` follow unchanged."""
    return raw.select(
        F.upper("city").alias("city"),
        F.upper("state").alias("state"),
        text_to_double(F.col("median_age")).alias("median_age"),
        text_to_double(F.col("average_household_size")).alias("avg_household_size"),
        *keep,
    )


def city_stats_dim(raw: DataFrame) -> DataFrame:
    """Median age and household size per city; names upper-cased after ``distinct``."""
    return _keyed(city_stats_columns(raw.select(*CITY_STATS_SOURCE).distinct()), "demo_stats_id")


def clean_records(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct arrival records; an unlisted or missing state becomes the catch-all, a missing mode "not reported"."""
    codes = states.select(F.col("code").alias("_listed")).distinct()
    rows = raw.distinct().join(broadcast_bounded(codes), F.col("i94addr") == F.col("_listed"), "left")
    filled = fill(
        rows,
        {
            "i94addr": F.when(F.col("_listed").isNull() | is_missing(rows, "i94addr"), F.lit(CATCH_ALL_STATE)),
            "i94mode": F.when(is_missing(rows, "i94mode"), F.lit(MODE_NOT_REPORTED)),
        },
    )
    return filled.drop("_listed")


def clean_temperatures(raw: DataFrame) -> DataFrame:
    """Distinct temperature rows with a valid date and a mean; city names in upper case."""
    rows = drop_missing(raw.distinct().where(text_to_date(F.col("dt")).isNotNull()), "average_temperature")
    return fill(rows, {}).withColumn("city", F.upper("city"))


def clean_demographics(raw: DataFrame) -> DataFrame:
    """Distinct demographics rows; one missing population figure follows from the others. Names in upper case."""
    rows = raw.distinct()
    filled = fill(rows, missing_part(rows, "male_population", "female_population", "total_population"))
    return filled.withColumns({"city": F.upper("city"), "state": F.upper("state")})


def decode_arrivals(raw: DataFrame, lists: DataFrame) -> DataFrame:
    """Arrival rows (repeats kept) with labels for country, port, state, mode and visa.

    Code tables are small and bounded, so every lookup is a broadcast hash
    join: the fact is never shuffled.  An unlisted non-NULL state takes the
    catch-all label.
    """
    spark = raw.sparkSession
    # The lists feed six lookups: materialize them once (a small table) so the
    # text extraction runs once, then check their size once; every per-list
    # lookup below is a subset of it.
    shared_dir(spark)
    lists = lists.checkpoint(eager=True)
    bounded = fits_broadcast(lists)
    countries = cl.country_codes(lists)
    df = raw.select(
        double_to_long(F.col("cicid")).alias("cic_id"),
        F.col("i94port").alias("port_code"),
        F.col("i94addr").alias("state_code"),
        double_to_int(F.col("i94cit")).alias("__cit"),
        double_to_int(F.col("i94res")).alias("__res"),
        double_to_int(F.col("i94mode")).alias("__mode"),
        double_to_int(F.col("i94visa")).alias("__visa"),
    )
    df = decode(df, F.col("port_code"), cl.port_codes(lists), "port_label", size_checked=bounded)
    df = decode(
        df, F.col("state_code"), cl.state_codes(lists), "state_label", fallback_code=CATCH_ALL_STATE, size_checked=bounded
    )
    df = decode(df, F.col("__cit"), countries, "citizen_country", size_checked=bounded)
    df = decode(df, F.col("__res"), countries, "residence_country", size_checked=bounded)
    df = decode(df, F.col("__mode"), cl.mode_codes(lists), "mode", size_checked=bounded)
    df = decode(df, F.col("__visa"), cl.visa_codes(spark), "visa_category", size_checked=True)
    return df.select(
        "cic_id", "port_code", "port_label", "state_code", "state_label",
        "citizen_country", "residence_country", "mode", "visa_category",
    )


def arrivals_wide(fact: DataFrame, persons: DataFrame, flights: DataFrame) -> DataFrame:
    """Fact left-joined to traveller and flight rows on ``cic_id`` (fan-out kept).

    Both joins use the same key, so the second join reuses the first one's
    hash partitioning and the fact is shuffled once.
    """
    p = persons.select("cic_id", "citizen_country", "residence_country", "birth_year", "gender", "visa_type")
    f = flights.select("cic_id", "airline", "admin_num", "flight_number")
    return (
        fact.drop("case_id")
        .join(p, "cic_id", "left")
        .join(f, "cic_id", "left")
        .select(*FACT_COLUMNS, *p.columns[1:], *f.columns[1:])
    )


def record_id_conflicts(raw: DataFrame) -> DataFrame:
    """Record ids that are NULL or carried by several distinct records.

    ``files`` counts the source files of the raw rows with that id;
    ``first_month``/``last_month`` are ``year * 100 + month`` over its records.
    Both sides aggregate by the id, so the final join is co-partitioned.
    """
    recs = arrival_records(raw)
    per_id = recs.groupBy("cic_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.col("year") * 100 + F.col("month")).alias("first_month"),
        F.max(F.col("year") * 100 + F.col("month")).alias("last_month"),
    ).where((F.col("records") > 1) | F.col("cic_id").isNull())
    files = raw.groupBy(double_to_long(F.col("cicid")).alias("__id")).agg(
        F.count_distinct("source_file").alias("files")
    )
    return per_id.join(files, per_id["cic_id"].eqNullSafe(files["__id"]), "left").select(
        "cic_id", "records", F.coalesce("files", F.lit(0)).alias("files"),
        F.col("first_month").cast("int").alias("first_month"), F.col("last_month").cast("int").alias("last_month"),
    )


def stay_length_by_visa(fact: DataFrame) -> DataFrame:
    """Per visa category: records, departures, mean stay in days (departure not before arrival) and
    stays that end before they start.
    """
    stay = F.datediff("departure_date", "arrival_date")
    valid = F.col("departure_date").isNotNull() & F.col("arrival_date").isNotNull() & (stay >= 0)
    return fact.groupBy("visa_type_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("departure_date").alias("departed"),
        F.avg(F.when(valid, stay)).cast("double").alias("mean_stay_days"),
        F.count_if(F.col("departure_date") < F.col("arrival_date")).alias("negative_stays"),
    )


def arrivals_by_month_state(fact: DataFrame, lists: DataFrame) -> DataFrame:
    """Arrival records per year, month and state of address, with the state's name (unlisted codes take
    the catch-all label).
    """
    counts = fact.groupBy("year", "month", "state_code").agg(F.count(F.lit(1)).alias("arrivals"))
    named = decode(counts, F.col("state_code"), cl.state_codes(lists), "state", fallback_code=CATCH_ALL_STATE)
    return named.select("year", "month", "state_code", "state", "arrivals")


# Coded columns checked against code lists: (column, list, compared as integer).
CODED_COLUMNS = [
    ("i94cit", "country", True),
    ("i94res", "country", True),
    ("i94port", "port", False),
    ("i94addr", "state", False),
    ("i94mode", "mode", True),
    ("i94visa", "visa", True),
]


def _int_text(c: str):
    return F.col(c).try_cast("long").cast("string")


def _code_lookup(spark: SparkSession, lists: DataFrame) -> DataFrame:
    """One ``(list_name, key, label)`` table over all lists; integer lists keyed by the integer's text."""
    parts = [
        cl.code_list(lists, "i94cntyl").select(F.lit("country").alias("list_name"), _int_text("code").alias("key"), "label"),
        cl.code_list(lists, "i94prtl").select(F.lit("port").alias("list_name"), F.col("code").alias("key"), "label"),
        cl.code_list(lists, "i94addrl").select(F.lit("state").alias("list_name"), F.col("code").alias("key"), "label"),
        cl.code_list(lists, "i94model").select(F.lit("mode").alias("list_name"), _int_text("code").alias("key"), "label"),
        cl.visa_codes(spark).select(
            F.lit("visa").alias("list_name"), F.col("code").cast("string").alias("key"), F.col("visa_category").alias("label")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_domain_report(raw: DataFrame, lists: DataFrame) -> DataFrame:
    """Per coded column: rows that are valid, invalid, collapsed, unlisted or missing.

    The fact is unpivoted and pre-aggregated to one row per (column, value)
    before it meets the (broadcast) code table, so the shuffle is bounded by
    the number of distinct codes.
    """
    spark = raw.sparkSession
    # Five list subsets feed the lookup: extract the text once.
    shared_dir(spark)
    lists = lists.checkpoint(eager=True)
    items = []
    for col, list_name, numeric in CODED_COLUMNS:
        value = double_to_long(F.col(col)).cast("string") if numeric else F.col(col)
        missing = nan_to_null(F.col(col)).isNull() if numeric else F.col(col).isNull()
        items.append(
            F.struct(
                F.lit(col).alias("column_name"),
                F.lit(list_name).alias("list_name"),
                F.when(~missing, value).alias("key"),
                missing.alias("missing"),
            )
        )
    per_value = (
        raw.select(F.explode(F.array(*items)).alias("v"))
        .select("v.*")
        .groupBy("column_name", "list_name", "key", "missing")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lookup = broadcast_bounded(_code_lookup(spark, lists))
    joined = per_value.join(lookup, ["list_name", "key"], "left")
    label = F.col("label")
    status = (
        F.when(F.col("missing"), "missing")
        .when(label.isNull(), "unlisted")
        .when(label.startswith("INVALID"), "invalid")
        .when(
            label.startswith("Collapsed") | label.startswith("No Country Code") | label.startswith("No PORT Code"),
            "collapsed",
        )
        .otherwise("valid")
    )
    return joined.groupBy("column_name", status.alias("status")).agg(F.sum("n").cast("long").alias("rows"))


def stay_outcomes(raw: DataFrame) -> DataFrame:
    """Arrival records with ``outcome``, how each stay ended, and ``days_late``, the days past the last permitted one.

    Repeated records count once. ``dtaddto`` names the last permitted day as ``mmddyyyy``; any other
    text ('D/S', an impossible date) or NULL sets no limit. With a limit, a stay is ``on_time``,
    ``late`` or has ``no_departure`` on record. ``days_late`` is NULL unless the stay is late.
    """
    limit = F.when(F.col("dtaddto").rlike(r"\A[0-9]{8}\z"), F.try_to_date("dtaddto", "MMddyyyy"))
    over = F.datediff(from_sas_date(F.col("depdate")), limit)
    outcome = (
        F.when(limit.isNull(), "no_limit").when(over.isNull(), "no_departure").when(over > 0, "late").otherwise("on_time")
    )
    return raw.distinct().select("*", outcome.alias("outcome"), F.when(over > 0, over).alias("days_late"))
