"""Readers and code-list extraction on small files and rows built by the tests."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from starforge.sources.code_lists import country_codes, extract_code_lists, port_codes, state_codes
from starforge.sources.files import ingest_manifest, scan_json_tree, stage_csv
from starforge.specs import F_IMMI, schema

# A made-up code-list description: CRLF line ends, a value statement inside a
# comment, padded labels, doubled quotes, '=' and ';' inside a label, and a code
# listed twice (the later entry wins).
LABEL_TEXT = [
    "/* lists for a test; value fake 1 = 'nope' ; */\r",
    "value i94cntyl\r",
    "   100 =  'ALPHA'\r",
    "   101 =  'INVALID: BETA'\r",
    "   100 =  'ALPHA FIXED' ;\r",
    "value $i94prtl\r",
    "\t'AA '\t=\t'O''X, MN   '\r",
    "\t'BB'\t=\t'CITY =; ZZ'\r",
    ";\r",
    "value i94addrl\r",
    "\t'MN'='MINNE'\r",
    "\t'99'='All Other Codes' ;\r",
]


def label_lines(spark):
    rows = [("labels.sas", i + 1, line) for i, line in enumerate(LABEL_TEXT)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_extract_code_lists(spark):
    lists = extract_code_lists(label_lines(spark))
    got = {(r["format_name"], r["code"]): r["label"] for r in lists.collect()}
    assert got == {
        ("i94cntyl", "100"): "ALPHA FIXED",
        ("i94cntyl", "101"): "INVALID: BETA",
        ("i94prtl", "AA"): "O'X, MN",
        ("i94prtl", "BB"): "CITY =; ZZ",
        ("i94addrl", "MN"): "MINNE",
        ("i94addrl", "99"): "All Other Codes",
    }
    assert sorted(map(tuple, country_codes(lists).collect())) == [(100, "ALPHA FIXED"), (101, "INVALID: BETA")]
    assert dict(map(tuple, port_codes(lists).collect()))["AA"] == "O'X, MN"
    assert dict(map(tuple, state_codes(lists).collect()))["99"] == "All Other Codes"


def test_line_order_not_row_order(spark):
    rows = [("labels.sas", i + 1, line) for i, line in enumerate(LABEL_TEXT)]
    shuffled = spark.createDataFrame(list(reversed(rows)), "file_name string, line_no bigint, line string")
    a = sorted(map(tuple, extract_code_lists(shuffled).collect()))
    b = sorted(map(tuple, extract_code_lists(label_lines(spark)).collect()))
    assert a == b


def test_json_tree_and_manifest(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/a/b")
    with open(f"{tmp_dir}/a/b/one.json", "w") as f:
        f.write('{"song_id": "S1", "year": 2001}\n{"song_id": "S2", "year": 2002}\n')
    with open(f"{tmp_dir}/a/two.json", "w") as f:
        f.write('{"song_id": "S3", "year": 0}\n')
    open(f"{tmp_dir}/a/empty.json", "w").close()
    with open(f"{tmp_dir}/a/notes.txt", "w") as f:
        f.write("not json\n")
    sch = schema("song_id STRING, year BIGINT, file_path STRING")
    df = scan_json_tree(spark, tmp_dir, sch)
    assert sorted(r["song_id"] for r in df.collect()) == ["S1", "S2", "S3"]
    man = {os.path.basename(r["file_path"]): r["records"] for r in ingest_manifest(df, "song").collect()}
    assert man == {"one.json": 2, "two.json": 1, "empty.json": 0}


def test_stage_csv_skips_header_lines_in_every_file(spark, tmp_dir):
    for name in ["x.csv", "y.csv"]:
        with open(f"{tmp_dir}/{name}", "w") as f:
            f.write("title line\ncol_a,col_b\n1,a\n2,b\n")
    df = stage_csv(spark, tmp_dir, schema("a INT, b STRING"), skip=2)
    assert sorted(map(tuple, df.collect())) == [(1, "a"), (1, "a"), (2, "b"), (2, "b")]


def test_code_lists_ignore_delivered_copies_of_lines(spark):
    rows = [("labels.sas", i + 1, line) for i, line in enumerate(LABEL_TEXT)]
    copies = rows + [rows[1], rows[2], rows[8]]
    df = spark.createDataFrame(copies, "file_name string, line_no bigint, line string")
    a = sorted(map(tuple, extract_code_lists(df).collect()))
    b = sorted(map(tuple, extract_code_lists(label_lines(spark)).collect()))
    assert a == b


def test_first_json_record_per_file(spark, tmp_dir):
    from starforge.sources.files import first_json_record_per_file

    os.makedirs(f"{tmp_dir}/x/y")
    # Made-up song files: one holds two records, one holds one.
    with open(f"{tmp_dir}/x/y/two.json", "w") as f:
        f.write('{"song_id": "S1", "year": 1}\n{"song_id": "S2", "year": 2}\n')
    with open(f"{tmp_dir}/x/one.json", "w") as f:
        f.write('{"song_id": "S3", "year": 3}\n')
    df = first_json_record_per_file(spark, tmp_dir, schema("song_id STRING, year BIGINT, file_path STRING, line_no BIGINT"))
    got = sorted((os.path.basename(r["file_path"]), r["song_id"]) for r in df.collect())
    assert got == [("one.json", "S3"), ("two.json", "S1")]


label_chars = st.text(alphabet="ABCÉ xyz'=;,.-()", min_size=1, max_size=12).map(str.strip).filter(bool)
code_text = st.text(alphabet="ABC0123", min_size=1, max_size=3)
code_list = st.lists(st.tuples(code_text, label_chars), min_size=1, max_size=6)


@settings(max_examples=12, deadline=None)
@given(st.dictionaries(st.sampled_from(["alpha", "$beta", "gamma"]), code_list, min_size=1, max_size=3), st.booleans())
def test_code_lists_round_trip(spark, lists, quoted_codes):
    # Made-up code lists rendered as description text, then extracted again.
    lines = ["/* generated lists; value fake 1 = 'x' ; */"]
    expected = {}
    for name, entries in lists.items():
        lines.append(f"value {name}")
        for code, label in entries:
            shown = f"'{code}'" if quoted_codes else code
            lines.append(f"\t{shown}\t=\t'{label.replace(chr(39), chr(39) * 2)}   '")
            expected[(name.lstrip("$").lower(), code)] = label
        lines.append(";")
        lines.append("/* between lists */")
    rows = [("lists.sas", i + 1, line + "\r") for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r["format_name"], r["code"]): r["label"] for r in extract_code_lists(df).collect()}
    assert got == expected
