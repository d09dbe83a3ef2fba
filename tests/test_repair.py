"""The line repair against Python's csv module, on hand-picked and generated lines."""

from __future__ import annotations

import csv

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodgeframe.sources import repair

HEADER = ["listing_id", "date", "reviewer_name", "comments", "sentiment"]


def python_repair(line: str):
    """Expected behaviour: parse the stripped line, unwrap a single field once, keep five fields."""
    line = line.rstrip("\r\n")
    try:
        row = next(csv.reader([line]), [])
        if len(row) == 1:
            row = next(csv.reader([row[0]]), [])
    except csv.Error:
        return None
    return row


# Made-up export lines, damaged on purpose.
LINES = [
    "listing_id,date,reviewer_name,comments,sentiment",
    '10,2024-01-22,Kim,"bright, calm",positive',
    '"10,2024-01-22,Kim,""bright, calm"",positive"',
    "10,2024-01-22,,ok,",
    '10,2024-01-22,Kim,"so"so,neutral',
    "10,2024-01-22,Kim,bright, calm,positive",
    '10,2024-01-22,Kim,"first half',
    'second half",positive',
    "",
    "10,2024-01-22,Kim,ok,positive\r",
    '""',
    '"',
    'a"b,c,d,e,f',
]


def spark_fields(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = df.select("i", repair.repaired_fields(df["line"]).alias("f")).collect()
    return {r.i: list(r.f) for r in got}


def test_hand_picked_lines(spark):
    got = spark_fields(spark, LINES)
    for i, line in enumerate(LINES):
        assert got[i] == python_repair(line), line


def test_report_and_kept_rows(spark):
    lines = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(LINES[:9])],
                                  "file_name string, line_no long, line string")
    report = repair.repair_report(lines).first()
    assert (report.kept, report.skipped) == (5, 4)
    kept = repair.repair_csv(lines).collect()
    assert [r.line_no for r in kept] == [2, 3, 4, 5]
    assert kept[3].comments == "soso"
    assert kept[2].reviewer_name == "" and kept[2].sentiment == ""


field_text = st.text(alphabet=st.sampled_from(list('ab ,"éx\r')), max_size=12)


@settings(max_examples=150, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(field_text, st.lists(field_text, max_size=6).map(",".join)), min_size=1, max_size=25))
def test_generated_lines_match_python_csv(spark, lines):
    lines = [line.replace("\r", "") + ("\r" if i % 3 == 0 else "") for i, line in enumerate(lines)]
    got = spark_fields(spark, lines)
    for i, line in enumerate(lines):
        expected = python_repair(line)
        if expected is not None:
            assert got[i] == expected, repr(line)
