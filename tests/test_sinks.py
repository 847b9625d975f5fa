"""Exact round trips of the CSV source, the Markdown writer and the audit JSON writer."""

import datetime as dt
from collections import Counter

from casereports.schema import AUDIT_SCHEMA, ICSR_ROWS_SCHEMA
from casereports.sources import csv_exports, sinks

# Made-up cells for the test: spaces, quotes, commas, newlines, non-ASCII, markers.
TRICKY = [" lead", "trail ", 'say "hi"', "a,b", "two\nlines", "fièvre 発熱", "NA", "", None, "\\E"]


def test_csv_round_trip(spark, tmp_path):
    rows = []
    for i, cell in enumerate(TRICKY):
        rows.append(("ds-1", "in/a.csv", i + 1, dt.datetime(2025, 1, 2, 3, 4, 5, 678901)) + (cell,) * 20)
    df = spark.createDataFrame(rows, ICSR_ROWS_SCHEMA)
    path = csv_exports.write_csv_exports(df, str(tmp_path / "csv"))
    back = csv_exports.read_csv_exports(spark, path)

    def norm(v):
        return None if v == "" else v

    want = Counter(tuple(norm(v) for v in r) for r in df.select(*back.columns).collect())
    got = Counter(tuple(norm(v) for v in r) for r in back.collect())
    assert got == want


def test_markdown_round_trip(spark, tmp_path):
    docs = spark.createDataFrame(
        [("ds-1", "R1", "# T\n\n## S\ntext\n"), ("ds-2", "R1", "# T\n"), ("ds-3", "R2", "é\n\n\n")],
        "dataset_id string, report_id string, document string",
    )
    path = sinks.write_markdown_reports(docs, str(tmp_path / "md"))
    back = sinks.read_markdown_reports(spark, path)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in docs.collect())


def test_second_export_supersedes_the_first(spark, tmp_path):
    schema, path = "dataset_id string, report_id string, document string", str(tmp_path / "again")
    sinks.write_markdown_reports(spark.createDataFrame([("a", "R", "old"), ("b", "R", "gone")], schema), path)
    sinks.write_markdown_reports(spark.createDataFrame([("a", "R", "new")], schema), path)
    assert [tuple(r) for r in sinks.read_markdown_reports(spark, path).collect()] == [("a", "R", "new")]
    sinks.write_markdown_reports(spark.createDataFrame([], schema), path)
    assert sinks.read_markdown_reports(spark, path).collect() == []


def test_published_pair_is_that_of_the_newest_run(spark, tmp_path):
    schema = ("dataset_id string, report_id string, run_id string, last_at timestamp, document string, "
              "audit " + sinks.PUBLISHED_AUDIT)
    path = str(tmp_path / "published")

    def publish(*runs):
        rows = [("a", "R", run, dt.datetime(2025, 1, day), f"{text}\n", [("s", "{}", text, True, [])])
                for run, day, text in runs]
        sinks.publish_reports(spark.createDataFrame(rows, schema), path)
        return [(r.run_id, r.document, r.audit[0].generated_text) for r in sinks.read_published_reports(spark, path).collect()]

    files = lambda: sorted(tmp_path.rglob("part-*"))
    assert publish(("r2", 2, "two\u2028lines\n")) == [("r2", "two\u2028lines\n\n", "two\u2028lines\n")]
    assert publish(("r3", 3, "three")) == [("r3", "three\n", "three")]
    before = files()
    assert publish(("r3", 3, "three")) == [("r3", "three\n", "three")]
    assert files() == before  # what is current is not written again
    assert publish(("r1", 1, "one")) == [("r3", "three\n", "three")]
    assert publish(("r3", 3, "drafted anew")) == [("r3", "drafted anew\n", "drafted anew")]


def test_audit_json_round_trip(spark, tmp_path):
    row = (1, "run", "ds", "rep", "sec", dt.datetime(2025, 1, 2, 3, 4, 5, 123456), '{"a": 1}', "né 5", None,
           False, ["5"], ["1"], ["5"])
    empty = (2, "run", "ds", "rep", "sec2", None, "{}", None, "boom", True, [], [], [])
    df = spark.createDataFrame([row, empty], AUDIT_SCHEMA)
    back = sinks.read_audit_json(spark, sinks.write_audit_json(df, str(tmp_path / "json")))
    assert sorted(back.collect()) == sorted(df.collect())
