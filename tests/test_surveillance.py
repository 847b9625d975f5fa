"""Surveillance jobs on small tables with expected rows written by hand, and identity links against a plain search."""

import datetime as dt
import random

import pytest

from casereports.operators.narratives import case_narrative_numbers
from casereports.operators.surveillance import (cumulative_reaction_tabulation, disproportionality_signals,
                                                expedited_case_deadlines, link_case_identities)
from casereports.sources import ingest

JULY = dt.datetime(2025, 7, 1, 23, 30)
ROW = ("dataset_id string, source_file string, row_pos bigint, loaded_at timestamp, safetyreportid string, "
       "companynumb string, is_serious boolean, receiptdate string, patient_reaction_reactionmeddrapt string, "
       "case_narrative string")


def rows(spark, *cells):
    """Rows from (dataset_id, safetyreportid, companynumb, is_serious, receiptdate, reaction, narrative)."""
    return spark.createDataFrame([(c[0], "f", i, JULY, *c[1:]) for i, c in enumerate(cells, 1)], ROW)


def datasets(spark, *cells):
    return spark.createDataFrame(list(cells), "dataset_id string, product_name string, period_end date")


def test_tabulation_carries_history_forward(spark):
    table = cumulative_reaction_tabulation(
        datasets(spark, ("q1", "P", dt.date(2025, 3, 31)), ("q2", "P", dt.date(2025, 6, 30)), ("o", "p", dt.date(2025, 6, 30))),
        rows(spark, ("q1", "A", None, True, None, "Rash", None), ("q1", "A", None, True, None, "Rash", None),
             ("q1", "B", None, False, None, "rash", None), ("o", "C", None, False, None, "Rash", None),
             ("q1", "B", None, False, None, None, None), ("gone", "D", None, True, None, "Rash", None)))
    assert {tuple(r) for r in table.drop("product_name", "period_end").collect()} == {
        ("q1", "Rash", 2, 0, 2, 0), ("q1", "rash", 0, 1, 0, 1), ("q2", "Rash", 0, 0, 2, 0), ("q2", "rash", 0, 0, 0, 1),
        ("o", "Rash", 0, 1, 0, 1)}


def test_signals_count_each_case_once(spark, tmp_path):
    p, q = ("p1", "P", dt.date(2025, 3, 31)), ("q1", "Q", dt.date(2025, 3, 31))
    table = disproportionality_signals(
        datasets(spark, p, q),
        rows(spark, ("p1", "A", None, True, None, "Rash", None), ("p1", "A", None, True, None, "Rash", None),
             ("p1", "B", None, True, None, None, None), ("q1", None, None, True, None, "Rash", None),
             ("q1", None, None, True, None, "Cough", None), ("q1", "C", None, True, None, "Itch", None),
             ("q1", "D", None, True, None, "Itch", None)), str(tmp_path / "counts"))
    got = {(r.product_name, r.reaction): r for r in table.collect()}
    assert {k: (r.a, r.b, r.c, r.d) for k, r in got.items()} == {
        ("P", "Rash"): (1, 1, 1, 2), ("Q", "Rash"): (1, 2, 1, 1), ("Q", "Cough"): (1, 2, 0, 2), ("Q", "Itch"): (2, 1, 0, 2)}
    assert (got["P", "Rash"].prr, got["P", "Rash"].ror) == (pytest.approx(1.5), pytest.approx(2.0))
    assert got["P", "Rash"].ror_lower == pytest.approx(0.0511, abs=1e-4)  # exp(ln 2 - 1.96 * sqrt(3.5))
    assert got["Q", "Itch"][6:] == (None, None, None, None)


def test_deadlines_use_serious_rows_only(spark):
    table = expedited_case_deadlines(rows(
        spark, ("a", "A", None, False, "20250101", None, None), ("a", "A", None, True, "2025-06-20", None, None),
        ("a", "A", None, True, "2025-06-16 10:00:00", None, None), ("a", None, None, True, "20230230", None, None),
        ("a", "B", None, True, "20250617", None, None), ("a", "C", None, False, "20250101", None, None)))
    day = dt.date
    assert {tuple(r) for r in table.collect()} == {
        ("a", "A", day(2025, 6, 16), day(2025, 7, 1), day(2025, 7, 1), False), ("a", None, None, None, day(2025, 7, 1), None),
        ("a", "B", day(2025, 6, 17), day(2025, 7, 2), day(2025, 7, 1), False)}


def test_identities_match_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    chain = [("c", f"r{(i + 1) // 2}", f"k{i // 2}") for i in range(60)]
    cells = chain + [(rng.choice("ab"), rng.choice([None, " ", *map(str, range(40))]), rng.choice([None, *(f"{i} " for i in range(40))]))
                     for _ in range(90)]
    prepared = rows(spark, *[(d, r, c, True, None, None, None) for d, r, c in cells])
    groups = []  # [row positions, report ids, company numbers], merged one row at a time
    for i, (d, r, c) in enumerate(cells, 1):
        keys = {(d, kind, v.strip()) for kind, v in (("r", r), ("c", c)) if v and v.strip()}
        joined = [g for g in groups if g[1] & keys]
        groups = [g for g in groups if not g[1] & keys]
        groups.append(({i}.union(*(g[0] for g in joined)), keys.union(*(g[1] for g in joined))))
    want = {(min(n), tuple(sorted(v for _, k, v in keys if k == "r")), tuple(sorted(v for _, k, v in keys if k == "c")), len(n))
            for n, keys in groups}
    got = link_case_identities(prepared, str(tmp_path / "links")).collect()
    assert {(r.row_pos, tuple(r.report_ids), tuple(r.company_numbers), r.n_rows) for r in got} == want
    assert len(got) == len(want)


def test_only_rows_that_share_a_value_are_linked(spark, tmp_path):
    cells = [("a", f"r{i}", f"k{i}", True, None, None, None) for i in range(50)] + [("a", "r0", "k1", True, None, None, None)]
    groups = link_case_identities(rows(spark, *cells), str(tmp_path / "run"))
    assert groups.count() == 49 and groups.agg({"n_rows": "sum"}).first()[0] == 51
    assert spark.read.parquet(str(tmp_path / "run/links/0")).count() == 2


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_SORT", 10)
    few, many = spark.range(10), spark.range(1001)
    assert (ingest.sort_parts(few), ingest.sort_parts(many)) == (spark.sparkContext.defaultParallelism, 101)


def test_narrative_numbers(spark):
    facts = spark.createDataFrame([("a", "m", 1, "18-64", 12, None), ("a", "m", 2, None, None, "January 05, 2025")],
                                  "dataset_id string, metric string, ord int, label string, n bigint, text string")
    found = rows(spark, ("a", "A", None, True, None, None, "Took 12 tablets, then 5."), ("a", "A", None, True, None, None, "At 64, 05 and 5"),
                 ("a", None, None, True, None, None, "none"), ("b", "B", None, True, None, None, "7"), ("b", "C", None, True, None, None, None))
    got = {(r.dataset_id, r.safetyreportid): tuple(r)[2:] for r in case_narrative_numbers(found.union(found), facts).collect()}
    assert got == {("a", "A"): (2, ["12", "5", "64", "05", "5"], ["5"]), ("a", None): (1, [], []), ("b", "B"): (1, ["7"], ["7"])}
