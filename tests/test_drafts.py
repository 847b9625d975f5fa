"""Results over logged drafts, on a few made-up drafts with expected rows written by hand."""

import datetime as dt

import pytest

from casereports.operators import grounding
from casereports.schema import SECTION_DRAFTS_SCHEMA

PACKET = '{"n": 12}'


def draft(draft_id, run_id, dataset_id, report_id, section_id, hour, packet, text, error=None):
    at = dt.datetime(2025, 7, 1, hour)
    return (draft_id, run_id, dataset_id, report_id, section_id, at, "m", 0.0, packet, text, error)


@pytest.fixture(scope="module")
def drafts(spark):
    a = ("a", "PERIODIC_ADE")
    rows = [
        draft(1, "r1", *a, "profile", 1, PACKET, "12 cases"),
        draft(2, "r1", *a, "overview", 2, PACKET, "13 cases"),
        draft(2, "r1", *a, "overview", 2, PACKET, "13 cases"),  # delivered twice
        draft(3, "r2", *a, "overview", 3, PACKET, "[Error generating content: HTTP 503]", "HTTP 503"),
        draft(4, "r2", *a, "profile", 3, PACKET, None),
        draft(6, "r4", *a, "overview", 4, PACKET, "12"),
        draft(5, "r3", "b", "SIGNAL_SNAPSHOT", "snapshot", 1, '{"n": 12.0, "s": "x"}', "ok"),
    ]
    return spark.createDataFrame(rows, SECTION_DRAFTS_SCHEMA)


@pytest.fixture(scope="module")
def audit(drafts):
    return grounding.audit_log(drafts)


def found(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_gate_needs_grounded_sections_without_errors(audit):
    gate = grounding.publish_gate(audit)
    assert found(gate, "run_id", "n_sections", "n_ungrounded", "n_errors", "publishable") == {
        ("r1", 2, 1, 0, False), ("r2", 2, 1, 1, False), ("r3", 1, 0, 0, True), ("r4", 1, 0, 0, True)}


def test_flagged_and_unsupported(audit):
    assert found(grounding.flagged_sections(audit), "draft_id", "n_unsupported", "is_error") == {(2, 1, False), (3, 1, True)}
    assert found(grounding.unsupported_numbers(audit), "draft_id", "number") == {(2, "13"), (3, "503")}


def test_rates(audit, drafts):
    assert found(grounding.generation_failures(drafts), "report_id", "n_drafts", "n_failed", "n_placeholder", "n_mismatched",
                 "failure_rate") == {("PERIODIC_ADE", 5, 1, 1, 0, 0.2), ("SIGNAL_SNAPSHOT", 1, 0, 0, 0, 0.0)}
    assert found(grounding.hallucination_scorecard(audit), "dataset_id", "n_drafts", "n_ungrounded", "n_errors",
                 "n_unsupported", "hallucination_rate", "clean_rate") == {("a", 5, 2, 1, 2, 0.4, 0.6), ("b", 1, 0, 0, 0, 0.0, 1.0)}


def test_latest_run_and_pending_sections(spark, audit, drafts):
    assert found(grounding.latest_runs(audit), "dataset_id", "run_id") == {("a", "r4"), ("b", "r3")}
    fanout = spark.createDataFrame([("a", "PERIODIC_ADE", s, i) for i, s in enumerate(["overview", "profile", "serious"], 1)],
                                   "dataset_id string, report_id string, section_id string, section_ord int")
    assert found(grounding.pending_sections(fanout, drafts), "section_id", "last_draft_id", "reason") == {
        ("profile", 4, "failed"), ("serious", None, "never_drafted")}


def test_history_numbers_drafts_and_marks_changes(drafts):
    assert found(grounding.section_draft_history(drafts), "draft_id", "draft_ord", "is_grounded", "verdict_changed") == {
        (2, 1, False, None), (3, 2, False, False), (6, 3, True, True), (1, 1, True, None), (4, 2, True, False), (5, 1, True, None)}


def test_stale_sections(spark, drafts):
    packets = spark.createDataFrame(
        [("a", "PERIODIC_ADE", "overview", '{"n":12.0}'), ("a", "PERIODIC_ADE", "profile", '{"n":1}'),
         ("b", "SIGNAL_SNAPSHOT", "snapshot", '{"s":"\\u0078","n":12,"k":null}')],
        "dataset_id string, report_id string, section_id string, evidence_json string")
    stale = [tuple(r) for r in grounding.stale_sections(drafts, packets).collect()]
    assert stale == [("b", "SIGNAL_SNAPSHOT", "snapshot", 5, ["k"])]


@pytest.mark.parametrize("old, new, changed", [
    ('{"a": {"x": 1, "y": [2]}}', '{"a":{"y":[2.0],"x":1e0}}', []), ('{"a": 1}', '{"a": true}', ["a"]),
    ('{"a": 1, "a": 2}', '{"a": 2}', []), ('{"a": "A"}', '{"a": "a"}', ["a"]), ("[1]", '{"b": 1, "B": 2}', ["B", "b"]),
    (None, "{}", []), ('{"a": NaN}', '{"a": null}', ["a"]), ("[" * 100_000, "{}", []), ('{"\\ud800": 1}', "{}", ["?"]),
])
def test_changed_members(old, new, changed):
    assert grounding.changed_members(old, new) == changed
