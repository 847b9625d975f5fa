"""Generation outages and overdue cases against plain versions, and over a restart."""

import datetime as dt
import random

from pyspark.sql import functions as F

from casereports.operators import alerts
from casereports.plans import surveillance
from casereports.sources.tables import Tables
from casereports.streaming import queries

START = dt.datetime(2025, 5, 1)


def _outages(drafts, gap=dt.timedelta(minutes=30)):
    drafts = list({d[0]: d for d in drafts}.values())
    out = []
    for model in {d[1] for d in drafts}:
        own = sorted((d for d in drafts if d[1] == model), key=lambda d: d[3])
        groups = []
        for d in own:
            if d[4]:
                if not groups or d[3] - groups[-1][-1][3] >= gap:
                    groups.append([])
                groups[-1].append(d)
        for g in groups:
            good = sum(not d[4] and g[0][3] <= d[3] <= g[-1][3] for d in own)
            out.append((model, g[0][3], g[-1][3], len(g), good, len({d[2] for d in g})))
    return sorted(out)


def test_outages(spark):
    rng = random.Random(5)
    drafts = [(i, rng.choice("mn"), f"r{rng.randrange(40)}", START + dt.timedelta(seconds=30 * rng.randrange(12_000)), rng.random() < 0.3) for i in range(900)]
    drafts += [(1000 + i, "edge", "r", START + dt.timedelta(minutes=m, microseconds=u), True) for i, (m, u) in enumerate([(0, 0), (30, -1), (60, -1), (90, -2)])]
    table = spark.createDataFrame(drafts + drafts[:50], "draft_id long, model_name string, run_id string, generated_at timestamp, failed boolean")
    got = sorted(tuple(r) for r in alerts.generation_outages(table).collect())
    assert got == _outages(drafts) and len(got) > 20
    assert [g[3] for g in got if g[0] == "edge"] == [2, 2]


def test_streams_match_plain_versions_after_a_restart(spark, data_root, tmp_path):
    folder, out = str(data_root / "sf0.001"), str(tmp_path / "out")
    t = Tables(spark, folder)
    drafts = t.section_drafts.collect()
    got = [sorted(tuple(r) for r in queries.generation_outages(spark, folder, out + "/o").collect()) for _ in range(2)]
    assert got[0] == got[1] == _outages([(d.draft_id, d.model_name, d.run_id, d.generated_at, d.error is not None) for d in drafts])

    about = {(s.report_id, s.section_id) for s in t.report_sections.collect() if "serious_cases_count" in (s.evidence_keys or [])}
    loaded = {(r.dataset_id, r.safetyreportid): r.first for r in surveillance.CaseReportStages(spark, folder).delivered.where("is_serious").groupBy(
        "dataset_id", "safetyreportid").agg(F.min("loaded_at").alias("first")).collect()}
    today = max(max(d.generated_at for d in drafts), t.icsr_rows.agg(F.max("loaded_at")).first()[0]).date()
    want = set()
    for c in surveillance.expedited_case_deadlines(spark, folder).where("due_date IS NOT NULL").collect():
        first = loaded[c.dataset_id, c.safetyreportid]
        covered = any(d.dataset_id == c.dataset_id and (d.report_id, d.section_id) in about and d.error is None and d.generated_text is not None
                      and first <= d.generated_at and d.generated_at.date() <= c.due_date for d in drafts)
        if c.due_date < today and not covered:
            want.add((c.dataset_id, c.safetyreportid, c.due_date, first))
    for _ in range(2):
        found = [tuple(r) for r in queries.unreported_serious_cases(spark, folder, out + "/a").collect()]
        assert len(found) == len(want) and set(found) == want
    assert want


def test_a_draft_covers_cases_until_their_deadline(spark):
    at = lambda day, hour=12: dt.datetime(2025, 5, day, hour)
    cases = [("a", "before", dt.date(2025, 5, 4), at(1, 9)), ("a", "same day, later", dt.date(2025, 5, 2), at(1, 13)), ("a", "on the last day", dt.date(2025, 5, 5), at(2)),
             ("a", "too late", dt.date(2025, 5, 3), at(4)), ("b", "no draft", dt.date(2025, 5, 4), at(1)), ("b", "not yet due", dt.date(2025, 5, 9), at(1))]
    found = alerts.unreported_serious_cases(
        spark.createDataFrame(cases, "dataset_id string, safetyreportid string, due_date date, first_loaded_at timestamp"),
        spark.createDataFrame([("a", at(1)), ("a", at(5, 23))], "dataset_id string, generated_at timestamp"),
        spark.createDataFrame([(dt.date(2025, 5, 9),)], "date date"))
    assert {r.safetyreportid for r in found.collect()} == {"same day, later", "too late", "no draft"}
