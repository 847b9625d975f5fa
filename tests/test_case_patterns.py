"""Duplicates, trends, cutoffs and reaction terms on small made-up tables with planted findings."""

import datetime as dt
import random
from itertools import combinations

import pytest

from casereports.operators import duplicates, narratives, reaction_terms, trends

ROW = ("dataset_id string, source_file string, row_pos bigint, loaded_at timestamp, safetyreportid string, receive_date date, "
       "is_serious boolean, age double, age_group string, patient_patientsex string, occurcountry string, "
       "patient_reaction_reactionmeddrapt string, case_narrative string")
DAY, LOADED = dt.date, dt.datetime(2025, 7, 1, 12)


def rows(spark, *cells):
    """Rows from dicts with the columns that matter."""
    names = [part.split()[0] for part in ROW.split(", ")]
    full = [{"dataset_id": "a", "source_file": "f", "row_pos": i, "loaded_at": LOADED, "is_serious": False, **c} for i, c in enumerate(cells)]
    return spark.createDataFrame([tuple(c.get(n) for n in names) for c in full], ROW)


def datasets(spark, **products):
    return spark.createDataFrame(list(products.items()), "dataset_id string, product_name string")


def test_duplicates_under_other_ids_are_found(spark, tmp_path):
    rng = random.Random(3)
    cells = [{"safetyreportid": f"c{i:03}", "dataset_id": rng.choice("ab"), "receive_date": DAY(2025, 1, 1) + dt.timedelta(rng.randrange(90)),
              "age": float(rng.randrange(80)), "patient_patientsex": rng.choice(["female", "male"]), "occurcountry": rng.choice(["FR", "DE", "US"]),
              "patient_reaction_reactionmeddrapt": f"term {rng.randrange(40)}"} for i in range(300)]
    copy = {**cells[7], "safetyreportid": "x1", "dataset_id": "b", "occurcountry": cells[7]["occurcountry"].lower() + " "}
    near = {**cells[9], "safetyreportid": "x2", "patient_patientsex": None}
    other_product = {**cells[7], "safetyreportid": "x3", "dataset_id": "z"}
    found = duplicates.probable_duplicate_cases(datasets(spark, a="P", b="P", z="Q"), rows(spark, *cells, copy, near, other_product,
                                                {**copy, "safetyreportid": None}), str(tmp_path / "d")).collect()
    pairs = {frozenset([r.safetyreportid, r.other_safetyreportid]): r for r in found}
    assert len(found) == len(pairs) and {frozenset(["c007", "x1"]), frozenset(["c009", "x2"])} <= pairs.keys()
    assert pairs[frozenset(["c007", "x1"])].similarity == pytest.approx(1) and pairs[frozenset(["c009", "x2"])].similarity < 1
    assert not any("x3" in pair for pair in pairs)


def test_planted_rise_is_dated(spark):
    cells = []
    for week in range(30):
        for n in range(20):
            rate = 0.05 if week < 18 else 0.5
            reaction = "Rash" if n < 20 * rate else "Cough" if n == 19 else "Other"
            cells.append({"safetyreportid": f"{week}-{n}", "receive_date": DAY(2025, 1, 6) + dt.timedelta(7 * week + n % 7),
                          "patient_reaction_reactionmeddrapt": reaction})
    found = {r.reaction: r for r in trends.reporting_rate_changes(datasets(spark, a="P"), rows(spark, *cells, {"safetyreportid": "none"})).collect()}
    assert found.keys() == {"Rash", "Other"}  # a flat series yields nothing
    assert (found["Rash"].change_week, found["Rash"].rate_before, found["Rash"].rate_after) == (DAY(2025, 1, 6) + dt.timedelta(7 * 18), 0.05, 0.5)


def test_delays_over_several_months(spark):
    rng = random.Random(1)
    cells = [{"safetyreportid": str(i), "receive_date": DAY(2024, rng.choice([1, 2, 11]), 5), "loaded_at": dt.datetime(2024, 6, 1) + dt.timedelta(rng.randrange(300))}
             for i in range(3000)]
    summaries = trends.monthly_delays(datasets(spark, a="P"), rows(spark, *cells))
    got = {r.month: r for r in trends.reporting_delay_percentiles(summaries, 10).collect()}
    for month, first in ((DAY(2024, 1, 1), DAY(2023, 4, 1)), (DAY(2024, 2, 1), DAY(2023, 5, 1)), (DAY(2024, 11, 1), DAY(2024, 2, 1))):
        delays = sorted((c["loaded_at"].date() - c["receive_date"]).days for c in cells if first <= c["receive_date"].replace(day=1) <= month)
        assert got[month].n_cases == len(delays)
        for share, value in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            assert sum(d <= value for d in delays) / len(delays) >= share - 0.01 and sum(d < value for d in delays) / len(delays) <= share + 0.01


def test_draft_takes_what_was_loaded_at_its_time(spark, tmp_path):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    cases = rows(spark, {"safetyreportid": "1", "loaded_at": at(1, 5), "is_serious": True}, {"safetyreportid": "2", "loaded_at": at(3, 9)},
                 {"safetyreportid": None, "loaded_at": at(3, 11), "is_serious": True}, {"dataset_id": "b", "loaded_at": at(1, 1)})
    files = spark.createDataFrame([("a", at(1, 5), "f1"), ("a", at(3, 9), "f2"), ("a", at(3, 9), "f10"), ("b", at(1, 1), "g")],
                                  "dataset_id string, loaded_at timestamp, source_file string")
    drafts = spark.createDataFrame([(1, "a", at(1, 4)), (2, "a", at(2, 0)), (3, "a", at(3, 9)), (4, "a", at(9, 0)), (5, "none", at(9, 0))],
                                   "draft_id long, dataset_id string, generated_at timestamp")
    got = {r.draft_id: (r.last_source_file, r.total_cases, r.serious_cases, r.later_cases)
           for r in trends.draft_data_cutoff(drafts, files, cases, str(tmp_path / "e")).collect()}
    assert got == {1: (None, 0, 0, 3), 2: ("f1", 1, 1, 2), 3: ("f2", 2, 1, 1), 4: ("f2", 3, 2, 0), 5: (None, 0, 0, 0)}


def test_reactions_told_but_not_coded(spark):
    term, text = "patient_reaction_reactionmeddrapt", "case_narrative"
    cells = [{"safetyreportid": "1", term: "Rash", text: "Severe CHEST pain, no rash."}, {"safetyreportid": "1", text: "Chest pain; painful."},
             {"safetyreportid": "2", term: "chest pain "}, {"safetyreportid": "3", term: "Pain", text: "nothing"},
             {"safetyreportid": None, term: " ", text: "Rash (again)"}, {"safetyreportid": None, text: "ras, h"}]
    delivered = rows(spark, *cells)
    got = {tuple(r) for r in narratives.uncoded_narrative_reactions(delivered.union(delivered)).select(
        "safetyreportid", "term", "n_narratives").collect()}
    assert got == {("1", "chest pain", 2), ("1", "pain", 2), (None, "rash", 1)}


def _distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_every_near_term_is_suggested(spark, tmp_path):
    rng = random.Random(6)
    terms = {"".join(rng.choice("abé語") for _ in range(rng.randint(1, 7))): rng.randint(1, 4) for _ in range(120)}
    terms |= {"x" * 3000: 1, "x" * 2999 + "yz": 2}
    cells = [{"patient_reaction_reactionmeddrapt": f" {t.upper()}"} for t, n in terms.items() for _ in range(n)] + [{}]
    got = {tuple(r) for r in reaction_terms.reaction_term_suggestions(rows(spark, *cells), str(tmp_path / "t")).collect()}
    want = set()
    for a, b in combinations(terms, 2):
        if terms[a] != terms[b] and abs(len(a) - len(b)) <= 2 and (len(a) > 99 or _distance(a, b) <= 2):
            a, b = sorted((a, b), key=terms.get)
            want.add((a, b, 2 if len(a) > 99 else _distance(a, b), terms[a], terms[b]))
    assert got == want


def test_sets_of_reactions(spark, tmp_path):
    rng = random.Random(2)
    held = {str(i): {r for r in "ABCDEF" if rng.random() < 0.45} for i in range(80)} | {"none": set()}
    cells = [{"safetyreportid": i, "patient_reaction_reactionmeddrapt": r} for i, s in held.items() for r in [*s, *s, None]]
    got = {tuple(r.reactions): (r.n_cases, r.lift) for r in reaction_terms.frequent_reaction_sets(
        datasets(spark, a="P"), rows(spark, *cells, {"patient_reaction_reactionmeddrapt": "A"}), str(tmp_path / "s"), 0.05, 3).collect()}
    count = lambda s: sum(set(s) <= h for h in held.values())
    want = {s: count(s) for size in range(2, 7) for s in combinations("ABCDEF", size) if count(s) >= 0.05 * 81}
    assert {s: n for s, (n, _) in got.items()} == want and max(map(len, want)) >= 4
    assert got["A", "B"][1] == pytest.approx(want["A", "B"] * 81 / count("A") / count("B"))
