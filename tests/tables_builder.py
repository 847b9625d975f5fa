"""Small case-report table folders built by tests."""

from __future__ import annotations

import datetime as dt

from casereports.schema import (
    RAW_TEXT_COLUMNS,
)

LOADED = dt.datetime(2025, 7, 1, 8, 0, 0)

# Edge rows: header row then cells; empty cells are null. Row 7 has a
# trailing space in `serious`; four criteria columns are absent.
EDGE_HEADER = ["row_pos", "safetyreportid", "receivedate", "serious", "patient_patientonsetage",
               "patient_patientsex", "occurcountry", "patient_reaction_reactionmeddrapt",
               "patient_reaction_reactionoutcome", "seriousnessdeath", "seriousnesshospitalization"]
EDGE_ROWS = [
    (1, "A", "2025-03-10", "serious", "70", "female", "FR", "Nausea", "recovered", "no", "yes"),
    (2, "A", "2025-01-05", "not serious", "30", "male", "DE", "Rash", "fatal", "yes", "no"),
    (3, "B", "2025-02-01", "SERIOUS", "17", "male", "FR", "Nausea", "recovered", "YES", "no"),
    (4, "C", "junk", "Serious", "17.5", None, "UK", "Rash", None, "no", "Yes"),
    (5, "D", "2025-04-20", "not serious", "0", "female", None, "Nausea", "recovering", "yes", "no"),
    (6, "E", "2025-06-30", None, "64", "male", "UK", None, "recovered", None, None),
    (7, "F", "2025-05-15", "serious ", "64.5", "female", "CA", "Cough", "fatal", "no", "no"),
    (8, "G", None, "serious", "120", "female", "IT", "Cough", "recovered", "1", "yes"),
    (9, "H", "2025-02-14", "1", "121", "male", "ES", "nausea", "unknown", "no", "no"),
    (10, None, "2025-03-03", "serious", "unk", None, "DE", "Rash", "recovering", "no", "yes"),
    (11, None, "2025-03-04", "serious", "40", "male", "DE", "Dizziness", "recovered", "yes", "yes"),
]


def edge_rows(dataset_id: str = "ds-edge", source_file: str = "in/edge.xlsx", loaded_at=LOADED):
    rows = []
    for cells in EDGE_ROWS:
        rec = dict(zip(EDGE_HEADER, cells))
        rows.append(
            (dataset_id, source_file, rec["row_pos"], loaded_at)
            + tuple(rec.get(c) for c in RAW_TEXT_COLUMNS[:-3])
            + ("Drug X", "CO-1", None)
        )
    return rows


def dataset(dataset_id, report_ids=("PERIODIC_ADE",)):
    return (dataset_id, "Drug X", dt.date(2025, 1, 1), dt.date(2025, 6, 30), "Holder", list(report_ids))


def source_file(name, dataset_id, headers, loaded_at=LOADED):
    return (name, dataset_id, loaded_at, "Sheet1", headers)
