"""Grounding check: token rules, evidence numbers and verdicts with their expected values."""

import json

from pyspark.sql import functions as F

from casereports.functions.numbers import evidence_numbers, text_numbers
from casereports.operators import grounding
from casereports.operators.evidence import json_string
from casereports.schema import STRICT_NUMBER_PATTERN

TOKEN_CASES = [
    ("1,024 cases", ["1024"], ["1024"]),
    ("1024 cases", [], ["1024"]),
    ("1,024.50", ["1024.50"], ["1024.50"]),
    ("1024.5", ["5"], ["1024.5"]),
    ("65.5%", ["65.5"], ["65.5"]),
    ("18-64", ["18", "64"], ["18", "64"]),
    ("-5", ["5"], ["5"]),
    ("January 01, 1970", ["01"], ["01", "1970"]),
    ("1,2345", ["1"], ["1", "2345"]),
    ("47.107214649s", ["47"], ["47"]),
    ("47s v1 top_10", [], []),
    ("é5", [], []),
    (None, [], []),
]


def test_text_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "t string")
    rows = df.select(
        text_numbers(F.col("t")).alias("d"), text_numbers(F.col("t"), STRICT_NUMBER_PATTERN).alias("s")
    ).collect()
    assert [r.d for r in rows] == [d for _, d, _ in TOKEN_CASES]
    assert [r.s for r in rows] == [s for _, _, s in TOKEN_CASES]


# Each packet with the numbers it vouches for, in code point order; None if it is no valid JSON.
PACKETS = [
    ('{"case_volume": {"total_cases": 1024, "serious_cases": 1023, "non_serious_cases": 1}}', ["1", "1023", "1024"]),
    ('{"demographics": {"age_groups": {"0-17": 3, "18-64": 5, "65+": 2, "NaN": 1}}}',
     ["0", "1", "17", "18", "2", "3", "5", "64", "65"]),
    ('{"reporting_period": {"start_date": "January 05, 2025", "end_date": "June 30, 2025"}}', ["05", "30"]),
    ('{"a": [1, 2.5, true, false, null, "x 3"], "b\\u00e9 7": {"c": 3.0, "d": -0}}',
     ["0", "1", "2.5", "3", "3.0", "7", "False", "True"]),
    ('{"x": "\\n5 and 1,234", "y": 1e-05, "z": 1E5}', ["100000.0", "1234", "1e-05", "5"]),
    ('{"w": "Warning: Key top_10 not found."}', []),
    ('{"a": 1} trailing', None),
    ('{"a": 12}]', None),
    ("{'a': 1}", None),
    ("[1, 2", None),
    ("", None),
    ('"just 12 text"', ["12"]),
    ('{"a": 1, "a": 2}', ["1", "2"]),  # every member written counts
    ('{"long 7": "' + "word " * 20_000 + '31", "escapes": "' + "\\\\n" * 20_000 + '"}', ["31", "7"]),
]


def test_evidence_numbers(spark):
    df = spark.createDataFrame([(p,) for p, _ in PACKETS], "p string")
    assert [r[0] for r in df.select(evidence_numbers(F.col("p"))).collect()] == [numbers for _, numbers in PACKETS]


def test_json_strings_keep_line_separators(spark):
    texts = ["a\u2028b", "a\u0085b", 'quote " and \n', ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(json_string(F.col("t")))
    assert [json.loads(r[0]) for r in df.collect()] == texts


VERDICTS = [
    ("1,024 cases, 1,023 serious", []),
    ("There were 99,999 events", ["99999"]),
    ("There were 99999 events", []),
    ("99.9% were serious", ["99.9"]),
    ("1,023 non-serious cases", []),
    ("1.0 or 01", ["01", "1.0"]),
    ("No figures", []),
    (None, []),
]


def test_recorded_style_verdicts(spark):
    packet = PACKETS[0][0]
    # Made-up drafts for the test.
    drafts = spark.createDataFrame(
        [(i, "r", "d", "rep", "s", None, packet, t, None) for i, (t, _) in enumerate(VERDICTS)],
        "draft_id bigint, run_id string, dataset_id string, report_id string, section_id string, "
        "generated_at timestamp, evidence_json string, generated_text string, error string",
    )
    rows = sorted(grounding.grounding_verdict(drafts).collect(), key=lambda r: r.draft_id)
    assert [r.unsupported_numbers for r in rows] == [u for _, u in VERDICTS]
    assert [r.is_grounded for r in rows] == [not u for _, u in VERDICTS]


def test_error_placeholder_is_graded(spark):
    # Made-up provider error text for the test.
    text = "[Error generating content: 429: limit 20, model x-3.5-y, retry in 47.107214649s]"
    drafts = spark.createDataFrame(
        [(1, "r", "d", "rep", "s", None, "{}", text, "429")],
        "draft_id bigint, run_id string, dataset_id string, report_id string, section_id string, "
        "generated_at timestamp, evidence_json string, generated_text string, error string",
    )
    row = grounding.grounding_verdict(drafts).first()
    assert sorted(row.unsupported_numbers) == ["20", "3.5", "429", "47"]
