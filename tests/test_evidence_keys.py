"""Which facts each report section may see, and which report runs are sampled for review; expected rows written by hand."""

import hashlib

import pytest

from casereports.operators.evidence import section_evidence, unknown_evidence_keys
from casereports.operators.grounding import review_sample

WARNING = "Warning: Key %s not found in deterministic analyzer."
FANOUT = "dataset_id string, report_id string, section_id string, section_ord int, evidence_keys array<string>"


def test_review_sample_takes_runs_by_the_hash_of_their_id(spark):
    runs = [f"run-{i}" for i in range(300)]
    drafts = spark.createDataFrame([(run, "a", "R") for run in runs for _ in range(2)], "run_id string, dataset_id string, report_id string")
    buckets = {run: int(hashlib.md5(run.encode()).hexdigest()[:8], 16) % 100 for run in runs}
    for percent in (0, 7, 100):
        got = [(r.run_id, r.bucket) for r in review_sample(drafts, percent).collect()]
        assert sorted(got) == sorted((run, bucket) for run, bucket in buckets.items() if bucket < percent)
