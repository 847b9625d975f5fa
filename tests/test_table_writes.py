"""How rows are arranged for tables and exports with a folder per dataset."""

from casereports.operators import claims
from casereports.sources import ingest


def test_headers_are_normalised_once_per_file(spark):
    schema = "source_file string, dataset_id string, loaded_at timestamp, headers array<string>"
    files = spark.read.schema(schema).json(spark.sparkContext.parallelize(
        ['{"source_file": "a", "headers": ["x", " X", null, null, "y"]}', '{"source_file": "b", "headers": ["x", null, null]}']))
    assert [r.source_file for r in ingest.accepted_files(files).collect()] == ["b"]
    assert {r.source_file: r.duplicate_headers for r in ingest.file_header_checks(files).collect()} == {"a": ["x"], "b": []}
    assert ingest.accepted_files(files)._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_packets_are_read_before_texts_are_cut(spark):
    schema = "draft_id bigint, generated_text string, evidence_json string"
    drafts = spark.read.schema(schema).json(spark.sparkContext.parallelize(['{"draft_id": 1}']))
    plan = claims.sentence_trace(drafts)._jdf.queryExecution().optimizedPlan().toString()
    assert "evidence_json" not in plan[:plan.rindex("Generate")]
