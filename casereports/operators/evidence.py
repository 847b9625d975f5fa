"""Report sections and their scoped evidence.

A report type is configured as ordered sections, each naming the evidence
keys it may see. Every dataset configured for a report type is expanded into
that report's sections; each section then receives only the facts its keys
name, in the order named, and the packet is serialised as compact JSON for the
text generator. The key table is a fixed literal of eight keys, so it is
broadcast; every other join lets Spark choose from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.schema import EVIDENCE_KEY_METRICS, KNOWN_EVIDENCE_KEYS, UNKNOWN_KEY_WARNING

SECTION_KEY = ["dataset_id", "report_id", "section_id"]


def report_sections_config(report_sections: DataFrame) -> DataFrame:
    """The configured sections, one row per (report_id, section_id)."""
    return report_sections.dropDuplicates(["report_id", "section_id"])


def section_fanout(
    safety_datasets: DataFrame, report_sections: DataFrame, report_ids: list[str] | None = None
) -> DataFrame:
    """Every dataset expanded into the sections of each report type configured for it."""
    runs = safety_datasets.select(
        "dataset_id", F.explode(F.array_distinct("report_ids")).alias("report_id")
    )
    sections = report_sections_config(report_sections)
    if report_ids is not None:
        runs = runs.where(F.col("report_id").isin(list(report_ids)))
        sections = sections.where(F.col("report_id").isin(list(report_ids)))
    return runs.join(sections, "report_id").select(
        "dataset_id",
        "report_id",
        "section_id",
        "section_ord",
        "report_title",
        "section_title",
        "evidence_keys",
    )


def evidence_key_table(spark: SparkSession) -> DataFrame:
    """Known evidence key -> facts metric (and the single label it takes, if any)."""
    rows = []
    for key, metric_list in EVIDENCE_KEY_METRICS:
        for metric in metric_list:
            only = "serious_cases" if key == "serious_cases_count" else None
            rows.append((key, metric, only))
    return spark.createDataFrame(rows, "evidence_key string, key_metric string, only_label string")


def section_keys(fanout: DataFrame) -> DataFrame:
    """Each section's distinct evidence keys in first-appearance order, numbered from 1."""
    return fanout.select(
        *SECTION_KEY,
        F.posexplode(F.array_distinct("evidence_keys")).alias("pos", "evidence_key"),
    ).select(*SECTION_KEY, (F.col("pos") + 1).cast("int").alias("key_ord"), "evidence_key")


def warning_text(key: Column) -> Column:
    prefix, suffix = UNKNOWN_KEY_WARNING.split("%s")
    return F.concat(F.lit(prefix), key, F.lit(suffix))


def section_evidence(fanout: DataFrame, facts: DataFrame) -> DataFrame:
    """The facts each section may see, one row per fact, keyed by key position.

    A known key without facts yields one all-null row; an unknown key yields
    one row carrying its warning text.
    """
    spark = fanout.sparkSession
    keys = section_keys(fanout)
    mapped = keys.join(F.broadcast(evidence_key_table(spark)), "evidence_key", "left")
    f = facts.select(
        "dataset_id", F.col("metric").alias("key_metric"), "ord", F.col("label").alias("fact_label"), "n", "text"
    )
    matched = mapped.join(f, ["dataset_id", "key_metric"], "inner").where(
        F.col("only_label").isNull() | (F.col("fact_label") == F.col("only_label"))
    )
    matched = matched.select(
        *SECTION_KEY,
        "key_ord",
        "evidence_key",
        F.col("key_metric").alias("metric"),
        F.col("ord").cast("int").alias("ord"),
        F.when(F.col("only_label").isNull(), F.col("fact_label")).alias("label"),
        F.col("n").cast("bigint").alias("n"),
        "text",
    )
    known = F.col("evidence_key").isin(KNOWN_EVIDENCE_KEYS)
    empty = keys.join(matched.select(*SECTION_KEY, "key_ord"), SECTION_KEY + ["key_ord"], "left_anti").select(
        *SECTION_KEY,
        "key_ord",
        "evidence_key",
        F.lit(None).cast("string").alias("metric"),
        F.lit(None).cast("int").alias("ord"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("bigint").alias("n"),
        F.when(~known, warning_text(F.col("evidence_key"))).alias("text"),
    )
    return matched.unionByName(empty)


def unknown_evidence_keys(report_sections: DataFrame) -> DataFrame:
    """Configured keys that match no known fact, with the packet's warning text."""
    sections = report_sections_config(report_sections)
    keys = sections.select(
        "report_id",
        "section_id",
        F.posexplode(F.array_distinct("evidence_keys")).alias("pos", "evidence_key"),
    )
    return keys.where(~F.col("evidence_key").isin(KNOWN_EVIDENCE_KEYS)).select(
        "report_id",
        "section_id",
        (F.col("pos") + 1).cast("int").alias("key_ord"),
        "evidence_key",
        warning_text(F.col("evidence_key")).alias("warning"),
    )


# ------------------------------------------------------------- serialising


def json_string(c: Column) -> Column:
    """``c`` as a JSON string literal (quotes and escapes added, non-ASCII kept)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1)


def _object(entries: Column, metric: str, value: str) -> Column:
    """JSON object of one metric's entries: label (null as "NaN") -> value, in ord order."""
    picked = F.filter(entries, lambda e: e["metric"] == F.lit(metric))
    pairs = F.transform(picked, lambda e: F.struct(F.coalesce(e["label"], F.lit("NaN")).alias("k"), e[value].alias("v")))
    return F.to_json(F.map_from_entries(pairs))


def evidence_packets(fanout: DataFrame, evidence: DataFrame, registry: DataFrame) -> DataFrame:
    """One compact JSON packet per section, members in key order, labels in rank order.

    Serialisation runs per section over that section's few facts: a first
    aggregation builds each key's value, a second joins the members in key
    order. Both group at most a few dozen small rows.
    """
    has_outcomes = registry.select(
        "dataset_id", F.array_contains("present_columns", "patient_reaction_reactionoutcome").alias("has_outcomes")
    )
    per_key = evidence.groupBy(*SECTION_KEY, "key_ord", "evidence_key").agg(
        F.array_sort(
            F.collect_list(F.struct("ord", "metric", "label", "n", "text"))
        ).alias("entries")
    )
    per_key = per_key.join(has_outcomes, "dataset_id", "left")
    e = F.col("entries")
    key = F.col("evidence_key")
    count_of = F.element_at(F.filter(e, lambda x: x["metric"] == F.lit("case_volume")), 1)["n"]
    value = (
        F.when(key == "reporting_period", _object(e, "reporting_period", "text"))
        .when(key == "case_volume", _object(e, "case_volume", "n"))
        .when(
            key == "demographics",
            F.concat(
                F.lit('{"age_groups":'), _object(e, "age_groups", "n"),
                F.lit(',"sex":'), _object(e, "sex", "n"),
                F.lit(',"top_countries":'), _object(e, "top_countries", "n"),
                F.lit("}"),
            ),
        )
        .when(key == "top_reactions", _object(e, "top_reactions", "n"))
        .when(key == "top_serious_reactions", _object(e, "top_serious_reactions", "n"))
        .when(
            key == "outcomes",
            F.when(
                F.coalesce(F.col("has_outcomes"), F.lit(False)),
                F.concat(F.lit('{"outcomes":'), _object(e, "outcomes", "n"), F.lit("}")),
            ).otherwise(F.lit("{}")),
        )
        .when(key == "serious_cases_count", F.coalesce(count_of, F.lit(0)).cast("string"))
        .when(key == "serious_criteria", _object(e, "serious_criteria", "n"))
        .otherwise(json_string(warning_text(key)))
    )
    members = per_key.select(
        *SECTION_KEY, "key_ord", F.concat(json_string(key), F.lit(":"), value).alias("member")
    )
    packets = members.groupBy(*SECTION_KEY).agg(
        F.array_sort(F.collect_list(F.struct("key_ord", "member"))).alias("members")
    ).select(
        *SECTION_KEY,
        F.concat(
            F.lit("{"), F.array_join(F.transform("members", lambda m: m["member"]), ","), F.lit("}")
        ).alias("evidence_json"),
    )
    return fanout.select(*SECTION_KEY).join(packets, SECTION_KEY, "left").select(
        *SECTION_KEY, F.coalesce("evidence_json", F.lit("{}")).alias("evidence_json")
    )


def section_prompts(fanout: DataFrame, packets: DataFrame, report_sections: DataFrame) -> DataFrame:
    """System and user messages for each section; only facts reach the prompt."""
    texts = report_sections_config(report_sections).select(
        "report_id", "section_id", "system_prompt", "instructions"
    )
    user = F.concat(
        F.lit("Instructions: "), F.col("instructions"), F.lit("\n\nEvidence payload:\n"), F.col("evidence_json")
    )
    return (
        fanout.select(*SECTION_KEY)
        .join(packets, SECTION_KEY)
        .join(texts, ["report_id", "section_id"])
        .select(
            *SECTION_KEY,
            "system_prompt",
            user.alias("user_prompt"),
        )
        .withColumn(
            "messages",
            F.array(
                F.struct(F.lit("system").alias("role"), F.col("system_prompt").alias("content")),
                F.struct(F.lit("user").alias("role"), F.col("user_prompt").alias("content")),
            ),
        )
    )
