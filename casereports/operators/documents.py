"""Markdown report documents assembled from drafted sections.

A document is a list of text fragments joined by single newlines. The short
layout is the report title line followed by each section's heading and text;
the full layout adds the reporting period, a rule and two fixed closing
sections. Sections are gathered per document with their sort key and ordered
inside the group, so no global sort is needed and each group holds only one
report's sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = 2**31 - 1

# Fixed closing sections of the full periodic report, as (heading, text).
FULL_LAYOUT_CLOSING = [
    ("## 7. History of Actions", "No history of actions data was supplied with this dataset."),
    ("## 8. Case Index / Listing", "A structured case listing accompanies this report. (See raw dataset `%s`)."),
]


def section_fragment() -> Column:
    """'## {section_title}' (when configured) and the text plus a newline, newline-joined."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("## "), F.col("section_title")),
        F.concat(F.coalesce("generated_text", F.lit("")), F.lit("\n")),
    )


def gather_sections(sections: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per document key with its section fragments in order (column ``body``)."""
    entry = F.struct(F.struct(*order).alias("k"), section_fragment().alias("fragment"))
    grouped = sections.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    return grouped.select(
        *keys,
        F.array_join(F.transform("_entries", lambda e: e["fragment"]), "\n").alias("body"),
        F.size("_entries").alias("n_fragments"),
    )


def short_layout(title: Column, body: Column, n_fragments: Column) -> Column:
    head = F.concat(F.lit("# "), F.coalesce(title, F.lit("")), F.lit("\n"))
    return F.when(n_fragments > 0, F.concat(head, F.lit("\n"), body)).otherwise(head)


def full_layout(title: Column, start_text: Column, end_text: Column, body: Column, n_fragments: Column,
                dataset_id: Column) -> Column:
    fragments = [
        F.concat(F.lit("# "), F.coalesce(title, F.lit(""))),
        F.concat(F.lit("**Reporting Period**: "), start_text, F.lit(" to "), end_text, F.lit("\n")),
        F.lit("---\n"),
    ]
    closing = []
    for heading, text in FULL_LAYOUT_CLOSING:
        closing.append(F.lit(heading))
        if "%s" in text:
            prefix, suffix = text.split("%s")
            closing.append(F.concat(F.lit(prefix), dataset_id, F.lit(suffix + "\n")))
        else:
            closing.append(F.lit(text + "\n"))
    middle = F.when(n_fragments > 0, body)
    return F.concat_ws("\n", *fragments, middle, *closing)
