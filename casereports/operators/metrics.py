"""Per-dataset facts of a periodic safety report.

Counting grains follow the report's definitions: the reporting period,
reactions and outcomes count every prepared row (a term repeated within a case
counts each time); volume, demographics and seriousness criteria count cases
(first row of each case). Absent columns and empty datasets are driven from
the dataset registry, so an absent column gives no fact while a present but
empty one gives zeros.

Label counts are computed as one aggregation per grain: each row is expanded
into one (part, label) pair per counted attribute and grouped once, which
plans as a single scan, a map-side partial aggregate and one shuffle of
partial counts. Rankings then run over the small per-label counts, never over
rows, partitioned by dataset so no window is global.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casereports.functions.cells import flag_yes, render_long_date
from casereports.schema import AGE_BANDS, REPORT_TOP_K, SERIOUSNESS_CRITERIA


def _rank(df: DataFrame, partition: list[str], n: str, label: str) -> Column:
    """1-based rank by count descending, label ascending, a null label last among equals."""
    w = Window.partitionBy(*partition).orderBy(F.col(n).desc(), F.col(label).asc_nulls_last())
    return F.row_number().over(w)


def _present(registry: DataFrame, column: str) -> DataFrame:
    return registry.where(F.array_contains("present_columns", column)).select("dataset_id")


# ---------------------------------------------------------------- row grain


def row_label_counts(prepared: DataFrame) -> DataFrame:
    """One aggregation over prepared rows feeding every row-grain fact.

    Columns: dataset_id, part, label, n, n_serious, start_date, end_date.
    Part 'reaction' and 'outcome' rows count non-null labels; the single part
    'rows' row per dataset (label null) carries the row count and the earliest
    and latest valid receive date. Rows alike in both labels are summed up before
    they are expanded, so only their combinations are.
    """
    alike = prepared.groupBy(
        "dataset_id", "patient_reaction_reactionmeddrapt", "patient_reaction_reactionoutcome").agg(
        F.count("*").alias("n"),
        F.count_if("is_serious").alias("n_serious"),
        F.min("receive_date").alias("start_date"),
        F.max("receive_date").alias("end_date"),
    )
    pairs = F.explode(
        F.array(
            F.struct(F.lit("rows").alias("part"), F.lit(None).cast("string").alias("label")),
            F.struct(F.lit("reaction").alias("part"), F.col("patient_reaction_reactionmeddrapt").alias("label")),
            F.struct(F.lit("outcome").alias("part"), F.col("patient_reaction_reactionoutcome").alias("label")),
        )
    )
    return (
        alike.select("dataset_id", "n", "n_serious", "start_date", "end_date", pairs.alias("p"))
        .where((F.col("p.part") == "rows") | F.col("p.label").isNotNull())
        .groupBy("dataset_id", F.col("p.part").alias("part"), F.col("p.label").alias("label"))
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_serious").alias("n_serious"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
        )
    )


def _top_terms(counts: DataFrame, n_col: str, k: int) -> DataFrame:
    terms = counts.where((F.col("part") == "reaction") & (F.col(n_col) > 0)).select(
        "dataset_id", F.col("label").alias("reaction"), F.col(n_col).alias("n")
    )
    return (
        terms.withColumn("ord", _rank(terms, ["dataset_id"], "n", "reaction"))
        .where(F.col("ord") <= k)
        .select("dataset_id", "reaction", "n", F.col("ord").cast("int"))
    )


def top_reactions(prepared: DataFrame, k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The k most frequent reaction terms per dataset, over rows; ties by term."""
    return _top_terms(counts if counts is not None else row_label_counts(prepared), "n", k)


def top_serious_reactions(prepared: DataFrame, k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The k most frequent reaction terms among each dataset's serious rows."""
    return _top_terms(counts if counts is not None else row_label_counts(prepared), "n_serious", k)


def outcome_distribution(prepared: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Rows per non-null outcome label per dataset, ranked, without limit."""
    counts = counts if counts is not None else row_label_counts(prepared)
    out = counts.where(F.col("part") == "outcome").select(
        "dataset_id", F.col("label").alias("outcome"), "n"
    )
    return out.withColumn("ord", _rank(out, ["dataset_id"], "n", "outcome").cast("int"))


def reporting_period(datasets: DataFrame, prepared: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Earliest and latest valid receive date per dataset, with their report text."""
    if counts is None:
        bounds = prepared.groupBy("dataset_id").agg(
            F.min("receive_date").alias("start_date"), F.max("receive_date").alias("end_date"))
    else:
        bounds = counts.where(F.col("part") == "rows").select("dataset_id", "start_date", "end_date")
    known = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return (
        datasets.select("dataset_id")
        .join(bounds, "dataset_id", "left")
        .select(
            "dataset_id",
            "start_date",
            "end_date",
            F.when(known, render_long_date(F.col("start_date"))).otherwise(F.lit("Unknown")).alias("start_text"),
            F.when(known, render_long_date(F.col("end_date"))).otherwise(F.lit("Unknown")).alias("end_text"),
        )
    )


# --------------------------------------------------------------- case grain


def case_label_counts(cases: DataFrame) -> DataFrame:
    """One aggregation over cases feeding every case-grain fact.

    Columns: dataset_id, part, label, n, n_serious and one count per
    seriousness criterion. Parts 'age_groups', 'sex' and 'top_countries' count
    cases per label, null labels kept as the missing bucket; the single part
    'cases' row per dataset (label null) carries the totals.
    """
    pairs = F.explode(
        F.array(
            F.struct(F.lit("cases").alias("part"), F.lit(None).cast("string").alias("label")),
            F.struct(F.lit("age_groups").alias("part"), F.col("age_group").alias("label")),
            F.struct(F.lit("sex").alias("part"), F.col("patient_patientsex").alias("label")),
            F.struct(F.lit("top_countries").alias("part"), F.col("occurcountry").alias("label")),
        )
    )
    is_total = F.col("p.part") == "cases"
    return (
        cases.select("dataset_id", "is_serious", *SERIOUSNESS_CRITERIA, pairs.alias("p"))
        .groupBy("dataset_id", F.col("p.part").alias("part"), F.col("p.label").alias("label"))
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_serious").alias("n_serious"),
            *[F.count_if(is_total & flag_yes(F.col(c))).alias(c) for c in SERIOUSNESS_CRITERIA],
        )
    )


def case_totals(cases: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per dataset: total and serious cases and the cases meeting each criterion."""
    counts = counts if counts is not None else case_label_counts(cases)
    return counts.where(F.col("part") == "cases").select(
        "dataset_id",
        F.col("n").alias("total_cases"),
        F.col("n_serious").alias("serious_cases"),
        *SERIOUSNESS_CRITERIA,
    )


def case_volume(datasets: DataFrame, cases: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Total, serious and non-serious cases per dataset, zeros for empty datasets."""
    totals = totals if totals is not None else case_totals(cases)
    joined = datasets.select("dataset_id").join(totals, "dataset_id", "left")
    total = F.coalesce("total_cases", F.lit(0)).cast("bigint")
    serious = F.coalesce("serious_cases", F.lit(0)).cast("bigint")
    return joined.select(
        "dataset_id",
        total.alias("total_cases"),
        serious.alias("serious_cases"),
        (total - serious).alias("non_serious_cases"),
    )


def age_distribution(registry: DataFrame, cases: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Cases per age band for datasets with an age column; all three bands even at zero."""
    counts = counts if counts is not None else case_label_counts(cases)
    ages = counts.where(F.col("part") == "age_groups").select(
        "dataset_id", F.col("label").alias("age_group"), "n"
    )
    present = _present(registry, "patient_patientonsetage")
    bands = present.select(
        "dataset_id", F.explode(F.array(*[F.lit(label) for label, _, _ in AGE_BANDS])).alias("age_group")
    )
    banded = bands.join(ages, ["dataset_id", "age_group"], "left").select(
        "dataset_id", "age_group", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    missing = ages.where(F.col("age_group").isNull()).join(present, "dataset_id", "left_semi")
    out = banded.unionByName(missing)
    return out.withColumn("ord", _rank(out, ["dataset_id"], "n", "age_group").cast("int"))


def sex_distribution(registry: DataFrame, cases: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Cases per exact sex label for datasets with a sex column, missing bucket included."""
    counts = counts if counts is not None else case_label_counts(cases)
    sex = (
        counts.where(F.col("part") == "sex")
        .select("dataset_id", F.col("label").alias("patient_patientsex"), "n")
        .join(_present(registry, "patient_patientsex"), "dataset_id", "left_semi")
    )
    return sex.withColumn("ord", _rank(sex, ["dataset_id"], "n", "patient_patientsex").cast("int"))


def top_countries(cases: DataFrame, k: int = REPORT_TOP_K, counts: DataFrame | None = None) -> DataFrame:
    """The k countries with most cases per dataset, missing dropped, ties by label."""
    counts = counts if counts is not None else case_label_counts(cases)
    c = counts.where((F.col("part") == "top_countries") & F.col("label").isNotNull()).select(
        "dataset_id", F.col("label").alias("occurcountry"), "n"
    )
    return (
        c.withColumn("ord", _rank(c, ["dataset_id"], "n", "occurcountry"))
        .where(F.col("ord") <= k)
        .select("dataset_id", "occurcountry", "n", F.col("ord").cast("int"))
    )


def demographics(registry: DataFrame, cases: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Age bands, sex labels and top countries per dataset as one long table."""
    counts = counts if counts is not None else case_label_counts(cases)
    age = age_distribution(registry, cases, counts).select(
        "dataset_id", F.lit("age_groups").alias("part"), F.col("age_group").alias("label"), "n", "ord"
    )
    sex = sex_distribution(registry, cases, counts).select(
        "dataset_id", F.lit("sex").alias("part"), F.col("patient_patientsex").alias("label"), "n", "ord"
    )
    ctry = top_countries(cases, REPORT_TOP_K, counts).select(
        "dataset_id", F.lit("top_countries").alias("part"), F.col("occurcountry").alias("label"), "n", "ord"
    )
    return age.unionByName(sex).unionByName(ctry)


def serious_criteria(registry: DataFrame, cases: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Cases meeting each present seriousness criterion per dataset, zero included."""
    totals = totals if totals is not None else case_totals(cases)
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("criterion"), F.lit(i + 1).alias("ord"), F.col(c).alias("n"))
                for i, c in enumerate(SERIOUSNESS_CRITERIA)
            ]
        )
    )
    per = (
        registry.select("dataset_id", "present_columns")
        .join(totals, "dataset_id", "left")
        .select("dataset_id", "present_columns", entries.alias("e"))
        .where(F.array_contains("present_columns", F.col("e.criterion")))
    )
    return per.select(
        "dataset_id",
        F.col("e.criterion").alias("criterion"),
        F.col("e.ord").cast("int").alias("ord"),
        F.coalesce(F.col("e.n"), F.lit(0)).cast("bigint").alias("n"),
    )


# -------------------------------------------------------------- facts table

FACT_COLUMNS = ["dataset_id", "metric", "ord", "label", "n", "text"]


def evidence_facts(
    registry: DataFrame,
    prepared: DataFrame,
    cases: DataFrame,
    row_counts: DataFrame | None = None,
    case_counts: DataFrame | None = None,
) -> DataFrame:
    """Every reportable fact of every dataset in one long table.

    Columns: dataset_id, metric, ord, label, n, text. Each grain is aggregated
    once (:func:`row_label_counts`, :func:`case_label_counts`) and every metric
    is a projection or a per-dataset ranking of those two small results; pass
    them in materialised to scan the inputs exactly once.
    """
    datasets = registry.select("dataset_id")
    rows_counts = row_label_counts(prepared) if row_counts is None else row_counts
    case_counts = case_label_counts(cases) if case_counts is None else case_counts
    totals = case_totals(cases, case_counts)

    period = reporting_period(datasets, prepared, rows_counts)
    period_facts = period.select(
        "dataset_id",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("ord"), F.lit("start_date").alias("label"), F.col("start_text").alias("text")),
                F.struct(F.lit(2).alias("ord"), F.lit("end_date").alias("label"), F.col("end_text").alias("text")),
            )
        ).alias("f"),
    ).select(
        "dataset_id",
        F.lit("reporting_period").alias("metric"),
        F.col("f.ord").cast("int").alias("ord"),
        F.col("f.label").alias("label"),
        F.lit(None).cast("bigint").alias("n"),
        F.col("f.text").alias("text"),
    )
    volume = case_volume(datasets, cases, totals)
    volume_facts = volume.select(
        "dataset_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("ord"), F.lit(c).alias("label"), F.col(c).alias("n"))
                    for i, c in enumerate(["total_cases", "serious_cases", "non_serious_cases"])
                ]
            )
        ).alias("f"),
    ).select(
        "dataset_id",
        F.lit("case_volume").alias("metric"),
        F.col("f.ord").cast("int").alias("ord"),
        F.col("f.label").alias("label"),
        F.col("f.n").cast("bigint").alias("n"),
        F.lit(None).cast("string").alias("text"),
    )

    def labelled(df: DataFrame, metric: str, label: str) -> DataFrame:
        return df.select(
            "dataset_id",
            F.lit(metric).alias("metric"),
            F.col("ord").cast("int").alias("ord"),
            F.col(label).alias("label"),
            F.col("n").cast("bigint").alias("n"),
            F.lit(None).cast("string").alias("text"),
        )

    parts = [
        period_facts,
        volume_facts,
        labelled(age_distribution(registry, cases, case_counts), "age_groups", "age_group"),
        labelled(sex_distribution(registry, cases, case_counts), "sex", "patient_patientsex"),
        labelled(top_countries(cases, REPORT_TOP_K, case_counts), "top_countries", "occurcountry"),
        labelled(top_reactions(prepared, REPORT_TOP_K, rows_counts), "top_reactions", "reaction"),
        labelled(top_serious_reactions(prepared, REPORT_TOP_K, rows_counts), "top_serious_reactions", "reaction"),
        labelled(outcome_distribution(prepared, rows_counts), "outcomes", "outcome"),
        labelled(serious_criteria(registry, cases, totals), "serious_criteria", "criterion"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
