"""Safety surveillance over prepared case-report rows: tabulations, signals, deadlines, linked identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casereports.functions.cells import parse_report_date, strip_outer_space
from casereports.operators.components import connected_components
from casereports.operators.prepare import CASE_KEY, FILE_ORDER
from casereports.storage import write_table

REACTION = "patient_reaction_reactionmeddrapt"
ALERT_DAYS = 15


def cumulative_reaction_tabulation(datasets: DataFrame, prepared: DataFrame) -> DataFrame:
    """Reactions of each product for the interval and since its first dataset, by seriousness.

    A term is listed from the first dataset of the product that has it on. Its
    cumulative counts are running sums over the datasets in the order of their
    period's end; datasets that end on the same day share them.
    """
    counts = prepared.where(F.col(REACTION).isNotNull()).groupBy("dataset_id", F.col(REACTION).alias("reaction")).agg(
        F.count_if("is_serious").alias("serious"), F.count_if(~F.col("is_serious")).alias("non_serious"))
    own = datasets.select("dataset_id", "product_name", "period_end").where("period_end IS NOT NULL")
    since = counts.join(own, "dataset_id").groupBy("product_name", "reaction").agg(F.min("period_end").alias("since"))
    listed = own.join(since, "product_name").where("since <= period_end").join(counts, ["dataset_id", "reaction"], "left")
    so_far = Window.partitionBy("product_name", "reaction").orderBy("period_end").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)

    def total(column: str, cumulative: bool) -> Column:
        n = F.coalesce(column, F.lit(0))
        return (F.sum(n).over(so_far) if cumulative else n).cast("bigint").alias(
            f"{column}_{'cumulative' if cumulative else 'interval'}")

    return listed.select(
        "dataset_id", "reaction", "product_name", "period_end",
        total("serious", False), total("non_serious", False), total("serious", True), total("non_serious", True))


def disproportionality_signals(datasets: DataFrame, prepared: DataFrame, path: str) -> DataFrame:
    """How much more often each product's cases name a reaction than those of all other products.

    One aggregation gathers the distinct reactions of each case; a null entry
    stands for the case itself, so the same count yields the totals. The counts
    per product and reaction are written below ``path`` and read by all joins.
    """
    of_case = prepared.groupBy(*CASE_KEY).agg(F.collect_set(REACTION).alias("reactions"))
    entries = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("reactions"))).alias("reaction")
    per_dataset = of_case.select("dataset_id", entries).groupBy("dataset_id", "reaction").agg(F.count("*").alias("n"))
    counts = write_table(
        per_dataset.join(datasets.select("dataset_id", "product_name"), "dataset_id")
        .groupBy("product_name", "reaction").agg(F.sum("n").alias("n")), path)

    products = counts.where("reaction IS NULL").select("product_name", F.col("n").alias("n_product"))
    named = counts.where("reaction IS NOT NULL")
    reactions = named.groupBy("reaction").agg(F.sum("n").alias("n_reaction"))
    everything = products.agg(F.sum("n_product").alias("n_all"))  # a single row
    table = named.join(products, "product_name").join(reactions, "reaction").join(F.broadcast(everything)).select(
        "product_name",
        "reaction",
        F.col("n").alias("a"),
        (F.col("n_product") - F.col("n")).alias("b"),
        (F.col("n_reaction") - F.col("n")).alias("c"),
        (F.col("n_all") - F.col("n_product") - F.col("n_reaction") + F.col("n")).alias("d"),
    )
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    ror = F.when((b > 0) & (c > 0), (a * d) / (b * c))
    # ln and the reciprocals exist only where no cell of the table is zero.
    spread = F.when((b > 0) & (c > 0) & (d > 0), 1.96 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    return table.select(
        "*",
        F.when(c > 0, (a / (a + b)) / (c / (c + d))).alias("prr"),
        ror.alias("ror"),
        F.exp(F.ln(ror) - spread).alias("ror_lower"),
        F.exp(F.ln(ror) + spread).alias("ror_upper"),
    )


def expedited_case_deadlines(prepared: DataFrame, days: int = ALERT_DAYS) -> DataFrame:
    """Every case with a serious row, the day its alert is due and whether it was loaded after that day.

    The clock starts at the earliest valid receipt date of the serious rows.
    Only minima are taken, so copies of rows need not be removed before.
    """
    cases = prepared.where("is_serious").groupBy(*CASE_KEY).agg(
        F.min(parse_report_date(F.col("receiptdate"))).alias("aware_date"),
        F.min("loaded_at").alias("loaded_at"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return cases.select(
        *CASE_KEY, "aware_date", F.date_add("aware_date", days).alias("due_date"), utc_day.alias("loaded_date"),
    ).withColumn("is_late", F.col("loaded_date") > F.col("due_date"))


def _identifier(column: str) -> Column:
    value = F.col(column)
    trimmed = strip_outer_space(value)
    # Most identifiers have no space at all, which is seen faster than it is searched for at both ends.
    return F.when(value.rlike(r"^[!-~]+\z"), value).when(trimmed != "", trimmed)


def link_case_identities(rows: DataFrame, path: str) -> DataFrame:
    """Groups of rows that share a case id or a company number, directly or through other rows.

    Rows alike in both are summed up to one numbered entry, and a row with neither
    is an entry of its own. Only entries that share a value with another one are
    linked, so the search for groups handles few numbers instead of all identifiers.
    Values are linked to the first entry that has them, so one with very many rows
    costs no more than any other.
    """
    neither = F.col("report_id").isNull() & F.col("company_number").isNull()
    summed = (
        rows.select("dataset_id", *FILE_ORDER, _identifier("safetyreportid").alias("report_id"),
                    _identifier("companynumb").alias("company_number"))
        .groupBy("dataset_id", "report_id", "company_number",
                 F.when(neither, F.col("source_file")).alias("lone_file"), F.when(neither, F.col("row_pos")).alias("lone_row"))
        .agg(F.min(F.struct(*FILE_ORDER)).alias("first"), F.count("*").alias("n_rows"))
        .select(F.monotonically_increasing_id().alias("entry"), "dataset_id", "report_id", "company_number", "first", "n_rows")
    )
    # Written, because the numbers must stay the same in all that follows.
    entries = write_table(summed, path + "/entries")

    def links(column: str) -> DataFrame:
        having = entries.where(F.col(column).isNotNull()).select("dataset_id", column, "entry")
        shared = having.groupBy(F.col("dataset_id").alias("of_dataset"), F.col(column).alias("value")).agg(
            F.min("entry").alias("b"), F.max("entry").alias("last")).where("b < last")
        same = F.col("dataset_id").eqNullSafe(F.col("of_dataset")) & (F.col(column) == F.col("value"))
        return having.join(shared, same).select(F.col("entry").alias("a"), "b")

    components = connected_components(rows.sparkSession, links("report_id").union(links("company_number")), path + "/links")
    joined = entries.join(components.withColumnRenamed("node", "entry"), "entry", "left")
    groups = joined.where("component IS NOT NULL").groupBy("component").agg(
        F.min("first").alias("first"), F.first("dataset_id").alias("dataset_id"),
        F.array_sort(F.collect_set("report_id")).alias("report_ids"),
        F.array_sort(F.collect_set("company_number")).alias("company_numbers"), F.sum("n_rows").alias("n_rows"))
    single = joined.where("component IS NULL").select(
        "first", "dataset_id", F.array_compact(F.array("report_id")).alias("report_ids"),
        F.array_compact(F.array("company_number")).alias("company_numbers"), "n_rows")
    return groups.drop("component").union(single).select(
        "first.source_file", "first.row_pos", "dataset_id", "report_ids", "company_numbers", "n_rows")
