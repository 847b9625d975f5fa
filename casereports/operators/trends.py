"""How reporting changes over time: shifts in reaction rates, delays, and the data known at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casereports.operators.prepare import case_listing
from casereports.storage import write_table

_TIE = 1e-9


def _of_products(datasets: DataFrame, cases: DataFrame) -> DataFrame:
    return cases.join(datasets.select("dataset_id", "product_name"), "dataset_id")


def utc_date(time: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def reporting_rate_changes(datasets: DataFrame, prepared: DataFrame, least_score: float = 15.0) -> DataFrame:
    """The week from which a reaction's share of a product's cases differs most from before.

    The score is the likelihood ratio of two rates against one. Between two weeks
    with the reaction it is greatest at either end, so only the weeks with it and
    the weeks right after them are scored. Series are counted per week first.
    """
    cases = _of_products(datasets, case_listing(prepared).where("receive_date IS NOT NULL")).withColumn(
        "week", F.trunc("receive_date", "week"))
    product, series = Window.partitionBy("product_name"), Window.partitionBy("product_name", "reaction")

    def before(count: str, of: Window) -> Column:
        return F.coalesce(F.sum(count).over(of.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    weeks = cases.groupBy("product_name", "week").agg(F.count("*").alias("t")).select(
        "product_name", "week", "t", before("t", product).alias("t_before"), F.sum("t").over(product).alias("t_all"),
        F.lead("week").over(product.orderBy("week")).alias("next_week"))
    named = cases.select("product_name", "week", F.explode("reactions").alias("reaction")).groupBy("product_name", "reaction", "week").agg(
        F.count("*").alias("k")).select("*", before("k", series).alias("k_before"), F.sum("k").over(series).alias("k_all"))
    splits = named.join(weeks, ["product_name", "week"]).select("product_name", "reaction", "k_all", "t_all", F.inline(F.array(
        F.struct(F.col("week").alias("change_week"), F.col("k_before").alias("k1"), F.col("t_before").alias("t1")),
        F.struct(F.col("next_week").alias("change_week"), (F.col("k_before") + F.col("k")).alias("k1"), (F.col("t_before") + F.col("t")).alias("t1")))))

    def fit(k: Column, t: Column) -> Column:
        part = lambda n: F.when(n > 0, n * F.ln(n / t)).otherwise(0.0)
        return part(k) + part(t - k)

    k1, t1, k2, t2 = F.col("k1"), F.col("t1"), F.col("k_all") - F.col("k1"), F.col("t_all") - F.col("t1")
    scored = splits.where("change_week IS NOT NULL AND t1 > 0").select(
        "product_name", "reaction", "change_week", (k1 / t1).alias("rate_before"), (k2 / t2).alias("rate_after"),
        (2 * (fit(k1, t1) + fit(k2, t2) - fit(F.col("k_all"), F.col("t_all")))).alias("score"))
    best = scored.withColumn("best", F.max("score").over(series)).where((F.col("best") >= least_score) & (F.col("score") >= F.col("best") - _TIE))
    row = F.min_by(F.struct("change_week", "rate_before", "rate_after", "score"), "change_week").alias("row")
    return best.groupBy("product_name", "reaction").agg(row).select("product_name", "reaction", "row.*")


def monthly_delays(datasets: DataFrame, cases: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per product and month of receipt: the number of cases and a mergeable summary of their days until loading.

    ``accuracy`` is the sketch's k; at 1000 ranks are off by about a third of a percent.
    """
    received = _of_products(datasets, cases.where("receive_date IS NOT NULL"))
    delay = F.date_diff(utc_date("loaded_at"), F.col("receive_date")).cast("bigint")
    return received.groupBy("product_name", F.trunc("receive_date", "month").alias("month")).agg(
        F.count("*").alias("n_cases"), F.kll_sketch_agg_bigint(delay, accuracy).alias("delays"))


def reporting_delay_percentiles(summaries: DataFrame, months: int = 12, accuracy: int = 1000) -> DataFrame:
    """Median and high percentiles of the delay over the months up to each month with cases.

    Works on the stored summaries of :func:`monthly_delays` alone; any other span of
    months can be answered from them in the same way.
    """
    spans = summaries.select("product_name", "n_cases", "delays", F.explode(F.expr(
        f"sequence(month, add_months(month, {months - 1}), interval 1 month)")).alias("month"))
    merged = spans.join(summaries.select("product_name", "month"), ["product_name", "month"]).groupBy("product_name", "month").agg(
        F.sum("n_cases").alias("n_cases"), F.kll_merge_agg_bigint("delays", accuracy).alias("delays"))
    quantile = lambda p: F.kll_sketch_get_quantile_bigint("delays", F.lit(p)).cast("double")
    return merged.select("product_name", "month", "n_cases", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"))


def draft_data_cutoff(drafts: DataFrame, accepted_files: DataFrame, cases: DataFrame, path: str) -> DataFrame:
    """The newest file and the cases that had been loaded when each section was drafted, and the cases since.

    Files, cases and drafts of a dataset are put in one line of time, and each draft
    takes what came before it. Days are summed up first, so only the events of one
    day are ordered together and a busy dataset is spread over many tasks.
    ``accepted_files`` has ``dataset_id``, ``loaded_at`` and ``source_file``.
    """
    no_file = F.lit(None).cast("struct<loaded_at:timestamp,source_file:string>")
    none = F.lit(0).cast("bigint")
    files = accepted_files.select("dataset_id", F.col("loaded_at").alias("time"), F.struct("loaded_at", "source_file").alias("file"),
                                  none.alias("n"), none.alias("n_serious"), F.lit(None).cast("bigint").alias("draft_id"))
    loaded = cases.groupBy("dataset_id", F.col("loaded_at").alias("time")).agg(F.count("*").alias("n"), F.count_if("is_serious").alias("n_serious")).select(
        "dataset_id", "time", no_file.alias("file"), "n", "n_serious", F.lit(None).cast("bigint").alias("draft_id"))
    drafted = drafts.select("dataset_id", F.col("generated_at").alias("time"), no_file.alias("file"), none.alias("n"), none.alias("n_serious"), "draft_id")
    events = write_table(files.union(loaded).union(drafted).withColumn("day", utc_date("time")), path + "/events")

    # Ranges by time take in all events of the same time, so data loaded at the moment of a draft counts.
    earlier = Window.partitionBy("dataset_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("dataset_id", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    days = events.groupBy("dataset_id", "day").agg(F.max("file").alias("file"), F.sum("n").alias("n"), F.sum("n_serious").alias("n_serious")).select(
        "dataset_id", "day", F.max("file").over(earlier).alias("old_file"), F.coalesce(F.sum("n").over(earlier), none).alias("old_n"),
        F.coalesce(F.sum("n_serious").over(earlier), none).alias("old_serious"), F.sum("n").over(Window.partitionBy("dataset_id")).alias("n_all"))
    known = events.select("*", F.max("file").over(same_day).alias("new_file"), F.sum("n").over(same_day).alias("new_n"),
                          F.sum("n_serious").over(same_day).alias("new_serious")).where("draft_id IS NOT NULL")
    file, total = F.coalesce("new_file", "old_file"), F.col("old_n") + F.col("new_n")
    return known.join(days, ["dataset_id", "day"]).select(
        "draft_id", "dataset_id", F.col("time").alias("generated_at"), file["source_file"].alias("last_source_file"),
        file["loaded_at"].alias("last_loaded_at"), total.alias("total_cases"), (F.col("old_serious") + F.col("new_serious")).alias("serious_cases"),
        (F.col("n_all") - total).alias("later_cases"))
