"""Relations between reaction terms: likely misspellings, and reactions reported together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casereports.operators.claims import normal_term
from casereports.operators.prepare import case_listing
from casereports.storage import write_table

REACTION = "patient_reaction_reactionmeddrapt"


def _pieces(length: Column, parts: int) -> Column:
    """Where the even parts of a text of ``length`` characters start (from 1), with their lengths."""
    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.struct(
        i.alias("part"), (F.floor(i * length / parts) + 1).cast("int").alias("start"),
        (F.floor((i + 1) * length / parts) - F.floor(i * length / parts)).cast("int").alias("size")))


def reaction_term_suggestions(prepared: DataFrame, path: str, distance: int = 2) -> DataFrame:
    """Terms that differ from a more frequent one in at most ``distance`` characters.

    A term cut into ``distance + 1`` parts has one part that so few changes leave as
    it is. So each term is looked up by its parts, at most ``distance`` places from
    where they would stand in a term of the other's length. The candidates' distance
    is then computed. The work per term grows with its parts and not with its length.
    """
    terms = prepared.where(F.col(REACTION).isNotNull()).groupBy(normal_term(F.col(REACTION)).alias("term")).agg(F.count("*").alias("n_rows"))
    terms = write_table(terms.where("term != ''").withColumn("length", F.char_length("term")), path)
    text = lambda start, size: F.substr("term", start, size)
    parts = terms.select("term", "n_rows", "length", F.inline(_pieces(F.col("length"), distance + 1))).select(
        F.col("term").alias("short"), F.col("n_rows").alias("short_rows"), "length", "part", text(F.col("start"), F.col("size")).alias("piece"))
    lengths = F.explode(F.sequence(F.greatest(F.col("length") - distance, F.lit(1)), F.col("length"))).alias("other_length")
    shifts = F.explode(F.sequence(F.lit(-distance), F.lit(distance))).alias("shift")
    looked_up = terms.select("term", "n_rows", "length", lengths).select(
        "*", F.inline(_pieces(F.col("other_length"), distance + 1))).select("*", shifts).where(
        "start + shift >= 1 AND start + shift + size - 1 <= length").select(
        "term", "n_rows", F.col("other_length").alias("length"), "part", text(F.col("start") + F.col("shift"), F.col("size")).alias("piece"))
    pairs = looked_up.join(parts, ["length", "part", "piece"]).where("term != short AND n_rows != short_rows").select(
        "term", "n_rows", "short", "short_rows").distinct()
    apart = pairs.withColumn("distance", F.levenshtein("term", "short", distance)).where("distance >= 0")
    rarer = F.col("n_rows") < F.col("short_rows")
    either = lambda a, b: F.when(rarer, F.col(a)).otherwise(F.col(b))
    return apart.select(either("term", "short").alias("term"), either("short", "term").alias("suggested_term"), "distance",
                        either("n_rows", "short_rows").alias("n_rows"), either("short_rows", "n_rows").alias("suggested_n_rows")).distinct()


def frequent_reaction_sets(datasets: DataFrame, prepared: DataFrame, path: str, least_share: float = 0.01, least_cases: int = 5) -> DataFrame:
    """Sets of reactions that many of a product's cases have together, with their lift.

    Sets grow by one reaction at a time. Only frequent sets are carried on, each with
    the cases that hold it, and take up reactions that sort after their last one; so
    every set is reached once and its count is exact. Each size is written below
    ``path``.
    """
    cases = case_listing(prepared).where("safetyreportid IS NOT NULL").join(datasets.select("dataset_id", "product_name"), "dataset_id")
    cases = write_table(cases.select("product_name", "dataset_id", "safetyreportid", "reactions"),
                        path + "/cases")
    sizes = cases.groupBy("product_name").agg(F.count("*").alias("n"))

    def frequent(held: DataFrame) -> DataFrame:
        counts = held.groupBy("product_name", "reactions").agg(F.count("*").alias("n_cases")).join(sizes, "product_name")
        return counts.where((F.col("n_cases") >= least_cases) & (F.col("n_cases") >= least_share * F.col("n")))

    case = ["product_name", "dataset_id", "safetyreportid"]
    single = cases.select(*case, F.explode("reactions").alias("reaction"))
    alone = write_table(frequent(single.withColumn("reactions", F.array("reaction"))), path + "/1").withColumn("reaction", F.col("reactions")[0])
    kept = single.join(alone.select("product_name", "reaction"), ["product_name", "reaction"], "left_semi")
    # Each case's frequent reactions in order; a set and what may follow its last reaction.
    held = kept.groupBy(*case).agg(F.array_sort(F.collect_list("reaction")).alias("rest")).select(
        *case, F.array().cast("array<string>").alias("reactions"), "rest")
    grown = lambda sets: sets.select(*case, "reactions", "rest", F.posexplode("rest").alias("i", "reaction")).select(
        *case, F.concat("reactions", F.array("reaction")).alias("reactions"), F.expr("slice(rest, i + 2, size(rest))").alias("rest"))
    held, found, size = grown(held), None, 1
    while True:
        size += 1
        held = write_table(grown(held), f"{path}/{size}-held")
        sets = write_table(frequent(held), f"{path}/{size}")
        found = sets if found is None else found.union(sets)
        if sets.isEmpty():
            break
        held = held.join(sets.select("product_name", "reactions"), ["product_name", "reactions"], "left_semi")
    shares = found.select("*", F.explode("reactions").alias("reaction")).join(
        alone.select("product_name", "reaction", F.col("n_cases").alias("n_alone")), ["product_name", "reaction"])
    expected = F.exp(F.sum(F.ln(F.col("n_alone") / F.col("n"))))
    return shares.groupBy("product_name", "reactions", "n_cases", "n").agg(expected.alias("expected")).select(
        "product_name", "reactions", "n_cases", (F.col("n_cases") / F.col("n") / F.col("expected")).alias("lift"))
