"""Cases that were probably reported twice under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casereports.functions.cells import strip_outer_space
from casereports.operators.prepare import CASE_KEY, FILE_ORDER
from casereports.storage import write_table

_ROUNDING = 1e-9


def case_features(datasets: DataFrame, prepared: DataFrame) -> DataFrame:
    """``product_name``, ``case`` and its distinct ``features``: dates, age, sex, country and reactions, as tagged texts."""
    first = F.min_by(F.struct("receive_date", "age", "patient_patientsex", "occurcountry"), F.struct(*FILE_ORDER)).alias("first")
    cases = prepared.where("safetyreportid IS NOT NULL").groupBy(*CASE_KEY).agg(
        first, F.collect_set("patient_reaction_reactionmeddrapt").alias("reactions"))

    def tagged(tag: str, value: Column) -> Column:
        return F.concat(F.lit(tag + " "), F.lower(strip_outer_space(value.cast("string"))))

    features = F.concat(
        F.array(tagged("received", F.col("first.receive_date")), tagged("age", F.col("first.age")),
                tagged("sex", F.col("first.patient_patientsex")), tagged("country", F.col("first.occurcountry"))),
        F.transform("reactions", lambda r: tagged("reaction", r)))
    return cases.join(datasets.select("dataset_id", "product_name"), "dataset_id").select(
        "product_name", F.struct(*CASE_KEY).alias("case"), F.array_distinct(F.array_compact(features)).alias("features"))


def _heads(need: Column, can_miss: Column) -> Column:
    """The sets of rarest features by which a partner of the case can be found.

    A pair's common features weigh at least ``need``. Taken from the rarest on, the
    first of them that reach this weight are the pair's head. Each side can hold
    features between them that the other lacks, but none of more weight than
    ``can_miss``. So the fold keeps, feature by feature, every way to take or pass it.
    """
    names = F.array().cast("array<string>")
    start = F.struct(F.array(F.struct(names.alias("names"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("missed"))).alias("open"),
                     F.array().cast("array<array<string>>").alias("done"))

    def step(state: Column, feature: Column) -> Column:
        def grown(o: Column, taken: bool) -> Column:
            return F.struct(
                (F.concat(o["names"], F.array(feature["name"])) if taken else o["names"]).alias("names"),
                (o["weight"] + feature["weight"] if taken else o["weight"]).alias("weight"),
                (o["missed"] if taken else o["missed"] + feature["weight"]).alias("missed"))

        taken = F.transform(state["open"], lambda o: grown(o, True))
        passed = F.filter(F.transform(state["open"], lambda o: grown(o, False)), lambda o: o["missed"] <= can_miss)
        return F.struct(F.concat(F.filter(taken, lambda o: o["weight"] < need), passed).alias("open"),
                        F.concat(state["done"], F.transform(F.filter(taken, lambda o: o["weight"] >= need), lambda o: o["names"])).alias("done"))

    return F.aggregate("features", start, step)["done"]


def probable_duplicate_cases(datasets: DataFrame, prepared: DataFrame, path: str, least_similarity: float = 0.8) -> DataFrame:
    """Pairs of a product's cases that share enough of their rarer content.

    A feature that m of a product's n cases have weighs log2(n / m), so sharing
    features of weight log2(n) is as unlikely as picking one certain case. A pair is
    listed if its common features reach that weight and ``least_similarity`` of the
    weight of all features of both. Cases meet only where they agree in a set of
    features that is as rare, never in a group that merely shares a date or a
    reaction. Tables are written below ``path``.
    """
    cases = write_table(case_features(datasets, prepared), path + "/features")
    sizes = cases.groupBy("product_name").agg(F.count("*").alias("n"))
    named = cases.select("product_name", "case", F.explode("features").alias("name"))
    weights = named.groupBy("product_name", "name").agg(F.count("*").alias("m")).join(sizes, "product_name").select(
        "product_name", "name", F.log2(F.col("n") / F.col("m")).alias("weight"), F.log2("n").alias("need"))
    feature = F.struct((-F.col("weight")).alias("rank"), "name", "weight")
    weighted = write_table(named.join(weights, ["product_name", "name"]).groupBy("product_name", "case").agg(
        F.array_sort(F.collect_list(feature)).alias("features"), F.first("need").alias("need"), F.sum("weight").alias("total")), path + "/weighted")

    can_miss = F.least((1 - least_similarity) * F.col("total"), F.col("total") - F.col("need")) + _ROUNDING
    heads = write_table(weighted.where(F.col("total") >= F.col("need") - _ROUNDING).select(
        "product_name", "case", F.explode(_heads(F.col("need") - _ROUNDING, can_miss)).alias("head")), path + "/heads")
    one, other = heads.withColumnRenamed("case", "one"), heads.withColumnRenamed("case", "other")
    pairs = one.join(other, ["product_name", "head"]).where("one < other")
    of = lambda side: weighted.select(F.col("case").alias(side), F.col("features").alias(f"{side}_features"), F.col("total").alias(f"{side}_total"))
    common = F.array_intersect("one_features", "other_features")
    shared = F.aggregate("common", F.lit(0.0), lambda total, f: total + f["weight"])
    found = pairs.join(of("one"), "one").join(of("other"), "other").withColumn("common", common).withColumn("shared_weight", shared)
    # A pair can meet in several sets; the one made of its first common features counts.
    found = found.where(F.slice(F.transform("common", lambda f: f["name"]), 1, F.size("head")) == F.col("head"))
    return found.withColumn("similarity", F.col("shared_weight") / (F.col("one_total") + F.col("other_total") - F.col("shared_weight"))).where(
        F.col("similarity") >= least_similarity).select(
        "one.dataset_id", "one.safetyreportid", F.col("other.dataset_id").alias("other_dataset_id"),
        F.col("other.safetyreportid").alias("other_safetyreportid"), "shared_weight", "similarity")
