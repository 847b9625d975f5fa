"""Finds credentials in text: by their form, and by how random a string is.

Known forms (assigned passwords and tokens, access key ids, long hexadecimal
strings) are matched by pattern. Any other long string is tested for randomness
in the encoding it seems to have: whether its symbols are equally frequent
(chi-squared), whether runs of high and low symbols have the lengths of chance,
and whether neighbours are correlated. Short strings pass such tests by chance
more often, so the least p-value to report is set for each encoding and length
class from the p-values of all distinct strings in it, to keep false discoveries
under a given share. Copies of a string count once.

Everything is built from Spark's own functions and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.sources.tables import read_table
from casereports.storage import new_run_dir

#: Known forms in the order in which spans that start together are listed: pattern, group and its least length.
FORMS: dict[str, tuple[str, int, int]] = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
_LONG_STRING = (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 0, 20)
_KINDS = [*FORMS, "random"]

_HEX = "0123456789abcdef"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_BINS = 50
_BLOCK = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _blocks(values: Column) -> Column:
    """An array cut into short ones, so that work on each block stays small in texts with very many matches."""
    return _let(values, lambda v: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(_BLOCK)), lambda at: F.slice(v, at, F.lit(_BLOCK))))


def _running_totals(values: Column) -> Column:
    """The sum of all integers up to each place, found block by block."""
    def state(total: Column, sums: Column) -> Column:
        return F.struct(total.alias("total"), sums.alias("sums"))

    def of_block(total: Column, block: Column) -> Column:
        return F.aggregate(block, state(total, F.array().cast("array<int>")), lambda done, value: state(
            done["total"] + value, F.concat(done["sums"], F.array(done["total"] + value))))

    def add(done: Column, block: Column) -> Column:
        return _let(of_block(done["total"], block), lambda own: state(own["total"], F.concat(done["sums"], F.array(own["sums"]))))

    return F.flatten(F.aggregate(_blocks(values), state(F.lit(0), F.array().cast("array<array<int>>")), add)["sums"])


def _overlapping(spans: Column, others: Callable[[Column], Column]) -> Column:
    """``others`` given a test of whether a span overlaps any of ``spans``, which looks into blocks near it only."""
    blocks = F.transform(_blocks(spans), lambda block: F.struct(
        F.array_min(F.transform(block, lambda s: s["start"])).alias("start"),
        F.array_max(F.transform(block, lambda s: s["end"])).alias("end"), block.alias("spans")))
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    return _let(blocks, lambda near: others(lambda span: F.coalesce(F.exists(near, lambda block: F.when(
        meet(block, span), F.exists(block["spans"], lambda s: meet(s, span))).otherwise(False)), F.lit(False))))


def _matches(text: Column, form: tuple[str, int, int]) -> Column:
    """Start, end and string of every match from left to right whose group is long enough.

    Each piece is the text from the last match on, up to the end of the next one.
    """
    pattern, group, least = form
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), F.lit(0))
    parts = F.transform(pieces, lambda p: F.struct(
        F.char_length(p).alias("length"), F.regexp_extract(p, pattern, 0).alias("found"),
        F.char_length(F.regexp_extract(p, pattern, group)).alias("size")))

    def spans(parts: Column) -> Column:
        ends = _running_totals(F.transform(parts, lambda p: p["length"]))
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.char_length(p["found"])).alias("start"), end.alias("end"), p["found"].alias("found"), p["size"].alias("size")))

    return F.filter(_let(parts, spans), lambda s: s["size"] >= least)


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z``, to three decimals."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _encoded(string: Column) -> Column:
    """The encoding a string seems to have, as a number and an alphabet, and its symbols."""
    def of(encoding: int, symbols: Column, alphabet: str) -> Column:
        return F.struct(F.lit(encoding).alias("encoding"), symbols.alias("symbols"), F.lit(alphabet).alias("alphabet"))

    bare = F.translate(string, "-_=", "+/")
    return (F.when(string.rlike("^[0-9a-fA-F]+$"), of(0, F.lower(string), _HEX))
            .when(bare.rlike("^[A-Z2-7]+$"), of(1, bare, _BASE32)).otherwise(of(2, bare, _BASE64)))


def _counted(e: Column) -> Column:
    """What the tests need to know of a string's symbols; their values go from 1 to the size of the alphabet."""
    symbols, alphabet = e["symbols"], e["alphabet"]
    n, size = F.char_length(symbols).cast("double"), F.char_length(alphabet).cast("double")
    values = F.transform(F.split(symbols, ""), lambda c: F.position(c, alphabet).cast("double"))
    uses = F.transform(F.split(alphabet, ""), lambda c: F.pow(n - F.char_length(F.replace(symbols, c, F.lit(""))), 2))
    return F.struct(e["encoding"].alias("encoding"), n.alias("n"), size.alias("size"), values.alias("values"),
                    _total(uses).alias("squares"))


def _centred(c: Column) -> Column:
    """The counts, with each value's distance from their mean and whether it is in the alphabet's upper half."""
    away = _let(_total(c["values"]) / c["n"], lambda mean: F.transform(c["values"], lambda v: v - mean))
    upper = F.array_join(F.transform(c["values"], lambda v: F.when(2 * v > c["size"], F.lit("1")).otherwise(F.lit("0"))), "")
    return F.struct(c["encoding"].alias("encoding"), c["n"].alias("n"), c["size"].alias("size"), c["squares"].alias("squares"),
                    away.alias("away"), upper.alias("upper"))


def _p_values(c: Column) -> Column:
    """The p-values of the three tests."""
    n, degrees = c["n"], c["size"] - 1
    spread = 2 / (9 * degrees)
    uneven = F.greatest(c["squares"] * c["size"] / n - n, F.lit(0.0)) / degrees
    uniform = _upper_tail((F.pow(uneven, 1 / 3) - (1 - spread)) / F.sqrt(spread))

    runs = F.char_length(F.regexp_replace(F.regexp_replace(c["upper"], "0+", "0"), "1+", "1"))
    low = F.char_length(F.replace(c["upper"], F.lit("1"), F.lit(""))).cast("double")
    pairs = 2 * low * (n - low)
    variance = pairs * (pairs - n) / (n * n * (n - 1))
    by_runs = F.when(variance > 0, 2 * _upper_tail(F.abs(runs - pairs / n - 1) / F.sqrt(variance))).otherwise(0.0)

    away = c["away"]
    neighbours = F.zip_with(F.slice(away, F.lit(1), F.size(away) - 1), F.slice(away, F.lit(2), F.size(away) - 1),
                            lambda a, b: a * b)
    deviation = _total(F.transform(away, lambda a: a * a))
    serial = F.when(deviation > 0, 2 * _upper_tail(F.abs(_total(neighbours) / deviation) * F.sqrt(n))).otherwise(0.0)
    kind = F.floor(F.log2(n)).cast("int") * 3 + c["encoding"]
    return F.struct(kind.alias("kind"), F.array(uniform, by_runs, serial).alias("p"))


def _tested(string: Column) -> Column:
    """Encoding and length class of a string, and how random it is: near 0 for text, evenly from 0 to 1 for chance."""
    def test(e: Column) -> Column:
        long_enough = F.char_length(e["symbols"]) >= 16  # padding signs are no symbols
        return F.when(long_enough, _let(_let(_counted(e), _centred), _p_values))

    return _let(_let(_encoded(string), test), lambda t: F.struct(
        F.coalesce(t["kind"], F.lit(0)).alias("kind"),
        F.coalesce(1 - F.pow(1 - F.array_min(t["p"]), 3), F.lit(0.0)).alias("p")))


def _least_p(strings: DataFrame, false_share: float) -> dict[int, float]:
    """For each class the least p-value to report; a class is an encoding and a power of two of the length.

    Random strings fill all p-values evenly, so the upper half shows how many
    there are. What a lower bin holds beyond that is text. Strings with the same
    ``key`` are copies and count once. Where text is so rare that all bins may be
    reported, only p-values too small for any of that many random strings are not.
    """
    binned = strings.select("kind", F.least(F.floor(F.col("p") * _BINS), F.lit(_BINS - 1)).alias("bin"), "key")
    bins = binned.distinct().groupBy("kind", "bin").count()
    least: dict[int, float] = {}
    by_kind: dict[int, list[int]] = {}
    for kind, at, n in bins.collect():  # at most 50 bins for each of some 60 classes
        by_kind.setdefault(kind, [0] * _BINS)[int(at)] = n
    for kind, counts in by_kind.items():
        random = sum(counts[_BINS // 2 :]) / (_BINS // 2)
        fits = [at for at in range(_BINS // 2 + 1)
                if sum(counts[at:]) - random * (_BINS - at) <= false_share * sum(counts[at:])]
        least[kind] = min(fits, default=_BINS // 2) / _BINS or false_share / (random * _BINS)
    return least


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _spans(matches: Column, kind: int) -> Column:
    return F.transform(matches, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def secret_spans(documents: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``doc_id``, ``known`` and ``random`` spans of each row: start, kind and end, in code points.

    ``kind`` is the place in ``assign``, ``access``, ``hex``, ``random``. ``random`` has
    the strings that look random and overlap no known form. Matches are stored
    with a hash of long strings, without the strings themselves.

    A null text has no spans. Every row has its own result, also rows with a null
    or repeated id.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[_spans(_matches(text, form), kind) for kind, form in enumerate(FORMS.values())])
    strings = F.transform(_matches(text, _LONG_STRING), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _tested(s["found"]).alias("test"),
        F.xxhash64(s["found"]).alias("key")))
    path = new_run_dir(spark, "secrets")
    documents.select(F.col("doc_id").cast("long"), known.alias("known"), strings.alias("strings")).write.parquet(path)
    found = spark.read.parquet(path)

    least = _least_p(found.select(F.explode("strings").alias("s")).select("s.test.kind", "s.test.p", "s.key"), false_share)
    bound = F.create_map(*[F.lit(x) for pair in (least or {-1: 1.0}).items() for x in pair])
    random = _overlapping(F.col("known"), lambda overlaps: F.filter("strings", lambda s: (
        s["test"]["p"] >= F.element_at(bound, s["test"]["kind"])) & ~overlaps(s)))
    return found.select("doc_id", "known", _spans(random, len(FORMS)).alias("random"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and lists the credentials in every document."""
    spans = secret_spans(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return spans.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(FORMS)],
                        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.concat("known", "random")).alias("spans"))
