"""Number tokens of free text and of JSON evidence packets, as Spark expressions.

The grounding check compares the numbers a generated text states with the
numbers its evidence packet vouches for, both as strings.

* Text numbers are regular-expression matches with Unicode word boundaries,
  thousands commas removed, in order and with repeats.
* Evidence numbers come from walking a JSON document: every object key and
  every string value contributes its text numbers, an integer its decimal
  text, a non-integer number its shortest round-trip text (``0.5``, ``3.0``,
  ``1e-05``), ``true``/``false`` the words ``True``/``False``. Because every
  key and scalar contributes on its own, whatever its depth, the walk equals a
  left-to-right scan of the document's lexical tokens, which one regular
  expression finds. The whole computation therefore stays a single projection
  of built-in expressions: no Python, no explode, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casereports.schema import DEFAULT_NUMBER_PATTERN

# One JSON lexical token that can carry a number: a string literal, a number
# literal, or one of the three literal names.
JSON_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
JSON_VALUE_TOKEN = JSON_STRING_TOKEN + r"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"


def text_numbers(text: Column, pattern: str = DEFAULT_NUMBER_PATTERN) -> Column:
    """Number tokens of ``text`` in order, commas removed; empty for null text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))
    return F.transform(found, lambda m: F.regexp_replace(m, ",", ""))


def distinct_sorted(arr: Column) -> Column:
    """Distinct elements sorted ascending by code point."""
    return F.array_sort(F.array_distinct(arr))


def decode_json_string(token: Column) -> Column:
    """The text of a JSON string literal, escapes decoded."""
    return F.when(
        token.contains("\\"),
        F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>")[0],
    ).otherwise(F.substring(token, F.lit(2), F.length(token) - 2))


def python_float_text(token: Column) -> Column:
    """The shortest round-trip text of a JSON number, as Python prints a float.

    The digits are the fewest significant digits (15, 16 or 17) whose correctly
    rounded decimal reads back as the same double. They are printed in fixed
    notation with at least one fraction digit when the decimal exponent lies in
    [-4, 16), otherwise as ``d.ddde+XX``; overflow prints ``inf``.
    """
    d = token.try_cast("double")

    def sci_text(precision: int) -> Column:
        return F.format_string("%." + str(precision) + "e", d)

    c15, c16, c17 = sci_text(14), sci_text(15), sci_text(16)
    s = (
        F.when(c15.try_cast("double") == d, c15)
        .when(c16.try_cast("double") == d, c16)
        .otherwise(c17)
    )
    neg = s.startswith("-")
    a = F.upper(F.regexp_replace(s, "^-", ""))
    mant = F.split_part(a, F.lit("E"), F.lit(1))
    exp = F.coalesce(F.regexp_replace(F.split_part(a, F.lit("E"), F.lit(2)), "^[+]", "").try_cast("int"), F.lit(0))
    int_part = F.split_part(mant, F.lit("."), F.lit(1))
    frac_part = F.split_part(mant, F.lit("."), F.lit(2))
    raw = F.concat(int_part, frac_part)
    lead = F.length(raw) - F.length(F.regexp_replace(raw, "^0+", ""))
    digits = F.regexp_replace(F.regexp_replace(raw, "^0+", ""), "0+$", "")
    point = F.length(int_part) + exp - lead  # value = 0.<digits> * 10^point
    n = F.length(digits)
    fixed = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
    )
    e10 = point - 1
    e10_text = F.abs(e10).cast("string")
    sci = F.concat(
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), F.substring(digits, F.lit(2), n))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e10 < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e10) < 10, F.concat(F.lit("0"), e10_text)).otherwise(e10_text),
    )
    body = (
        F.when(digits == "", F.lit("0.0"))
        .when((point > -4) & (point <= 16), fixed)
        .otherwise(sci)
    )
    return (
        F.when(F.isnan(d), F.lit("nan"))
        .when(d == F.lit(float("inf")), F.lit("inf"))
        .when(d == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body))
    )


def python_int_text(token: Column) -> Column:
    """The decimal text of a JSON integer literal (``-0`` reads as ``0``)."""
    return F.when(token.rlike("^-0+$"), F.lit("0")).otherwise(token)


def json_scalar_numbers(token: Column, pattern: str = DEFAULT_NUMBER_PATTERN) -> Column:
    """The number strings one JSON lexical token contributes."""
    return (
        F.when(token.startswith('"'), text_numbers(decode_json_string(token), pattern))
        .when(token == "true", F.array(F.lit("True")))
        .when(token == "false", F.array(F.lit("False")))
        .when(token == "null", F.array().cast("array<string>"))
        .when(token.rlike(r"^-?[0-9]+$"), F.array(python_int_text(token)))
        .otherwise(F.array(python_float_text(token)))
    )


def json_tokens(doc: Column) -> Column:
    """The string, number and literal-name tokens of a JSON text, left to right."""
    return F.regexp_extract_all(doc, F.lit(JSON_VALUE_TOKEN), F.lit(0))


def is_valid_json(doc: Column) -> Column:
    """True when ``doc`` is exactly one strict JSON value (surrounding white space allowed).

    Wrapping the text in brackets and asking for an array of length one rejects
    further values. The reader stops at the first closing bracket, so a second
    array with a zero behind the text must have length two. The two lexical
    checks reject the single quotes and raw control characters the lenient JSON
    reader would accept.
    """
    one_value = (F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), doc, F.lit(",0]"))) == 2)
    outside_strings = F.regexp_replace(doc, JSON_STRING_TOKEN, "")
    strings = F.regexp_extract_all(doc, F.lit(JSON_STRING_TOKEN), F.lit(0))
    raw_control = F.exists(strings, lambda t: t.rlike("[\\x00-\\x1f]"))
    return F.coalesce(one_value & ~outside_strings.contains("'") & ~raw_control, F.lit(False))


def evidence_numbers(doc: Column, pattern: str = DEFAULT_NUMBER_PATTERN) -> Column:
    """Distinct, code-point-sorted numbers a JSON packet vouches for; null if not valid JSON."""
    nums = F.flatten(F.transform(json_tokens(doc), lambda t: json_scalar_numbers(t, pattern)))
    return F.when(is_valid_json(doc), distinct_sorted(nums))


def unsupported(text_nums: Column, evidence_nums: Column) -> Column:
    """Distinct text numbers absent from the evidence, sorted."""
    return F.array_sort(
        F.array_except(F.coalesce(text_nums, F.array().cast("array<string>")),
                       F.coalesce(evidence_nums, F.array().cast("array<string>")))
    )
