"""Labelling rules: threshold binning, substring keyword rules and code maps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather severity labels, mildest first.
SEVERITY_ORDER = ["Clear/Cloudy", "Light Rain", "Heavy Rain/Snow"]

# Wealth tiers, richest first.
WEALTH_ORDER = ["High", "Medium", "Low"]

# Borough of a listing from its sublocality text: the first rule with a
# case-sensitive substring match wins; listings matching none are Unknown.
BOROUGH_RULES: list[tuple[str, list[str]]] = [
    ("Manhattan", ["Manhattan", "New York"]),
    ("Brooklyn", ["Brooklyn", "Kings"]),
    ("Queens", ["Queens"]),
    ("Bronx", ["Bronx"]),
    ("Staten Island", ["Staten", "Richmond"]),
]
UNKNOWN_BOROUGH = "Unknown"

# Payment codes of the trip feed and their labels; other codes are "other".
PAYMENT_LABELS: dict[int, str] = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided",
}
OTHER_PAYMENT = "other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_label(value: Column | str, bounds: Sequence[tuple[float, str]],
                    default: str, inclusive: bool, keep_null: bool = False) -> Column:
    """Label of the first bound that ``value`` exceeds, tested in order.

    ``bounds`` are (threshold, label) pairs, highest first.  With
    ``inclusive`` a value equal to a threshold takes its label.  Any value
    below every bound takes ``default``, and so does null unless
    ``keep_null`` is set, which leaves null values unlabelled.
    """
    value = _col(value)
    expr = F.when(value.isNull(), F.lit(None).cast("string")) if keep_null else None
    for threshold, label in bounds:
        test = value >= F.lit(threshold) if inclusive else value > F.lit(threshold)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def weather_severity(precipitation_mm: Column | str, keep_null: bool = False) -> Column:
    """Above 5 mm is heavy, above 0 light; anything else, null too, is clear
    (null stays null with ``keep_null``)."""
    return threshold_label(
        precipitation_mm,
        [(5.0, "Heavy Rain/Snow"), (0.0, "Light Rain")],
        default="Clear/Cloudy", inclusive=False, keep_null=keep_null)


def wealth_bracket(price: Column | str) -> Column:
    """From 2,000,000 High, from 750,000 Medium, else Low (bounds inclusive)."""
    return threshold_label(
        price, [(2_000_000.0, "High"), (750_000.0, "Medium")],
        default="Low", inclusive=True)


def keyword_classify(text: Column | str, rules: Sequence[tuple[str, Sequence[str]]],
                     default: str) -> Column:
    """Label of the first rule with a keyword that occurs in ``text``.

    Matching is a case-sensitive substring test; null text gets ``default``.
    """
    text = _col(text)
    expr = None
    for label, keywords in rules:
        test = None
        for keyword in keywords:
            hit = text.contains(keyword)
            test = hit if test is None else (test | hit)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def keyword_classify_sql(column: str, rules: Sequence[tuple[str, Sequence[str]]],
                         default: str) -> str:
    """:func:`keyword_classify` as Spark SQL text, for stored views."""
    branches = []
    for label, keywords in rules:
        test = " OR ".join(f"contains({column}, {_sql_text(k)})" for k in keywords)
        branches.append(f"WHEN {test} THEN {_sql_text(label)}")
    return f"CASE {' '.join(branches)} ELSE {_sql_text(default)} END"


def code_to_label(code: Column | str, mapping: Mapping[int, str], default: str) -> Column:
    """Label of a code from a literal map; unlisted and null codes get ``default``."""
    pairs = []
    for key, label in mapping.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(code)), F.lit(default))
