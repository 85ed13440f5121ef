"""Statistical data preparation: null counts, median imputation, IQR outlier
flags, z-scores, quantile bins and one-hot flags.

Statistics are fitted in one aggregation pass (approximate quantiles are
mergeable sketches, means and deviations are partial sums), returned as a
single row, and applied to the data as literals.  No step removes a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.operators.aggregates import QUANTILE_ACCURACY

# Distance bins cut at the approximate quartiles; the last takes nulls too.
QUARTILE_BIN_LABELS = ["Q1_short", "Q2_medium", "Q3_long", "Q4_very_long"]

# One-hot flags for payment codes; code 1 (card) is the baseline and has none.
PAYMENT_FLAGS = {2: "pay_cash", 3: "pay_no_charge", 4: "pay_dispute", 5: "pay_unknown",
                 6: "pay_voided"}


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the number of null values of each listed column (NaN is not null)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def approx_quantiles(col: str, probs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Aggregate: an array of approximate quantiles, each an observed value
    whose rank is within n / accuracy of p * n; null when all values are null."""
    return F.percentile_approx(col, list(probs), accuracy)


def fit_statistics(df: DataFrame, stats: Mapping[str, Column]) -> dict:
    """Evaluate named aggregate expressions in one pass; return them as a dict."""
    row = df.agg(*[expr.alias(name) for name, expr in stats.items()]).first()
    return row.asDict() if row is not None else {name: None for name in stats}


def impute_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Replace nulls of ``col`` with a fitted value (no-op if it is null)."""
    if value is None:
        return df
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def iqr_fences(q1: float | None, q3: float | None, k: float = 1.5) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def outside_fences(col: str, low: float | None, high: float | None) -> Column:
    """True when ``col`` lies strictly outside [low, high]; null values and
    missing fences are never outliers."""
    if low is None or high is None:
        return F.lit(False)
    c = F.col(col)
    return F.coalesce((c < F.lit(low)) | (c > F.lit(high)), F.lit(False))


def cap_to_fences(col: str, low: float | None, high: float | None) -> Column:
    """``col`` limited to [low, high] (winsorised); nulls stay null."""
    c = F.col(col)
    if low is not None:
        c = F.when(c.isNull(), c).otherwise(F.greatest(c, F.lit(low)))
    if high is not None:
        c = F.when(c.isNull(), c).otherwise(F.least(c, F.lit(high)))
    return c


def zscore(col: str, mean: float | None, sd: float | None) -> Column:
    """``(col - mean) / sd``; null when sd is 0 or undefined."""
    if mean is None or sd is None or sd == 0:
        return F.lit(None).cast("double")
    return (F.col(col) - F.lit(mean)) / F.lit(sd)


def quantile_bin(col: str, cuts: Sequence[float | None], labels: Sequence[str] = QUARTILE_BIN_LABELS) -> Column:
    """Label of the first cut that ``col`` is strictly below; else the last
    label, which also takes nulls."""
    expr = None
    c = F.col(col)
    for cut, label in zip(cuts, labels):
        if cut is None:
            continue
        test = c < F.lit(cut)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    last = F.lit(labels[len(cuts)])
    return last if expr is None else expr.otherwise(last)


def one_hot(df: DataFrame, col: str, flags: Mapping[int, str] = PAYMENT_FLAGS) -> DataFrame:
    """Integer flags ``(col == code)`` for each listed code; unlisted codes get
    all zeros and a null code all nulls."""
    return df.withColumns({name: (F.col(col) == F.lit(code)).cast("int")
                           for code, name in flags.items()})
