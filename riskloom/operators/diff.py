"""Record diff: which fields changed between two versions of the same records.

Both sides are normalized the same way (text stripped and upper-cased,
dates parsed, hours parsed, codes normalized, numbers compared within a
tolerance), joined on the key with a full outer join, and every row gets the
sorted names of the fields whose normalized values differ (null equals
null). Keys present on one side only are flagged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text as T

# How each kind of field is normalized before comparing.
NORMALIZERS = {
    "text": T.normalize_text,
    "date": T.parse_date,
    "hour": T.parse_hour,
    "number": T.plain_number,
}


def _normalized(df: DataFrame, key: str, kinds: Mapping[str, str], side: str) -> DataFrame:
    cols = [F.col(key).alias(key)] + [NORMALIZERS[k](c).alias(f"{side}__{c}") for c, k in kinds.items()]
    return df.select(*cols, F.lit(True).alias(f"{side}__present"))


def _differs(a: Column, b: Column, kind: str, tol: float) -> Column:
    if kind == "number":
        both = a.isNotNull() & b.isNotNull()
        return F.when(both, F.abs(a - b) > tol).otherwise(~a.eqNullSafe(b))
    return ~a.eqNullSafe(b)


def record_diff(left: DataFrame, right: DataFrame, key: str, kinds: Mapping[str, str], tol: float = 1e-9) -> DataFrame:
    """(key, status, changed): status is both / left_only / right_only; changed lists differing fields."""
    a = _normalized(left, key, kinds, "l")
    b = _normalized(right, key, kinds, "r")
    j = a.join(b, key, "full_outer")
    names = F.array_compact(F.array(*[
        F.when(_differs(F.col(f"l__{c}"), F.col(f"r__{c}"), k, tol), F.lit(c)) for c, k in kinds.items()
    ]))
    status = (
        F.when(F.col("l__present") & F.col("r__present"), F.lit("both"))
        .when(F.col("l__present"), F.lit("left_only")).otherwise(F.lit("right_only"))
    )
    changed = F.when(status == "both", F.array_sort(names)).otherwise(F.array().cast("array<string>"))
    return j.select(key, status.alias("status"), changed.alias("changed"))


def fields_of(columns: Sequence[str], kinds: Mapping[str, str]) -> dict[str, str]:
    """The subset of ``kinds`` present in ``columns``, in ``kinds`` order."""
    return {c: k for c, k in kinds.items() if c in set(columns)}
