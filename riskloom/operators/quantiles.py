"""Exact quantiles without holding all values anywhere.

A sketch gives two bounds around each quantile, the values below them are counted,
and only the values between them are looked at. If these are still many, they
are narrowed down in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
#: Different values of one quantile that may come to the driver.
MOST_VALUES = 20_000


def exact_quantiles(rows: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[float | None]]:
    """Each column's quantiles, by linear interpolation between the two nearest values; None for a column without values.

    Nulls are left out. The columns have to be of type double.
    """
    counts = rows.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    # For the number of each wanted value in sorted order, from 0: the bounds between which it lies, and how many values do.
    open_ = {}
    for i, c in enumerate(columns):
        for s in shares:
            place = s * (counts[f"n{i}"] - 1)
            for k in {floor(place), ceil(place)} if counts[f"n{i}"] else ():
                open_[c, k] = (None, None, counts[f"n{i}"])
    found: dict[tuple[str, int], float] = {}
    inside = lambda c, low, high: F.col(c) if low is None else F.when((F.col(c) > low) & (F.col(c) < high), F.col(c))
    below = {key: 0 for key in open_}
    while open_:
        wide = [key for key in open_ if open_[key][2] > MOST_VALUES]
        if wide:
            # Bounds from a sketch of what is between the present ones, with room for its error.
            asked = []
            for j, (c, k) in enumerate(wide):
                low, high, n = open_[c, k]
                share = (k - below[c, k]) / n
                sides = [max(share - 2 / ACCURACY, 0.0), min(share + 2 / ACCURACY, 1.0)]
                asked.append(F.percentile_approx(inside(c, low, high), sides, ACCURACY).alias(f"q{j}"))
            bounds = rows.agg(*asked).first()
            asked = []
            for j, (c, k) in enumerate(wide):
                low, high = bounds[f"q{j}"]
                asked += [F.count_if(when).alias(f"{name}{j}") for name, when in (("b", F.col(c) < low), ("l", F.col(c) == low), ("i", (F.col(c) > low) & (F.col(c) < high)), ("h", F.col(c) == high))]
            seen = rows.agg(*asked).first()
            for j, key in enumerate(wide):
                low, high = bounds[f"q{j}"]
                before, equal, between, last = (seen[f"{name}{j}"] for name in "blih")
                if not before <= key[1] < before + equal + between + last:
                    raise ArithmeticError(f"the sketch of {key[0]} was off by more than its error")
                if before + equal <= key[1] < before + equal + between:
                    open_[key], below[key] = (low, high, between), before + equal
                else:
                    found[key] = low if key[1] < before + equal else high
                    del open_[key]
            if any(open_[key][2] > MOST_VALUES for key in open_):
                continue
        if open_:
            each = F.explode(F.array(*[F.struct(F.lit(j).alias("j"), inside(c, *open_[c, k][:2]).alias("value")) for j, (c, k) in enumerate(open_)]))
            values = rows.select(each.alias("x")).select("x.*").where("value is not null").groupBy("j", "value").count().toPandas().sort_values(["j", "value"])
            for j, key in enumerate(list(open_)):
                own = values[values["j"] == j]
                place = (own["count"].cumsum() > key[1] - below[key]).to_numpy().argmax()
                found[key] = float(own["value"].iloc[place])
            open_ = {}
    out = {}
    for i, c in enumerate(columns):
        out[c] = []
        for s in shares:
            place = s * (counts[f"n{i}"] - 1)
            low, high = (found.get((c, f(place))) for f in (floor, ceil))
            out[c].append(None if low is None else low + (high - low) * (place - floor(place)))
    return out
