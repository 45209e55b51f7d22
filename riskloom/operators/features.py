"""Model inputs: derived fields, fitted encoders and the frozen feature vector.

Fitting reads only the rows given to it (the fit role), and the fitted state
is small: medians, means, standard deviations, two learned vocabularies and a
code-frequency table. Frequencies stay a DataFrame and are joined; the other
state is a handful of scalars and short lists that every transform inlines as
literals, so encoding is a single projection of native expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text as T
from riskloom.functions.recode import CRASH_RECODE_RULES, CRASH_RECODE_SOURCES, recode
from riskloom.operators.joins import bounded_broadcast
from riskloom.operators.quantiles import exact_quantiles

COUNT_INPUTS = ["n_vehicles", "n_bus", "n_heavy_cargo", "n_moto", "n_unidentified", "n_interprovincial", "n_public_transport"]
SUBTYPE_COUNTS = COUNT_INPUTS[1:]
# Standardized inputs in frozen order.
SCALED_INPUTS = ["latitude", "longitude", "hour", "n_vehicles", "road_code_frequency"] + SUBTYPE_COUNTS
# Inputs whose nulls are filled with the training median before scaling.
IMPUTED_INPUTS = ["latitude", "longitude", "hour"]
PASS_THROUGH = [
    "month_sin", "month_cos", "weekday_sin", "weekday_cos", "hour_sin", "hour_cos",
    "weekend", "night", "missing_hour", "missing_coordinates",
]
TIME_BANDS = ["DESCONOCIDA", "MADRUGADA", "MANANA", "NOCHE", "TARDE"]
# One-hot fields in frozen order; learned ones get their levels from fit rows.
ONE_HOT_FIELDS = [
    "department", "natural_region", "road_prefix", "time_band", "class", "zone", "road_network",
    "road_type", "weather", "road_feature", "road_profile", "surface", "road_type__zone", "road_network__class",
]
LEARNED_FIELDS = ["department", "road_prefix"]
#: Flags of two conditions at once; part of the features only where asked for.
INTERACTIONS = ("night_rural", "rain_curve")
CROSSES = {"road_type__zone": ("road_type", "zone"), "road_network__class": ("road_network", "class")}


def derive_inputs(base: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Adds recoded categories, time band, region, code prefix and calendar fields."""
    df = base
    for fld, src in CRASH_RECODE_SOURCES.items():
        df = df.withColumn(f"f_{fld}", recode(src, CRASH_RECODE_RULES[fld]))
    df = df.withColumn("f_time_band", T.time_band("hour")).withColumn("night", T.night_flag("hour"))
    df = df.withColumn("f_road_prefix", T.code_prefix("road_code"))
    df = df.withColumn("road_code_level", F.coalesce(T.normalize_text("road_code"), F.lit(T.UNKNOWN)))
    df = df.withColumn("f_department", F.col("department"))
    if regions is not None:
        r = regions.select(T.upper_strip("department").alias("__dep"), F.col("natural_region").alias("__region")).dropDuplicates(["__dep"])
        df = df.join(bounded_broadcast(r), T.upper_strip(F.col("department")) == F.col("__dep"), "left").drop("__dep")
        df = df.withColumn("f_natural_region", F.coalesce(F.col("__region"), F.lit(T.UNKNOWN))).drop("__region")
    else:
        df = df.withColumn("f_natural_region", F.lit(T.UNKNOWN))
    for name, (a, b) in CROSSES.items():
        df = df.withColumn(f"f_{name}", F.concat_ws("__", F.col(f"f_{a}"), F.col(f"f_{b}")))
    d = F.col("event_date")
    ms, mc = T.cyclic(F.month(d), 12)
    ws, wc = T.cyclic(F.weekday(d), 7)
    hs, hc = T.cyclic(F.col("hour"), 24)
    df = df.select(
        "*", ms.alias("month_sin"), mc.alias("month_cos"), ws.alias("weekday_sin"), wc.alias("weekday_cos"),
        hs.alias("hour_sin"), hc.alias("hour_cos"), (F.weekday(d) >= 5).cast("int").alias("weekend"),
        F.col("hour").isNull().cast("int").alias("missing_hour"),
        (F.col("latitude").isNull() | F.col("longitude").isNull()).cast("int").alias("missing_coordinates"),
        F.coalesce((F.col("night") == 1) & (F.col("f_zone") == "RURAL"), F.lit(False)).cast("int").alias("night_rural"),
        F.coalesce((F.col("f_weather") == "LLUVIOSO") & (F.col("f_road_feature") == "CURVA"), F.lit(False)).cast("int").alias("rain_curve"),
    )
    for c in COUNT_INPUTS:
        df = df.withColumn(c, F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)))
    return df


def fixed_vocabularies(region_levels: Sequence[str]) -> dict[str, list[str]]:
    vocab = {f: CRASH_RECODE_RULES[f].outputs() for f in CRASH_RECODE_SOURCES}
    vocab["time_band"] = list(TIME_BANDS)
    vocab["natural_region"] = sorted(set(region_levels) | {T.UNKNOWN})
    for name, (a, b) in CROSSES.items():
        vocab[name] = [f"{x}__{y}" for x in vocab[a] for y in vocab[b]]
    return vocab


def frequency_table(fit_rows: DataFrame, code: str = "road_code_level") -> DataFrame:
    """(code, share) over fit rows; the unknown level is its own code."""
    counts = fit_rows.groupBy(F.col(code).alias("code")).agg(F.count(F.lit(1)).alias("c"))
    return counts.select("code", (F.col("c") / F.lit(fit_rows.count())).alias("share"))


def attach_frequency(df: DataFrame, freq: DataFrame, code: str = "road_code_level") -> DataFrame:
    j = df.join(freq.withColumnRenamed("code", "__code"), F.col(code) == F.col("__code"), "left")
    return j.withColumn("road_code_frequency", F.coalesce(F.col("share"), F.lit(0.0))).drop("__code", "share")


@dataclass
class FeatureState:
    """Everything fitted on training rows; small enough to keep on the driver."""

    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    vocabularies: dict[str, list[str]]
    frequencies: DataFrame | None = field(default=None, repr=False)
    flags: tuple[str, ...] = ()  # of INTERACTIONS

    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in SCALED_INPUTS] + [f"pass__{c}" for c in PASS_THROUGH]
        for fld in ONE_HOT_FIELDS:
            names += [f"{fld}__{lvl}" for lvl in self.vocabularies[fld]]
        return names + [f"flag__{c}" for c in self.flags]


def fit_scaler_stats(fit_rows: DataFrame, inputs: Sequence[str] = SCALED_INPUTS, imputed: Sequence[str] = ("latitude", "longitude")) -> DataFrame:
    """Exact medians; means and population std after filling ``imputed`` with their median.

    Std 0 becomes 1.
    """
    found = exact_quantiles(fit_rows.select(*[F.col(c).cast("double").alias(c) for c in inputs]), inputs, [0.5])
    medians = {c: found[c][0] for c in inputs}
    filled = [
        (F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) if c in imputed and medians[c] is not None else F.col(c).cast("double")).alias(c)
        for c in inputs
    ]
    f = fit_rows.select(*filled)
    mom = f.agg(*[F.avg(c).alias(f"m_{c}") for c in inputs], *[F.stddev_pop(c).alias(f"s_{c}") for c in inputs])
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(medians[c]).cast("double").alias("median"), F.col(f"m_{c}").alias("mean"),
                 F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("std"))
        for c in inputs
    ])
    return mom.select(F.explode(rows).alias("r")).select("r.*")


def fit_features(fit_rows: DataFrame, region_levels: Sequence[str]) -> FeatureState:
    """Fit on derived fit-role rows: frequencies, scaler, learned vocabularies."""
    freq = frequency_table(fit_rows)
    rows = attach_frequency(fit_rows, bounded_broadcast(freq))
    stats = {r["feature"]: r for r in fit_scaler_stats(rows, SCALED_INPUTS, ("latitude", "longitude")).collect()}
    vocab = fixed_vocabularies(region_levels)
    for fld in LEARNED_FIELDS:
        levels = [r[0] for r in rows.select(f"f_{fld}").where(F.col(f"f_{fld}").isNotNull()).distinct().collect()]
        vocab[fld] = sorted(levels)
    return FeatureState(
        medians={k: v["median"] for k, v in stats.items()},
        means={k: v["mean"] for k, v in stats.items()},
        stds={k: v["std"] for k, v in stats.items()},
        vocabularies=vocab,
        frequencies=freq,
    )


def _lit(x: float | None) -> Column:
    return F.lit(0.0 if x is None or (isinstance(x, float) and math.isnan(x)) else float(x))


def encode_columns(state: FeatureState) -> list[Column]:
    """Feature expressions in frozen order (before packing into one array)."""
    cols = []
    for c in SCALED_INPUTS:
        x = F.col(c).cast("double")
        if c in IMPUTED_INPUTS:
            x = F.coalesce(x, _lit(state.medians.get(c)))
        cols.append(F.coalesce((x - _lit(state.means.get(c))) / _lit(state.stds.get(c) or 1.0), F.lit(0.0)))
    for c in PASS_THROUGH:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for fld in ONE_HOT_FIELDS:
        v = F.col(f"f_{fld}")
        cols += [F.when(v == F.lit(lvl), 1.0).otherwise(0.0) for lvl in state.vocabularies[fld]]
    return cols + [F.col(c).cast("double") for c in state.flags]


def transform_features(df: DataFrame, state: FeatureState, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``features`` (array<float>, NaN-free) in frozen order."""
    d = attach_frequency(df, bounded_broadcast(state.frequencies))
    arr = F.array(*[c.cast("float") for c in encode_columns(state)])
    return d.select(*keep, arr.alias("features"))


def index_columns(df: DataFrame, state: FeatureState, key: str = "crash_code") -> DataFrame:
    """(key, field, index, size, width): vocabulary position, unseen -> vocabulary size."""
    entries = []
    for fld in ONE_HOT_FIELDS:
        levels = state.vocabularies[fld]
        size = len(levels)
        width = min(8, max(2, round(math.sqrt(size + 1))))
        mapping = F.create_map(*[x for i, lvl in enumerate(levels) for x in (F.lit(lvl), F.lit(i))]) if levels else None
        idx = F.coalesce(F.element_at(mapping, F.col(f"f_{fld}")), F.lit(size)) if mapping is not None else F.lit(size)
        # A null value is never in the vocabulary.
        idx = F.when(F.col(f"f_{fld}").isNull(), F.lit(size)).otherwise(idx)
        entries.append(F.struct(F.lit(fld).alias("field"), idx.cast("int").alias("index"), F.lit(size).alias("size"), F.lit(width).alias("width")))
    return df.select(key, F.explode(F.array(*entries)).alias("e")).select(key, "e.*")


def input_contract(df: DataFrame, inputs: Sequence[str], never_null: Sequence[str]) -> DataFrame:
    """Type name and observed nullability of each input, with forced non-null overrides."""
    row = df.agg(*[F.bool_or(F.col(c).isNull()).alias(c) for c in inputs]).first()
    spark = df.sparkSession
    data = [
        (c, df.schema[c].dataType.typeName(), False if c in never_null else bool(row[c]) if row is not None else False)
        for c in inputs
    ]
    return spark.createDataFrame(data, "input string, type string, nullable boolean")

