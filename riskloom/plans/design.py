"""Design jobs: time roles, folds, samples and the fitted model inputs.

Fitted state (frequencies, scaler, vocabularies) always comes from the fit
role alone; rows of later roles are only transformed, never fitted on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import features as FE
from riskloom.operators import splits as SP
from riskloom.plans import sql_text as S
from riskloom.plans.evaluation import _ROLE_SQL
from riskloom.plans.ingest import base_of
from riskloom.session import materialize, work_dir
from riskloom.sources.tables import Tables, write_parquet


def split_of(spark: SparkSession, root: str) -> DataFrame:
    return SP.chronological_split(base_of(spark, root))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    split = split_of(spark, root).select("crash_code", "event_date", "role", "label")
    SP.require_roles(split)
    return split


ROLE_CTE = f"roles AS (SELECT crash_code, event_date, {_ROLE_SQL} AS role, label FROM clean_crash_base)"

CHRONOLOGICAL_SPLIT_SQL = S.with_base("SELECT crash_code, event_date, role, label FROM roles", ROLE_CTE)


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    split = chronological_split(spark, root)
    return split.groupBy("role").agg(
        F.min("event_date").alias("date_min"), F.max("event_date").alias("date_max"),
        F.count(F.lit(1)).cast("long").alias("n"), F.sum("label").cast("long").alias("positives"),
    ).withColumn("rate", F.col("positives") / F.col("n"))


SPLIT_SUMMARY_SQL = S.with_base(
    "SELECT role, min(event_date) AS date_min, max(event_date) AS date_max, count(*)::BIGINT AS n, "
    "sum(label)::BIGINT AS positives, sum(label) / count(*) AS rate FROM roles GROUP BY role",
    ROLE_CTE,
)


def rolling_folds(spark: SparkSession, root: str) -> DataFrame:
    assigned = SP.fold_assignments(base_of(spark, root).select("event_date", "label"))
    out = assigned.groupBy("fold", "role").agg(
        F.min("event_date").alias("date_min"), F.max("event_date").alias("date_max"),
        F.count(F.lit(1)).cast("long").alias("n"), F.sum("label").cast("long").alias("positives"),
    )
    cells = {(r["fold"], r["role"]) for r in out.select("fold", "role").collect()}
    missing = [(f.fold, f.role) for f in SP.CRASH_FOLDS if (f.fold, f.role) not in cells]
    if missing:
        raise ValueError(f"empty fold cells: {missing}")
    return out.select(F.col("fold").cast("int").alias("fold"), "role", "date_min", "date_max", "n", "positives")


def _folds_sql() -> str:
    rows = ", ".join(f"({f.fold}, '{f.role}', DATE '{f.start}', DATE '{f.end}')" for f in SP.CRASH_FOLDS)
    return S.with_base(
        "SELECT f.fold::INTEGER AS fold, f.role, min(b.event_date) AS date_min, max(b.event_date) AS date_max, "
        "count(*)::BIGINT AS n, sum(b.label)::BIGINT AS positives "
        f"FROM clean_crash_base b JOIN (VALUES {rows}) f(fold, role, lo, hi) ON b.event_date BETWEEN f.lo AND f.hi GROUP BY 1, 2"
    )


ROLLING_FOLDS_SQL = _folds_sql()


def deterministic_sample(spark: SparkSession, root: str, k: int = 512, seed: int = 42) -> DataFrame:
    """k crashes by portable hash; the digest of the chosen codes is written beside them."""
    sample = SP.deterministic_sample(base_of(spark, root).select("crash_code"), "crash_code", k, seed)
    out = work_dir(spark, "deterministic_sample")
    write_parquet(sample.select("crash_code", "u"), f"{out}/sample")
    stored = spark.read.parquet(f"{out}/sample")
    digest = SP.sample_digest(stored, "crash_code")
    write_parquet(spark.createDataFrame([(digest, k, seed)], "digest string, k int, seed int").coalesce(1), f"{out}/digest")
    return stored


DETERMINISTIC_SAMPLE_SQL = S.with_base(
    "SELECT crash_code, u FROM (SELECT crash_code, ('0x' || substr(md5('42:' || crash_code), 1, 13))::BIGINT AS u "
    "FROM clean_crash_base) ORDER BY u, crash_code LIMIT 512"
)


def derived_of(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """Base rows with their role and derived inputs; only those dated earlier than ``before`` where it is given."""
    t = Tables(spark, root)
    return FE.derive_inputs(SP.chronological_split(base_of(spark, root, before)), t("department_regions"))


def region_levels(spark: SparkSession, root: str) -> list[str]:
    regions = Tables(spark, root)("department_regions", ["natural_region"]).distinct()
    return sorted(r[0] for r in regions.collect() if r[0] is not None)


def fitted_state(spark: SparkSession, root: str, before: str | None = None) -> tuple[DataFrame, FE.FeatureState]:
    """Derived rows (stored once, since fitting runs several aggregates) and the fitted state."""
    derived = materialize(derived_of(spark, root, before), "derived_inputs")
    state = FE.fit_features(derived.where(F.col("role") == "fit"), region_levels(spark, root))
    return derived, state


def road_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    derived = derived_of(spark, root)
    freq = FE.frequency_table(derived.where(F.col("role") == "fit"))
    out = FE.attach_frequency(derived, freq)
    return out.select("crash_code", F.col("road_code_level").alias("road_code"), F.col("road_code_frequency").alias("frequency"))


_CODE = "coalesce(road_code, 'DESCONOCIDO')"
FREQ_CTE = (
    f"fr AS (SELECT {_CODE} AS code, count(*) / sum(count(*)) OVER () AS share FROM roles r JOIN clean_crash_base b USING (crash_code) "
    "WHERE role = 'fit' GROUP BY 1)"
)

ROAD_CODE_FREQUENCY_SQL = S.with_base(
    f"SELECT crash_code, {_CODE} AS road_code, coalesce(fr.share, 0.0) AS frequency FROM clean_crash_base LEFT JOIN fr ON fr.code = {_CODE}",
    ROLE_CTE + ",\n" + FREQ_CTE,
)


def fit_numeric_scaler(spark: SparkSession, root: str) -> DataFrame:
    derived = derived_of(spark, root)
    fit = derived.where(F.col("role") == "fit")
    rows = FE.attach_frequency(fit, FE.frequency_table(fit))
    return FE.fit_scaler_stats(rows, FE.SCALED_INPUTS, ("latitude", "longitude"))


def _scaler_sql() -> str:
    parts = []
    for c in FE.SCALED_INPUTS:
        x = "coalesce(fr.share, 0.0)" if c == "road_code_frequency" else f"b.{c}::DOUBLE"
        filled = f"coalesce({x}, m.{c})" if c in ("latitude", "longitude") else x
        parts.append(
            f"SELECT '{c}' AS feature, any_value(m.{c}) AS median, avg({filled}) AS mean, "
            f"CASE WHEN stddev_pop({filled}) = 0 THEN 1.0 ELSE stddev_pop({filled}) END AS std "
            f"FROM fitb b LEFT JOIN fr ON fr.code = coalesce(b.road_code, 'DESCONOCIDO'), med m"
        )
    meds = ", ".join(
        f"median({'coalesce(fr.share, 0.0)' if c == 'road_code_frequency' else f'b.{c}::DOUBLE'}) AS {c}" for c in FE.SCALED_INPUTS
    )
    ctes = (
        ROLE_CTE + ",\n" + FREQ_CTE + ",\nfitb AS (SELECT b.* FROM clean_crash_base b JOIN roles r USING (crash_code) WHERE r.role = 'fit'),\n"
        f"med AS (SELECT {meds} FROM fitb b LEFT JOIN fr ON fr.code = coalesce(b.road_code, 'DESCONOCIDO'))"
    )
    return S.with_base(" UNION ALL ".join(parts), ctes)


FIT_NUMERIC_SCALER_SQL = _scaler_sql()


def approx_coordinate_medians(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate medians (Greenwald-Khanna sketch) with exact non-null counts."""
    fit = split_of(spark, root).where(F.col("role") == "fit")
    agg = fit.agg(
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"m_{c}") for c in ("latitude", "longitude")],
        *[F.count(c).alias(f"n_{c}") for c in ("latitude", "longitude")],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").cast("double").alias("median"), F.col(f"n_{c}").cast("long").alias("n"))
        for c in ("latitude", "longitude")
    ])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def one_hot_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    _, state = fitted_state(spark, root)
    rows = [(fld, lvl, i) for fld in FE.ONE_HOT_FIELDS for i, lvl in enumerate(state.vocabularies[fld])]
    return spark.createDataFrame(rows, "field string, level string, position int")


def build_feature_matrix(spark: SparkSession, root: str, out_dir: str | None = None, interactions: bool = False) -> DataFrame:
    """Encode every crash with state fitted on fit rows; matrix and feature names are written.

    With ``interactions``, the flags of crashes at night in rural zones and in rain on curves come last.
    """
    derived, state = fitted_state(spark, root)
    if interactions:
        state.flags = FE.INTERACTIONS
    matrix = FE.transform_features(derived, state, ["crash_code", "role", "label"])
    out = out_dir or work_dir(spark, "feature_matrix")
    write_parquet(matrix, f"{out}/matrix")
    names = state.feature_names()
    write_parquet(spark.createDataFrame(list(enumerate(names)), "position int, feature string").coalesce(1), f"{out}/feature_names")
    return spark.read.parquet(f"{out}/matrix")


def index_encode(spark: SparkSession, root: str) -> DataFrame:
    derived, state = fitted_state(spark, root)
    return FE.index_columns(derived, state)


def class_weights(spark: SparkSession, root: str, roles: tuple[str, ...] = ("fit",)) -> DataFrame:
    rows = split_of(spark, root).where(F.col("role").isin(*roles))
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("n"))
    labels = spark.createDataFrame([(0,), (1,)], "label int")
    j = labels.join(counts, "label", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    # Two rows: the window spans the label aggregate only.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return j.select("label", "n", F.when(F.col("n") > 0, total / (2.0 * F.col("n"))).alias("weight"))


CLASS_WEIGHTS_SQL = S.with_base(
    "SELECT label, n, (sum(n) OVER ()) / (2.0 * n) AS weight FROM (SELECT label, count(*)::BIGINT AS n FROM roles WHERE role = 'fit' GROUP BY label)",
    ROLE_CTE,
)


def flag_unseen_road_codes(spark: SparkSession, root: str) -> DataFrame:
    derived = derived_of(spark, root)
    seen = derived.where(F.col("role") == "fit").select(F.col("road_code_level").alias("__code")).distinct()
    j = derived.join(seen, derived["road_code_level"] == seen["__code"], "left")
    known = F.col("__code").isNotNull() | (F.col("road_code_level") == "DESCONOCIDO")
    return j.select("crash_code", F.col("road_code_level").alias("road_code"), known.alias("known"))


FLAG_UNSEEN_ROAD_CODES_SQL = S.with_base(
    f"SELECT crash_code, {_CODE} AS road_code, ({_CODE} IN (SELECT code FROM fr) OR {_CODE} = 'DESCONOCIDO') AS known FROM clean_crash_base",
    ROLE_CTE + ",\n" + FREQ_CTE,
)

CONTRACT_INPUTS = [
    "event_date", "hour", "department", "latitude", "longitude", "crash_class", "road_type", "n_vehicles", "road_code",
    "zone", "road_network", "weather", "road_feature", "road_profile", "surface",
    "n_bus", "n_heavy_cargo", "n_moto", "n_unidentified", "n_interprovincial", "n_public_transport",
]
NEVER_NULL = ["n_vehicles", "n_bus", "n_heavy_cargo", "n_moto", "n_unidentified", "n_interprovincial", "n_public_transport"]


def infer_input_contract(spark: SparkSession, root: str) -> DataFrame:
    pre = base_of(spark, root).where(F.col("event_date") < F.lit("2024-01-01").cast("date"))
    return FE.input_contract(pre, CONTRACT_INPUTS, NEVER_NULL)


def feature_sparsity(spark: SparkSession, root: str, rare_below: int = 30) -> DataFrame:
    """Per one-hot field: levels, levels active in fewer than ``rare_below`` fit rows, never active.

    A level's active count is the number of fit rows whose field value is that
    level, so the counts come from one grouped aggregate, not from the arrays.
    """
    derived, state = fitted_state(spark, root)
    fit = derived.where(F.col("role") == "fit")
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"f_{f}").alias("level")) for f in FE.ONE_HOT_FIELDS])
    counts = fit.select(F.explode(entries).alias("e")).select("e.*").groupBy("field", "level").agg(F.count(F.lit(1)).alias("active"))
    vocab = spark.createDataFrame([(f, lvl) for f in FE.ONE_HOT_FIELDS for lvl in state.vocabularies[f]], "field string, level string")
    j = vocab.join(counts, ["field", "level"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return j.groupBy("field").agg(
        F.count(F.lit(1)).cast("long").alias("columns"),
        F.sum(F.when(F.col("active") < rare_below, 1).otherwise(0)).cast("long").alias("rare"),
        F.sum(F.when(F.col("active") == 0, 1).otherwise(0)).cast("long").alias("never"),
    )
