"""Cleaning raw event reports into a one-row-per-key labelled base.

The raw report table is all text, with repeated keys (exact reloads and
later corrected exports), sentinel tokens and mixed formats. The operators
here parse every field with native expressions, keep the first report per
key in load order and roll the child vehicle table up before joining it.

Scale notes: "first row per key" is an aggregate of ``min(struct(order...,
payload...))``, which Spark combines map-side, so a key holding a large share
of all rows never lands whole in one task. Child tables are aggregated by key
before the join, and the join itself is on already key-partitioned sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text as T

# Raw business columns in table order (key through free text).
BUSINESS_COLUMNS = [
    "crash_code", "event_date", "event_time", "crash_class", "deaths", "injured", "damaged_vehicles",
    "department", "province", "district", "zone", "road_type", "road_network", "road_code",
    "latitude", "longitude", "weather", "zoning", "road_feature", "road_profile", "surface",
    "sign_vertical", "sign_horizontal", "cause_factor", "cause_specific", "notes",
]

# Category columns that are normalized (stripped, upper-cased, sentinels nulled).
TEXT_COLUMNS = [
    "crash_class", "department", "province", "district", "zone", "road_type", "road_network", "road_code",
    "weather", "zoning", "road_feature", "road_profile", "surface", "sign_vertical", "sign_horizontal",
    "cause_factor", "cause_specific",
]

NUMERIC_COLUMNS = ["deaths", "injured", "damaged_vehicles"]

# Load order of raw rows: earliest load first, then file and row within it.
LOAD_ORDER = ["loaded_at", "source_file", "source_row"]

VEHICLE_COUNT_COLUMNS = [
    "n_vehicles", "n_bus", "n_heavy_cargo", "n_moto", "n_unidentified", "n_interprovincial", "n_public_transport",
]

BASE_COLUMNS = (
    ["crash_code", "event_date", "year", "hour", "crash_class", "deaths", "injured", "damaged_vehicles",
     "department", "province", "district", "zone", "road_type", "road_network", "road_code",
     "latitude", "longitude", "weather", "zoning", "road_feature", "road_profile", "surface",
     "sign_vertical", "sign_horizontal", "cause_factor", "cause_specific", "label"]
    + VEHICLE_COUNT_COLUMNS
)

# Vehicle types and transport modes counted per crash (matched after strip and
# upper-case; accented and plain spellings are listed separately on purpose).
BUS_TYPES = ["OMNIBUS", "ÓMNIBUS", "MINIBUS", "MICROBUS", "MICROBÚS"]
HEAVY_CARGO_TYPES = [
    "CAMIÓN", "CAMION", "REMOLCADOR", "REMOLCADOR-SEMIREMOLQUE", "SEMIREMOLQUE", "REMOLQUE",
    "TRACTO CAMION", "VOLQUETE", "CISTERNA",
]
MOTO_TYPES = ["MOTOCICLETA", "TRIMOTO PASAJERO", "TRIMOTO CARGA", "BICICLETA", "BICIMOTO"]
UNIDENTIFIED_TYPE = "VEHICULO NO IDENTIFICADO"
INTERPROVINCIAL_MODES = ["INTERPROVINCIAL"]
PUBLIC_TRANSPORT_MODES = ["PUBLICO", "PASAJEROS", "TAXI"]

# Enrichment flags: column, accepted values, output name.
ENRICHED_FLAGS = [
    ("carries_people", "cargo", ["PERSONAS"]),
    ("carries_goods", "cargo", ["CARGA Y/O MERCANCÍAS"]),
    ("cargo_unknown", "cargo", [""]),
    ("scope_long", "service_scope", ["NACIONAL", "INTERNACIONAL"]),
    ("scope_regional", "service_scope", ["REGIONAL"]),
    ("scope_local", "service_scope", ["PROVINCIAL", "DISTRITAL"]),
    ("scope_unknown", "service_scope", ["", "NO SE CONOCE"]),
    ("insurance_irregular", "insurance_status", ["VENCIDO", "NO REGISTRA"]),
    ("inspection_irregular", "inspection_status", ["VENCIDO", "NO REGISTRA"]),
    ("not_permitted", "permit_status", ["NO HABILITADO"]),
]
ENRICHED_COLUMNS = [name for name, _, _ in ENRICHED_FLAGS]


def _child_text(c: str) -> Column:
    return F.coalesce(T.upper_strip(c), F.lit(""))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def vehicle_counts(vehicles: DataFrame) -> DataFrame:
    """Per crash key: vehicles in total and by type and transport mode."""
    v = vehicles.select(
        T.clean_key("crash_code").alias("crash_code"),
        _child_text("vehicle_type").alias("vt"),
        _child_text("transport_mode").alias("tm"),
    ).where(F.col("crash_code").isNotNull())
    tm = F.col("tm")
    return v.groupBy("crash_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_vehicles"),
        _count_if(F.col("vt").isin(BUS_TYPES)).alias("n_bus"),
        _count_if(F.col("vt").isin(HEAVY_CARGO_TYPES)).alias("n_heavy_cargo"),
        _count_if(F.col("vt").isin(MOTO_TYPES)).alias("n_moto"),
        _count_if(F.col("vt") == UNIDENTIFIED_TYPE).alias("n_unidentified"),
        _count_if(_contains_any(tm, INTERPROVINCIAL_MODES)).alias("n_interprovincial"),
        _count_if(_contains_any(tm, PUBLIC_TRANSPORT_MODES)).alias("n_public_transport"),
    )


def _contains_any(c: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


def enriched_vehicle_counts(vehicles: DataFrame) -> DataFrame:
    """Per crash key: vehicles by carried element, scope, insurance, inspection, permit."""
    cols = sorted({c for _, c, _ in ENRICHED_FLAGS})
    v = vehicles.select(
        T.clean_key("crash_code").alias("crash_code"), *[_child_text(c).alias(c) for c in cols]
    ).where(F.col("crash_code").isNotNull())
    return v.groupBy("crash_code").agg(
        *[_count_if(F.col(c).isin(values)).alias(name) for name, c, values in ENRICHED_FLAGS]
    )


def parsed_reports(reports: DataFrame) -> DataFrame:
    """Raw reports with the key cleaned and every business field parsed.

    Columns of one kind are parsed by one function over an array: an expression for each
    would make a method that is too long for Java to compile.
    """
    measures = [*NUMERIC_COLUMNS, "latitude", "longitude"]
    arrays = reports.select(
        "crash_code", "event_date", "event_time", *LOAD_ORDER,
        F.transform(F.transform(F.array(*TEXT_COLUMNS), T.upper_strip), T.known).alias("texts"),
        F.transform(F.transform(F.array(*measures), T.strip_ws), T.number).alias("numbers"),
    )
    number = {c: F.get("numbers", F.lit(i)) for i, c in enumerate(measures)}
    return arrays.select(
        T.clean_key("crash_code").alias("crash_code"),
        T.parse_date("event_date").alias("event_date"),
        T.parse_hour("event_time").alias("hour"),
        T.whole(number["deaths"]).alias("deaths"),
        T.whole(number["injured"], minimum=0).alias("injured"),
        T.whole(number["damaged_vehicles"], minimum=0).alias("damaged_vehicles"),
        *[F.get("texts", F.lit(i)).alias(c) for i, c in enumerate(TEXT_COLUMNS)],
        T.within(number["latitude"], *T.LAT_BOUNDS).alias("latitude"),
        T.within(number["longitude"], *T.LON_BOUNDS).alias("longitude"),
        *LOAD_ORDER,
    )


def first_valid_reports(reports: DataFrame) -> DataFrame:
    """The first report per key in load order among rows with a key and a date.

    Output has one row per key; outcome not yet checked.
    """
    p = parsed_reports(reports).where(F.col("crash_code").isNotNull() & F.col("event_date").isNotNull())
    payload = [c for c in p.columns if c not in ("crash_code", *LOAD_ORDER)]
    first = p.groupBy("crash_code").agg(F.min(F.struct(*LOAD_ORDER, *payload)).alias("f"))
    return first.select("crash_code", *[F.col(f"f.{c}").alias(c) for c in LOAD_ORDER + payload])


def attach_child_counts(base: DataFrame, counts: DataFrame, columns: list[str], key: str = "crash_code") -> DataFrame:
    """Left join of per-key child aggregates; keys without children get 0."""
    joined = base.join(counts, key, "left")
    return joined.select(
        *[c for c in base.columns], *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns]
    )


def clean_crash_base(reports: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per crash: parsed, deduplicated in load order, labelled, with vehicle counts.

    Order of steps: key (white space removed, empty dropped), date (unparsed
    dropped), first row per key by (loaded_at, source_file, source_row), then
    outcome (null or below 1 dropped) and label = deaths >= 2.
    """
    first = first_valid_reports(reports)
    kept = first.where(F.col("deaths").isNotNull() & (F.col("deaths") >= 1))
    labelled = kept.withColumn("year", F.year("event_date")).withColumn(
        "label", (F.col("deaths") >= 2).cast("int")
    )
    base = attach_child_counts(labelled, vehicle_counts(vehicles), VEHICLE_COUNT_COLUMNS)
    return base.select(*BASE_COLUMNS)


def quarantine_reports(reports: DataFrame) -> DataFrame:
    """Every raw row that does not become a base row, with the first reason it fails.

    Reasons in order: null_key, bad_date, duplicate (another row of the key
    comes first; copies beyond the first of an exact reload too), bad_outcome.
    """
    p = reports.select(
        T.clean_key("crash_code").alias("crash_code"),
        T.parse_date("event_date").isNotNull().alias("date_ok"),
        (T.whole_number("deaths") >= 1).alias("outcome_ok"),
        *LOAD_ORDER,
    )
    early = (
        p.where(F.col("crash_code").isNull() | ~F.col("date_ok"))
        .withColumn("reason", F.when(F.col("crash_code").isNull(), "null_key").otherwise("bad_date"))
        .groupBy("source_file", "source_row", "reason")
        .agg(F.first("crash_code").alias("crash_code"), F.count(F.lit(1)).alias("n"))
    )
    valid = p.where(F.col("crash_code").isNotNull() & F.col("date_ok"))
    positions = valid.groupBy("crash_code", *LOAD_ORDER).agg(
        F.count(F.lit(1)).alias("copies"), F.first("outcome_ok").alias("outcome_ok")
    )
    first = positions.groupBy("crash_code").agg(F.min(F.struct(*LOAD_ORDER)).alias("f"))
    j = positions.join(first, "crash_code")
    is_first = (
        (F.col("loaded_at") == F.col("f.loaded_at"))
        & (F.col("source_file") == F.col("f.source_file"))
        & (F.col("source_row") == F.col("f.source_row"))
    )
    dup_n = F.when(is_first, F.col("copies") - 1).otherwise(F.col("copies"))
    bad_n = F.when(is_first & ~F.coalesce(F.col("outcome_ok"), F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    late = j.select(
        "source_file", "source_row", "crash_code",
        F.explode(F.array(
            F.struct(F.lit("duplicate").alias("reason"), dup_n.cast("long").alias("n")),
            F.struct(F.lit("bad_outcome").alias("reason"), bad_n.cast("long").alias("n")),
        )).alias("r"),
    ).select("source_file", "source_row", "crash_code", "r.reason", "r.n").where(F.col("n") > 0)
    late = late.groupBy("source_file", "source_row", "reason").agg(
        F.first("crash_code").alias("crash_code"), F.sum("n").cast("long").alias("n")
    )
    cols = ["source_file", "source_row", "crash_code", "reason", "n"]
    return early.select(*cols).unionByName(late.select(*cols))


def dedup_reports(reports: DataFrame) -> DataFrame:
    """First report per key in load order and the number of raw copies of the key."""
    p = reports.select(T.clean_key("crash_code").alias("crash_code"), *LOAD_ORDER).where(
        F.col("crash_code").isNotNull()
    )
    g = p.groupBy("crash_code").agg(F.min(F.struct(*LOAD_ORDER)).alias("f"), F.count(F.lit(1)).alias("copies"))
    return g.select(
        "crash_code",
        F.col("f.source_file").alias("kept_file"),
        F.col("f.source_row").alias("kept_row"),
        F.col("copies").cast("long").alias("copies"),
    )


def _comparable(c: str) -> Column:
    if c in NUMERIC_COLUMNS:
        return T.plain_number(c)
    if c == "event_date":
        return T.parse_date(c)
    return T.normalize_text(c)


def _differs(c: str) -> Column:
    a, b = F.col(f"r.{c}"), F.col(f"f.{c}")
    if c in NUMERIC_COLUMNS:
        same = (a.isNull() & b.isNull()) | (F.abs(a - b) <= 1e-9)
        return ~F.coalesce(same, F.lit(False))
    return ~a.eqNullSafe(b)


def report_revisions(reports: DataFrame) -> DataFrame:
    """For keys exported more than once: which business fields later rows changed.

    One row per later raw row (copies of one row counted once) that differs
    from the key's first row in at least one column; ``changed`` lists the
    differing columns in table order.
    """
    cmp_cols = BUSINESS_COLUMNS
    rows = reports.select(
        T.clean_key("crash_code").alias("key"), *LOAD_ORDER, *[_comparable(c).alias(c) for c in cmp_cols]
    ).where(F.col("key").isNotNull())
    rows = rows.dropDuplicates(["key", "source_file", "source_row"])
    first = rows.groupBy("key").agg(F.min(F.struct(*LOAD_ORDER, *cmp_cols)).alias("f"))
    j = rows.alias("r").join(first, "key")
    not_first = ~(
        (F.col("r.loaded_at") == F.col("f.loaded_at"))
        & (F.col("r.source_file") == F.col("f.source_file"))
        & (F.col("r.source_row") == F.col("f.source_row"))
    )
    changed = F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in cmp_cols]))
    out = j.where(not_first).select(
        F.col("key").alias("crash_code"),
        F.col("r.source_file").alias("source_file"),
        F.col("r.source_row").alias("source_row"),
        changed.alias("changed"),
    )
    return out.where(F.size("changed") > 0)


def clean_audit_summary(reports: DataFrame, base: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Counts per reject reason, raw and kept rows, date range and label balance.

    Long format (metric, value as text) so that the evidence table has one
    schema whatever the metrics.
    """
    raw = reports.agg(F.count(F.lit(1)).alias("v")).select(F.lit("raw_rows").alias("metric"), F.col("v").cast("string").alias("value"))
    rejects = quarantine.groupBy("reason").agg(F.sum("n").alias("v")).select(
        F.concat(F.lit("rejected_"), F.col("reason")).alias("metric"), F.col("v").cast("string").alias("value")
    )
    b = base.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").alias("positives"),
        F.min("event_date").alias("date_min"),
        F.max("event_date").alias("date_max"),
    )
    stats = b.select(
        F.explode(F.array(
            F.struct(F.lit("base_rows").alias("metric"), F.col("rows").cast("string").alias("value")),
            F.struct(F.lit("positives").alias("metric"), F.col("positives").cast("string").alias("value")),
            F.struct(F.lit("negatives").alias("metric"), (F.col("rows") - F.col("positives")).cast("string").alias("value")),
            F.struct(F.lit("positive_rate").alias("metric"), (F.col("positives") / F.col("rows")).cast("string").alias("value")),
            F.struct(F.lit("date_min").alias("metric"), F.col("date_min").cast("string").alias("value")),
            F.struct(F.lit("date_max").alias("metric"), F.col("date_max").cast("string").alias("value")),
        )).alias("m")
    ).select("m.metric", "m.value")
    return raw.unionByName(rejects).unionByName(stats)
