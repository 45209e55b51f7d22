"""Ingest jobs: audit sources, clean reports, and expose each parsing rule.

Each job takes (spark, dataset folder) and returns a DataFrame. Jobs that the
cleaning chain writes (base, quarantine, audit counts) write under a fresh
folder inside the shared checkpoint folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text as T
from riskloom.operators import cleaning as C
from riskloom.operators import inventory as I
from riskloom.plans import sql_text as S
from riskloom.session import work_dir
from riskloom.sources.tables import Tables, input_version, require_rows_in_range, write_parquet
from riskloom.sources.tables import time_bounded_scan as bounded_scan


BASE_TABLES = ("crash_reports", "crash_vehicles")
_BASES: dict[tuple, DataFrame] = {}


def base_of(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """The clean crash base of a folder, or its crashes dated earlier than ``before``, derived once per Spark context.

    It is derived again when a file of these tables has been added, removed or
    replaced since.

    The first call writes the base to the shared work folder, partitioned by
    year; later jobs in the same context read that stored table, as downstream
    stages read a written clean table, instead of re-parsing and deduplicating
    the raw reports in every job. With ``before``, later crashes aren't stored.
    """
    version = input_version(spark, root, BASE_TABLES)
    whole, key = ((spark.sparkContext.applicationId, version, bound) for bound in (None, before))
    earlier = F.col("event_date") < F.lit(before).cast("date") if before else F.lit(True)
    if whole in _BASES:
        return _BASES[whole].where(earlier) if before else _BASES[whole]
    if key not in _BASES:
        t = Tables(spark, root)
        rows = C.clean_crash_base(t("crash_reports"), t("crash_vehicles")).where(earlier)
        stored = write_parquet(rows, work_dir(spark, "clean_base"), partition_by=["year"])
        _BASES[key] = spark.read.schema(rows.schema).parquet(stored).select(*C.BASE_COLUMNS)
    return _BASES[key]


def verify_source_inventory(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Status per source file; with ``strict`` the job fails on any non-ok file."""
    status = I.inventory_status(Tables(spark, root)("source_inventory"))
    if strict:
        I.require_all_ok(status)
    return status


VERIFY_SOURCE_INVENTORY_SQL = """
SELECT path,
  CASE WHEN listed AND observed_bytes IS NULL THEN 'missing'
       WHEN NOT listed THEN 'extra'
       WHEN observed_bytes IS DISTINCT FROM expected_bytes THEN 'resized'
       WHEN lower(observed_sha256) IS DISTINCT FROM lower(expected_sha256) THEN 'altered'
       ELSE 'ok' END AS status,
  (CASE WHEN listed AND observed_bytes IS NULL THEN 'missing'
       WHEN NOT listed THEN 'extra'
       WHEN observed_bytes IS DISTINCT FROM expected_bytes THEN 'resized'
       WHEN lower(observed_sha256) IS DISTINCT FROM lower(expected_sha256) THEN 'altered'
       ELSE 'ok' END) = 'ok' AS ok
FROM source_inventory
"""


def clean_crash_base(spark: SparkSession, root: str, strict_sources: bool = False, out_dir: str | None = None) -> DataFrame:
    """The whole cleaning job.

    1. audit the source inventory (and stop on a non-ok file when strict);
    2. build the base, stored partitioned by year, and copy it to ``out_dir`` if given;
    3. write the quarantined rows with their reasons and the audit counts.
    Returns the stored base, so later stages start from storage.
    """
    t = Tables(spark, root)
    out = out_dir or work_dir(spark, "clean_crash_base")
    status = verify_source_inventory(spark, root, strict=strict_sources)
    write_parquet(status.coalesce(1), f"{out}/source_audit")
    reports = t("crash_reports")
    stored = base_of(spark, root)
    if out_dir:
        write_parquet(stored, f"{out}/base", partition_by=["year"])
        stored = spark.read.schema(stored.schema).parquet(f"{out}/base").select(*C.BASE_COLUMNS)
    quarantine = C.quarantine_reports(reports)
    write_parquet(quarantine, f"{out}/quarantine")
    summary = C.clean_audit_summary(reports, stored, spark.read.parquet(f"{out}/quarantine"))
    write_parquet(summary.coalesce(1), f"{out}/audit_summary")
    return stored


CLEAN_CRASH_BASE_SQL = S.with_base("SELECT * FROM clean_crash_base")


def quarantine_crash_reports(spark: SparkSession, root: str) -> DataFrame:
    return C.quarantine_reports(Tables(spark, root)("crash_reports"))


QUARANTINE_CRASH_REPORTS_SQL = f"""
WITH p AS (
  SELECT {S.key('crash_code')} AS crash_code, {S.date('event_date')} IS NOT NULL AS date_ok,
    coalesce({S.whole_number('deaths')} >= 1, false) AS outcome_ok, loaded_at, source_file, source_row
  FROM crash_reports
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY crash_code ORDER BY loaded_at, source_file, source_row) AS rn
  FROM p WHERE crash_code IS NOT NULL AND date_ok
), tagged AS (
  SELECT source_file, source_row, crash_code,
    CASE WHEN crash_code IS NULL THEN 'null_key' ELSE 'bad_date' END AS reason
  FROM p WHERE crash_code IS NULL OR NOT date_ok
  UNION ALL
  SELECT source_file, source_row, crash_code, CASE WHEN rn > 1 THEN 'duplicate' ELSE 'bad_outcome' END
  FROM ranked WHERE rn > 1 OR NOT outcome_ok
)
SELECT source_file, source_row, any_value(crash_code) AS crash_code, reason, count(*)::BIGINT AS n
FROM tagged GROUP BY source_file, source_row, reason
"""


def dedup_crash_reports(spark: SparkSession, root: str) -> DataFrame:
    return C.dedup_reports(Tables(spark, root)("crash_reports"))


DEDUP_CRASH_REPORTS_SQL = f"""
WITH p AS (SELECT {S.key('crash_code')} AS crash_code, loaded_at, source_file, source_row FROM crash_reports)
SELECT crash_code, arg_min(source_file, (loaded_at, source_file, source_row)) AS kept_file,
  arg_min(source_row, (loaded_at, source_file, source_row)) AS kept_row, count(*)::BIGINT AS copies
FROM p WHERE crash_code IS NOT NULL GROUP BY crash_code
"""


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    return C.report_revisions(Tables(spark, root)("crash_reports"))


def _revisions_sql() -> str:
    def comparable(c: str) -> str:
        if c in C.NUMERIC_COLUMNS:
            return S.plain_number(c)
        if c == "event_date":
            return S.date(c)
        return S.norm(c)

    cols = C.BUSINESS_COLUMNS
    sel = ", ".join(f"{comparable(c)} AS {c}" for c in cols)
    diffs = []
    for c in cols:
        if c in C.NUMERIC_COLUMNS:
            same = f"((r.{c} IS NULL AND f.{c} IS NULL) OR coalesce(abs(r.{c} - f.{c}) <= 1e-9, false))"
            diffs.append(f"CASE WHEN NOT {same} THEN '{c}' END")
        else:
            diffs.append(f"CASE WHEN r.{c} IS DISTINCT FROM f.{c} THEN '{c}' END")
    changed = f"list_filter([{', '.join(diffs)}], lambda x: x IS NOT NULL)"
    return f"""
WITH rows AS (
  SELECT DISTINCT {S.key('crash_code')} AS k, loaded_at, source_file, source_row, {sel}
  FROM crash_reports WHERE {S.key('crash_code')} IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY loaded_at, source_file, source_row) AS rn FROM rows
), d AS (
  SELECT r.k AS crash_code, r.source_file, r.source_row, {changed} AS changed
  FROM ranked r JOIN ranked f ON r.k = f.k AND f.rn = 1 AND r.rn > 1
)
SELECT * FROM d WHERE len(changed) > 0
"""


REPORT_REVISIONS_SQL = _revisions_sql()


def parse_event_hour(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root)("crash_reports", ["event_time"]).distinct()
    return raw.select("event_time", T.parse_hour("event_time").alias("hour"))


PARSE_EVENT_HOUR_SQL = f"SELECT event_time, {S.hour('event_time')} AS hour FROM (SELECT DISTINCT event_time FROM crash_reports)"


def parse_event_date(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root)("crash_reports", ["event_date"]).distinct()
    return raw.select("event_date", T.parse_date("event_date").alias("parsed"))


PARSE_EVENT_DATE_SQL = f"SELECT event_date, {S.date('event_date')} AS parsed FROM (SELECT DISTINCT event_date FROM crash_reports)"


def normalize_category_text(spark: SparkSession, root: str) -> DataFrame:
    """(column, raw value, normalized) over the category columns, one pass.

    The columns are stacked with one ``stack`` expression before the distinct,
    so the table is read once and the distinct is one shuffle.
    """
    df = Tables(spark, root)("crash_reports", C.TEXT_COLUMNS)
    pairs = ", ".join(f"'{c}', `{c}`" for c in C.TEXT_COLUMNS)
    long = df.selectExpr(f"stack({len(C.TEXT_COLUMNS)}, {pairs}) AS (column, value)").distinct()
    return long.select("column", "value", T.normalize_text("value").alias("normalized"))


NORMALIZE_CATEGORY_TEXT_SQL = (
    'SELECT "column", value, ' + S.norm("value") + " AS normalized FROM (\n"
    + "\nUNION\n".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM crash_reports" for c in C.TEXT_COLUMNS)
    + ")"
)


def parse_coordinates(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root)("crash_reports", ["latitude", "longitude"]).distinct()
    return raw.select(
        "latitude", "longitude", T.parse_latitude("latitude").alias("lat"), T.parse_longitude("longitude").alias("lon")
    )


PARSE_COORDINATES_SQL = (
    f"SELECT latitude, longitude, {S.latitude('latitude')} AS lat, {S.longitude('longitude')} AS lon "
    "FROM (SELECT DISTINCT latitude, longitude FROM crash_reports)"
)


def vehicle_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.vehicle_counts(Tables(spark, root)("crash_vehicles"))


VEHICLE_COUNTS_SQL = S.VEHICLE_COUNTS_SQL


def enriched_vehicle_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.enriched_vehicle_counts(Tables(spark, root)("crash_vehicles"))


def _enriched_sql() -> str:
    parts = []
    for name, col, values in C.ENRICHED_FLAGS:
        v = f"coalesce({S.upper_strip(col)}, '')"
        parts.append(f"count_if({v} IN ({', '.join(S.q(x) for x in values)}))::BIGINT AS {name}")
    return (
        f"SELECT {S.key('crash_code')} AS crash_code, " + ", ".join(parts)
        + f" FROM crash_vehicles WHERE {S.key('crash_code')} IS NOT NULL GROUP BY 1"
    )


ENRICHED_VEHICLE_COUNTS_SQL = _enriched_sql()


def time_bounded_scan_job(
    spark: SparkSession, root: str, lo: str = "2021-01-01", hi: str = "2024-01-01",
    columns: tuple[str, ...] = ("crash_code", "event_date", "department", "label"),
) -> DataFrame:
    """Clean rows with lo <= event_date < hi and only the chosen columns; fails when empty.

    The base is stored partitioned by year, so the date bounds prune whole
    partitions and reach the Parquet reader as pushed filters.
    """
    lo_year, hi_year = int(lo[:4]), int(hi[:4])
    pruned = base_of(spark, root).where((F.col("year") >= lo_year) & (F.col("year") <= hi_year))
    scan = bounded_scan(pruned, "event_date", lo, hi, list(columns))
    return require_rows_in_range(scan, "event_date", lo, hi)


TIME_BOUNDED_SCAN_SQL = S.with_base(
    "SELECT crash_code, event_date, department, label FROM clean_crash_base "
    "WHERE event_date >= DATE '2021-01-01' AND event_date < DATE '2024-01-01'"
)
