"""Profiling jobs over the clean crash base: missingness, summaries, rates.

Each job reads the raw tables of a dataset folder, derives the base lazily
and runs one profiling operator over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text as T
from riskloom.functions.recode import CRASH_RECODE_RULES, CRASH_RECODE_SOURCES, recode
from riskloom.operators import cleaning as C
from riskloom.operators import profile as P
from riskloom.operators.joins import bounded_broadcast
from riskloom.plans import sql_text as S
from riskloom.plans.ingest import base_of
from riskloom.sources.tables import Tables

RATE_DIMENSIONS = ["department", "crash_class", "zone", "weather", "road_type", "road_network", "surface", "cause_factor"]
TOP_DIMENSIONS = ["department", "district", "crash_class", "cause_specific", "road_code"]
YEARS = list(range(2021, 2026))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_profile(base_of(spark, root))


MISSING_PROFILE_SQL = S.with_base(
    "SELECT \"column\", missing_pct, (row_number() OVER (ORDER BY missing_pct DESC, \"column\"))::INTEGER AS rank FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", 100.0 * count_if({c} IS NULL) / count(*) AS missing_pct FROM clean_crash_base"
        for c in C.BASE_COLUMNS
    )
    + ")"
)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.describe_columns(base_of(spark, root))


_NUMERIC_BASE = {"year", "hour", "deaths", "injured", "damaged_vehicles", "latitude", "longitude", "label", *C.VEHICLE_COUNT_COLUMNS}


def _describe_sql() -> str:
    parts = []
    for c in C.BASE_COLUMNS:
        if c == "event_date":
            num = f"(({c}) - DATE '1970-01-01')::DOUBLE"
        elif c in _NUMERIC_BASE:
            num = f"{c}::DOUBLE"
        else:
            num = None
        # Mode: most frequent value, ties to the smallest (numeric order for numbers).
        order = num if num else f"{c}"
        mode = (
            f"(SELECT v FROM (SELECT CAST({c} AS VARCHAR) AS v, {order} AS o, count(*) AS f FROM clean_crash_base "
            f"WHERE {c} IS NOT NULL GROUP BY 1, 2) ORDER BY f DESC, o ASC LIMIT 1)"
        )
        mode_freq = (
            f"(SELECT max(f) FROM (SELECT count(*) AS f FROM clean_crash_base WHERE {c} IS NOT NULL GROUP BY {c}))"
        )
        if num:
            stats = (
                f"avg({num}), CASE WHEN count({c}) >= 2 THEN stddev_samp({num}) END, min({num}), "
                f"quantile_cont({num}, 0.25), quantile_cont({num}, 0.5), quantile_cont({num}, 0.75), max({num})"
            )
        else:
            stats = ", ".join(["NULL::DOUBLE"] * 7)
        parts.append(
            f"SELECT '{c}', count({c})::BIGINT, count(DISTINCT {c})::BIGINT, "
            f"{mode}, {mode_freq}::BIGINT, {stats} FROM clean_crash_base"
        )
    body = " UNION ALL ".join(parts)
    return S.with_base(
        'SELECT "column", c1 AS "count", c2 AS "distinct", c3 AS "mode", c4 AS mode_freq, c6 AS mean, c7 AS std, c8 AS "min", '
        f'c9 AS p25, c10 AS p50, c11 AS p75, c12 AS "max" FROM ({body}) t("column", c1, c2, c3, c4, c6, c7, c8, c9, c10, c11, c12)'
    )


DESCRIBE_COLUMNS_SQL = _describe_sql()


def approx_describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_describe_columns(base_of(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.value_counts(base_of(spark, root), C.TEXT_COLUMNS)


VALUE_COUNTS_SQL = S.with_base(
    "SELECT \"column\", value, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM clean_crash_base) AS share FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM clean_crash_base" for c in C.TEXT_COLUMNS)
    + ") GROUP BY \"column\", value"
)


def time_profile(spark: SparkSession, root: str) -> DataFrame:
    base = base_of(spark, root)
    dims = {
        "year": F.year("event_date"),
        "month": F.month("event_date"),
        "weekday": F.weekday("event_date"),
        "hour": F.col("hour"),
    }
    slots = {"year": YEARS, "month": range(1, 13), "weekday": range(7), "hour": range(24)}
    return P.densified_counts(base, spark, dims, slots)


TIME_PROFILE_SQL = S.with_base(
    """
SELECT g.dimension, g.slot::INTEGER AS slot, coalesce(c.n, 0)::BIGINT AS n, coalesce(c.positives, 0)::BIGINT AS positives,
  CASE WHEN c.n > 0 THEN c.positives / c.n END AS rate
FROM (
  SELECT 'year' AS dimension, unnest(range(2021, 2026)) AS slot UNION ALL
  SELECT 'month', unnest(range(1, 13)) UNION ALL
  SELECT 'weekday', unnest(range(0, 7)) UNION ALL
  SELECT 'hour', unnest(range(0, 24))
) g LEFT JOIN (
  SELECT dimension, slot, count(*) AS n, sum(label) AS positives FROM (
    SELECT 'year' AS dimension, year(event_date) AS slot, label FROM clean_crash_base UNION ALL
    SELECT 'month', month(event_date), label FROM clean_crash_base UNION ALL
    SELECT 'weekday', isodow(event_date) - 1, label FROM clean_crash_base UNION ALL
    SELECT 'hour', hour, label FROM clean_crash_base WHERE hour IS NOT NULL
  ) GROUP BY 1, 2
) c ON g.dimension = c.dimension AND g.slot = c.slot
"""
)


def month_hour_crosstab(spark: SparkSession, root: str) -> DataFrame:
    base = base_of(spark, root).where(F.col("hour").isNotNull())
    counts = base.groupBy(F.month("event_date").alias("month"), F.col("hour")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    grid = spark.createDataFrame([(m, h) for m in range(1, 13) for h in range(24)], "month int, hour int")
    j = grid.join(counts, ["month", "hour"], "left")
    return j.select("month", "hour", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


MONTH_HOUR_CROSSTAB_SQL = S.with_base(
    """
SELECT m.month::INTEGER AS month, h.hour::INTEGER AS hour, coalesce(c.n, 0)::BIGINT AS n
FROM (SELECT unnest(range(1, 13)) AS month) m CROSS JOIN (SELECT unnest(range(0, 24)) AS hour) h
LEFT JOIN (SELECT month(event_date) AS month, hour, count(*) AS n FROM clean_crash_base WHERE hour IS NOT NULL GROUP BY 1, 2) c
  ON c.month = m.month AND c.hour = h.hour
"""
)


def recoded_class(c="crash_class"):
    return recode(c, CRASH_RECODE_RULES["class"])


def eda_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row headline: volume, rate, peaks, top class by volume and rate, most-missing column.

    The per-slot counts are stacked into one small table and every headline
    is one filtered ``max_by`` over it, so the base is aggregated once.
    """
    base = base_of(spark, root).withColumn("rclass", recoded_class())
    entries = F.array(
        F.struct(F.lit("month").alias("d"), F.month("event_date").cast("string").alias("v")),
        F.struct(F.lit("hour").alias("d"), F.col("hour").cast("string").alias("v")),
        F.struct(F.lit("class").alias("d"), F.col("rclass").alias("v")),
        F.struct(F.lit("zone").alias("d"), F.col("zone").alias("v")),
        F.struct(F.lit("all").alias("d"), F.lit("all").alias("v")),
    )
    long = base.select("label", F.explode(entries).alias("e")).select("e.d", "e.v", "label")
    g = long.groupBy("d", "v").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"))
    g = g.withColumn("rate", F.col("pos") / F.col("n")).withColumn("iv", F.col("v").try_cast("int"))
    summary = g.agg(
        F.expr("max_by(n, 1) FILTER (WHERE d = 'all')").cast("long").alias("rows"),
        F.expr("max_by(pos, 1) FILTER (WHERE d = 'all')").cast("long").alias("positives"),
        F.expr("max_by(rate, 1) FILTER (WHERE d = 'all')").alias("rate"),
        F.expr("max_by(iv, struct(n, -iv)) FILTER (WHERE d = 'month' AND v IS NOT NULL)").cast("int").alias("peak_month"),
        F.expr("max_by(iv, struct(n, -iv)) FILTER (WHERE d = 'hour' AND v IS NOT NULL)").cast("int").alias("peak_hour"),
        F.expr("min_by(v, struct(-n, v)) FILTER (WHERE d = 'class')").alias("top_class_volume"),
        F.expr("min_by(v, struct(-rate, v)) FILTER (WHERE d = 'class' AND n >= 30)").alias("top_class_rate"),
        F.expr("max_by(rate, 1) FILTER (WHERE d = 'zone' AND v = 'RURAL')").alias("rural_rate"),
        F.expr("max_by(rate, 1) FILTER (WHERE d = 'zone' AND v = 'URBANA')").alias("urban_rate"),
    )
    # The most-missing column is a single scalar of a per-column aggregate.
    most = P.missing_profile(base.drop("rclass")).where(F.col("rank") == 1).first()
    return summary.withColumn("most_missing", F.lit(most["column"] if most else None).cast("string"))


EDA_SUMMARY_SQL = S.with_base(
    f"""
SELECT count(*)::BIGINT AS rows, sum(label)::BIGINT AS positives, avg(label) AS rate,
  (SELECT month(event_date) FROM clean_crash_base GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)::INTEGER AS peak_month,
  (SELECT hour FROM clean_crash_base WHERE hour IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)::INTEGER AS peak_hour,
  (SELECT c FROM (SELECT {S.recode_field('crash_class', 'class')} AS c FROM clean_crash_base) GROUP BY c ORDER BY count(*) DESC, c LIMIT 1) AS top_class_volume,
  (SELECT c FROM (SELECT {S.recode_field('crash_class', 'class')} AS c, label FROM clean_crash_base) GROUP BY c HAVING count(*) >= 30 ORDER BY avg(label) DESC, c LIMIT 1) AS top_class_rate,
  avg(label) FILTER (WHERE zone = 'RURAL') AS rural_rate,
  avg(label) FILTER (WHERE zone = 'URBANA') AS urban_rate,
  (SELECT \"column\" FROM ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", count_if({c} IS NULL) / count(*) AS m FROM clean_crash_base" for c in C.BASE_COLUMNS)}) ORDER BY m DESC, \"column\" LIMIT 1) AS most_missing
FROM clean_crash_base
"""
)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return P.top_values(base_of(spark, root), TOP_DIMENSIONS)


TOP_CATEGORIES_SQL = S.with_base(
    """
SELECT dimension, list, position::INTEGER AS position, value, n, rate FROM (
  SELECT dimension, 'volume' AS list, row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value) AS position, value, n, rate FROM g
  UNION ALL
  SELECT dimension, 'rate', row_number() OVER (PARTITION BY dimension ORDER BY rate DESC, n DESC, value), value, n, rate FROM g WHERE n >= 30
) WHERE position <= 15
""",
    "g AS (SELECT dimension, value, count(*)::BIGINT AS n, avg(label) AS rate FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS dimension, {c} AS value, label FROM clean_crash_base" for c in TOP_DIMENSIONS)
    + ") WHERE value IS NOT NULL GROUP BY 1, 2)",
)


def rate_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return P.rate_by(base_of(spark, root), RATE_DIMENSIONS)


_lo, _hi = S.wilson("positives", "n")
RATE_BY_DIMENSION_SQL = S.with_base(
    f"SELECT dimension, value, n, positives, positives / n AS rate, {_lo} AS wilson_low, {_hi} AS wilson_high FROM ("
    "SELECT dimension, value, count(*)::BIGINT AS n, sum(label)::BIGINT AS positives FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS dimension, {c} AS value, label FROM clean_crash_base" for c in RATE_DIMENSIONS)
    + ") GROUP BY 1, 2)"
)


def regional_rates(spark: SparkSession, root: str, minimum_support: int = 30) -> DataFrame:
    return P.supported_rates(base_of(spark, root), "department", minimum_support)


REGIONAL_RATES_SQL = S.with_base(
    f"""
SELECT department, n, positives, CASE WHEN supported THEN rate END AS rate,
  CASE WHEN supported THEN {_lo} END AS wilson_low, CASE WHEN supported THEN {_hi} END AS wilson_high, supported,
  (row_number() OVER (ORDER BY supported DESC, rate DESC, n DESC, department ASC NULLS LAST))::INTEGER AS position
FROM (SELECT department, count(*)::BIGINT AS n, sum(label)::BIGINT AS positives, avg(label) AS rate, count(*) >= 30 AS supported
      FROM clean_crash_base GROUP BY department)
"""
)


def recode_categories(spark: SparkSession, root: str) -> DataFrame:
    """(field, normalized value, recoded level) over the distinct raw values."""
    sources = list(CRASH_RECODE_SOURCES.items())
    raw = Tables(spark, root)("crash_reports", sorted(set(CRASH_RECODE_SOURCES.values())))
    pairs = ", ".join(f"'{f}', `{c}`" for f, c in sources)
    long = raw.selectExpr(f"stack({len(sources)}, {pairs}) AS (field, raw)").select(
        "field", T.normalize_text("raw").alias("value")
    ).distinct()
    expr = F.lit(None).cast("string")
    for field in CRASH_RECODE_SOURCES:
        expr = F.when(F.col("field") == field, recode("value", CRASH_RECODE_RULES[field])).otherwise(expr)
    return long.select("field", "value", expr.alias("recoded"))


RECODE_CATEGORIES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, value, {S.recode_field('value', f)} AS recoded FROM (SELECT DISTINCT {S.norm(c)} AS value FROM crash_reports)"
    for f, c in CRASH_RECODE_SOURCES.items()
)


def department_natural_region(spark: SparkSession, root: str) -> DataFrame:
    base = base_of(spark, root).select("crash_code", "department")
    regions = Tables(spark, root)("department_regions").select(
        T.upper_strip("department").alias("__dep"), F.col("natural_region").alias("__region")
    ).dropDuplicates(["__dep"])
    j = base.join(bounded_broadcast(regions), T.upper_strip(F.col("department")) == F.col("__dep"), "left")
    return j.select("crash_code", "department", F.coalesce("__region", F.lit(T.UNKNOWN)).alias("natural_region"))


DEPARTMENT_NATURAL_REGION_SQL = S.with_base(
    f"""
SELECT b.crash_code, b.department, coalesce(r.natural_region, 'DESCONOCIDO') AS natural_region
FROM clean_crash_base b LEFT JOIN (SELECT {S.upper_strip('department')} AS dep, any_value(natural_region) AS natural_region
  FROM department_regions GROUP BY 1) r ON {S.upper_strip('b.department')} = r.dep
"""
)


def road_code_prefix(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root)("crash_reports", ["road_code"]).distinct()
    return raw.select("road_code", T.code_prefix("road_code").alias("prefix"))


ROAD_CODE_PREFIX_SQL = f"SELECT road_code, {S.code_prefix('road_code')} AS prefix FROM (SELECT DISTINCT road_code FROM crash_reports)"


def time_band(spark: SparkSession, root: str) -> DataFrame:
    base = base_of(spark, root)
    return base.select("crash_code", "hour", T.time_band("hour").alias("band"), T.night_flag("hour").alias("night"))


TIME_BAND_SQL = S.with_base(
    """
SELECT crash_code, hour,
  CASE WHEN hour IS NULL THEN 'DESCONOCIDA' WHEN hour <= 5 THEN 'MADRUGADA' WHEN hour <= 11 THEN 'MANANA'
       WHEN hour <= 17 THEN 'TARDE' ELSE 'NOCHE' END AS band,
  (CASE WHEN hour >= 20 OR hour <= 5 THEN 1 ELSE 0 END)::INTEGER AS night
FROM clean_crash_base
"""
)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    base = base_of(spark, root)
    holidays = Tables(spark, root)("holiday_calendar", ["holiday_date"]).distinct().withColumn("__h", F.lit(1))
    j = base.join(bounded_broadcast(holidays), base["event_date"] == holidays["holiday_date"], "left")
    d = F.col("event_date")
    month, weekday = F.month(d), F.weekday(d)
    ms, mc = T.cyclic(month, 12)
    ws, wc = T.cyclic(weekday, 7)
    hs, hc = T.cyclic(F.col("hour"), 24)
    return j.select(
        "crash_code", F.year(d).alias("year"), month.alias("month"), F.trunc(d, "month").alias("month_key"),
        weekday.alias("weekday"), (weekday >= 5).cast("int").alias("weekend"), T.pay_period_flag(d).alias("pay_period"),
        F.coalesce("__h", F.lit(0)).cast("int").alias("holiday"),
        ms.alias("month_sin"), mc.alias("month_cos"), ws.alias("weekday_sin"), wc.alias("weekday_cos"),
        hs.alias("hour_sin"), hc.alias("hour_cos"),
    )


CALENDAR_FEATURES_SQL = S.with_base(
    """
SELECT crash_code, year(event_date)::INTEGER AS year, month(event_date)::INTEGER AS month,
  date_trunc('month', event_date)::DATE AS month_key, (isodow(event_date) - 1)::INTEGER AS weekday,
  (isodow(event_date) - 1 >= 5)::INTEGER AS weekend,
  (CASE WHEN day(event_date) BETWEEN 14 AND 16 OR day(event_date) >= 29 OR day(event_date) <= 2 THEN 1 ELSE 0 END)::INTEGER AS pay_period,
  (CASE WHEN event_date IN (SELECT holiday_date FROM holiday_calendar) THEN 1 ELSE 0 END)::INTEGER AS holiday,
  sin(2 * pi() * month(event_date) / 12) AS month_sin, cos(2 * pi() * month(event_date) / 12) AS month_cos,
  sin(2 * pi() * (isodow(event_date) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(event_date) - 1) / 7) AS weekday_cos,
  coalesce(sin(2 * pi() * hour / 24), 0) AS hour_sin, coalesce(cos(2 * pi() * hour / 24), 0) AS hour_cos
FROM clean_crash_base
"""
)


def _person_counts(spark: SparkSession, root: str) -> DataFrame:
    persons = Tables(spark, root)("crash_persons", ["crash_code", "severity"])
    p = persons.select(T.clean_key("crash_code").alias("crash_code"), (T.upper_strip("severity") == "FALLECIDO").alias("dead"))
    return p.where(F.col("crash_code").isNotNull()).groupBy("crash_code").agg(
        F.count(F.lit(1)).cast("long").alias("person_rows"), F.sum(F.col("dead").cast("long")).cast("long").alias("person_deaths")
    )


def person_proxy_audit(spark: SparkSession, root: str) -> DataFrame:
    """Does the person table rebuild the outcome? Per-crash agreement, then totals.

    Persons are aggregated by key before the join, so a placeholder code
    holding a large share of person rows is combined map-side.
    """
    base = base_of(spark, root).select("crash_code", "deaths", "label")
    j = base.join(_person_counts(spark, root), "crash_code", "left").select(
        "deaths", "label", F.coalesce("person_rows", F.lit(0)).alias("rows"), F.coalesce("person_deaths", F.lit(0)).alias("pd")
    )
    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    out = j.agg(
        F.count(F.lit(1)).cast("long").alias("crashes"),
        cnt(F.col("rows") > 0).alias("matched"),
        cnt(F.col("pd") == F.col("deaths")).alias("deaths_equal"),
        cnt(F.col("rows") >= F.col("deaths")).alias("rows_cover"),
        cnt((F.col("pd") >= 2).cast("int") == F.col("label")).alias("label_equal"),
    )
    return out.withColumn("proxy", F.col("deaths_equal") == F.col("crashes"))


_PERSONS_SQL = (
    f"pc AS (SELECT {S.key('crash_code')} AS crash_code, count(*) AS person_rows, "
    f"count_if({S.upper_strip('severity')} = 'FALLECIDO') AS person_deaths FROM crash_persons "
    f"WHERE {S.key('crash_code')} IS NOT NULL GROUP BY 1)"
)

PERSON_PROXY_AUDIT_SQL = S.with_base(
    """
SELECT count(*)::BIGINT AS crashes, count_if(r > 0)::BIGINT AS matched, count_if(pd = deaths)::BIGINT AS deaths_equal,
  count_if(r >= deaths)::BIGINT AS rows_cover, count_if((pd >= 2)::INTEGER = label)::BIGINT AS label_equal,
  count_if(pd = deaths) = count(*) AS proxy
FROM (SELECT b.deaths, b.label, coalesce(pc.person_rows, 0) AS r, coalesce(pc.person_deaths, 0) AS pd
      FROM clean_crash_base b LEFT JOIN pc ON b.crash_code = pc.crash_code)
""",
    _PERSONS_SQL,
)


LEAKAGE_CANDIDATES = C.VEHICLE_COUNT_COLUMNS + C.ENRICHED_COLUMNS + ["injured", "damaged_vehicles", "person_deaths"]


def leakage_frame(spark: SparkSession, root: str) -> DataFrame:
    """Base rows with every leakage candidate column attached."""
    t = Tables(spark, root)
    base = base_of(spark, root)
    enriched = C.enriched_vehicle_counts(t("crash_vehicles"))
    b = C.attach_child_counts(base, enriched, C.ENRICHED_COLUMNS)
    persons = _person_counts(spark, root).select("crash_code", "person_deaths")
    b = b.join(persons, "crash_code", "left").withColumn("person_deaths", F.coalesce("person_deaths", F.lit(0)).cast("long"))
    return b


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    from riskloom.operators.leakage import leakage_audit as audit

    return audit(leakage_frame(spark, root), LEAKAGE_CANDIDATES, outcome="deaths", label="label")
