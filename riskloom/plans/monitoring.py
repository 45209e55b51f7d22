"""Jobs that watch the data a model lives on: drift, reporting delay, linkage and allowed inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import text as T
from riskloom.functions.stats import wilson_bounds
from riskloom.operators import cleaning as C
from riskloom.operators import features as FE
from riskloom.operators import input_guard as G
from riskloom.operators.ranking import prefix_totals
from riskloom.plans import design, profiling
from riskloom.plans import sql_text as S
from riskloom.plans.ingest import base_of
from riskloom.session import materialize, work_dir
from riskloom.sources.tables import Tables, write_parquet

PLACEHOLDER_CODE = "000000000000"


def department_month_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each department's rare-event rate by month, its change from the month before, and an alert beyond chance.

    The interval of the change combines the Wilson bounds of both months. A
    department without crashes in the month before has no change.
    """
    months = base_of(spark, root).groupBy("department", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("positives")
    )
    low, high = wilson_bounds("positives", "n")
    rated = months.select("*", (F.col("positives") / F.col("n")).alias("rate"), low.alias("wilson_low"), high.alias("wilson_high"))
    w = Window.partitionBy("department").orderBy("month")
    before = F.lag(F.struct("month", "rate", "wilson_low", "wilson_high")).over(w)
    paired = rated.withColumn("before", before)
    paired = paired.withColumn("before", F.when(F.add_months("before.month", 1) == F.col("month"), F.col("before")))
    change = F.col("rate") - F.col("before.rate")
    down = F.sqrt(F.pow(F.col("rate") - F.col("wilson_low"), 2) + F.pow(F.col("before.wilson_high") - F.col("before.rate"), 2))
    up = F.sqrt(F.pow(F.col("wilson_high") - F.col("rate"), 2) + F.pow(F.col("before.rate") - F.col("before.wilson_low"), 2))
    out = paired.select(
        "department", "month", "n", "positives", "rate", "wilson_low", "wilson_high", F.col("before.rate").alias("previous_rate"),
        change.alias("change"), (change - down).alias("change_low"), (change + up).alias("change_high"),
    )
    return out.withColumn("alert", F.coalesce((F.col("change_low") > 0) | (F.col("change_high") < 0), F.lit(False)))


def _drift_sql() -> str:
    low, high = S.wilson("positives", "n")
    return S.with_base(
        """
SELECT a.department, a.month, a.n, a.positives, a.rate, a.wilson_low, a.wilson_high, b.rate AS previous_rate, a.rate - b.rate AS change,
  a.rate - b.rate - sqrt((a.rate - a.wilson_low) ** 2 + (b.wilson_high - b.rate) ** 2) AS change_low,
  a.rate - b.rate + sqrt((a.wilson_high - a.rate) ** 2 + (b.rate - b.wilson_low) ** 2) AS change_high,
  coalesce(a.rate - b.rate > sqrt((a.rate - a.wilson_low) ** 2 + (b.wilson_high - b.rate) ** 2)
    OR b.rate - a.rate > sqrt((a.wilson_high - a.rate) ** 2 + (b.rate - b.wilson_low) ** 2), false) AS alert
FROM rated a LEFT JOIN rated b ON a.department IS NOT DISTINCT FROM b.department AND b.month = a.month - INTERVAL 1 MONTH
""",
        "counted AS (SELECT department, date_trunc('month', event_date)::DATE AS month, count(*)::BIGINT AS n, sum(label)::BIGINT AS positives "
        f"FROM clean_crash_base GROUP BY 1, 2),\nrated AS (SELECT *, positives / n AS rate, {low} AS wilson_low, {high} AS wilson_high FROM counted)",
    )


DEPARTMENT_MONTH_DRIFT_SQL = _drift_sql()


def reporting_delay(spark: SparkSession, root: str) -> DataFrame:
    """How complete each month's crashes were after each number of months.

    The load time is that of the report kept for the crash; later copies and
    corrections don't count.
    """
    reports = Tables(spark, root)("crash_reports")
    kept = C.first_valid_reports(reports).where("deaths >= 1")
    loaded = F.col("loaded_at")
    if dict(reports.dtypes)["loaded_at"] == "timestamp":
        loaded = F.to_utc_timestamp(loaded, F.current_timezone())  # as stored, whatever the session's time zone
    delay = 12 * (F.year(loaded) - F.year("event_date")) + F.month(loaded) - F.month("event_date")
    counts = kept.groupBy(F.trunc("event_date", "month").alias("month"), delay.cast("int").alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("month")
    known = F.sum("n").over(w.orderBy("delay"))
    return counts.select("month", "delay", "n", known.alias("known"), (known / F.sum("n").over(w)).alias("completeness"))


REPORTING_DELAY_SQL = S.with_base(
    """
SELECT month, delay, n, (sum(n) OVER (PARTITION BY month ORDER BY delay))::BIGINT AS known,
  (sum(n) OVER (PARTITION BY month ORDER BY delay)) / (sum(n) OVER (PARTITION BY month)) AS completeness
FROM (
  SELECT date_trunc('month', event_date)::DATE AS month,
    date_diff('month', date_trunc('month', event_date), date_trunc('month', loaded_at::TIMESTAMP))::INTEGER AS delay, count(*)::BIGINT AS n
  FROM firsts WHERE deaths >= 1 GROUP BY 1, 2
)
"""
)


def interaction_flags(spark: SparkSession, root: str) -> DataFrame:
    """Crashes at night in rural zones, and in rain on curves."""
    return FE.derive_inputs(base_of(spark, root)).select("crash_code", *FE.INTERACTIONS)


INTERACTION_FLAGS_SQL = S.with_base(
    f"""
SELECT crash_code, coalesce((hour >= 20 OR hour <= 5) AND {S.recode_field('zone', 'zone')} = 'RURAL', false)::INTEGER AS night_rural,
  ({S.recode_field('weather', 'weather')} = 'LLUVIOSO' AND {S.recode_field('road_feature', 'road_feature')} = 'CURVA')::INTEGER AS rain_curve
FROM clean_crash_base
"""
)


def guard_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Whether each known column may enter a model, by what it is and by the leakage audit."""
    leaking = {r["feature"] for r in profiling.leakage_audit(spark, root).where("rejected").collect()}
    return spark.createDataFrame([(c, G.decision(c, leaking)) for c in G.CANDIDATES], "column string, decision string")


def _linked_rows(rows: DataFrame, codes: DataFrame, source: str, wrong: Column) -> DataFrame:
    """Rows (source, id, crash_code, status). Rows without a real code skip the join, where they would all meet in one task."""
    real = F.col("crash_code").isNotNull() & (F.col("crash_code") != PLACEHOLDER_CODE)
    joined = rows.where(real).join(codes, "crash_code", "left").withColumn(
        "status", F.when(F.col("kept").isNull(), "no_report").when(~F.col("kept"), "dropped").when(wrong, "wrong_vehicle").otherwise("linked")
    )
    others = rows.where(~real).withColumn("status", F.when(F.col("crash_code").isNull(), "no_code").otherwise("placeholder"))
    columns = [F.lit(source).alias("source"), "id", "crash_code", "status"]
    return joined.select(*columns).unionByName(others.select(*columns))


def audit_linked_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How vehicle and person rows link to crashes, and which crashes they cover.

    Child rows that aren't linked are written with their status to
    ``unlinked`` in the output folder.
    """
    t = Tables(spark, root)
    key = T.clean_key("crash_code").alias("crash_code")
    base = base_of(spark, root).select("crash_code")
    reported = t("crash_reports", ["crash_code"]).select(key).where("crash_code is not null").distinct()
    codes = reported.join(base.withColumn("kept", F.lit(True)), "crash_code", "left").withColumn("kept", F.coalesce("kept", F.lit(False)))
    vehicles = t("crash_vehicles", ["vehicle_id", "crash_code"]).select(F.col("vehicle_id").alias("id"), key)
    persons = t("crash_persons", ["person_id", "vehicle_id", "crash_code"]).select(F.col("person_id").alias("id"), "vehicle_id", key)
    places = vehicles.where("crash_code is not null").select(F.col("id").alias("vehicle_id"), "crash_code").distinct().withColumn("placed", F.lit(True))
    real = persons.where((F.col("crash_code") != PLACEHOLDER_CODE) & F.col("vehicle_id").isNotNull()).join(places, ["vehicle_id", "crash_code"], "left")
    rest = persons.where(F.col("crash_code").isNull() | (F.col("crash_code") == PLACEHOLDER_CODE) | F.col("vehicle_id").isNull())
    persons = real.select("id", "crash_code", F.col("placed").isNull().alias("astray")).unionByName(rest.select("id", "crash_code", F.lit(False).alias("astray")))
    rows = materialize(
        _linked_rows(vehicles, codes, "crash_vehicles", F.lit(False)).unionByName(_linked_rows(persons, codes, "crash_persons", F.col("astray"))), "linked_rows"
    )
    write_parquet(rows.where("status != 'linked'"), f"{out_dir or work_dir(spark, 'linked_records')}/unlinked")
    present = rows.where("crash_code is not null").groupBy("crash_code").agg(
        F.bool_or(F.col("source") == "crash_vehicles").alias("v"), F.bool_or(F.col("source") == "crash_persons").alias("p")
    )
    cover = F.when(F.col("v") & F.col("p"), "both").when(F.col("v"), "vehicles_only").when(F.col("p"), "persons_only").otherwise("neither")
    covered = base.join(present, "crash_code", "left").select(F.lit("clean_crash_base").alias("source"), cover.alias("status"))
    counts = rows.select("source", "status").unionByName(covered).groupBy("source", "status").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("source")))


AUDIT_LINKED_RECORDS_SQL = S.with_base(
    """
SELECT source, status, count(*)::BIGINT AS n, count(*) / (sum(count(*)) OVER (PARTITION BY source)) AS share FROM (
  SELECT 'crash_vehicles' AS source, CASE WHEN c IS NULL THEN 'no_code' WHEN c = '000000000000' THEN 'placeholder'
    WHEN c NOT IN (SELECT c FROM reported) THEN 'no_report' WHEN c NOT IN (SELECT crash_code FROM clean_crash_base) THEN 'dropped' ELSE 'linked' END AS status
  FROM vs
  UNION ALL
  SELECT 'crash_persons', CASE WHEN c IS NULL THEN 'no_code' WHEN c = '000000000000' THEN 'placeholder'
    WHEN c NOT IN (SELECT c FROM reported) THEN 'no_report' WHEN c NOT IN (SELECT crash_code FROM clean_crash_base) THEN 'dropped'
    WHEN vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vs WHERE vs.vehicle_id = ps.vehicle_id AND vs.c = ps.c) THEN 'wrong_vehicle' ELSE 'linked' END
  FROM ps
  UNION ALL
  SELECT 'clean_crash_base', CASE WHEN v AND p THEN 'both' WHEN v THEN 'vehicles_only' WHEN p THEN 'persons_only' ELSE 'neither' END
  FROM (SELECT crash_code IN (SELECT c FROM vs WHERE c IS NOT NULL) AS v, crash_code IN (SELECT c FROM ps WHERE c IS NOT NULL) AS p FROM clean_crash_base)
) GROUP BY 1, 2
""",
    f"""reported AS (SELECT DISTINCT {S.key('crash_code')} AS c FROM crash_reports WHERE {S.key('crash_code')} IS NOT NULL),
vs AS (SELECT vehicle_id, {S.key('crash_code')} AS c FROM crash_vehicles),
ps AS (SELECT vehicle_id, {S.key('crash_code')} AS c FROM crash_persons)""",
)


#: Inputs that are compared by their values' order; the others are text.
NUMBER_INPUTS = ("hour", "latitude", "longitude", *FE.COUNT_INPUTS)


def input_drift(spark: SparkSession, root: str, fit_year: int = 2021) -> DataFrame:
    """How far each model input moved in each later year from the fit year.

    The distance of text inputs is half the sum of the differences of all
    values' shares, null included; that of number inputs is the largest gap
    between the two years' cumulative shares, without nulls. Both lie between
    0, for equal distributions, and 1.
    """
    inputs = [c for c in design.CONTRACT_INPUTS if c != "event_date"]
    base = base_of(spark, root).where(F.col("year") >= fit_year)
    sizes = {r["year"]: r["n"] for r in base.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    years = sorted(y for y in sizes if y > fit_year)
    schema = "input string, year int, n long, missing_change double, distance double"
    if not years:
        return spark.createDataFrame([], schema)
    cell = lambda c: F.struct(
        F.lit(c).alias("input"), F.col(c).isNull().alias("missing"),
        (F.col(c).cast("double") if c in NUMBER_INPUTS else F.lit(None).cast("double")).alias("number"),
        (F.lit(None).cast("string") if c in NUMBER_INPUTS else F.col(c)).alias("text"),
    )
    counts = base.select("year", F.explode(F.array(*map(cell, inputs))).alias("cell")).select("year", "cell.*").groupBy("year", "input", "missing", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    # Each later year stands beside the fit year: "now" counts its own crashes, "then" those of the fit year.
    against = F.when(F.col("year") == fit_year, F.array(*map(F.lit, years))).otherwise(F.array("year"))
    fitted = F.col("year") == fit_year
    sides = counts.select(
        "input", "missing", "number", "text", F.explode(against).alias("year"), F.when(fitted, 0).otherwise(F.col("n")).alias("now"), F.when(fitted, F.col("n")).otherwise(0).alias("then")
    )
    value = ["input", "year", "missing", "number", "text"]
    sides = materialize(sides.groupBy(*value).agg(F.sum("now").alias("now"), F.sum("then").alias("then")), "input_values")
    groups = ["input", "year"]
    size = F.create_map(*[F.lit(x) for item in sizes.items() for x in item])
    now, then = size[F.col("year")], F.lit(sizes.get(fit_year))
    missing = sides.groupBy(*groups).agg(F.sum(F.when(F.col("missing"), F.col("now")).otherwise(0)).alias("now"), F.sum(F.when(F.col("missing"), F.col("then")).otherwise(0)).alias("then"))
    shares = missing.select(*groups, now.alias("n"), (F.col("now") / now - F.col("then") / then).alias("missing_change"))
    is_number = F.col("input").isin(*NUMBER_INPUTS)
    text = sides.where(~is_number).groupBy(*groups).agg(F.least(F.sum(F.abs(F.col("now") / now - F.col("then") / then)) / 2, F.lit(1.0)).alias("distance"))
    known = sides.where(is_number & ~F.col("missing"))
    totals = known.groupBy(*groups).agg(F.sum("now").alias("all_now"), F.sum("then").alias("all_then"))
    running = prefix_totals(known, groups, "number", ["now", "then"], descending=False).join(totals, groups).where("all_now > 0 and all_then > 0")
    gap = F.max(F.abs(F.col("cum_now") / F.col("all_now") - F.col("cum_then") / F.col("all_then")))
    return shares.join(text.unionByName(running.groupBy(*groups).agg(gap.alias("distance"))), groups, "left").select(
        "input", "year", "n", "missing_change", "distance"
    )


def _input_drift_sql() -> str:
    inputs = [c for c in design.CONTRACT_INPUTS if c != "event_date"]
    numbers = ", ".join(f"'{c}'" for c in NUMBER_INPUTS)
    cells = "\nUNION ALL ".join(
        f"SELECT '{c}' AS input, year, {f'{c}::DOUBLE' if c in NUMBER_INPUTS else 'NULL::DOUBLE'} AS x, {f'NULL' if c in NUMBER_INPUTS else c}::VARCHAR AS t, {c} IS NULL AS gone FROM clean_crash_base WHERE year >= 2021"
        for c in inputs
    )
    return S.with_base(
        f"""
SELECT a.input, a.year, a.n, a.gone - b.gone AS missing_change,
  CASE WHEN b.n IS NULL THEN NULL
  WHEN a.input IN ({numbers}) THEN (
    SELECT max(abs(p.share - q.share)) FROM steps p JOIN steps q ON p.input = q.input AND p.x = q.x AND p.of = q.of
    WHERE p.input = a.input AND p.of = a.year AND p.year = a.year AND q.year = 2021)
  ELSE (SELECT sum(abs(coalesce(p.share, 0) - coalesce(q.share, 0))) / 2
    FROM (SELECT * FROM texts WHERE input = a.input AND year = a.year) p FULL JOIN (SELECT * FROM texts WHERE input = a.input AND year = 2021) q ON p.t IS NOT DISTINCT FROM q.t)
  END AS distance
FROM years a LEFT JOIN years b ON b.input = a.input AND b.year = 2021 WHERE a.year > 2021
""",
        f"""cells AS ({cells}),
years AS (SELECT input, year, count(*)::BIGINT AS n, avg(gone::INTEGER) AS gone FROM cells GROUP BY 1, 2),
texts AS (SELECT input, year, t, count(*) / (sum(count(*)) OVER (PARTITION BY input, year)) AS share FROM cells WHERE input NOT IN ({numbers}) GROUP BY 1, 2, 3),
points AS (SELECT DISTINCT c.input, y.year AS of, c.x FROM cells c JOIN (SELECT DISTINCT year FROM cells WHERE year > 2021) y ON c.year IN (2021, y.year) WHERE c.x IS NOT NULL),
counted AS (SELECT input, year, x, count(*) AS k FROM cells WHERE x IS NOT NULL GROUP BY 1, 2, 3),
steps AS (
  SELECT p.input, p.of, p.x, s.year, sum(coalesce(c.k, 0)) OVER (PARTITION BY p.input, p.of, s.year ORDER BY p.x) / nullif(sum(coalesce(c.k, 0)) OVER (PARTITION BY p.input, p.of, s.year), 0) AS share
  FROM points p CROSS JOIN LATERAL (SELECT unnest([2021, p.of]) AS year) s LEFT JOIN counted c ON c.input = p.input AND c.year = s.year AND c.x = p.x)""",
    )


INPUT_DRIFT_SQL = _input_drift_sql()
