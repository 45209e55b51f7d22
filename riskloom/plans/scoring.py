"""Scoring-side jobs: validation of submitted records before they are scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import validation as V
from riskloom.plans import sql_text as S
from riskloom.plans.geography import locate_ctes
from riskloom.session import work_dir
from riskloom.sources.tables import Tables, write_parquet


def validated_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.validate_records(t("score_requests"), t("department_shapes"))


def validate_score_requests(spark: SparkSession, root: str, quarantine_dir: str | None = None,
                            strict: bool = False) -> DataFrame:
    """One row per request with its verdict; invalid requests are written to a quarantine table.

    In strict mode the whole batch fails when any request is invalid.
    """
    checked = validated_requests(spark, root)
    out = checked.select("request_id", "valid", "violations")
    if strict:
        V.require_valid(out)
    write_parquet(checked.where(~F.col("valid")), quarantine_dir or work_dir(spark, "request_quarantine"))
    return out


def _given(c: str) -> str:
    return f"({c} IS NOT NULL AND {S.strip(c)} <> '')"


def _validate_sql() -> str:
    req = " OR ".join(f"NOT {_given(c)}" for c in V.REQUIRED)
    d = S.strip("event_date")
    date_ = f"(CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) END)"
    counts = (V.TOTAL_COUNT, *V.SUBTYPE_COUNTS, *V.OTHER_COUNTS)
    count_bad = " OR ".join(f"({_given(c)} AND {S.whole_number(c, 0)} IS NULL)" for c in counts)
    number = lambda c: f"TRY_CAST(replace({S.strip(c)}, ',', '.') AS DOUBLE)"
    lat, lon, total = number("latitude"), number("longitude"), number(V.TOTAL_COUNT)
    parts = " + ".join(f"coalesce({number(c)}, 0)" for c in V.SUBTYPE_COUNTS)
    blank = " OR ".join(f"({c} IS NOT NULL AND {S.strip(c)} = '')" for c in V.CATEGORIES)
    stated = f"upper({S.strip('department')})"
    rules = [
        ("missing_required", req),
        ("bad_date", f"NOT coalesce({date_} BETWEEN DATE '2021-01-01' AND DATE '2025-12-31', false)"),
        ("bad_hour", f"{S.hour('event_time')} IS NULL"),
        ("coordinate_pair", f"({lat} IS NULL) <> ({lon} IS NULL)"),
        ("coordinate_range", f"coalesce(abs({lat}) > 90, false) OR coalesce(abs({lon}) > 180, false)"),
        ("blank_category", blank),
        ("bad_road_code", f"{_given('road_code')} AND NOT regexp_full_match(upper({S.strip('road_code')}), '[A-Z]{{2}}(-[A-Z0-9]{{1,8}}){{1,3}}')"),
        ("bad_count", count_bad),
        ("total_below_one", f"{total} < 1"),
        ("subtype_above_total", f"{parts} > {total}"),
        ("location", f"abs({lat}) <= 90 AND abs({lon}) <= 180 AND {_given('department')} AND NOT list_contains(list_transform(departments, lambda d: upper(d)), {stated})"),
    ]
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in rules)
    points = f"SELECT request_id AS k, {lon} AS px, {lat} AS py, * FROM score_requests"
    return f"""
WITH {locate_ctes(points)},
  flagged AS (SELECT request_id, list_filter([{items}], lambda x: x IS NOT NULL) AS violations FROM located)
SELECT request_id, len(violations) = 0 AS valid, violations FROM flagged
"""


VALIDATE_SCORE_REQUESTS_SQL = _validate_sql()
