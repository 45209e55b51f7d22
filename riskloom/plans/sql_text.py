"""DuckDB SQL fragments that state the cleaning rules independently of Spark.

The jobs in this package carry a SQL statement of their result (for DuckDB over the same
Parquet tables, each registered as a view under its table name). These
helpers write the shared expressions once: stripping, normalizing, parsing
numbers, hours, dates and coordinates, and the clean base as a CTE.
"""

from __future__ import annotations

from riskloom.functions.recode import CRASH_RECODE_RULES, RecodeRule
from riskloom.functions.text import LAT_BOUNDS, LON_BOUNDS, NULL_TOKENS

WS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"


def q(s: str) -> str:
    """SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def key(x: str) -> str:
    k = f"regexp_replace({x}, '{WS}+', '', 'g')"
    return f"nullif({k}, '')"


def norm(x: str) -> str:
    v = f"upper({strip(x)})"
    tokens = ", ".join(q(t) for t in NULL_TOKENS)
    return f"(CASE WHEN {v} IN ({tokens}) THEN NULL ELSE {v} END)"


def upper_strip(x: str) -> str:
    return f"upper({strip(x)})"


def plain_number(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END)"


def whole_number(x: str, minimum: int | None = None) -> str:
    v = plain_number(x)
    cond = f"floor({v}) = {v} AND {v} BETWEEN -2147483648.0 AND 2147483647.0"
    if minimum is not None:
        cond += f" AND {v} >= {float(minimum)}"
    return f"(CASE WHEN {cond} THEN CAST({v} AS INTEGER) END)"


def hour(x: str) -> str:
    s = strip(x)
    lead = f"regexp_extract({s}, '^([0-9]+):[0-9]{{2}}', 1)"
    digits = f"regexp_replace({s}, '[^0-9]', '', 'g')"
    lead_n = f"(CASE WHEN length({lead}) BETWEEN 1 AND 18 THEN CAST({lead} AS BIGINT) END)"
    dig_n = f"(CASE WHEN length({digits}) BETWEEN 1 AND 18 THEN CAST({digits} AS BIGINT) END)"
    from_digits = f"(CASE WHEN {dig_n} >= 100 THEN {dig_n} // 100 ELSE {dig_n} END)"
    h = f"(CASE WHEN {lead} <> '' THEN {lead_n} WHEN {digits} <> '' THEN {from_digits} END)"
    return f"(CASE WHEN {h} BETWEEN 0 AND 23 THEN CAST({h} AS INTEGER) END)"


_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def date(x: str) -> str:
    s = strip(x)

    def canon(pat: str, y: int, m: int, d: int) -> str:
        return (
            f"regexp_extract({s}, '{pat}', {y}) || '-' || lpad(regexp_extract({s}, '{pat}', {m}), 2, '0')"
            f" || '-' || lpad(regexp_extract({s}, '{pat}', {d}), 2, '0')"
        )

    text = (
        f"(CASE WHEN regexp_matches({s}, '{_SLASH}') THEN {canon(_SLASH, 3, 2, 1)}"
        f" WHEN regexp_matches({s}, '{_ISO}') THEN {canon(_ISO, 1, 2, 3)} END)"
    )
    return f"CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)"


def coordinate(x: str, lo: float, hi: float) -> str:
    v = plain_number(x)
    return f"(CASE WHEN {v} BETWEEN {lo} AND {hi} THEN {v} END)"


def latitude(x: str) -> str:
    return coordinate(x, *LAT_BOUNDS)


def longitude(x: str) -> str:
    return coordinate(x, *LON_BOUNDS)


def recode(x: str, rule: RecodeRule) -> str:
    parts = [f"WHEN {x} IS NULL THEN {q(rule.null_value)}"]
    for level, spellings in rule.aliases.items():
        parts.append(f"WHEN {x} IN ({', '.join(q(s) for s in spellings)}) THEN {q(level)}")
    for prefix in rule.prefixes:
        parts.append(f"WHEN starts_with({x}, {q(prefix)}) THEN {q(prefix)}")
    return f"(CASE {' '.join(parts)} ELSE {q(rule.default)} END)"


def recode_field(x: str, field: str) -> str:
    return recode(x, CRASH_RECODE_RULES[field])


def wilson(k: str, n: str, z: float = 1.959963984540054) -> tuple[str, str]:
    p = f"(({k})::DOUBLE / ({n}))"
    m = f"(({n})::DOUBLE)"
    z2 = z * z
    centre = f"(({p} + {z2} / (2.0 * {m})) / (1.0 + {z2} / {m}))"
    half = f"({z} * sqrt({p} * (1.0 - {p}) / {m} + {z2} / (4.0 * {m} * {m})) / (1.0 + {z2} / {m}))"
    low = f"(CASE WHEN {n} > 0 THEN greatest(0.0, {centre} - {half}) END)"
    high = f"(CASE WHEN {n} > 0 THEN least(1.0, {centre} + {half}) END)"
    return low, high


def code_prefix(x: str) -> str:
    p = f"regexp_extract({norm(x)}, '^([A-Z]+)', 1)"
    return f"coalesce(nullif({p}, ''), 'DESCONOCIDO')"


_TEXT = [
    "crash_class", "department", "province", "district", "zone", "road_type", "road_network", "road_code",
    "weather", "zoning", "road_feature", "road_profile", "surface", "sign_vertical", "sign_horizontal",
    "cause_factor", "cause_specific",
]


def _vehicle_counts_sql() -> str:
    vt = f"coalesce({upper_strip('vehicle_type')}, '')"
    tm = f"coalesce({upper_strip('transport_mode')}, '')"
    return f"""
    SELECT {key('crash_code')} AS crash_code,
      count(*)::BIGINT AS n_vehicles,
      count_if({vt} IN ('OMNIBUS', 'ÓMNIBUS', 'MINIBUS', 'MICROBUS', 'MICROBÚS'))::BIGINT AS n_bus,
      count_if({vt} IN ('CAMIÓN', 'CAMION', 'REMOLCADOR', 'REMOLCADOR-SEMIREMOLQUE', 'SEMIREMOLQUE', 'REMOLQUE',
                        'TRACTO CAMION', 'VOLQUETE', 'CISTERNA'))::BIGINT AS n_heavy_cargo,
      count_if({vt} IN ('MOTOCICLETA', 'TRIMOTO PASAJERO', 'TRIMOTO CARGA', 'BICICLETA', 'BICIMOTO'))::BIGINT AS n_moto,
      count_if({vt} = 'VEHICULO NO IDENTIFICADO')::BIGINT AS n_unidentified,
      count_if(contains({tm}, 'INTERPROVINCIAL'))::BIGINT AS n_interprovincial,
      count_if(contains({tm}, 'PUBLICO') OR contains({tm}, 'PASAJEROS') OR contains({tm}, 'TAXI'))::BIGINT
        AS n_public_transport
    FROM crash_vehicles
    WHERE {key('crash_code')} IS NOT NULL
    GROUP BY 1"""


VEHICLE_COUNTS_SQL = _vehicle_counts_sql()


def _clean_base_ctes() -> str:
    text_cols = ",\n      ".join(f"{norm(c)} AS {c}" for c in _TEXT)
    counts = ["n_vehicles", "n_bus", "n_heavy_cargo", "n_moto", "n_unidentified", "n_interprovincial", "n_public_transport"]
    count_cols = ", ".join(f"coalesce(v.{c}, 0)::BIGINT AS {c}" for c in counts)
    return f"""
  parsed AS (
    SELECT {key('crash_code')} AS crash_code,
      {date('event_date')} AS event_date,
      {hour('event_time')} AS hour,
      {whole_number('deaths')} AS deaths,
      {whole_number('injured', 0)} AS injured,
      {whole_number('damaged_vehicles', 0)} AS damaged_vehicles,
      {text_cols},
      {latitude('latitude')} AS latitude,
      {longitude('longitude')} AS longitude,
      loaded_at, source_file, source_row
    FROM crash_reports
  ),
  firsts AS (
    SELECT * FROM parsed
    WHERE crash_code IS NOT NULL AND event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crash_code ORDER BY loaded_at, source_file, source_row) = 1
  ),
  vcounts AS ({VEHICLE_COUNTS_SQL}
  ),
  clean_crash_base AS (
    SELECT f.crash_code, f.event_date, year(f.event_date)::INTEGER AS year, f.hour, f.crash_class, f.deaths,
      f.injured, f.damaged_vehicles, f.department, f.province, f.district, f.zone, f.road_type,
      f.road_network, f.road_code, f.latitude, f.longitude, f.weather, f.zoning, f.road_feature,
      f.road_profile, f.surface, f.sign_vertical, f.sign_horizontal, f.cause_factor, f.cause_specific,
      (f.deaths >= 2)::INTEGER AS label, {count_cols}
    FROM firsts f LEFT JOIN vcounts v ON f.crash_code = v.crash_code
    WHERE f.deaths IS NOT NULL AND f.deaths >= 1
  )"""


# WITH-list entries defining ``clean_crash_base`` (and helpers) for other SQL.
CLEAN_BASE_CTES = _clean_base_ctes()


def with_base(select_sql: str, extra_ctes: str = "") -> str:
    """A full statement: the clean base CTEs, optional extra CTEs, then a SELECT."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_BASE_CTES}{extra}\n{select_sql}"
