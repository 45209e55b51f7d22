"""Column expressions that parse and normalize raw text fields.

All of them are built-in Spark expressions (JVM side, inside whole-stage
codegen); none is a Python UDF. Each takes and returns a ``Column``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII space and control
# separators, NEL, and every Unicode space, line and paragraph separator.
WS_CLASS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"
# The same set as a plain string of characters (29 of them), derived by rule,
# for the built-in trim and translate, which are far cheaper than a regex.
WS_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Placeholder tokens that mean "no value" once text is stripped and upper-cased.
NULL_TOKENS = ["", "-", "SIN INFO", "NO CORRESPONDE", "SIN CLASIFICAR"]

UNKNOWN = "DESCONOCIDO"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.trim(_col(c), F.lit(WS_CHARS))


def remove_ws(c) -> Column:
    """Remove every white space character, inside the value too (business keys)."""
    return F.translate(_col(c), WS_CHARS, "")


def clean_key(c) -> Column:
    """Business key with all white space removed; empty becomes null."""
    k = remove_ws(c)
    return F.when(k != "", k)


def upper_strip(c) -> Column:
    return F.upper(strip_ws(c))


def normalize_text(c) -> Column:
    """Strip, upper-case (accents kept) and null the placeholder tokens."""
    return known(upper_strip(c))


def known(v: Column) -> Column:
    """Stripped and upper-cased text, or null for a placeholder token."""
    return F.when(~v.isin(NULL_TOKENS), v)


def plain_number(c) -> Column:
    """Text parsed as a double when it is a plain decimal number, else null."""
    return number(strip_ws(c))


def number(s: Column) -> Column:
    """As :func:`plain_number`, of stripped text."""
    return F.when(s.rlike(PLAIN_NUMBER), s.cast("double"))


def whole_number(c, minimum: int | None = None) -> Column:
    """Plain number that is whole and fits an int; otherwise null.

    With ``minimum`` set, smaller values are null too (negative counts).
    """
    return whole(plain_number(c), minimum)


def whole(x: Column, minimum: int | None = None) -> Column:
    """As :func:`whole_number`, of a number."""
    ok = (F.floor(x) == x) & x.between(-2147483648.0, 2147483647.0)
    if minimum is not None:
        ok = ok & (x >= float(minimum))
    return F.when(ok, x.cast("int"))


def parse_hour(c) -> Column:
    """Hour of day 0..23 from raw time text.

    ``H:MM`` / ``HH:MM`` (anything may follow) gives the leading number;
    otherwise only the digits are kept and a number of 100 or more is
    integer-divided by 100. Values outside 0..23 become null.
    """
    s = strip_ws(c)
    lead = F.regexp_extract(s, r"^([0-9]+):[0-9]{2}", 1)
    digits = F.regexp_replace(s, r"[^0-9]", "")
    lead_n = F.when(F.length(lead).between(1, 18), lead.cast("long"))
    dig_n = F.when(F.length(digits).between(1, 18), digits.cast("long"))
    from_digits = F.when(dig_n >= 100, F.floor(dig_n / 100)).otherwise(dig_n)
    h = F.when(lead != "", lead_n).when(digits != "", from_digits)
    return F.when(h.between(0, 23), h.cast("int"))


_SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def parse_date(c) -> Column:
    """Calendar date from day-first text.

    Accepts ``d/M/yyyy``, the same followed by a space and a time of day, and
    ``yyyy-MM-dd``. Impossible dates and any other text give null.
    """
    s = strip_ws(c)

    def canonical(y, m, d):
        return F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))

    slash = canonical(
        F.regexp_extract(s, _SLASH_DATE, 3),
        F.regexp_extract(s, _SLASH_DATE, 2),
        F.regexp_extract(s, _SLASH_DATE, 1),
    )
    iso = canonical(
        F.regexp_extract(s, _ISO_DATE, 1),
        F.regexp_extract(s, _ISO_DATE, 2),
        F.regexp_extract(s, _ISO_DATE, 3),
    )
    text = F.when(s.rlike(_SLASH_DATE), slash).when(s.rlike(_ISO_DATE), iso)
    return _try_date(text)


def _try_date(text: Column) -> Column:
    # try_to_date with an explicit pattern rejects impossible days and months.
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_coordinate(c, lo: float, hi: float) -> Column:
    """Plain decimal degrees; values outside [lo, hi] (bounds valid) become null."""
    return within(plain_number(c), lo, hi)


def within(x: Column, lo: float, hi: float) -> Column:
    """The number, or null outside [lo, hi]."""
    return F.when(x.between(lo, hi), x)


LAT_BOUNDS = (-18.4, 0.1)
LON_BOUNDS = (-81.4, -68.6)


def parse_latitude(c) -> Column:
    return parse_coordinate(c, *LAT_BOUNDS)


def parse_longitude(c) -> Column:
    return parse_coordinate(c, *LON_BOUNDS)


def code_prefix(c) -> Column:
    """Leading run of letters A..Z of a normalized code; unknown when none."""
    p = F.regexp_extract(normalize_text(c), r"^([A-Z]+)", 1)
    return F.coalesce(F.when(p != "", p), F.lit(UNKNOWN))


def time_band(hour) -> Column:
    h = _col(hour)
    return (
        F.when(h.isNull(), F.lit("DESCONOCIDA"))
        .when(h <= 5, F.lit("MADRUGADA"))
        .when(h <= 11, F.lit("MANANA"))
        .when(h <= 17, F.lit("TARDE"))
        .otherwise(F.lit("NOCHE"))
    )


def night_flag(hour) -> Column:
    h = _col(hour)
    return F.when((h >= 20) | (h <= 5), 1).otherwise(0).cast("int")


def cyclic(x, period: float):
    """(sin, cos) of 2*pi*x/period, both 0 when x is null."""
    angle = _col(x).cast("double") * F.lit(2.0 * math.pi / period)
    return F.coalesce(F.sin(angle), F.lit(0.0)), F.coalesce(F.cos(angle), F.lit(0.0))


def pay_period_flag(d) -> Column:
    day = F.dayofmonth(_col(d))
    return F.when(day.between(14, 16) | (day >= 29) | (day <= 2), 1).otherwise(0).cast("int")
