"""Epoch-second arithmetic, UTC buckets, wall-clock formatting and time expressions.

Times are BIGINT epoch seconds throughout.  Every helper here is exact
integer arithmetic or works on TIMESTAMP_NTZ values, so no result depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range
# a yyyy-MM-dd'T'HH:mm:ss text can show.
MIN_FORMATTABLE_S = -62135596800
MAX_FORMATTABLE_S = 253402300799

# A signed duration: digit groups with units w, d, h, m, s in this order,
# each at most once; the sign applies to the whole value.
DURATION_RE = r"^([+-]?)(?:([0-9]+)w)?(?:([0-9]+)d)?(?:([0-9]+)h)?(?:([0-9]+)m)?(?:([0-9]+)s)?$"
DURATION_HAS_UNIT_RE = r"[wdhms]$"
# ISO-8601 date, optionally followed by a time with optional fraction and zone.
ISO_RE = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
          r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$")
EPOCH_RE = r"^[+-]?[0-9]+$"
# Seconds per duration unit.
UNIT_SECONDS = {"w": 604800, "d": 86400, "h": 3600, "m": 60, "s": 1}


def floor_div(col: Column, n: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def bucket_start(col: Column, width: int) -> Column:
    """Start of the ``width``-second bucket holding ``col``; the remainder is non-negative."""
    return col - F.pmod(col, F.lit(width))


def hour_start(col: Column) -> Column:
    """Start of the UTC hour of an epoch second; -1 falls in the hour starting at -3600."""
    return bucket_start(col, HOUR)


def utc_day(col: Column) -> Column:
    """UTC calendar date of an epoch second, as DATE."""
    return F.date_from_unix_date(floor_div(col, DAY).try_cast("int"))


def trim_ws(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def wall_clock(ts_s: Column, tz: str) -> Column:
    """TIMESTAMP_NTZ showing the wall-clock time of ``ts_s`` in zone ``tz``.

    Null outside years 1 to 9999.  Independent of the session time zone.
    """
    in_range = ts_s.between(MIN_FORMATTABLE_S, MAX_FORMATTABLE_S)
    utc = F.timestamp_add("SECOND", F.when(in_range, ts_s), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def format_wall_clock(ts_s: Column, tz: str, pattern: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """Zero-padded 24-hour wall-clock text of ``ts_s`` in ``tz``."""
    return F.date_format(wall_clock(ts_s, tz), pattern)


def duration_seconds(text: Column) -> Column:
    """Signed seconds of a duration such as ``-2h30m``; null when ``text`` is not one.

    The digit groups and their units are read with two regular-expression
    scans and summed with a higher-order function; a group or a sum that
    overflows 64 bits makes the value null.
    """
    digits = F.regexp_extract_all(text, F.lit(r"([0-9]+)[wdhms]"), 1)
    units = F.regexp_extract_all(text, F.lit(r"[0-9]+([wdhms])"), 1)
    unit_s = F.create_map(*[x for u, n in UNIT_SECONDS.items() for x in (F.lit(u), F.lit(n).cast("long"))])

    def add(acc, pair):
        return F.try_add(acc, F.try_multiply(pair["d"].try_cast("long"), F.element_at(unit_s, pair["u"])))

    pairs = F.arrays_zip(digits.alias("d"), units.alias("u"))
    total = F.aggregate(pairs, F.lit(0).cast("long"), add)
    groups_ok = F.forall(digits, lambda d: d.try_cast("long").isNotNull())
    sign = F.when(text.startswith("-"), F.lit(-1).cast("long")).otherwise(F.lit(1).cast("long"))
    is_duration = text.rlike(DURATION_RE) & text.rlike(DURATION_HAS_UNIT_RE)
    return F.when(is_duration & groups_ok, F.try_multiply(total, sign))


def iso_seconds(text: Column) -> Column:
    """Epoch seconds of an ISO-8601 date or date-time; null when ``text`` is not one.

    A missing zone means UTC and a fraction of a second is dropped.  The
    text is brought to the single form ``yyyy-MM-ddTHH:mm:ss<zone>`` and
    parsed strictly, so impossible dates and times give null.
    """
    no_fraction = F.regexp_replace(text, r"\.[0-9]+", "")
    with_time = F.when(F.length(no_fraction) == 10, F.concat(no_fraction, F.lit("T00:00:00")))\
        .otherwise(F.regexp_replace(no_fraction, " ", "T"))
    with_zone = F.when(with_time.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), with_time)\
        .otherwise(F.concat(with_time, F.lit("Z")))
    parsed = F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(text.rlike(ISO_RE), F.unix_seconds(parsed))


def epoch_seconds(text: Column) -> Column:
    """An optional sign and digits read as epoch seconds; null otherwise or on overflow."""
    return F.when(text.rlike(EPOCH_RE), text.try_cast("long"))


def bound_text(expr: Column, default: str) -> Column:
    """A bound's text without surrounding white space; null or empty means ``default``."""
    text = trim_ws(expr)
    return F.when(text.isNull() | (text == ""), F.lit(default)).otherwise(text)


def resolve_time(text: Column, now_s: Column) -> Column:
    """Resolve bound text (see :func:`bound_text`): a duration relative to ``now_s``,
    then an ISO-8601 date or date-time, then epoch seconds; otherwise null."""
    return F.coalesce(F.try_add(now_s, duration_seconds(text)), iso_seconds(text), epoch_seconds(text))


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a TIMESTAMP, rounded down."""
    return floor_div(F.unix_micros(ts), 1_000_000)
