"""Column expressions over raw access-log lines.

A line is split at every single space, so two adjacent spaces make an empty
field, and fields are picked by position:

    host ident user [dd/Mon/yyyy:HH:mm:ss zone] "method path protocol" status size

All times are computed as microseconds since the epoch in UTC, so no result
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexlog.functions.numbers import is_strict_int, strict_int

HOST, STATUS, SIZE = 0, 8, 9
TIME, ZONE, METHOD, PATH, PROTOCOL = 3, 4, 5, 6, 7

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# English month abbreviations, accepted with exactly this capitalisation.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_TIME_FIELD = r"\A\[[0-9]{2}/(?:" + MONTHS + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ZONE_FIELD = r"\A[+-][0-9]{4}\]\z"
_METHOD_FIELD = r"\A\"[A-Z]+\z"
_PROTOCOL_FIELD = r"\AHTTP/[0-9]+\.[0-9]+\"\z"
_STATUS_FIELD = r"\A[1-5][0-9]{2}\z"
_AGENTS_TAIL = r"\A\"([^\"]*)\" \"([^\"]*)\"\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


FIELDS = "_fields"


def fields(line: Column | str) -> Column:
    """The line split at every single space; an empty line gives no fields.

    Parsers add this once as the column ``FIELDS`` in its own projection, so
    that every field accessor reads the same array instead of splitting the
    line again.
    """
    return F.split(_col(line), " ")


def field(parts: Column, position: int) -> Column:
    """Field at a 0-based position, or NULL when the line is shorter."""
    return F.get(parts, position)


def host_of(parts: Column) -> Column:
    """Field 0 exactly as written; '' for an empty line."""
    return F.coalesce(field(parts, HOST), F.lit(""))


def status_of(parts: Column) -> Column:
    """Field 8 as a signed 32-bit integer, 0 when missing or unreadable."""
    return F.coalesce(strict_int(field(parts, STATUS), "int"), F.lit(0))


def size_of(parts: Column) -> Column:
    """Field 9 as a signed 64-bit integer, 0 when missing or unreadable."""
    return F.coalesce(strict_int(field(parts, SIZE), "bigint"), F.lit(0).cast("bigint"))


def strip_trailing_dots(host: Column | str) -> Column:
    return F.regexp_replace(_col(host), r"\.+\z", "")


def is_domain(host: Column | str) -> Column:
    """The domain-name test applied to client hosts.

    After trailing dots are removed the host must be non-empty and at least
    one of its '.'-separated parts (empty parts kept) must not be a signed
    32-bit integer. So '10.0.0.1', '12345' and '999.999.999.999' are not
    domains, while 'localhost', '::1', '1..2' and '2147483648' are.
    """
    bare = strip_trailing_dots(host)
    # Any character other than digits, signs and dots settles it cheaply.
    return (bare != "") & (
        ~bare.rlike(r"\A[0-9+.-]*\z")
        | F.exists(F.split(bare, r"\."), lambda part: ~is_strict_int(part, "int"))
    )


def is_address(host: Column | str) -> Column:
    """A non-empty host that fails the domain test: a bare numeric address."""
    bare = strip_trailing_dots(host)
    return (bare != "") & ~is_domain(host)


def event_micros(parts: Column) -> Column:
    """UTC event time in microseconds, from fields 3 and 4; NULL if invalid.

    Field 3 is '[dd/Mon/yyyy:HH:mm:ss' and field 4 a sign, hhmm and ']'. The
    local time is built from its numbers as if it were UTC (NULL for an
    impossible date or time) and the offset is then subtracted, which keeps
    the result independent of the session time zone.
    """
    time_text, zone_text = field(parts, TIME), field(parts, ZONE)

    def number(start: int, length: int) -> Column:
        return F.substring(time_text, start, length).cast("int")

    month = ((F.instr(F.lit(MONTHS.replace("|", "")), F.substring(time_text, 5, 3)) + 2) / 3).cast("int")
    local = F.try_make_timestamp(number(9, 4), month, number(2, 2), number(14, 2), number(17, 2), number(20, 2), F.lit("UTC"))
    sign = F.when(F.substring(zone_text, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = sign * (
        F.substring(zone_text, 2, 2).cast("int") * 3600 + F.substring(zone_text, 4, 2).cast("int") * 60
    )
    valid = time_text.rlike(_TIME_FIELD) & zone_text.rlike(_ZONE_FIELD)
    return F.when(valid & (number(20, 2) < 60), F.unix_micros(local) - offset_seconds.cast("bigint") * 1_000_000)


def micros_to_timestamp(micros: Column | str) -> Column:
    return F.timestamp_micros(_col(micros))


def utc_hour(micros: Column | str) -> Column:
    """The UTC hour holding the instant, as a timestamp."""
    m = _col(micros)
    return F.timestamp_micros(F.floor(m / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_day(micros: Column | str) -> Column:
    """The UTC calendar date holding the instant."""
    return F.date_from_unix_date(F.floor(_col(micros) / MICROS_PER_DAY).cast("int"))


def ntz_micros(ts_ntz: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp without time zone read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts_ntz))


def method_of(parts: Column) -> Column:
    """Field 5 without its leading quote when it is a quote and capitals."""
    f = field(parts, METHOD)
    return F.when(f.rlike(_METHOD_FIELD), F.substring(f, 2, 1 << 30))


def path_of(parts: Column, method: Column) -> Column:
    """Field 6 when a method was read."""
    return F.when(method.isNotNull(), field(parts, PATH))


def protocol_of(parts: Column) -> Column:
    """Field 7 without its closing quote when it is 'HTTP/d.d"'."""
    f = field(parts, PROTOCOL)
    return F.when(f.rlike(_PROTOCOL_FIELD), F.regexp_replace(f, r"\"\z", ""))


def is_valid_status_text(parts: Column) -> Column:
    """Field 8 is exactly three ASCII digits from 100 to 599."""
    return F.coalesce(field(parts, STATUS).rlike(_STATUS_FIELD), F.lit(False))


def is_valid_size_text(parts: Column) -> Column:
    """Field 9 is '-' or ASCII digits within signed 64 bits."""
    f = field(parts, SIZE)
    return F.coalesce((f == "-") | is_strict_int(f, "bigint", signed=False), F.lit(False))


def after_size(parts: Column) -> Column:
    """Text after field 9 and one space, or NULL when the line has no more fields."""
    return F.when(F.size(parts) > 10, F.array_join(F.slice(parts, 11, F.size(parts) - 10), " "))


def referer_and_agent(parts: Column) -> tuple[Column, Column]:
    """Quoted referer and user agent of the combined format, else NULLs.

    They count when the text after the size is exactly a double-quoted
    value, one space and another double-quoted value.
    """
    return agents_of_rest(after_size(parts))


def agents_of_rest(rest: Column) -> tuple[Column, Column]:
    """Referer and user agent from the text after the size (see ``referer_and_agent``)."""
    ok = F.coalesce(rest.rlike(_AGENTS_TAIL), F.lit(False))
    referer = F.when(ok, F.regexp_extract(rest, _AGENTS_TAIL, 1))
    agent = F.when(ok, F.regexp_extract(rest, _AGENTS_TAIL, 2))
    return referer, agent
