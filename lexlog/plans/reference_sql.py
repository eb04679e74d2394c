"""Building blocks for the reference SQL kept beside the queries.

The reference statements restate what a query returns in plain SQL over the
input tables registered as views under their names (``text_lines``,
``access_lines``, ``saved_counts``). They are written in DuckDB's dialect so
an independent engine can check the Spark plans; tests compare both.
"""

from __future__ import annotations

# Words of a line: runs of characters other than space, tab, LF, CR, FF.
WORDS_OF = "regexp_extract_all({}, '[^ \\t\\n\\r\\f]+')"


def words_of(col: str) -> str:
    return WORDS_OF.format(col)


def utf16_key(col: str) -> str:
    """A list of UTF-16 code units; lists compare element by element."""
    return (
        f"flatten(list_transform(string_split({col}, ''), lambda c: CASE WHEN unicode(c) >= 65536 "
        "THEN [55296 + (unicode(c) - 65536) // 1024, 56320 + (unicode(c) - 65536) % 1024] "
        "ELSE [unicode(c)] END))"
    )


def strict_int(col: str, sql_type: str = "INTEGER", signed: bool = True) -> str:
    """Optional sign and ASCII digits within the type's range, else NULL."""
    pattern = "[+-]?[0-9]+" if signed else "[0-9]+"
    return f"(CASE WHEN regexp_full_match({col}, '{pattern}') THEN TRY_CAST({col} AS {sql_type}) END)"


def field(parts: str, position: int) -> str:
    """0-based field of a split line (DuckDB lists are 1-based)."""
    return f"{parts}[{position + 1}]"


# host, status and bytes of every non-NULL access line, split at single spaces.
PARSED_ACCESS_LOG = f"""
SELECT log_id,
       coalesce({field('p', 0)}, '') AS host,
       coalesce({strict_int(field('p', 8))}, 0) AS status,
       coalesce({strict_int(field('p', 9), 'BIGINT')}, 0) AS bytes
FROM (SELECT log_id, CASE WHEN line = '' THEN []::VARCHAR[] ELSE string_split(line, ' ') END AS p
      FROM access_lines WHERE line IS NOT NULL)
"""

# The domain-name test: after trailing dots, non-empty, some part not an int32.
def is_domain(col: str) -> str:
    bare = f"regexp_replace({col}, '\\.+$', '')"
    return (
        f"({bare} <> '' AND list_bool_or(list_transform(string_split({bare}, '.'), "
        f"lambda x: {strict_int('x')} IS NULL)))"
    )


def is_address(col: str) -> str:
    bare = f"regexp_replace({col}, '\\.+$', '')"
    return f"({bare} <> '' AND NOT {is_domain(col)})"


# UTC event time of a split line, NULL when fields 3 and 4 are not valid.
def event_time(parts: str) -> str:
    t, z = field(parts, 3), field(parts, 4)
    months = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
    ok = (
        f"regexp_full_match({t}, '\\[[0-9]{{2}}/({months})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND regexp_full_match({z}, '[+-][0-9]{{4}}\\]')"
    )
    offset = (
        f"(CASE WHEN substr({z}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({z}, 2, 2) AS INTEGER) * 3600 + CAST(substr({z}, 4, 2) AS INTEGER) * 60)"
    )
    return (
        f"(CASE WHEN {ok} THEN try_strptime(substr({t}, 2), '%d/%b/%Y:%H:%M:%S') "
        f"- to_seconds(CAST({offset} AS BIGINT)) END)"
    )


# Fields of parse_request_fields for every non-NULL access line.
REQUEST_FIELDS = f"""
SELECT log_id, source_file, ingested_at,
       coalesce({field('p', 0)}, '') AS host,
       {event_time('p')} AS event_time,
       CASE WHEN regexp_full_match({field('p', 5)}, '"[A-Z]+') THEN substr({field('p', 5)}, 2) END AS method,
       CASE WHEN regexp_full_match({field('p', 5)}, '"[A-Z]+') THEN {field('p', 6)} END AS path,
       CASE WHEN regexp_full_match({field('p', 7)}, 'HTTP/[0-9]+\\.[0-9]+"')
            THEN substr({field('p', 7)}, 1, length({field('p', 7)}) - 1) END AS protocol,
       coalesce({strict_int(field('p', 8))}, 0) AS status,
       coalesce({strict_int(field('p', 9), 'BIGINT')}, 0) AS bytes
FROM (SELECT log_id, source_file, ingested_at,
             CASE WHEN line = '' THEN []::VARCHAR[] ELSE string_split(line, ' ') END AS p
      FROM access_lines WHERE line IS NOT NULL)
"""
