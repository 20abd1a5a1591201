"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can
state, over the raw source tables registered as views under their names.
The tests compare each query with its statement. Queries that depend on the
similarity score or on geometry have none."""

from __future__ import annotations

import sys

from ..functions.text import PERMIT_YES, SECTOR_LABELS, UNKNOWN_SECTOR_PREFIX

_PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_WS = "[" + "".join(f"\\x{{{i:x}}}" for i in range(sys.maxunicode + 1) if chr(i).isspace()) + "]"


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _norm(col: str) -> str:
    stripped = f"regexp_replace(coalesce({col}, ''), '^{_WS}+|{_WS}+$', '', 'g')"
    return f"regexp_replace(strip_accents(upper({stripped})), '[^\\x00-\\x7F]', '', 'g')"


_LABELS = "(VALUES " + ", ".join(f"({_quote(k)}, {_quote(v)})" for k, v in SECTOR_LABELS.items()) + ") AS l(code, label)"


def _with_label(sector_sql: str) -> str:
    return (f"coalesce((SELECT label FROM {_LABELS} WHERE l.code = {sector_sql}), "
            f"{_quote(UNKNOWN_SECTOR_PREFIX)} || {sector_sql})")


FIRM_STATUS_COUNTS_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS firms FROM firms WHERE status IS NOT NULL GROUP BY status
"""

CARD_TYPE_COUNTS_SQL = """
SELECT card_type, CAST(count(*) AS BIGINT) AS trips FROM od_trips WHERE card_type IS NOT NULL GROUP BY card_type
"""

RAW_ZONE_NAME_COUNTS_SQL = """
SELECT zone_name_popular AS name, CAST(count(*) AS BIGINT) AS rows
FROM firms WHERE zone_name_popular IS NOT NULL GROUP BY zone_name_popular
"""

OD_DISTINCT_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT origin_cell) AS BIGINT) AS origins,
       CAST(count(DISTINCT dest_cell) AS BIGINT) AS destinations,
       (SELECT CAST(count(DISTINCT c) AS BIGINT) FROM (SELECT origin_cell AS c FROM od_trips
                                                      UNION ALL SELECT dest_cell FROM od_trips)) AS cells
FROM od_trips
"""

ACTIVE_FIRMS_SQL = f"""
SELECT * FROM firms WHERE upper(trim(permit_flag)) IN ({", ".join(_quote(v) for v in PERMIT_YES)})
"""

BOARDING_QUANTITIES_SQL = f"""
SELECT stop_id, line_code,
       CASE WHEN regexp_matches(weekday_boardings, '{_PLAIN_NUMBER}') THEN CAST(trim(weekday_boardings) AS DOUBLE)
            ELSE 0.0 END AS quantity
FROM stop_boardings
"""

ACCIDENT_COORDINATES_SQL = f"""
SELECT report_id,
       CASE WHEN regexp_matches(replace(coord_x, ',', '.'), '{_PLAIN_NUMBER}')
            THEN CAST(trim(replace(coord_x, ',', '.')) AS DOUBLE) END AS x,
       CASE WHEN regexp_matches(replace(coord_y, ',', '.'), '{_PLAIN_NUMBER}')
            THEN CAST(trim(replace(coord_y, ',', '.')) AS DOUBLE) END AS y
FROM traffic_accidents
"""

TRIPS_BY_ORIGIN_CELL_SQL = """
SELECT origin_cell, CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT dest_cell) AS BIGINT) AS destinations,
       min(origin_geometry) AS geometry
FROM od_trips GROUP BY origin_cell HAVING min(origin_geometry) IS NOT NULL
"""

FIRM_SECTOR_LABELS_SQL = f"""
SELECT firm_id, s AS sector, {_with_label("s")} AS sector_name
FROM (SELECT firm_id, substr(coalesce(cnae_code, ''), 1, 2) AS s FROM firms)
"""

SECTOR_FREQUENCIES_SQL = f"""
SELECT s AS sector, {_with_label("s")} AS sector_name, CAST(count(*) AS BIGINT) AS firms
FROM (SELECT substr(cnae_code, 1, 2) AS s FROM firms WHERE cnae_code IS NOT NULL) GROUP BY s
"""

SECTOR_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT s AS sector, count(*) AS n FROM (SELECT substr(cnae_code, 1, 2) AS s FROM firms
                                                 WHERE cnae_code IS NOT NULL) GROUP BY s),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, sector) AS k FROM c),
t AS (SELECT sum(n) AS total FROM c),
parts AS (SELECT {_with_label("sector")} AS sector_name, n FROM r WHERE k <= 8
          UNION ALL SELECT 'Outros', (SELECT sum(n) FROM r WHERE k > 8) WHERE (SELECT sum(n) FROM r WHERE k > 8) > 0)
SELECT sector_name, CAST(n AS BIGINT) AS firms, CAST(n AS DOUBLE) / (SELECT total FROM t) AS share FROM parts
"""

NORMALIZE_ZONE_NAMES_SQL = f"""
SELECT firm_id, {_norm("zone_name")} AS official_norm, {_norm("zone_name_popular")} AS popular_norm FROM firms
"""

ZONE_DICTIONARY_SQL = f"""
SELECT DISTINCT {_norm("zone_name")} AS zone FROM firms WHERE {_norm("zone_name")} <> ''
"""

RAW_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{k}' AS key, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT {k}) AS BIGINT) AS distinct_keys, CAST(count(*) - count(DISTINCT {k}) AS BIGINT) AS surplus, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows FROM {t}"
    for t, k in [("zone_shapes", "zone_id"), ("firms", "firm_id"), ("bus_stops", "stop_id"),
                 ("stop_boardings", "stop_id"), ("traffic_accidents", "report_id"), ("municipal_parks", "park_id"),
                 ("sports_facilities", "facility_id"), ("od_trips", "origin_cell")])

TRIPS_HISTOGRAM_SQL = """
WITH c AS (SELECT count(*) AS t FROM od_trips GROUP BY origin_cell HAVING min(origin_geometry) IS NOT NULL),
r AS (SELECT CASE WHEN min(t) = max(t) THEN min(t) - 0.5 ELSE min(t) END AS lo,
             CASE WHEN min(t) = max(t) THEN max(t) + 0.5 ELSE max(t) END AS hi FROM c),
b AS (SELECT least(greatest(floor((t - lo) * (30.0 / (hi - lo))), 0), 29) AS bin FROM c, r),
n AS (SELECT bin, count(*) AS cells FROM b GROUP BY bin)
SELECT CAST(g.bin AS BIGINT) AS bin, lo + g.bin * ((hi - lo) / 30.0) AS lower,
       CASE WHEN g.bin = 29 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / 30.0) END AS upper,
       CAST(coalesce(n.cells, 0) AS BIGINT) AS cells
FROM range(30) AS g(bin) CROSS JOIN r LEFT JOIN n ON n.bin = g.bin
"""

REFERENCE_SQL: dict[str, str] = {
    "firm_status_counts": FIRM_STATUS_COUNTS_SQL,
    "card_type_counts": CARD_TYPE_COUNTS_SQL,
    "raw_zone_name_counts": RAW_ZONE_NAME_COUNTS_SQL,
    "od_distinct_counts": OD_DISTINCT_COUNTS_SQL,
    "active_firms": ACTIVE_FIRMS_SQL,
    "boarding_quantities": BOARDING_QUANTITIES_SQL,
    "accident_coordinates": ACCIDENT_COORDINATES_SQL,
    "trips_by_origin_cell": TRIPS_BY_ORIGIN_CELL_SQL,
    "firm_sector_labels": FIRM_SECTOR_LABELS_SQL,
    "sector_frequencies": SECTOR_FREQUENCIES_SQL,
    "sector_distribution": SECTOR_DISTRIBUTION_SQL,
    "normalize_zone_names": NORMALIZE_ZONE_NAMES_SQL,
    "zone_dictionary": ZONE_DICTIONARY_SQL,
    "raw_duplicate_keys": RAW_DUPLICATE_KEYS_SQL,
    "trips_histogram": TRIPS_HISTOGRAM_SQL,
}
