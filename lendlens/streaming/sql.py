"""DuckDB reference queries for testing streaming job output once all input has been processed."""

from lendlens.sql import (
    BODIES,
    CELL_KEY,
    FETCHES,
    VALID_FACTS,
    SUMS,
    computed_charts,
    merge_subtotals,
    with_coordinates,
    union_fact_tables,
)

STREAM_RESPONSE_INGEST = f"""
SELECT cutoff_date, request_year, responses, failed_bodies, records - bad_records AS good_records,
    bad_records, borrowers, disbursed
FROM {FETCHES}
"""

STREAM_FETCH_HEALTH = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (objects IS NULL) AS failed_bodies,
    count(*) FILTER (len(objects) = 0) AS empty_bodies,
    count(*) FILTER (received_at::DATE > cutoff_date) AS late_responses,
    sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM {BODIES} GROUP BY ALL
"""

STREAM_CHART_REFRESH = f"FROM {computed_charts(scope='2023')}"

STREAM_PROVINCE_MAP = f"""
WITH newest AS (FROM {VALID_FACTS} QUALIFY cutoff_date = max(cutoff_date) OVER ())
FROM {with_coordinates(merge_subtotals(union_fact_tables("newest"), label="province"))}
"""

STREAM_CURRENT_SNAPSHOT = f"""
SELECT *, cutoff_date < max(cutoff_date) OVER () AS withdrawn
FROM (SELECT {CELL_KEY}, cutoff_date, {SUMS} FROM {VALID_FACTS} GROUP BY ALL)
QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY {CELL_KEY})
"""

STREAM_RESTATEMENT_ALERTS = f"""
WITH sums AS (
    SELECT coalesce(linkage, '') AS linkage, cutoff_date, sum(borrowers)::BIGINT AS total
    FROM {VALID_FACTS} GROUP BY ALL),
grid AS (
    SELECT linkage, unnest((SELECT list(DISTINCT cutoff_date) FROM sums)) AS cutoff_date
    FROM (SELECT DISTINCT linkage FROM sums))
SELECT linkage, cutoff_date, lag(cutoff_date) OVER w AS previous_date,
    lag(coalesce(total, 0)) OVER w AS previous_borrowers, coalesce(total, 0) AS borrowers
FROM grid LEFT JOIN sums USING (linkage, cutoff_date)
WINDOW w AS (PARTITION BY linkage, year(cutoff_date) ORDER BY cutoff_date)
QUALIFY borrowers < previous_borrowers
"""
