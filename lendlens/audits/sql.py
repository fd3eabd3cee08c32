"""DuckDB reference queries that compute the expected audit results for the tests."""

from lendlens.jobs import sql as jobs
from lendlens.sql import (
    ALL_FACTS,
    BALANCE_SUMS,
    CHART_KEY,
    DECODED_RECORDS,
    FEED_FIELDS,
    FETCHES,
    VALID_FACTS,
    LABELS,
    LIVE_CHARTS,
    RUN_YEAR_TOTALS,
    SUMS,
    folded,
    computed_charts,
    merge_subtotals,
    with_coordinates,
    expand_scopes,
    union_fact_tables,
    unpivot_dimensions,
    upsert_rows,
    with_shares,
)

FEED_VALIDATION_REPORT = f"""
WITH faults AS (
    SELECT cutoff_date, coalesce({FEED_FIELDS}) IS NULL AS no_field,
        NOT regexp_full_match(tahun, ' *(-?[0-9]+)? *')
            OR (trim(tahun) <> '' AND try_cast(tahun AS INT) IS NULL) AS y,
        NOT regexp_full_match(bulan, ' *(-?[0-9]+)? *')
            OR (trim(bulan) <> '' AND try_cast(bulan AS INT) IS NULL) AS m,
        NOT regexp_full_match(debitur, ' *(-?[0-9]+)? *')
            OR (trim(debitur) <> '' AND try_cast(debitur AS BIGINT) IS NULL) AS b,
        NOT regexp_full_match(penyaluran, ' *(-?[0-9]+([.][0-9][0-9]?)?)? *')
            OR (trim(penyaluran) <> '' AND try_cast(penyaluran AS DECIMAL(20,2)) IS NULL) AS d
    FROM feed_records)
SELECT cutoff_date, count(*) AS records, count(*) FILTER (no_field) AS all_null,
    count(*) FILTER (y) AS bad_year, count(*) FILTER (m) AS bad_month,
    count(*) FILTER (b) AS bad_borrowers, count(*) FILTER (d) AS bad_disbursed,
    count(*) FILTER (no_field OR y OR m OR b OR d) AS bad_records, bad_records = 0 AS loadable
FROM faults GROUP BY cutoff_date
"""

HISTORY_OVERLAP_AUDIT = f"""
WITH facts AS (
    FROM {union_fact_tables()}
    UNION ALL SELECT 'shared', * FROM (FROM facts_history INTERSECT ALL FROM facts_current))
SELECT loan_year, loan_month,
    count(*) FILTER (table_name = 'facts_history') AS history_rows,
    count(*) FILTER (table_name = 'facts_current') AS current_rows,
    coalesce(sum(borrowers) FILTER (table_name = 'facts_history'), 0)::BIGINT AS history_borrowers,
    coalesce(sum(borrowers) FILTER (table_name = 'facts_current'), 0)::BIGINT AS current_borrowers,
    count(*) FILTER (table_name = 'shared') AS shared_rows,
    coalesce(sum(borrowers) FILTER (table_name = 'shared'), 0)::BIGINT AS shared_borrowers,
    coalesce(sum(disbursed) FILTER (table_name = 'shared'), 0)::DECIMAL(30,2) AS shared_disbursed
FROM facts GROUP BY ALL HAVING history_rows > 0 AND current_rows > 0
"""

FACT_PROFILE = f"""
SELECT table_name, chart_type AS column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (label IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (trim(label, ' ') = ''), 0)::BIGINT AS blank_count,
    count(label) AS distinct_values, max(length(label))::INT AS max_length,
    first(label ORDER BY n DESC, label) FILTER (label IS NOT NULL) AS top_value,
    max(n) FILTER (label IS NOT NULL) AS top_rows
FROM (SELECT table_name, chart_type, label, count(*) AS n
    FROM {unpivot_dimensions(union_fact_tables(), LABELS)} GROUP BY ALL)
GROUP BY ALL
"""

HIERARCHY_CONFLICTS = f"""
WITH pairings AS (
    SELECT hierarchy, child, parent, count(*) AS row_count, min(period) AS first_period,
        max(period) AS last_period
    FROM (SELECT unnest(['district', 'sector']) AS hierarchy, unnest([district, sector]) AS child,
            unnest([province, sector_group]) AS parent,
            CASE WHEN loan_year BETWEEN 1 AND 9999 AND loan_month BETWEEN 1 AND 12
                THEN loan_year * 100 + loan_month END AS period
        FROM {ALL_FACTS})
    WHERE child <> '' AND parent <> '' GROUP BY ALL)
SELECT *,
    row_number() OVER (PARTITION BY hierarchy, child ORDER BY row_count DESC, parent) = 1 AS is_main
FROM pairings QUALIFY count(*) OVER (PARTITION BY hierarchy, child) > 1
"""

UNIT_ERROR_AUDIT = f"""
SELECT *,
    exp(avg(ln(disbursed::DOUBLE / borrowers)) OVER (PARTITION BY coalesce(financing_band, '')))
        AS usual_loan,
    disbursed::DOUBLE / borrowers / usual_loan AS times_usual
FROM {ALL_FACTS} WHERE borrowers > 0 AND disbursed > 0
QUALIFY times_usual > 100
"""

CHART_DRIFT_AUDIT = f"""
SELECT chart_type, label,
    CASE WHEN s.scope IS NULL THEN 'missing' WHEN f.scope IS NULL THEN 'orphan'
        WHEN s.borrowers IS DISTINCT FROM f.borrowers OR s.disbursed IS DISTINCT FROM f.disbursed
        THEN 'stale' ELSE 'current' END AS status,
    s.borrowers AS stored_borrowers, s.disbursed AS stored_disbursed,
    f.borrowers AS fresh_borrowers, f.disbursed AS fresh_disbursed
FROM (FROM charts WHERE scope = 'all' AND chart_type IN string_split('{LIVE_CHARTS}', ', ')) s
FULL JOIN {computed_charts(scope="all")} f USING (chart_type, label)
"""

MAP_DRIFT_AUDIT = f"""
SELECT province,
    CASE WHEN s.province IS NULL THEN 'missing' WHEN f.province IS NULL THEN 'orphan'
        WHEN s.borrowers IS DISTINCT FROM f.borrowers OR s.disbursed IS DISTINCT FROM f.disbursed
        THEN 'stale' ELSE 'current' END AS status,
    s.borrowers AS stored_borrowers, s.disbursed AS stored_disbursed,
    f.borrowers AS fresh_borrowers, f.disbursed AS fresh_disbursed
FROM province_map s FULL JOIN {merge_subtotals(union_fact_tables(), label="province")} f USING (province)
"""

SUBTOTAL_COLLAPSE_AUDIT = f"""
WITH sides AS (
    SELECT table_name, scope, chart_type, label, count(*) AS n, {SUMS}
    FROM {unpivot_dimensions(expand_scopes(union_fact_tables()), f"province, {LIVE_CHARTS}, financing_band")} GROUP BY ALL)
SELECT h.scope, h.chart_type AS dimension, h.label, h.n AS history_rows, c.n AS current_rows,
    h.borrowers AS shown_borrowers, h.disbursed AS shown_disbursed,
    h.borrowers + c.borrowers AS plain_borrowers,
    (h.disbursed + c.disbursed)::DECIMAL(30,2) AS plain_disbursed
FROM sides h JOIN sides c
    ON (h.scope, h.chart_type, h.label, h.borrowers, h.disbursed)
        IS NOT DISTINCT FROM (c.scope, c.chart_type, c.label, c.borrowers, c.disbursed)
WHERE h.table_name = 'facts_history' AND c.table_name = 'facts_current'
"""

# DuckDB's edit distance is byte-based, so each pair is first mapped to single-byte characters.
COORDINATE_MATCH_AUDIT = f"""
WITH unplaced AS (
    SELECT province, count(*) AS row_count, {SUMS}
    FROM {ALL_FACTS} ANTI JOIN coordinates ON name = province WHERE province <> '' GROUP BY ALL),
pairs AS (
    SELECT province, name, {folded("province")} AS a, {folded("name")} AS b,
        list_distinct(string_split(a || b, '')) AS letters,
        array_to_string(letters, '') AS wide,
        array_to_string([chr(n::INT) FOR n IN generate_series(1, len(letters))], '') AS narrow
    FROM unplaced JOIN coordinates
        ON abs(length({folded("province")}) - length({folded("name")})) <= 2),
closest AS (
    SELECT province, name AS suggested_name,
        levenshtein(translate(a, wide, narrow), translate(b, wide, narrow))::INT AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY province ORDER BY distance, name) = 1)
FROM unplaced LEFT JOIN closest USING (province)
"""

REQUEST_PARAMETERS = """
SELECT strftime(cutoff_date, '%Y-%m-%d') AS run_date, year(cutoff_date)::INT AS run_year,
    count(*) AS records
FROM feed_records GROUP BY ALL
"""

LANDED_RECORDS = f"""
SELECT response_id, position, {FEED_FIELDS}
FROM {DECODED_RECORDS} WHERE cutoff_date = '2023-05-05' AND request_year = 2023
"""

FETCH_FAULTS = f"""
SELECT cutoff_date, request_year, failed_bodies, records, bad_records FROM {FETCHES}
"""

TYPED_RECORDS = f"SELECT * EXCLUDE (cutoff_date) FROM {VALID_FACTS}"
RELOADED_FACTS = jobs.RELOADED_FACTS

INGESTED_MONTHS = f"""
SELECT loan_year, loan_month, count(*) AS row_count, {SUMS}
FROM ({jobs.SNAPSHOT_INGEST}) GROUP BY ALL
"""

HISTORY_ROWS = "SELECT * FROM facts_history"
FACTS_IN_SCOPE = f"SELECT * FROM {ALL_FACTS} WHERE loan_year = 2023"
FACTS_BEHIND_TARGET = "SELECT * FROM facts_history WHERE loan_year = 2023"
PLACED_FACTS = f"FROM {with_coordinates('facts_current')}"

HISTORY_TOTALS = f"SELECT {SUMS} FROM facts_history"
HISTORY_SUBTOTALS = f"SELECT province, {SUMS} FROM facts_history GROUP BY ALL"
COUNTED_SUBTOTALS = f"SELECT DISTINCT province, {SUMS} FROM {union_fact_tables()} GROUP BY province, table_name"
LABEL_TOTALS = f"FROM {merge_subtotals(union_fact_tables(), label='province')}"

LONG_FORM_TOTALS = f"""
SELECT 'province' AS chart_type, province AS label, 'all' AS scope, borrowers, disbursed
{LABEL_TOTALS}
"""

EXACT_SHARES = f"""
SELECT province, borrowers,
    100 * coalesce(borrowers, 0)::DOUBLE / (SELECT nullif(borrowers, 0) FROM {merge_subtotals(union_fact_tables())})
        AS share
{LABEL_TOTALS}
"""

WHOLE_SHARES = f"""
SELECT province, borrowers, share_pct
FROM {with_shares(expand_scopes(union_fact_tables()), "scope", label="province")} WHERE scope = 'all'
"""

RUN_YEAR_LENDING = f"SELECT {SUMS} FROM facts_history WHERE loan_year = 2023"
LIFETIME_LENDING = f"FROM {merge_subtotals(union_fact_tables())}"
BALANCE_TOTALS = f"SELECT {BALANCE_SUMS} FROM outstanding"

STAMPED_BALANCES = f"""
SELECT {BALANCE_SUMS}, TIMESTAMP '2023-05-05 12:00:00' AS modified_at FROM outstanding
"""

SUMMARY_WITH_BALANCES = f"""
SELECT total_borrowers, total_disbursed, b.active_borrowers AS total_active_borrowers,
    b.outstanding_disbursed AS total_outstanding_disbursed, b.drawn AS total_financing,
    b.outstanding_financing AS total_repayment, modified_at
FROM (SELECT *, (SELECT totals FROM ({BALANCE_TOTALS}) totals) AS b FROM dashboard_summary)
"""

NEXT_SUMMARY = (
    f"SELECT * EXCLUDE (scope) FROM ({jobs.SUMMARY_REFRESH}) WHERE scope = 'all'"
)

PROVISIONAL_TARGETS = f"""
SELECT target_type,
    if(target_type = 'borrowers', (SELECT borrowers FROM {RUN_YEAR_TOTALS}), achieved) AS achieved,
    goal
FROM targets
"""

NEXT_MAP = jobs.PROVINCE_MAP_REFRESH

MAP_WITH_NEW_PROVINCES = upsert_rows(
    "province_map",
    f"""(SELECT f.*, latitude, longitude
        FROM ({LABEL_TOTALS}) f LEFT JOIN province_map USING (province))""",
    "province",
)

MAP_WITHOUT_NEW_PROVINCES = f"""
FROM ({MAP_WITH_NEW_PROVINCES}) SEMI JOIN province_map USING (province)
"""

CHARTS_WITH_NEW_LABELS = upsert_rows("charts", computed_charts(scope="all"), CHART_KEY)
