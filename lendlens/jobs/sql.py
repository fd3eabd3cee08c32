"""DuckDB reference queries giving the expected results of this package's trial runs in tests."""

from lendlens.sql import (
    ALL_FACTS,
    BALANCE_SUMS,
    CELL_KEY,
    CHART_KEY,
    DECODED_RECORDS,
    FACT_COLUMNS,
    FETCHES,
    COMPUTED_MAP,
    VALID_FACTS,
    LABELS,
    LIVE_CHARTS,
    SNAPSHOT_CELLS,
    SUMS,
    validate_records,
    folded,
    computed_charts,
    merge_subtotals,
    missing,
    union_fact_tables,
    unpivot_dimensions,
    updated,
    upsert_rows,
    with_shares,
)

SNAPSHOT_INGEST = f"""
WITH sound AS (
    FROM {FETCHES} WHERE cutoff_date = '2023-05-05' AND request_year = 2023
        AND failed_bodies = 0 AND bad_records = 0 AND records > 0)
SELECT {FACT_COLUMNS} FROM {DECODED_RECORDS} SEMI JOIN sound USING (cutoff_date, request_year)
UNION ALL FROM facts_current WHERE NOT EXISTS (FROM sound)
"""

SNAPSHOT_INGEST_GUARD = f"""
WITH fetches AS (
    SELECT *, CASE WHEN failed_bodies > 0 THEN 'failed_fetch'
        WHEN bad_records > 0 THEN 'bad_records'
        WHEN records = 0 THEN 'empty' ELSE 'loaded' END AS outcome
    FROM {FETCHES}),
states AS (
    SELECT *, coalesce(
        last_value(if(outcome = 'loaded', struct_pack(records, borrowers), NULL) IGNORE NULLS)
            OVER (ORDER BY cutoff_date, request_year),
        (SELECT struct_pack(records := count(*), borrowers := sum(borrowers)::BIGINT)
            FROM facts_current)) AS held
    FROM fetches)
SELECT cutoff_date, request_year, failed_bodies, records, bad_records, outcome,
    held.records AS table_rows, held.borrowers AS table_borrowers
FROM states
"""

HISTORY_YEAR_RELOAD = f"""
WITH newest AS (
    SELECT request_year, max(cutoff_date) AS cutoff_date FROM {FETCHES}
    WHERE request_year < 2023 AND failed_bodies = 0 AND bad_records = 0 AND records > 0
    GROUP BY ALL),
reloaded AS (
    SELECT {FACT_COLUMNS} FROM {DECODED_RECORDS} SEMI JOIN newest USING (cutoff_date, request_year)
    WHERE loan_year = request_year)
SELECT loan_year, loan_month, count(*) AS row_count, {SUMS}
FROM (FROM reloaded UNION ALL SELECT h.* FROM facts_history h ANTI JOIN reloaded USING (loan_year))
GROUP BY ALL
"""

_NEWEST = "cutoff_date = (SELECT max(cutoff_date) FROM feed_records)"

FEED_QUARANTINE_LOAD = f"""
WITH records AS (FROM {validate_records("feed_records")} WHERE {_NEWEST})
SELECT record_id, reason, {FACT_COLUMNS} FROM records WHERE reason IS NULL
UNION ALL BY NAME SELECT record_id, reason FROM records WHERE reason IS NOT NULL
"""

SNAPSHOT_MERGE = f"""
WITH o AS (SELECT struct_pack({CELL_KEY}) AS cell, {SUMS} FROM facts_current GROUP BY ALL),
n AS (SELECT struct_pack({CELL_KEY}) AS cell, {SUMS} FROM {VALID_FACTS} WHERE {_NEWEST} GROUP BY ALL)
SELECT unnest(coalesce(n.cell, o.cell)),
    if(n.cell IS NULL, o.borrowers, n.borrowers) AS borrowers,
    if(n.cell IS NULL, o.disbursed, n.disbursed) AS disbursed,
    CASE WHEN o.cell IS NULL THEN 'inserted' WHEN n.cell IS NULL THEN 'kept'
        WHEN o.borrowers IS DISTINCT FROM n.borrowers OR o.disbursed IS DISTINCT FROM n.disbursed
        THEN 'updated' ELSE 'unchanged' END AS action
FROM o FULL JOIN n ON o.cell IS NOT DISTINCT FROM n.cell
"""

TARGET_REFRESH = """
SELECT target_type,
    if(target_type = 'borrowers',
        (SELECT sum(borrowers)::BIGINT FROM facts_history WHERE loan_year = 2023), achieved)
        AS achieved,
    goal
FROM targets
"""

SUMMARY_REFRESH = f"""
WITH runs AS (
    SELECT *, unnest(['all', '2023']) AS scope, (SELECT l FROM {merge_subtotals(union_fact_tables())} l) AS lifetime,
        (SELECT b FROM (SELECT {BALANCE_SUMS} FROM outstanding) b) AS balances
    FROM dashboard_summary)
SELECT scope, if(scope = 'all', lifetime.borrowers, total_borrowers) AS total_borrowers,
    if(scope = 'all', lifetime.disbursed, total_disbursed) AS total_disbursed,
    balances.active_borrowers AS total_active_borrowers,
    balances.outstanding_disbursed AS total_outstanding_disbursed,
    balances.drawn AS total_financing, balances.outstanding_financing AS total_repayment,
    TIMESTAMP '2023-05-05 12:00:00' AS modified_at
FROM runs
"""

PROVINCE_MAP_REFRESH = upsert_rows("province_map", COMPUTED_MAP, "province")

HEADLINE_REFRESH = f"""
SELECT 'targets' AS table_name, target_type AS row_key, achieved AS borrowers
FROM ({TARGET_REFRESH})
UNION ALL BY NAME
SELECT 'dashboard_summary' AS table_name, total_borrowers AS borrowers,
    total_disbursed AS disbursed, total_active_borrowers AS active_borrowers,
    total_outstanding_disbursed AS outstanding_disbursed, total_financing AS drawn,
    total_repayment AS outstanding_financing
FROM ({SUMMARY_REFRESH}) WHERE scope = 'all'
UNION ALL BY NAME
SELECT 'province_map' AS table_name, province AS row_key, * EXCLUDE (province)
FROM ({PROVINCE_MAP_REFRESH})
"""

CHART_REFRESH = updated("charts", computed_charts(scope="all"), CHART_KEY)
CHART_REFRESH_YEAR = updated("charts", computed_charts(scope="2023"), CHART_KEY)
CHART_SEED = f"FROM charts UNION ALL {missing('charts', computed_charts(scope='all'), CHART_KEY)}"
FINANCING_CHART_UPSERT = upsert_rows(
    "charts", computed_charts("financing_band", "all"), CHART_KEY
)
CHART_BACKFILL = upsert_rows(
    "charts", computed_charts(f"{LIVE_CHARTS}, financing_band"), CHART_KEY
)

CHART_INCREMENTAL_REFRESH = f"""
WITH snapshots AS (SELECT 'facts_current' AS table_name, * FROM {VALID_FACTS}),
facts AS (
    FROM snapshots UNION ALL BY NAME
    SELECT 'facts_history' AS table_name, *,
        unnest((SELECT list(DISTINCT cutoff_date) FROM snapshots)) AS cutoff_date
    FROM facts_history)
FROM {with_shares(unpivot_dimensions("facts"), "cutoff_date", "chart_type", label="label")}
"""

SNAPSHOT_VERSION_HISTORY = f"""
WITH {SNAPSHOT_CELLS},
runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY cell, borrowers, disbursed ORDER BY day_no)
        AS run
    FROM cells JOIN days USING (cutoff_date))
SELECT unnest(cell), valid_from, next_date AS valid_to, borrowers, disbursed
FROM (SELECT cell, borrowers, disbursed, run, min(cutoff_date) AS valid_from, max(day_no) AS day_no
    FROM runs GROUP BY ALL)
JOIN days USING (day_no)
"""

CHARTS_AS_OF = f"""
WITH that_day AS MATERIALIZED (
    FROM {VALID_FACTS} WHERE cutoff_date <= '2023-04-30'
    QUALIFY cutoff_date = max(cutoff_date) OVER ())
FROM {computed_charts(scope="2023", current="that_day")}
"""

JOB_DISPATCH = """
WITH requests AS (
    SELECT *,
        EXISTS (FROM job_flags f WHERE f.job_name = r.job_name AND status = '0') AS idle_after,
        CASE WHEN NOT regexp_full_match(scope, 'all|[0-9]{4}') THEN 'bad_scope'
            WHEN job_name NOT IN ('ingest', 'headline', 'charts', 'daily')
                OR NOT EXISTS (FROM job_flags f WHERE f.job_name = r.job_name) THEN 'unknown' END
            AS refusal
    FROM (VALUES (1, 'ingest', 'all'), (2, 'headline', 'ALL'), (3, 'headline', 'all'),
        (4, 'charts', '2023'), (5, 'daily', 'all'), (6, 'export', 'all'))
        r(request_no, job_name, scope)),
handled AS (SELECT *, coalesce(refusal, if(idle_after, 'ran', 'busy')) AS outcome FROM requests)
SELECT request_no, job_name, scope, outcome, idle_after,
    if(bool_or(job_name = 'headline' AND outcome = 'ran') OVER (ORDER BY request_no),
        (SELECT max((SELECT sum(active_borrowers)::BIGINT FROM outstanding))
            FROM dashboard_summary),
        (SELECT max(total_active_borrowers) FROM dashboard_summary)) AS active_borrowers
FROM handled
"""

RELOADED_FACTS = f"""
WITH records AS (FROM {validate_records("feed_records")} WHERE cutoff_date = '2023-04-30'),
sound AS (FROM records WHERE NOT EXISTS (FROM records WHERE reason IS NOT NULL))
SELECT {FACT_COLUMNS} FROM sound UNION ALL FROM facts_current WHERE NOT EXISTS (FROM sound)
"""

NIGHTLY_REFRESH = f"""
WITH reloaded AS MATERIALIZED ({RELOADED_FACTS})
{updated("charts", computed_charts(scope="all", current="reloaded"), CHART_KEY)}
"""

INGEST_RESTART = f"""
SELECT phase, loan_year, loan_month, count(*) AS row_count, {SUMS}
FROM (SELECT 'stopped' AS phase, * FROM facts_current
    UNION ALL SELECT unnest(['restarted', 'rerun']), * FROM ({RELOADED_FACTS}))
GROUP BY ALL
"""

YEAR_END_ARCHIVE = f"""
SELECT if(loan_year = 2023, 'facts_history', table_name) AS table_name, loan_year, loan_month,
    count(*) AS row_count, {SUMS}
FROM {union_fact_tables()} facts
WHERE facts.table_name = 'facts_current' OR loan_year IS DISTINCT FROM 2023
    OR NOT EXISTS (FROM facts_current WHERE loan_year = 2023)
GROUP BY ALL
"""

FACT_COMPACTION = f"SELECT {CELL_KEY}, {SUMS}, count(*) AS source_rows FROM facts_history GROUP BY ALL"

LABEL_STANDARDIZATION = f"""
SELECT chart_type AS column_name, label AS raw_label,
    first_value(label) OVER (PARTITION BY chart_type, {folded("label")} ORDER BY n DESC, label)
        AS standard_label,
    n AS row_count, borrowers
FROM (SELECT chart_type, label, count(*) AS n, {SUMS} FROM {unpivot_dimensions(ALL_FACTS, LABELS)} GROUP BY ALL)
WHERE {folded("label")} <> ''
QUALIFY raw_label <> standard_label
"""

OPEN_DATA_RELEASE = f"""
WITH labels AS (
    SELECT loan_year, coalesce(province, '') AS province, coalesce(district, '') AS district,
        chart_type, coalesce(label, '') AS label, {SUMS}
    FROM {unpivot_dimensions(ALL_FACTS)} f WHERE f.borrowers > 0 AND loan_year IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN borrowers < 10 THEN 'small'
        WHEN row_number() OVER w = 2 AND lag(borrowers) OVER w < 10 THEN 'cover'
        ELSE 'shown' END AS status
    FROM labels
    WINDOW w AS (PARTITION BY loan_year, province, district, chart_type ORDER BY borrowers, label))
SELECT loan_year, province, district, chart_type, label, status,
    if(status = 'shown', borrowers, NULL) AS borrowers,
    if(status = 'shown', disbursed, NULL) AS disbursed
FROM judged
"""
