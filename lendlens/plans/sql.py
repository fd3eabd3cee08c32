"""DuckDB reference SQL that gives the expected results of this package's queries in tests."""

from lendlens.sql import (
    COMPUTED_MAP,
    VALID_FACTS,
    RUN_YEAR_TOTALS,
    SNAPSHOT_CELLS,
    SUMS,
    computed_charts,
    merge_subtotals,
    with_coordinates,
    expand_scopes,
    union_fact_tables,
    unpivot_dimensions,
    with_shares,
)

GENDER_CHART = f"FROM {computed_charts('gender', 'all')}"
AGE_CHART = f"FROM {computed_charts('age_band', 'all')}"
TENOR_CHART = f"FROM {computed_charts('tenor_band', 'all')}"
CONTRACT_CHART = f"FROM {computed_charts('contract_type', 'all')}"
SCHEME_CHART = f"FROM {computed_charts('scheme', 'all')}"
FINANCING_CHART = f"FROM {computed_charts('financing_band', 'all')}"
STORED_DIMENSION_CHARTS = (
    f"FROM {computed_charts('district, sector_group, sector, distributor, linkage')}"
)

OVERLAP_FREE_CHARTS = f"""
WITH facts AS (
    SELECT 'both' AS table_name, * FROM (
        FROM facts_current UNION ALL (
            FROM facts_history WHERE loan_year IS DISTINCT FROM 2023
                OR NOT EXISTS (FROM facts_current WHERE loan_year = 2023)
            EXCEPT ALL FROM facts_current)))
SELECT chart_type, label, 'all' AS scope, borrowers, disbursed, share_pct
FROM {with_shares(unpivot_dimensions("facts"), "chart_type", label="label")}
"""

LENDING_BY_PROVINCE = f"FROM {COMPUTED_MAP}"

_CASELESS_FACTS = f"(SELECT * REPLACE (rtrim(lower(province), ' ') AS province) FROM {union_fact_tables()})"
_CASELESS_NAMES = (
    "(SELECT * REPLACE (rtrim(lower(name), ' ') AS name) FROM coordinates)"
)
PROVINCE_TOTALS_FOLDED = f"FROM {with_coordinates(merge_subtotals(_CASELESS_FACTS, label='province'), _CASELESS_NAMES)}"

PROVINCE_MAP_BY_YEAR = f"""
SELECT loan_year, province, borrowers, disbursed, latitude, longitude, share_pct
FROM {with_coordinates(with_shares(union_fact_tables(), "loan_year", label="province"))}
"""

TOTALS_BY_SCOPE = f"""
WITH sides AS (SELECT scope, table_name, {SUMS} FROM {expand_scopes(union_fact_tables())} GROUP BY ALL)
SELECT scope, h.borrowers AS history_borrowers, h.disbursed AS history_disbursed,
    c.borrowers AS current_borrowers, c.disbursed AS current_disbursed, m.borrowers, m.disbursed
FROM (SELECT 'all' AS scope UNION SELECT scope FROM sides)
LEFT JOIN (FROM sides WHERE table_name = 'facts_history') h USING (scope)
LEFT JOIN (FROM sides WHERE table_name = 'facts_current') c USING (scope)
LEFT JOIN {merge_subtotals("sides", "scope")} m USING (scope)
"""

TARGET_PROGRESS = f"""
SELECT *,
    (CASE WHEN goal < achieved THEN 0 ELSE goal - achieved END)::DECIMAL(30,2) AS remaining,
    100 * achieved::DOUBLE / nullif(goal, 0) AS progress_pct,
    achieved::DOUBLE * 365 / 125 AS projected
FROM (SELECT target_type, goal,
        coalesce(if(target_type = 'borrowers', borrowers, disbursed), 0)::DECIMAL(30,2) AS achieved
    FROM targets JOIN {RUN_YEAR_TOTALS} ON target_type IN ('borrowers', 'disbursed'))
"""

SNAPSHOT_DIFF = f"""
WITH {SNAPSHOT_CELLS},
dated AS (FROM cells JOIN days USING (cutoff_date))
SELECT coalesce(n.cutoff_date, o.next_date) AS cutoff_date,
    coalesce(n.previous_date, o.cutoff_date) AS previous_date, unnest(coalesce(n.cell, o.cell)),
    CASE WHEN o.day_no IS NULL THEN 'insert' WHEN n.day_no IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    o.borrowers AS old_borrowers, o.disbursed AS old_disbursed,
    n.borrowers AS new_borrowers, n.disbursed AS new_disbursed
FROM (FROM dated WHERE next_date IS NOT NULL) o
FULL JOIN (FROM dated WHERE previous_date IS NOT NULL) n
    ON o.next_date = n.cutoff_date AND o.cell IS NOT DISTINCT FROM n.cell
WHERE change_type <> 'update' OR o.borrowers IS DISTINCT FROM n.borrowers
    OR o.disbursed IS DISTINCT FROM n.disbursed
"""

DAILY_DISBURSEMENT = f"""
WITH sums AS (
    SELECT cutoff_date, coalesce(province, '') AS province, {SUMS}
    FROM {VALID_FACTS} WHERE loan_year = year(cutoff_date) GROUP BY ALL),
days AS (
    SELECT cutoff_date,
        lag(cutoff_date) OVER (PARTITION BY year(cutoff_date) ORDER BY cutoff_date) AS earlier
    FROM (SELECT DISTINCT cutoff_date FROM sums)),
grid AS (SELECT *, unnest((SELECT list(DISTINCT province) FROM sums)) AS province FROM days)
SELECT g.cutoff_date, g.province,
    (g.cutoff_date - coalesce(earlier, make_date(year(g.cutoff_date) - 1, 12, 31)))::INT
        AS days_covered,
    coalesce(n.borrowers, 0) AS ytd_borrowers, coalesce(n.disbursed, 0) AS ytd_disbursed,
    ytd_borrowers - coalesce(o.borrowers, 0) AS new_borrowers,
    (ytd_disbursed - coalesce(o.disbursed, 0))::DECIMAL(30,2) AS new_disbursed
FROM grid g
LEFT JOIN sums n ON n.province = g.province AND n.cutoff_date = g.cutoff_date
LEFT JOIN sums o ON o.province = g.province AND o.cutoff_date = g.earlier
"""

LATE_REPORTING_BY_MONTH = f"""
WITH sums AS (
    SELECT coalesce(distributor, '') AS distributor, loan_year, loan_month, cutoff_date,
        sum(coalesce(borrowers, 0))::BIGINT AS borrowers
    FROM {VALID_FACTS} WHERE loan_year = year(cutoff_date) AND loan_month BETWEEN 1 AND 12
    GROUP BY ALL),
latest AS (FROM sums QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY loan_year))
SELECT distributor, loan_year, loan_month, s.cutoff_date,
    (s.cutoff_date - last_day(make_date(loan_year, loan_month, 1)))::INT AS age_days, s.borrowers,
    coalesce(l.borrowers, 0) AS latest_borrowers,
    s.borrowers / nullif(l.borrowers, 0) AS completeness
FROM sums s LEFT JOIN latest l USING (distributor, loan_year, loan_month)
"""
