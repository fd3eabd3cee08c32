"""DuckDB reference queries that give the tests the expected results of the exact reports."""

from lendlens.sql import ALL_FACTS, BALANCE_SUMS, LIVE_CHARTS, SUMS, unpivot_dimensions

_SUMS_OR_ZERO = """coalesce(sum(borrowers), 0)::BIGINT AS borrowers,
    coalesce(sum(disbursed), 0)::DECIMAL(30,2) AS disbursed"""

_IN_PERIOD = """loan_month BETWEEN 1 AND 12
    AND loan_year::BIGINT * 100 + loan_month BETWEEN 201701 AND 202304"""
_PERIOD_MONTHS = (
    "generate_series(DATE '2017-01-01', DATE '2023-04-01', INTERVAL 1 MONTH)"
)

GEOGRAPHY_ROLLUP = f"""
WITH levels AS (
    SELECT (4 - bit_count(grouping(loan_year, province, district, linkage)))::INT AS depth,
        loan_year, province, district, linkage, {SUMS}
    FROM (SELECT loan_year, coalesce(COLUMNS('province|district|linkage'), ''), borrowers, disbursed
        FROM {ALL_FACTS})
    GROUP BY ROLLUP (loan_year, province, district, linkage) HAVING count(*) > 0)
SELECT *, CASE WHEN depth > 0 THEN borrowers / nullif(sum(borrowers) OVER (
    PARTITION BY depth, if(depth > 1, loan_year, 0), if(depth > 2, province, ''),
        if(depth > 3, district, '')), 0) END AS parent_share
FROM levels
"""

TOP_DISTRICTS = f"""
SELECT loan_year, province,
    (row_number() OVER (w ORDER BY disbursed DESC, district))::INT AS place, district, borrowers,
    disbursed, disbursed / nullif(sum(disbursed) OVER w, 0) AS province_share
FROM (SELECT loan_year, province, district, {_SUMS_OR_ZERO} FROM {ALL_FACTS}
    WHERE loan_year IS NOT NULL AND province <> '' AND district <> '' GROUP BY ALL)
WINDOW w AS (PARTITION BY loan_year, province) QUALIFY place <= 5
"""

MONTHLY_TREND = f"""
WITH facts AS (SELECT * REPLACE (coalesce(province, '') AS province) FROM {ALL_FACTS}
    WHERE {_IN_PERIOD}),
grid AS (
    SELECT province, year(day)::INT AS loan_year, month(day)::INT AS loan_month
    FROM (SELECT province, unnest({_PERIOD_MONTHS}) AS day
        FROM (SELECT DISTINCT province FROM facts))),
months AS (
    SELECT province, loan_year, loan_month, {_SUMS_OR_ZERO}
    FROM grid LEFT JOIN facts USING (province, loan_year, loan_month) GROUP BY ALL)
SELECT *, (sum(borrowers) OVER ytd)::BIGINT AS ytd_borrowers,
    (sum(disbursed) OVER ytd)::DECIMAL(30,2) AS ytd_disbursed,
    (sum(disbursed) OVER (w ROWS 11 PRECEDING))::DECIMAL(30,2) AS rolling_disbursed,
    (disbursed - lag(disbursed, 12) OVER w) / nullif(lag(disbursed, 12) OVER w, 0) AS yoy_growth
FROM months
WINDOW w AS (PARTITION BY province ORDER BY loan_year, loan_month),
    ytd AS (PARTITION BY province, loan_year ORDER BY loan_month)
"""

MONTHLY_ANOMALIES = f"""
WITH months AS (
    SELECT province, district, loan_year, loan_month, sum(disbursed)::DECIMAL(30,2) AS disbursed
    FROM {ALL_FACTS} f
    WHERE loan_year IS NOT NULL AND f.disbursed IS NOT NULL AND loan_month BETWEEN 1 AND 12
        AND province <> '' AND district <> ''
    GROUP BY ALL),
centred AS (
    SELECT *, median(disbursed::DECIMAL(34,4)) OVER w AS usual FROM months
    WINDOW w AS (PARTITION BY province, district, loan_year) QUALIFY count(*) OVER w >= 6),
measured AS (
    SELECT *, median(abs(disbursed - usual)) OVER (PARTITION BY province, district, loan_year)
        AS spread
    FROM centred)
SELECT * REPLACE (usual::DOUBLE AS usual, spread::DOUBLE AS spread),
    (disbursed - usual) / spread AS score
FROM measured WHERE spread > 0 AND abs(disbursed - usual) > 5 * spread
"""

LINKAGE_RANKING = f"""
WITH ranked AS (
    SELECT *, rank() OVER best AS place,
        sum(disbursed) OVER best / nullif(sum(disbursed) OVER (PARTITION BY loan_year), 0)
            AS cumulative_share
    FROM (SELECT loan_year, linkage, {_SUMS_OR_ZERO},
            count(DISTINCT (province, district)) FILTER (province <> '' AND district <> '')
                AS districts
        FROM {ALL_FACTS} WHERE loan_year IS NOT NULL AND linkage <> '' GROUP BY ALL)
    WINDOW best AS (PARTITION BY loan_year ORDER BY disbursed DESC))
SELECT r.* EXCLUDE (cumulative_share), earlier.place AS previous_place, r.cumulative_share
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.linkage = r.linkage AND earlier.loan_year = r.loan_year::BIGINT - 1
"""

LINKAGE_CONCENTRATION = f"""
WITH shares AS (
    SELECT loan_year, province, district, linkage, sum(disbursed) AS amount,
        amount / sum(amount) OVER (PARTITION BY loan_year, province, district) AS share
    FROM {ALL_FACTS}
    WHERE disbursed > 0 AND loan_year IS NOT NULL AND province <> '' AND district <> ''
        AND linkage <> ''
    GROUP BY loan_year, province, district, linkage)
SELECT loan_year, province, district, sum(amount)::DECIMAL(30,2) AS disbursed, count(*) AS linkages,
    sum(share * share) AS hhi, first(linkage ORDER BY amount DESC, linkage) AS top_linkage,
    max(share) AS top_share
FROM shares GROUP BY ALL
"""

OUTSTANDING_BY_LINKAGE = f"""
WITH f AS (SELECT coalesce(COLUMNS('linkage|province'), ''), {SUMS} FROM {ALL_FACTS} GROUP BY ALL),
o AS (SELECT coalesce(COLUMNS('linkage|province'), ''), {BALANCE_SUMS}
    FROM outstanding GROUP BY ALL)
SELECT linkage, province,
    CASE WHEN o.linkage IS NULL THEN 'facts' WHEN f.linkage IS NULL THEN 'outstanding' ELSE 'both'
        END AS found_in,
    borrowers, disbursed, active_borrowers, outstanding_disbursed, drawn, outstanding_financing,
    outstanding_disbursed / nullif(disbursed, 0) AS outstanding_ratio,
    (drawn - outstanding_financing) / nullif(drawn, 0) AS repaid_ratio
FROM f FULL JOIN o USING (linkage, province)
"""

LINKAGE_COHORT_RETENTION = f"""
WITH facts AS (
    SELECT *, min(loan_year) OVER (PARTITION BY linkage) AS cohort_year FROM {ALL_FACTS}
    WHERE borrowers > 0 AND loan_year BETWEEN 2017 AND 2023 AND linkage <> ''),
grid AS (
    SELECT *, unnest(generate_series(cohort_year, 2023))::INT AS loan_year
    FROM (SELECT cohort_year, count(DISTINCT linkage) AS cohort_size FROM facts GROUP BY ALL))
SELECT cohort_year, loan_year, cohort_size, count(DISTINCT linkage) AS active_linkages,
    active_linkages / cohort_size AS retention, {_SUMS_OR_ZERO}
FROM grid LEFT JOIN facts USING (cohort_year, loan_year)
GROUP BY cohort_year, loan_year, cohort_size
"""

REPORTING_GAPS = f"""
WITH reports AS (
    SELECT DISTINCT linkage, make_date(loan_year, loan_month, 1) AS day FROM {ALL_FACTS}
    WHERE {_IN_PERIOD} AND linkage <> ''),
grid AS (
    SELECT linkage, unnest({_PERIOD_MONTHS})::DATE AS day
    FROM (SELECT DISTINCT linkage FROM reports))
SELECT g.linkage, min(g.day) AS gap_start, max(g.day) AS gap_end, count(*)::INT AS gap_months,
    gap_end < DATE '2023-04-01' AS resumed
FROM grid g ASOF JOIN reports r ON g.linkage = r.linkage AND g.day >= r.day
WHERE g.day <> r.day GROUP BY g.linkage, r.day HAVING count(*) >= 3
"""

CHART_SHARES_TO_HUNDRED = f"""
WITH slices AS (
    SELECT coalesce(linkage, '') AS linkage, chart_type, coalesce(label, '') AS label,
        sum(borrowers) AS served
    FROM {unpivot_dimensions(ALL_FACTS)} WHERE borrowers > 0 GROUP BY ALL),
floored AS (
    SELECT *, sum(served) OVER (PARTITION BY linkage, chart_type) AS total,
        100 * served // total AS whole
    FROM slices)
SELECT linkage, chart_type, label, served::BIGINT AS borrowers,
    (whole + if(row_number() OVER (w ORDER BY 100 * served - whole * total DESC, label)
        + sum(whole) OVER w <= 100, 1, 0))::INT AS share_pct
FROM floored WINDOW w AS (PARTITION BY linkage, chart_type)
"""

DEMOGRAPHIC_CUBE = f"""
SELECT lpad(bin(63 - grouping(loan_year, {LIVE_CHARTS})), 6, '0') AS filters_used, loan_year,
    {LIVE_CHARTS}, count(*) AS row_count, {SUMS}
FROM (SELECT loan_year, coalesce(COLUMNS(string_split('{LIVE_CHARTS}', ', ')), ''), borrowers,
        disbursed
    FROM {ALL_FACTS})
GROUP BY CUBE (loan_year, {LIVE_CHARTS}) HAVING count(*) > 0
"""

LOAN_SIZE_QUANTILES = f"""
WITH loans AS (
    SELECT loan_year, coalesce(scheme, '') AS scheme, coalesce(gender, '') AS gender, borrowers,
        disbursed, disbursed::DOUBLE / borrowers AS size
    FROM {ALL_FACTS} WHERE borrowers > 0 AND disbursed > 0 AND loan_year IS NOT NULL),
ordered AS (
    SELECT *, 100 * sum(borrowers) OVER (w ORDER BY size) AS held, sum(borrowers) OVER w AS total
    FROM loans WINDOW w AS (PARTITION BY loan_year, scheme, gender))
SELECT loan_year, scheme, gender, max(total)::BIGINT AS borrowers,
    sum(disbursed)::DOUBLE / max(total) AS mean_loan, min(size) FILTER (held >= 10 * total) AS p10,
    min(size) FILTER (held >= 50 * total) AS p50, min(size) FILTER (held >= 90 * total) AS p90
FROM ordered GROUP BY ALL
"""

_TRAITS = (
    "age_band, contract_type, financing_band, gender, scheme, sector_group, tenor_band"
)
_TRAIT_TEXTS = ", ".join(
    f"'{name}=' || nullif({name}, '')" for name in _TRAITS.split(", ")
)

FREQUENT_BORROWER_PROFILES = f"""
WITH facts AS (FROM {ALL_FACTS} WHERE borrowers > 0),
sets AS (
    SELECT [item FOR item IN [{_TRAIT_TEXTS}] IF item IS NOT NULL] AS items,
        7 - bit_count(grouping({_TRAITS})) AS traits, sum(borrowers) AS borrowers,
        (SELECT sum(borrowers) FROM facts) AS everyone
    FROM facts GROUP BY CUBE ({_TRAITS})),
frequent AS (
    SELECT *, borrowers / everyone AS support, unnest(items) AS item FROM sets
    WHERE len(items) = traits AND 100 * borrowers >= everyone)
SELECT array_to_string(f.items, '|') AS profile, f.traits::INT AS traits,
    f.borrowers::BIGINT AS borrowers, f.support, f.support / product(single.support) AS lift
FROM frequent f JOIN frequent single ON single.item = f.item AND single.traits = 1
GROUP BY f.items, f.traits, f.borrowers, f.support
"""

APPROX_HEAVY_LINKAGES = f"""
SELECT *, (sum(borrowers) OVER (PARTITION BY loan_year))::BIGINT AS year_borrowers
FROM (SELECT loan_year, linkage, sum(borrowers)::BIGINT AS borrowers FROM {ALL_FACTS} f
    WHERE f.borrowers > 0 AND loan_year IS NOT NULL AND linkage <> '' GROUP BY ALL)
QUALIFY 100 * borrowers::HUGEINT >= year_borrowers
"""
