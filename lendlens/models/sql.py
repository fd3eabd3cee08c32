"""DuckDB reference queries for testing the models that have a unique correct result."""

from lendlens.sql import ALL_FACTS

# Connected components of `links(a, b)`: label each node with the smallest node reachable from it.
_COMPONENTS = """
reached(node, other) AS (
    SELECT a, b FROM links UNION SELECT node, b FROM reached JOIN links ON a = other),
components AS (SELECT node, min(other) AS component FROM reached GROUP BY node)
"""

LINKAGE_NAME_CLUSTERS = f"""
WITH RECURSIVE names AS (
    SELECT linkage, lower(regexp_replace(linkage, '[^A-Za-z0-9]', '', 'g')) AS skeleton,
        count(*) AS row_count
    FROM (SELECT linkage FROM {ALL_FACTS} UNION ALL SELECT linkage FROM outstanding)
    WHERE linkage IS NOT NULL GROUP BY linkage),
skeletons AS (SELECT DISTINCT skeleton AS text FROM names WHERE skeleton <> ''),
links AS MATERIALIZED (
    SELECT x.text AS a, y.text AS b
    FROM skeletons x JOIN skeletons y
        ON length(y.text) BETWEEN length(x.text) - 1 AND length(x.text) + 1
    WHERE levenshtein(x.text, y.text) <= 1),
{_COMPONENTS}
SELECT linkage, first_value(linkage) OVER (w ORDER BY row_count DESC, linkage) AS main_name,
    row_count, count(*) OVER w AS cluster_size
FROM names LEFT JOIN components ON node = skeleton
WINDOW w AS (PARTITION BY component, if(component IS NULL, linkage, ''))
"""

LENDING_MARKETS = f"""
WITH RECURSIVE ties AS (
    SELECT linkage, [province, district] AS area, sum(coalesce(borrowers, 0)) AS borrowers
    FROM {ALL_FACTS} WHERE linkage <> '' AND province <> '' AND district <> ''
    GROUP BY linkage, area
    QUALIFY count(*) >= 3 AND 10 * count(*) >= sum(count(*)) OVER (PARTITION BY linkage)),
links AS MATERIALIZED (SELECT x.linkage AS a, y.linkage AS b FROM ties x JOIN ties y USING (area)),
{_COMPONENTS}
SELECT DISTINCT linkage, component AS market, count(DISTINCT linkage) OVER w AS market_linkages,
    count(DISTINCT area) OVER w AS market_areas, (sum(borrowers) OVER w)::BIGINT AS market_borrowers
FROM ties JOIN components ON node = linkage WINDOW w AS (PARTITION BY component)
"""

TARGET_ALLOCATION = """
WITH RECURSIVE recent AS (
    FROM facts_current WHERE borrowers > 0 AND linkage <> '' AND sector <> ''),
fit AS (
    SELECT 0 AS step, linkage, sector, by_linkage, by_sector,
        sum(borrowers)::BIGINT AS history_borrowers, sum(borrowers)::DOUBLE AS fitted
    FROM facts_history
    JOIN (SELECT linkage, sum(borrowers) AS by_linkage FROM recent GROUP BY ALL) USING (linkage)
    JOIN (SELECT sector, sum(borrowers) AS by_sector FROM recent GROUP BY ALL) USING (sector)
    WHERE borrowers > 0 GROUP BY ALL
    UNION ALL
    SELECT step + 1, linkage, sector, by_linkage, by_sector, history_borrowers,
        fitted * if(step & 1 = 0, by_linkage / sum(fitted) OVER (PARTITION BY linkage),
            by_sector / sum(fitted) OVER (PARTITION BY sector))
    FROM fit WHERE step < 40)
SELECT linkage, sector, history_borrowers, fitted,
    fitted / sum(fitted) OVER () * (SELECT max(goal) FROM targets WHERE target_type = 'borrowers')
        AS allocation
FROM fit WHERE step = 40
"""
