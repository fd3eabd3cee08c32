"""DuckDB SQL fragments that each package's `sql` module uses to define expected query results.

The statements are a deliberately naive reference implementation for the tests to compare against.
They read the tables as views of the same name, use the default reporting period, and share no code
with the Spark plans. Nothing in the library runs them.
"""

LIVE_CHARTS = "gender, age_band, tenor_band, contract_type, scheme"
ALL_CHARTS = f"{LIVE_CHARTS}, financing_band"
LABELS = f"province, district, sector_group, sector, distributor, linkage, {ALL_CHARTS}"
CELL_KEY = f"loan_year, loan_month, {LABELS}"
FACT_COLUMNS = f"{CELL_KEY}, borrowers, disbursed"
FEED_FIELDS = (
    "tahun, bulan, provinsi, kabkota, groupsektor, sektor, penyalur, linkage, jk, usia, tenor, "
    "jenisakad, skema, pembiayaan, debitur, penyaluran"
)

SUMS = "sum(borrowers)::BIGINT AS borrowers, sum(disbursed)::DECIMAL(30,2) AS disbursed"
BALANCE_SUMS = """sum(active_borrowers)::BIGINT AS active_borrowers,
    sum(outstanding_disbursed)::DECIMAL(30,2) AS outstanding_disbursed,
    sum(drawn)::DECIMAL(30,2) AS drawn,
    sum(outstanding_financing)::DECIMAL(30,2) AS outstanding_financing"""

ALL_FACTS = "(FROM facts_history UNION ALL FROM facts_current)"


def union_fact_tables(current: str = "facts_current") -> str:
    """Union both fact tables, tagging each row with its source table name."""
    return f"""(SELECT 'facts_history' AS table_name, * FROM facts_history
        UNION ALL SELECT 'facts_current', {FACT_COLUMNS} FROM {current})"""


def expand_scopes(relation: str) -> str:
    """Emit each row once for scope 'all' and once for its loan year, if it has one."""
    return f"""(SELECT 'all' AS scope, * FROM {relation}
        UNION ALL SELECT loan_year::VARCHAR, * FROM {relation} WHERE loan_year IS NOT NULL)"""


def unpivot_dimensions(relation: str, dims: str = LIVE_CHARTS) -> str:
    """Unpivot the dimension columns into `chart_type` (column name) and `label` (value)."""
    structs = ", ".join(
        f"{{'chart_type': '{dim}', 'label': {dim}}}" for dim in dims.split(", ")
    )
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {relation})"


def merge_subtotals(relation: str, *keys: str, label: str | None = None) -> str:
    """Sum measures by key and label, deduplicating subtotals that are identical in both tables."""
    group_cols = "".join(f"{key}, " for key in keys)
    select_cols = (
        f"{group_cols}coalesce({label}, '') AS {label}, " if label else group_cols
    )
    group_cols = f"{group_cols}{label}, " if label else group_cols
    subtotals = f"SELECT DISTINCT {group_cols}{SUMS} FROM {relation} GROUP BY {group_cols}table_name"
    return f"(SELECT {select_cols}{SUMS} FROM ({subtotals}) GROUP BY ALL)"


def with_shares(relation: str, *keys: str, label: str) -> str:
    """Apply `merge_subtotals` and add each label's integer percentage of its key's borrowers."""
    return f"""(SELECT part.*, (sign(coalesce(part.borrowers, 0)) * sign(whole.borrowers)
            * ((200 * abs(coalesce(part.borrowers, 0)::HUGEINT) + abs(whole.borrowers))
               // (2 * abs(nullif(whole.borrowers, 0)::HUGEINT))))::INT AS share_pct
        FROM {merge_subtotals(relation, *keys, label=label)} part
        JOIN {merge_subtotals(relation, *keys)} whole USING ({", ".join(keys)}))"""


def computed_charts(
    dims: str = LIVE_CHARTS, scope: str = "%", current: str = "facts_current"
) -> str:
    """Compute chart rows for the scopes matching the LIKE pattern `scope`."""
    facts = (
        f"(FROM {expand_scopes(union_fact_tables(current))} WHERE scope LIKE '{scope}')"
    )
    charts = with_shares(
        unpivot_dimensions(facts, dims), "chart_type", "scope", label="label"
    )
    return f"(SELECT chart_type, label, scope, borrowers, disbursed, share_pct FROM {charts})"


def with_coordinates(relation: str, coordinates: str = "coordinates") -> str:
    """Left join each row to the lowest (latitude, longitude) pair listed for its province."""
    return f"""(SELECT r.*, latitude, longitude FROM {relation} r LEFT JOIN (
        FROM {coordinates} QUALIFY row_number() OVER (
            PARTITION BY name ORDER BY latitude NULLS LAST, longitude NULLS LAST) = 1
        ) c ON c.name = r.province)"""


def updated(target: str, source: str, keys: str) -> str:
    """Replace each target row with the source row that matches its key, if there is one."""
    return f"""SELECT f.* FROM {target} s JOIN {source} f USING ({keys})
        UNION ALL SELECT s.* FROM {target} s ANTI JOIN {source} f USING ({keys})"""


def missing(target: str, source: str, keys: str) -> str:
    """Select the source rows whose key is not in the target."""
    return f"SELECT f.* FROM {source} f ANTI JOIN {target} s USING ({keys})"


def upsert_rows(target: str, source: str, keys: str) -> str:
    """Upsert the source into the target, as the union of `updated` and `missing`."""
    query = (
        f"{updated(target, 'fresh', keys)} UNION ALL {missing(target, 'fresh', keys)}"
    )
    return f"WITH fresh AS MATERIALIZED {source} {query}"


def folded(expr: str) -> str:
    """Lowercase a string expression, and collapse and trim its spaces."""
    return f"trim(regexp_replace(replace(lower({expr}), chr(160), ' '), ' +', ' ', 'g'), ' ')"


def validate_records(records: str) -> str:
    """Parse feed records into fact columns and add a rejection `reason`, null for valid records."""

    def parse_number(field: str, sql_type: str) -> str:
        return f"try_cast(trim({field}, ' ') AS {sql_type})"

    def when_invalid(field: str, sql_type: str, fraction_pattern: str = "") -> str:
        matches_format = (
            f"regexp_full_match(trim({field}, ' '), '-?[0-9]+{fraction_pattern}')"
        )
        is_valid = f"{matches_format} AND {parse_number(field, sql_type)} IS NOT NULL"
        return f"WHEN trim({field}, ' ') <> '' AND NOT ({is_valid}) THEN '{field}'"

    return f"""(SELECT *,
        CASE WHEN coalesce({FEED_FIELDS}) IS NULL THEN 'all_null'
            {when_invalid("tahun", "INT")} {when_invalid("bulan", "INT")} {when_invalid("debitur", "BIGINT")}
            {when_invalid("penyaluran", "DECIMAL(20,2)", "([.][0-9]{1,2})?")} END AS reason,
        {parse_number("tahun", "INT")} AS loan_year, {parse_number("bulan", "INT")} AS loan_month,
        provinsi AS province, kabkota AS district, groupsektor AS sector_group, sektor AS sector,
        penyalur AS distributor, jk AS gender, usia AS age_band, tenor AS tenor_band,
        jenisakad AS contract_type, skema AS scheme, pembiayaan AS financing_band,
        {parse_number("debitur", "BIGINT")} AS borrowers,
        {parse_number("penyaluran", "DECIMAL(20,2)")} AS disbursed
        FROM {records})"""


CHART_KEY = "chart_type, label, scope"
COMPUTED_MAP = with_coordinates(merge_subtotals(union_fact_tables(), label="province"))
RUN_YEAR_TOTALS = merge_subtotals(
    f"(FROM {union_fact_tables()} WHERE loan_year = 2023)"
)

VALID_FACTS = f"""(SELECT record_id, cutoff_date, {FACT_COLUMNS}
    FROM {validate_records("feed_records")} WHERE reason IS NULL)"""

SNAPSHOT_CELLS = f"""
cells AS (SELECT cutoff_date, struct_pack({CELL_KEY}) AS cell, {SUMS} FROM {VALID_FACTS} GROUP BY ALL),
days AS (
    SELECT cutoff_date, row_number() OVER w AS day_no, lag(cutoff_date) OVER w AS previous_date,
        lead(cutoff_date) OVER w AS next_date
    FROM (SELECT DISTINCT cutoff_date FROM cells) WINDOW w AS (ORDER BY cutoff_date))
"""

# Responses with their JSON records in `objects`, which is null if the body failed to parse.
BODIES = r"""(SELECT *, CASE WHEN json_valid(body) THEN CASE
        WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
        THEN json_extract(
            regexp_replace(body, '([a-z]"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g'), '$[*]')
    END END AS objects FROM feed_responses)"""

_FIELDS_OF_OBJECT = ", ".join(
    f"object ->> '{key}' AS {key}" for key in FEED_FIELDS.split(", ")
)
DECODED_RECORDS = validate_records(f"""(SELECT *, {_FIELDS_OF_OBJECT} FROM (
    SELECT response_id, cutoff_date, request_year, unnest(objects) AS object,
        (generate_subscripts(objects, 1) - 1)::INT AS position
    FROM {BODIES}))""")

FETCHES = f"""(SELECT cutoff_date, request_year, responses, failed_bodies,
        coalesce(records, 0) AS records, coalesce(bad_records, 0) AS bad_records,
        borrowers, disbursed
    FROM (SELECT cutoff_date, request_year, count(*) AS responses,
            count(*) - count(objects) AS failed_bodies
        FROM {BODIES} GROUP BY ALL)
    LEFT JOIN (SELECT cutoff_date, request_year, count(*) AS records, count(reason) AS bad_records,
            (sum(borrowers) FILTER (reason IS NULL))::BIGINT AS borrowers,
            (sum(disbursed) FILTER (reason IS NULL))::DECIMAL(30,2) AS disbursed
        FROM {DECODED_RECORDS} GROUP BY ALL) USING (cutoff_date, request_year))"""
