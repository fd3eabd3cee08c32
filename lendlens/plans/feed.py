"""Decode and validate source API responses and project them to typed facts.

A decoded *feed* has one row per record, with the sixteen feed fields as strings. A body without
records produces one placeholder row, so that failed and empty responses can still be counted.
"""

from collections.abc import Collection, Sequence
from datetime import date
from operator import add
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.arrays import bind, prefix_scan
from lendlens.functions.records import fact_columns, record_error_reason
from lendlens.sources.landing import read_landed_fetch
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import FEED_KEYS, FEED_RECORDS

# Row types in a decoded feed, stored in its `entry` column.
RECORD = "record"
FAILED_BODY = "failed_body"
EMPTY_BODY = "empty_body"

# Spark parses an unquoted JSON number as a double, which loses precision on large amounts and
# reformats malformed ones. Quoting it first preserves the original text. A quote after a word
# character always closes a string, so a colon after it separates a key from its value.
_BARE_NUMBER = (
    r'("(?<=\w")\s*+:)[ \t\r\n]*+(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)
_NESTED_VALUE = r":\s*+[\[{]"
_STRING_BRACKET_OR_REST = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++'

# Random, so that a response body cannot forge it and break out of its JSON envelope.
_SENTINEL = f"seal_{uuid4().hex}"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_bodies(
    responses: DataFrame, fields: Collection[str] = FEED_KEYS.values()
) -> DataFrame:
    """Parse `body` into `records`, which is null unless the body is a JSON array of objects.

    Non-string values keep their original JSON text. If `fields` is empty, the bodies are only
    validated, which is several times faster.
    """
    body, raw_body = F.col("body"), F.lit("")
    if fields:
        is_nested = body.rlike(_NESTED_VALUE)
        raw_body = F.when(is_nested, body).otherwise("")
        flat_body = F.when(is_nested, _quote_nested_values(body)).otherwise(body)
        body = F.regexp_replace(flat_body, _BARE_NUMBER, '$1"$2"')
    return responses.withColumn("records", _parse_json_objects(body, raw_body, fields))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode responses, keeping failed bodies. `position` is a record's index in its body."""
    is_failed = F.col("records").isNull()
    metadata_cols = [name for name in responses.columns if name != "body"]
    parsed = parse_bodies(responses).withColumns(
        {"failed": is_failed, "body": F.when(is_failed, F.col("body"))}
    )
    exploded = parsed.select(
        *metadata_cols,
        "failed",
        "body",
        F.posexplode_outer("records").alias("position", "record"),
    )
    entry_type = (
        F.when(F.col("position").isNotNull(), RECORD)
        .when(F.col("failed"), FAILED_BODY)
        .otherwise(EMPTY_BODY)
    )
    return exploded.select(
        *metadata_cols, entry_type.alias("entry"), "position", "body", "record.*"
    )


def snapshot_read(
    warehouse: Warehouse, as_of: date, year: int | None = None
) -> DataFrame:
    """Read and decode the landed fetch for `as_of` and `year`, which defaults to `as_of.year`."""
    return decode_responses(
        read_landed_fetch(warehouse, as_of, as_of.year if year is None else year)
    )


def archived_snapshot(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Read the feed for `as_of` from the table of previously decoded fetches."""
    records = warehouse.read(FEED_RECORDS).filter(F.col("cutoff_date") == as_of)
    return records.withColumn("entry", F.lit(RECORD))


def is_record() -> Column:
    """Return a predicate that matches a decoded feed's records and excludes placeholder rows."""
    return F.col("entry") == RECORD


def validate_snapshot(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count a decoded feed's failed bodies, records and invalid records, overall or per `by`."""
    return feed.groupBy(*by).agg(
        F.count_if(F.col("entry") == FAILED_BODY).alias("failed_bodies"),
        F.count_if(is_record()).alias("records"),
        F.count_if(is_record() & record_error_reason().isNotNull()).alias(
            "bad_records"
        ),
    )


def project_facts(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project valid records to the fact schema, preceded by the columns in `keep`."""
    return records.select(*keep, *fact_columns())


def extract_valid_facts(
    records: DataFrame, keep: Sequence[str] = ("cutoff_date",)
) -> DataFrame:
    """Drop invalid records and return the rest as fact rows with their snapshot date.

    Each record explodes to zero or one rows. A plain filter is equivalent, but Catalyst infers a
    constraint for every subset of the columns aliased after it, which takes half a minute here.
    """
    explode_if_valid = F.explode(F.when(record_error_reason().isNull(), F.lit([True])))
    return project_facts(records.withColumn("is_good", explode_if_valid), keep)


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows with the latest `cutoff_date`."""
    return df.filter(F.col("cutoff_date") == df.agg(F.max("cutoff_date")).scalar())


def _parse_json_objects(
    body: Column, raw_body: Column, fields: Collection[str]
) -> Column:
    """Parse `fields` from a JSON array of objects, returning null for any other body.

    Spark's parser stops after the first JSON value and accepts an object in place of an array. The
    body is therefore wrapped in an array, followed by a sentinel that must parse as the second
    element. Quoting would hide syntax errors in nested values, so `raw_body` is parsed as well.
    """
    fields = list(fields) or ["seal"]
    template = (
        f'{{"original":[%s],"{_SENTINEL}":[%s,[{{"{fields[0]}":"{_SENTINEL}"}}]]}}'
    )
    prefix, separator, suffix = map(F.lit, template.split("%s"))
    envelope = F.from_json(
        F.concat(prefix, raw_body, separator, body, suffix),
        f"{_SENTINEL} array<array<struct<{': string, '.join(fields)}: string>>>, unreadable string",
        _STRICT_JSON,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        objects = F.get(parsed[_SENTINEL], 0)
        sentinel = F.get(F.get(parsed[_SENTINEL], 1), 0)[fields[0]]
        is_valid = parsed["unreadable"].isNull() & (sentinel == _SENTINEL)
        return F.when(is_valid & F.forall(objects, F.isnotnull), objects)

    return bind(envelope, unwrap_envelope)


def _quote_nested_values(body: Column) -> Column:
    """Replace each array or object nested in a record with a JSON string of its original text."""

    def get_depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def quote_token(token: Column, depth: Column) -> Column:
        escaped = F.regexp_extract(F.to_json(F.array(token)), r'(?s)\["(.*)"\]', 1)
        return (
            F.when(
                (depth == 3) & (get_depth_delta(token) == 1),
                F.concat(F.lit('"'), token),
            )
            .when(
                (depth == 2) & (get_depth_delta(token) == -1),
                F.concat(token, F.lit('"')),
            )
            .when(depth > 2, escaped)
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(body, F.lit(_STRING_BRACKET_OR_REST), 0)
    return F.array_join(
        F.zip_with(
            tokens, prefix_scan(F.transform(tokens, get_depth_delta), add), quote_token
        ),
        "",
    )
