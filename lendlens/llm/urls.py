"""Allow or block pages by host and path rules, using only built-in functions and no joins.

Each URL has one lookup key per rule shape, where a shape is the number of trailing host labels and
the length of the path prefix. A rule matches if and only if it equals one of these keys. One Bloom
filter cascade identifies the corpus keys that are rules, and a second identifies the block rules.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.bloom import build_cascade
from lendlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rules DataFrame for `apply_url_rules` from `(verdict, host, path)` tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host`, `path`, best-matching `rule` and `verdict` for each `url`.

    `rules` has columns `verdict` (allow or block), `host` and `path`. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest match wins, with ties
    going to the longer host. A rule listed with both verdicts blocks. If no rule matches, `rule` is
    null and the verdict is `default`. Hosts are compared ignoring ASCII case, and paths exactly.

    A null URL, or one without `://`, has an empty host and path. A rule without a host is ignored,
    and one without a path matches every path. Duplicate rows are preserved, and existing output
    columns are overwritten. `pages` is read more than once and must not change between reads.
    """
    rules = materialize(_normalize_rules(rules))
    shapes = sorted(rules.select("labels", "characters").distinct().collect())
    host = _lower_ascii(
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )
    path = F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2), F.lit(""))
    pages = pages.withColumns({"host": host, "path": path})

    keys = _lookup_keys(shapes)
    rule_filter = build_cascade(rules, pages.select(F.explode_outer(keys).alias("key")))
    blocklist = build_cascade(rules.filter(F.col("verdict") == BLOCK), rules)

    def pick_longer(acc: Column, key: Column) -> Column:
        return F.when(F.length(acc) > F.length(key), acc).otherwise(key)

    best_match = F.aggregate(
        F.filter(keys, rule_filter.contains), F.lit(None).cast("string"), pick_longer
    )
    rule = F.col("rule")
    verdict = (
        F.when(rule.isNull(), default)
        .when(blocklist.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return pages.withColumn("rule", best_match).withColumn("verdict", verdict)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & path.rlike(r"\A(/|\z)")
    )
    error = F.raise_error(
        F.concat_ws(" ", F.lit("malformed URL rule:"), "verdict", "host", "path")
    )
    return rules.filter(host != "").select(
        F.when(is_valid, F.col("verdict")).otherwise(error).alias("verdict"),
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("characters"),
    )


def _lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Return a page's lookup key for each rule shape, fewest host labels first."""
    shape_array = F.array(*(F.struct(*map(F.lit, shape)) for shape in shapes))

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.concat(domain, F.left("path", shape["characters"]))

    return F.transform(
        shape_array.cast("array<struct<labels: int, characters: int>>"), build_key
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
