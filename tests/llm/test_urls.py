import random

import pytest
from pyspark.sql import functions as F

from lendlens.llm import bloom
from lendlens.llm.queries import URL_RULES
from lendlens.llm.urls import apply_url_rules, create_rule_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import table, with_clashing_columns

RULES_SCHEMA = "verdict string, host string, path string"
RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def test_bloom_cascade_corrects_all_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 20 == 0
    key = F.col("key")
    cascade = bloom.build_cascade(
        universe_df.filter(is_member), universe_df.union(universe_df)
    )
    assert universe_df.filter(cascade.levels[0].accepts(key) & ~is_member).count() > 500
    assert universe_df.filter(cascade.contains(key) != is_member).count() == 0
    assert (
        len(cascade.levels) > 3
        and sum(level.bits for level in cascade.levels) < 16 * 3000
    )


def test_bloom_cascade_rejects_level_exceeding_size_limit(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_LEVEL_BYTES", 10)
    keys_df = spark.range(100).toDF("key")
    with pytest.raises(ValueError, match="100 keys"):
        bloom.build_cascade(keys_df, keys_df)


def test_url_parsing_and_rule_matching_on_known_cases(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?to=/x", "a.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "x://É.EXAMPLE.Net/en/A#b?c",
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("x://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "://example.com/de/\n://org/",
            "example.com",
            "/de/\n://org/",
            "example.com/de/",
            "block",
        ),
        (
            f"x://{'a.' * 50_000}org/fr/",
            f"{'a.' * 50_000}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
    ]
    pages = with_clashing_columns(
        table(spark, "pages", [(None, row[0]) for row in expected])
    )
    assert_rows_equal(
        apply_url_rules(pages, create_rule_table(spark, URL_RULES)).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_random_rule_verdicts_match_linear_scan(spark):
    rng = random.Random(4)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(400)
    ]
    expected = []
    for host, path in (generate_host_and_path(1) for _ in range(2000)):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(matching_rules, default=(0, 0, None, "review"))
        expected.append((f"https://{host}{path}", host, path, *longest_match[2:]))
    pages = table(
        spark, "pages", [(page_id, row[0]) for page_id, row in enumerate(expected)]
    )
    result_df = apply_url_rules(
        pages, spark.createDataFrame(rules, RULES_SCHEMA), default="review"
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), expected)


def test_handles_empty_null_and_malformed_rules(spark):
    pages = table(spark, "pages", [(1, "x://a.b"), (2, None)])

    def collect_verdicts(*rules: tuple) -> list[str]:
        return [
            row.verdict
            for row in apply_url_rules(pages, create_rule_table(spark, rules)).collect()
        ]

    assert collect_verdicts() == ["allow", "allow"]
    assert collect_verdicts(("block", "B", None), ("block", None, None)) == [
        "block",
        "allow",
    ]
    with pytest.raises(Exception, match="malformed URL rule: deny b /"):
        collect_verdicts(("deny", "b", "/"))
