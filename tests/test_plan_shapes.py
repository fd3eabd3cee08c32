"""Check Spark's executed query plans for the optimizations that large tables depend on."""

import re

import pytest
from pyspark.sql import DataFrame

from lendlens.operators.joins import (
    broadcast_if_small,
    join_groups,
    filter_to_matching_partitions,
)
from lendlens.plans.charts import (
    charts_for_scope,
    refresh_charts,
)
from lendlens.plans.feed import (
    decode_responses,
    project_facts,
    extract_valid_facts,
    is_record,
    validate_snapshot,
)
from lendlens.plans.headline import refresh_summary, refresh_targets
from lendlens.sources.warehouse import Warehouse
from lendlens.tables import (
    COORDINATES,
    FACTS_HISTORY,
    FEED_RECORDS,
    FEED_RESPONSES,
)
from tests.builders import settings_changed


@pytest.fixture
def warehouse(spark, sample_data):
    return Warehouse(spark, sample_data / "sf0.001")


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its physical plan, one operator per line.

    Subqueries are included, and reused subplans appear only once.
    """
    df.collect()
    lines = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            details = (
                node.metadata().toString()
                if name.startswith("Scan")
                else node.argString(99)
            )
            lines.append(f"{name} {details}")
            for nodes in (node.children(), node.subqueries()):
                stack += [nodes.apply(n) for n in range(nodes.size())]
    return "\n".join(lines)


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line for line in plan.splitlines() if line.startswith("Scan") and table in line
    ]


def test_year_scope_pushes_down_filter_and_prunes_columns(warehouse):
    plan = get_executed_plan(charts_for_scope(warehouse.facts(), 2022, ["gender"]))
    (scan,) = find_table_scans(plan, "facts_history")
    assert "EqualTo(loan_year,2022)" in scan
    assert (
        "struct<loan_year:int,gender:string,borrowers:bigint,disbursed:decimal(20,2)>"
        in scan
    )


def test_year_scope_prunes_partitions(warehouse):
    sandbox = warehouse.sandbox()
    sandbox.replace(FACTS_HISTORY, sandbox.read(FACTS_HISTORY))
    plan = get_executed_plan(charts_for_scope([sandbox.facts().history], 2022))
    assert re.search(r"PartitionFilters -> \[[^]]*loan_year#\d+ = 2022", plan)


def test_response_json_is_parsed_once_per_query(warehouse):
    feed_df = decode_responses(warehouse.read(FEED_RESPONSES))
    for result_df in (
        validate_snapshot(feed_df),
        project_facts(feed_df.filter(is_record())),
    ):
        assert get_executed_plan(result_df).count("from_json(") == 1


def test_extract_valid_facts_avoids_optimizer_constraint_explosion(warehouse):
    plan = (
        extract_valid_facts(warehouse.read(FEED_RECORDS))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.constraints().size() < 100


def test_partitions_missing_from_other_table_are_pruned(warehouse):
    sandbox = warehouse.sandbox()
    sandbox.replace(FACTS_HISTORY, sandbox.read(FACTS_HISTORY))
    plan = get_executed_plan(
        filter_to_matching_partitions(*sandbox.facts(), "loan_year")
    )
    assert "PartitionFilters -> [(array_contains(" in plan


def test_join_groups_enables_skew_join_optimization(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id < 30000, 0, id) AS key", "md5(string(id)) AS text"
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings_changed(spark, large_table_conf):
        counts_df = skewed_df.groupBy("key").count()
        assert "skew=true" in get_executed_plan(
            join_groups(skewed_df, counts_df, "key")
        )
        assert "skew=true" not in get_executed_plan(skewed_df.join(counts_df, "key"))


def test_broadcast_if_small_respects_file_size_threshold(spark, warehouse):
    coordinates_df = warehouse.read(COORDINATES).withColumnRenamed("name", "province")
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_bytes, join_strategy in (
            (100_000, "BroadcastHashJoin"),
            (100, "SortMergeJoin"),
        ):
            joined_df = warehouse.facts().current.join(
                broadcast_if_small(coordinates_df, max_bytes), "province"
            )
            assert join_strategy in get_executed_plan(joined_df)
