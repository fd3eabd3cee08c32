import pytest
from pyspark.sql import functions as F

from lendlens.jobs.maintenance import compact_history
from lendlens.operators.cells import CODEBOOK_BYTES, cell_totals
from lendlens.operators.totals import grouped_totals
from lendlens.tables import CELL_KEY, LABELS
from tests.builders import fact
from tests.compare import assert_rows_equal
from tests.test_plan_shapes import get_executed_plan


@pytest.mark.parametrize("codebook_bytes", [CODEBOOK_BYTES, 0])
def test_cell_totals_match_grouped_totals_with_or_without_encoding(
    warehouse_of, codebook_bytes
):
    label_variants = (None, "", " ", "a", "A", "a ", "é", "é")
    rows = [fact(**{name: label}) for name in LABELS for label in label_variants] * 2
    rows += [
        fact(loan_year=None, borrowers=None, disbursed=None),
        dict.fromkeys(fact()),
    ]
    facts = warehouse_of(facts_history=rows + [fact()] * 100).facts().history
    totals = cell_totals(facts, rows_per_task=50, codebook_bytes=codebook_bytes)
    assert totals.dtypes == grouped_totals(facts, CELL_KEY).dtypes
    assert_rows_equal(totals, grouped_totals(facts, CELL_KEY))


def test_partition_count_scales_with_table_size_and_skewed_cell_is_isolated(
    warehouse_of,
):
    rows = [fact(linkage=f"Fund {n}") for n in range(2000)] + [
        fact(linkage="Crowd")
    ] * 500
    totals = cell_totals(
        warehouse_of(facts_history=rows).facts().history, rows_per_task=50
    )
    tagged_df = totals.withColumn("task", F.spark_partition_id())
    partitions = dict(
        tagged_df.groupBy("task").agg(F.collect_list("linkage")).collect()
    ).values()
    assert max(map(len, partitions)) < 100 and ["Crowd"] in partitions


def test_compaction_shuffles_narrow_rows_once_before_aggregating(
    warehouse_of, monkeypatch
):
    warehouse = warehouse_of(facts_history=[fact(), fact(loan_year=2022)])
    plans = []
    monkeypatch.setattr(
        warehouse,
        "replace",
        lambda _, df, **kwargs: plans.append(get_executed_plan(df)),
    )
    compact_history(warehouse)
    _, before_shuffle = plans[0].split("\nExchange ")
    assert "district" not in before_shuffle.splitlines()[0]
    assert "Aggregate" not in before_shuffle
