"""Test small-group suppression and CSV output for the open-data release."""

from pathlib import Path

from lendlens.jobs.release import (
    RELEASE_NAME,
    publish_release,
    read_release,
    suppress_small_groups,
)
from lendlens.tables import FACTS_CURRENT
from tests.builders import fact, make_df
from tests.compare import assert_rows_equal


def test_single_small_group_triggers_secondary_suppression_of_next_smallest(spark):
    districts = {
        "one small": {"a": (9, "small"), "c": (10, "shown"), "b": (10, "cover")},
        "two small": {"a": (9, "small"), "b": (1, "small"), "c": (10, "shown")},
        "none small": {"a": (10, "shown"), "b": (11, "shown")},
        "alone": {"a": (3, "small")},
    }
    cases = [
        (name, *label) for name, labels in districts.items() for label in labels.items()
    ]
    rows = [
        fact(district=name, gender=label, borrowers=n) for name, label, (n, _) in cases
    ]
    release_df = suppress_small_groups(make_df(spark, rows)).filter(
        "chart_type = 'gender'"
    )
    assert_rows_equal(
        release_df.select("district", "label", "status", "borrowers"),
        [
            (*key, status, n if status == "shown" else None)
            for *key, (n, status) in cases
        ],
    )


def test_release_preserves_labels_omits_suppressed_values_and_overwrites_previous(
    warehouse_of,
):
    labels = [
        " a ",
        'b,"c"',
        "d\\",
        "e\nf",
        "g\r\nh",
        "i\r",
        "é😀",
        '""',
        "",
        "null",
        "#",
    ]
    rows = [fact(district=label, borrowers=10) for label in labels]
    warehouse = warehouse_of(
        facts_history=[*rows, fact(disbursed=987654)], facts_current=[fact()]
    )
    publish_release(warehouse)
    warehouse.replace(FACTS_CURRENT, make_df(warehouse.spark, []))
    publish_release(warehouse)
    genders_df = read_release(warehouse).filter("chart_type = 'gender'")
    assert_rows_equal(
        genders_df.select("district"), [(label,) for label in [*labels, "Hill"]]
    )
    csv_contents = [
        path.read_text()
        for path in Path(warehouse.root.path(RELEASE_NAME)).glob("*.csv")
    ]
    assert csv_contents and all(
        text.startswith('"loan_year",') and "987" not in text for text in csv_contents
    )
