"""Test the distributed algorithms against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from lendlens.operators.fitting import fit_margins
from lendlens.operators.graph import connected_components
from lendlens.operators.quantiles import weighted_quantiles
from lendlens.operators.series import fill_periods, running_totals
from lendlens.operators.spelling import fuzzy_join, one_edit_links
from tests.builders import make_df, settings_changed
from tests.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use multiple tasks, as they do at scale."""
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def find_component_roots(edges) -> list[tuple]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_fill_periods_fills_leading_interior_and_trailing_gaps(spark):
    df = make_df(
        spark,
        [("a", 7, 2), ("a", None, 4), (None, 1, 5)],
        "key string, n long, day int",
    )
    expected = [("a", 7 * (day == 2), day) for day in range(1, 6)]
    expected += [(None, int(day == 5), day) for day in range(1, 6)]
    assert_rows_equal(fill_periods(df, ["key"], "day", 1, 5), expected)


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    weights = {
        key: [rng.randint(-5, 9) for _ in range(n)]
        for key, n in [("hot", 400), ("b", 3)]
    }
    rows = [
        (key, -n, weight) for key in weights for n, weight in enumerate(weights[key])
    ]
    totals = [total for key in weights for total in accumulate(weights[key])]
    df = make_df(
        spark, rng.sample(rows, len(rows)), "key string, rank int, weight long"
    )
    result_df = running_totals(df, ["key"], F.desc("rank"), {"total": "weight"})
    assert_rows_equal(result_df, [(*row, total) for row, total in zip(rows, totals)])


def test_weighted_quantiles_are_exact_even_if_all_values_share_a_bin(spark):
    rng = random.Random(2)
    groups = {
        "wide": [(rng.lognormvariate(0, 5), rng.randint(1, 9)) for _ in range(300)],
        "narrow": [
            (5 + rng.randrange(50) * 1e-7, rng.randint(1, 9)) for _ in range(300)
        ],
        "on the edge": [(1.0, 1), (2.0, 4), (3.0, 4), (4.0, 1)],
        "single": [(0.25, 3)],
    }
    percentiles, expected = (1, 10, 50, 90, 100), []
    for key, pairs in groups.items():
        expanded_values = sorted(
            value for value, weight in pairs for _ in range(weight)
        )
        quantiles = [
            expanded_values[(len(expanded_values) * p - 1) // 100] for p in percentiles
        ]
        expected.append((key, len(expanded_values), *quantiles))
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    df = make_df(spark, rows, "key string, value double, weight long")
    result_df = weighted_quantiles(df, ["key"], "value", "weight", percentiles)
    assert sorted(result_df.collect()) == sorted(expected)


def test_connected_components_on_path_star_cycle_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    edges = [
        *zip(range(64), range(1, 65)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        *[(300, 301), (301, 300), (301, 302), (302, 300), (303, 303)],
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)),
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a long, b long")),
        find_component_roots(edges),
    )


def test_one_edit_links_match_brute_force_components(spark):
    rng = random.Random(4)
    texts = {"a", "b", "ab", "xy", "yx"}
    for length in range(3, 19):
        for position in range(length):
            text = "".join(rng.choices("abcdefgh", k=length))
            texts |= {
                text,
                text[:position] + rng.choice(["", "z", "zz"]) + text[position + 1 :],
            }
    texts = sorted(texts)
    df = make_df(spark, enumerate(texts), "id long, text string")
    edges = one_edit_links(df, "id", "text").collect()
    assert all(edit_distance(texts[a], texts[b]) == 1 for a, b in edges)
    expected_edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(texts), 2)
        if abs(len(x) - len(y)) <= 1 and edit_distance(x, y) == 1
    ]
    assert_rows_equal(find_component_roots(edges), find_component_roots(expected_edges))


def test_one_edit_links_detect_edits_anywhere_in_long_strings(spark):
    text = "".join(random.Random(5).choices("abc", k=30_000))
    texts = [
        text,
        text[1:],
        text + "z",
        text[:20_000] + "z" + text[20_001:],
        f"y{text[2:]}y",
    ]
    edges_df = one_edit_links(
        make_df(spark, enumerate(texts), "id long, text string"), "id", "text"
    )
    assert_rows_equal(
        find_component_roots(edges_df.collect()), [(1, 0), (2, 0), (3, 0)]
    )


def test_fuzzy_join_returns_all_pairs_within_max_distance(spark):
    rng = random.Random(6)
    texts, names = (
        {"".join(rng.choices("aé\U0001f3dd", k=rng.randrange(9))) for _ in range(90)}
        for _ in range(2)
    )
    pairs = [
        (text, name, edit_distance(text, name)) for text, name in product(texts, names)
    ]
    left_df = make_df(spark, zip(texts), "text string")
    right_df = make_df(spark, zip(names), "name string")
    assert_rows_equal(
        fuzzy_join(left_df, "text", right_df, "name", 2),
        [p for p in pairs if p[2] <= 2],
    )


@pytest.mark.parametrize(
    "sweeps, limits", [(1, {}), (7, {}), (3, {"broadcast_columns": 0})]
)
def test_fit_margins_matches_iterative_proportional_fitting(spark, sweeps, limits):
    rng = random.Random(7)
    cells = {
        cell: rng.randint(1, 50)
        for cell in rng.sample(list(product("abcdef", "wxyz")), 16)
    }
    margins = [{key: rng.randint(1, 90) for key in keys} for keys in ("abcdeg", "vwxy")]
    fitted = {
        (r, c): n for (r, c), n in cells.items() if r in margins[0] and c in margins[1]
    }
    for axis in [0, 1] * sweeps:
        sums = Counter()
        for cell, weight in fitted.items():
            sums[cell[axis]] += weight
        fitted = {
            c: w * margins[axis][c[axis]] / sums[c[axis]] for c, w in fitted.items()
        }

    result_df = fit_margins(
        make_df(
            spark,
            [(*cell, n) for cell, n in cells.items()],
            "r string, c string, n long",
        ),
        "n",
        make_df(spark, margins[0].items(), "r string, total long"),
        make_df(spark, margins[1].items(), "c string, total long"),
        sweeps,
        **limits,
    )
    assert_rows_equal(
        result_df, [(*cell, cells[cell], weight) for cell, weight in fitted.items()]
    )
