"""Test tables sampled from a few edge-case values, so every query sees nulls, ties and duplicates.

All data is synthetic, including the malformed numbers and response bodies.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from lendlens.plans.charts import ALL_CHARTS
from lendlens.tables import FACT_COLUMNS
from tests.builders import feed_fields, record, response

_LONG_NAME = "Union " + "of the far valleys " * 70

_VALUES = {
    "loan_year": [
        2017,
        2018,
        2019,
        2020,
        2021,
        2022,
        2022,
        2023,
        2023,
        2023,
        0,
        -1,
        2**31 - 1,
    ],
    "loan_month": [*range(14), 1, 2, 2**31 - 1],
    "province": ["North"] * 9
    + ["NORTH", "north ", " North", "Nord", "X", "É  le"]
    + ["É\N{NO-BREAK SPACE}le", "E\N{COMBINING ACUTE ACCENT} le"],
    "district": ["Hill"] * 6
    + ["Bay", "bay", "Ma'rang", "a,b", 'say "x"', "\U0001f3dd", "～"],
    "sector_group": ["trade", "trade", "Trade", "farming", "food"],
    "sector": ["stall", "rice", "rice ", "a=b/c"],
    "distributor": ["Lender", "lender", "Bank"],
    "linkage": ["Union"] * 4
    + ["union!", "Onion", "Onions", "Unio", "Guild", "a", "b", "ab", "***", "é"]
    + [_LONG_NAME, _LONG_NAME.replace("far", "fur", 1)],
    "gender": ["F", "F", "M", "M", "f", " "],
    "age_band": ["<20", "20-29", "60+"],
    "tenor_band": ["short", "long"],
    "contract_type": ["sharia", "conventional"],
    "scheme": ["group", "individual"],
    "financing_band": ["≤2.5m", "5m"],
    "borrowers": [1, 1, 1, 2, 3, 7, 40, 0, -1, -3],
    "disbursed": [
        Decimal(x) for x in ("1", "1", "2", "0", "-1", "0.01", "7.5", "90", "123456.78")
    ],
}

_MALFORMED = [
    {"loan_year": "2O23"},
    {"loan_year": "2147483648", "borrowers": "n/a"},
    {"loan_month": "+1"},
    {"loan_month": "1\n"},
    {"borrowers": "7.0"},
    {"borrowers": "\t7"},
    {"disbursed": "1.005"},
    {"disbursed": "1000000000000000000"},
    dict.fromkeys(FACT_COLUMNS),
]
_NONCANONICAL = [
    {"loan_month": " 02 "},
    {"borrowers": ""},
    {"disbursed": "  "},
    {"loan_year": "02023"},
]
_FAILED_BODIES = [
    None,
    "",
    "busy",
    '{"error":1}',
    '["no data"]',
    "[null]",
    '[{"tahun":"20',
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate edge-case rows for every declared table, keyed by table name."""
    rng = random.Random(seed)

    def sample_value(column: str):
        blanks = [None, ""] if isinstance(_VALUES[column][0], str) else [None]
        return rng.choice(blanks if rng.random() < 0.12 else _VALUES[column])

    def make_facts(count: int, **overrides) -> list[dict]:
        rows = [
            {name: sample_value(name) for name in FACT_COLUMNS} | overrides
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 8)

    def restate(rows: list[dict]) -> list[dict]:
        return [
            (
                row | {"borrowers": sample_value("borrowers")}
                if rng.random() < 0.2
                else row
            )
            for row in rows
            if rng.random() < 0.8
        ]

    def sample_amounts() -> list:
        return [sample_value("disbursed") for _ in range(3)]

    shared_facts = make_facts(
        4, scheme="pilot", province="Twin", loan_year=2032
    ) + make_facts(3, age_band="twin")
    max_amount_facts = make_facts(1, disbursed=Decimal("999999999999999999.99")) * 2
    district_chain = rng.sample("ABCDEFGHIJKLM", 13)
    local_facts = [
        row
        for n in range(12)
        for district in district_chain[n : n + (1 if n == 6 else 2)]
        for row in make_facts(
            3, linkage=f"Local {n * 37:03}", province="Far", district=district
        )
    ]
    cells = (
        make_facts(30, loan_year=2023)
        + make_facts(10, loan_year=2022)
        + make_facts(6)
        + max_amount_facts
    )
    cutoff_dates = [
        date(2022, 12, 30),
        date(2022, 12, 31),
        date(2023, 1, 31),
        date(2023, 4, 30),
    ]
    records = [
        record(day, **row)
        for day in (*cutoff_dates, date(2023, 5, 2))
        for row in restate(cells)
    ]
    records += [
        record(day, **overrides) for day in cutoff_dates for overrides in _NONCANONICAL
    ]
    for day in (date(2023, 3, 1), date(2023, 5, 2)):
        records += [record(day, **overrides) for overrides in _MALFORMED]

    def make_responses(day: int, bodies: list, year: int = 2023) -> list[dict]:
        start = datetime(2023, 5, day, 22)
        return [
            response(
                body,
                start.date(),
                request_year=year,
                received_at=start + timedelta(minutes=30 * rng.randrange(8)),
            )
            for body in bodies
        ]

    valid_bodies = [[feed_fields(**row) for row in restate(cells)] for _ in range(3)]
    unquoted_number_body = json.dumps([feed_fields(disbursed="@")], indent=2).replace(
        '"@"', "12345678901234567.89"
    )
    chart_keys = [
        (dim, sample_value(dim) or "", rng.choice(["all", "all", "2023", "1999"]))
        for dim in ALL_CHARTS * 7
    ]
    return {
        "facts_history": make_facts(900)
        + shared_facts
        + max_amount_facts
        + local_facts
        + cells[:5],
        "facts_current": make_facts(60) + shared_facts + cells,
        "feed_records": records,
        "feed_responses": [
            *make_responses(3, _FAILED_BODIES * 2),
            *make_responses(4, [*valid_bodies, *valid_bodies, "busy"]),
            *make_responses(
                5,
                [
                    *valid_bodies,
                    [],
                    unquoted_number_body,
                    [{"tahun": 2023, "extra": [1]}],
                ],
            ),
            *make_responses(5, valid_bodies[:1], year=2022),
            *make_responses(6, [[], " [ ] "]),
            *make_responses(
                7,
                [
                    valid_bodies[0],
                    [feed_fields(**overrides) for overrides in _MALFORMED],
                    [{}],
                ],
            ),
        ],
        "outstanding": [
            (
                *map(sample_value, ("linkage", "distributor", "province", "borrowers")),
                *sample_amounts(),
            )
            for _ in range(120)
        ],
        "coordinates": [
            ("North", 2.0, 1.0),
            ("North", 1.0, None),
            ("North", 1.0, 5.0),
            ("North", None, 0.0),
            ("NORTH ", 0.5, 0.5),
            ("é le", None, None),
            ("", 9.0, 9.0),
            (None, 8.0, 8.0),
            ("Nowhere", 3.0, 3.0),
        ],
        "targets": [
            ("borrowers", 1, 500),
            ("borrowers", None, 0),
            ("Borrowers", 2, 9000),
            ("disbursed", 3, None),
            ("disbursed", 3, 10),
            (None, 4, 4),
        ],
        "dashboard_summary": [
            (1, Decimal(2), 3, *sample_amounts(), datetime(2020, 1, 1)),
            (None,) * 7,
        ],
        "province_map": [
            (name, -1, -1, 7.0, 7.0) for name in ("North", "Nord", "", "Gone")
        ],
        "charts": [
            (*key, sample_value("borrowers"), sample_value("disbursed"), 1)
            for key in chart_keys
        ]
        + [("gender", "retired", "all", 5, Decimal(5), 5)] * 2,
        "job_flags": [
            ("ingest", "0"),
            ("headline", "1"),
            ("headline", "0"),
            ("charts", None),
            ("daily", "0"),
            ("export", "0"),
            (None, "1"),
        ],
    }
