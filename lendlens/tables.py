"""Table definitions and schemas for the dashboard.

Fact rows hold lending data pre-aggregated per *cell*, that is, per combination of the
fourteen dimension columns. Borrowers are therefore summed, never counted. A *linkage* is the
intermediary through which a lender (*distributor*) reaches borrowers.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
COUNT = LongType()
AMOUNT = DecimalType(20, 2)
AMOUNT_TOTAL = DecimalType(30, 2)


@dataclass(frozen=True)
class Table:
    """A table definition. A table with no declared schema does not exist until a job creates it.

    Partitions can be overwritten independently; `subfolders` only subdivide a partition's files.
    """

    name: str
    schema: StructType | None = None
    partition_by: str | None = None
    subfolders: tuple[str, ...] = ()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each fact column to its field name in the source feed.
FEED_KEYS = {
    "loan_year": "tahun",
    "loan_month": "bulan",
    "province": "provinsi",
    "district": "kabkota",
    "sector_group": "groupsektor",
    "sector": "sektor",
    "distributor": "penyalur",
    "linkage": "linkage",
    "gender": "jk",
    "age_band": "usia",
    "tenor_band": "tenor",
    "contract_type": "jenisakad",
    "scheme": "skema",
    "financing_band": "pembiayaan",
    "borrowers": "debitur",
    "disbursed": "penyaluran",
}

FACT_COLUMNS = tuple(FEED_KEYS)
MONTH_KEY = ("loan_year", "loan_month")
AREA_KEY = ("province", "district")
MEASURES = ("borrowers", "disbursed")
LABELS = tuple(name for name in FACT_COLUMNS if name not in MONTH_KEY + MEASURES)
CELL_KEY = MONTH_KEY + LABELS
BALANCES = (
    "active_borrowers",
    "outstanding_disbursed",
    "drawn",
    "outstanding_financing",
)

FACT_SCHEMA = _schema(
    loan_year=INT,
    loan_month=INT,
    **dict.fromkeys(LABELS, TEXT),
    borrowers=COUNT,
    disbursed=AMOUNT,
)

FACTS_HISTORY = Table("facts_history", FACT_SCHEMA, partition_by="loan_year")
FACTS_CURRENT = Table("facts_current", FACT_SCHEMA, partition_by="loan_year")
FACT_TABLES = (FACTS_HISTORY, FACTS_CURRENT)

FEED_RESPONSES = Table(
    "feed_responses",
    _schema(
        response_id=COUNT,
        cutoff_date=DateType(),
        request_year=INT,
        received_at=TimestampNTZType(),
        body=TEXT,
    ),
)
FEED_RECORDS = Table(
    "feed_records",
    _schema(
        record_id=COUNT,
        cutoff_date=DateType(),
        received_at=TimestampNTZType(),
        **dict.fromkeys(FEED_KEYS.values(), TEXT),
    ),
    partition_by="cutoff_date",
)
OUTSTANDING = Table(
    "outstanding",
    _schema(
        linkage=TEXT,
        distributor=TEXT,
        province=TEXT,
        active_borrowers=COUNT,
        outstanding_disbursed=AMOUNT,
        drawn=AMOUNT,
        outstanding_financing=AMOUNT,
    ),
)
COORDINATES = Table(
    "coordinates", _schema(name=TEXT, latitude=DoubleType(), longitude=DoubleType())
)

TARGETS = Table("targets", _schema(target_type=TEXT, achieved=COUNT, goal=COUNT))
SUMMARY = Table(
    "dashboard_summary",
    _schema(
        total_borrowers=COUNT,
        total_disbursed=AMOUNT_TOTAL,
        total_active_borrowers=COUNT,
        total_outstanding_disbursed=AMOUNT_TOTAL,
        total_financing=AMOUNT_TOTAL,
        total_repayment=AMOUNT_TOTAL,
        modified_at=TimestampNTZType(),
    ),
)
PROVINCE_MAP = Table(
    "province_map",
    _schema(
        province=TEXT,
        borrowers=COUNT,
        disbursed=AMOUNT_TOTAL,
        latitude=DoubleType(),
        longitude=DoubleType(),
    ),
)
CHARTS = Table(
    "charts",
    _schema(
        chart_type=TEXT,
        label=TEXT,
        scope=TEXT,
        borrowers=COUNT,
        disbursed=AMOUNT_TOTAL,
        share_pct=INT,
    ),
)
JOB_FLAGS = Table("job_flags", _schema(job_name=TEXT, status=TEXT))

SERVING_TABLES = (TARGETS, SUMMARY, PROVINCE_MAP, CHARTS)
DECLARED_TABLES = (
    *FACT_TABLES,
    FEED_RESPONSES,
    FEED_RECORDS,
    OUTSTANDING,
    COORDINATES,
    *SERVING_TABLES,
    JOB_FLAGS,
)
