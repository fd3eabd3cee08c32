"""Small test corpora. All texts in this directory are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that the operators use for their intermediate or output columns.
CLASHING_COLUMNS = (
    "candidates carried count finding group host ids kept key language matches node offset path "
    "piece rank row rule score sections set shard size spans start text_hash tokens toxic verdict"
).split()

_SYLLABLES = "an ba de el fi go hu in ja ko lu ma ne or pa qui ra so te ul".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    words = (
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  TWO spaces,\n\n\nthree lines\u00a0 \u2003 and 12,345.6 digits. ",
    "e\u0301 é İß ǅ Σ ΑΣ 中文。日本語 👩\u200d👩\u200d👧 \ufeff\ufffd \x00\x1c\x85\u2028 ▁ end",
    "before\n\n<|endoftext|> after  <|endoftext|><|startoftext|>'ll 'S",
    "x" * 20_000,
    generate_text(0, 30_000),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], doc_ids: Iterable = ()
) -> DataFrame:
    """Create a DataFrame of English documents, numbered from 0 unless `doc_ids` is given."""
    return table(spark, "documents", document_rows(texts, doc_ids))


def document_rows(texts: Iterable[str | None], doc_ids: Iterable = ()) -> list[tuple]:
    texts = list(texts)
    id_text_pairs = zip(list(doc_ids) or range(len(texts)), texts, strict=True)
    return [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in id_text_pairs
    ]


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows)).coalesce(3)


def write_corpus(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write each table as Parquet and return the directory path; omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def _to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
