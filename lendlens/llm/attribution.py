"""Token counts per section or field, computed by tokenizing each whole document once.

Tokenizing sections separately would change the tokens at every boundary, so the counts would not
sum to the document total. Instead, each token's character span is joined to the sections it
overlaps. Both are sorted by offset, so this is a merge join within the task and needs no shuffle.

A *layout* is an array of `(name, length)`: consecutive sections, measured in code points.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm import arrays
from lendlens.llm.corpus import sanitized_text
from lendlens.llm.tokenizer import ChunkedTokenizer
from lendlens.llm.workers import share

AttributionRule = Literal["majority", "first", "last"]

# Patterns whose matches cover a text without gaps. A sentence includes its trailing whitespace.
LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
SENTENCE_PATTERN = r"(?!\z)(?:[^.!?\n]++|[.!?]++(?!\s))*+[.!?]*+\s*+"

_TOKEN_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long,"
    " n_tokens long, n_crossing long, token_share double"
)
# Each token needs several 64-bit offsets, so use smaller slices than when encoding to ids.
_SLICE_BYTES = arrays.SLICE_BYTES // 4


def pattern_layout(pattern: str, name: str) -> Column:
    """Build a layout with one section called `name` per match. The matches must cover `text`."""
    parts = F.regexp_extract_all(sanitized_text(), F.lit(pattern), 0)
    return F.transform(parts, lambda part: _section_struct(name, part))


def field_token_counts(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n\n",
    rule: AttributionRule = "majority",
) -> DataFrame:
    """Concatenate `fields` and return `section_token_counts` with one section per field.

    Null fields are treated as empty, and each separator belongs to the preceding field.
    """
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    parts = [*(F.concat(value, F.lit(separator)) for value in values[:-1]), values[-1]]
    layout = F.array(*map(_section_struct, fields, parts))
    docs = df.select("doc_id", F.concat(*parts).alias("text"), layout.alias("layout"))
    return section_token_counts(docs, F.col("layout"), tokenizer_path, rule)


def section_token_counts(
    docs: DataFrame,
    layout: Column,
    tokenizer_path: str,
    rule: AttributionRule = "majority",
) -> DataFrame:
    """Return `doc_id`, `section` (zero-based), `name`, `start`, `end` and counts per section.

    `n_tokens` sums to the document's token count. Depending on `rule`, a token that crosses a
    boundary is assigned to the section with the `majority` of its characters (the earlier one on a
    tie), or to the `first` or `last` one it overlaps. `n_crossing` counts such tokens in every
    section they overlap, and `token_share` prorates each token by character overlap.

    Sections are clipped to the text, and null or negative lengths count as 0. Text beyond the
    layout becomes a final unnamed section, which is also the only row for a document with no
    layout. Null text is treated as empty, duplicate rows are each counted, and empty input
    returns no rows.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {get_args(AttributionRule)}")
    tokenizer = share(docs.sparkSession, ChunkedTokenizer(tokenizer_path))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_sliced_batches(batches, "text", _SLICE_BYTES):
            yield _attribute_tokens(batch, tokenizer.value, rule)

    columns = (
        F.col("doc_id").cast("long"),
        layout.alias("layout"),
        sanitized_text().alias("text"),
    )
    return docs.select(*columns).mapInArrow(count_tokens, _TOKEN_COUNTS_SCHEMA)


def _section_struct(name: str, content: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.length(content).alias("length"))


def _attribute_tokens(
    docs: pa.RecordBatch, tokenizer: ChunkedTokenizer, rule: AttributionRule
) -> pa.RecordBatch:
    text_bounds = arrays.lengths_to_offsets(pc.utf8_length(docs["text"]).to_numpy())
    names, edges, bounds = _compute_section_boundaries(docs["layout"], text_bounds)
    row_idx = arrays.parent_row_indices(bounds)
    sections = {
        "doc_id": docs["doc_id"].take(row_idx),
        "section": arrays.positions_in_row(bounds).astype(np.int32),
        "name": names,
        "start": edges[:-1] - text_bounds[row_idx],
        "end": edges[1:] - text_bounds[row_idx],
    }
    return pa.record_batch(
        sections | _count_spans(*tokenizer.spans(docs["text"]), edges, rule)
    )


def _compute_section_boundaries(
    layouts: pa.Array, text_bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return section names, edges in the concatenated texts, and section offsets per text."""
    sections = layouts.flatten()
    bounds = arrays.list_offsets(layouts)
    row_idx = arrays.parent_row_indices(bounds)
    cum_lengths = arrays.lengths_to_offsets(
        pc.struct_field(sections, "length").fill_null(0).to_numpy().clip(0)
    )
    ends = np.minimum(
        text_bounds[row_idx] + cum_lengths[1:] - cum_lengths[bounds[row_idx]],
        text_bounds[row_idx + 1],
    )
    has_remainder = (np.diff(cum_lengths[bounds]) < np.diff(text_bounds)) | (
        np.diff(bounds) == 0
    )
    remainder_idx = bounds[1:][has_remainder]
    edges = np.concatenate(
        [[0], np.insert(ends, remainder_idx, text_bounds[1:][has_remainder])]
    )
    source_idx = np.insert(np.arange(len(sections)), remainder_idx, -1)
    names = pc.struct_field(sections, "name").take(
        pa.array(source_idx, mask=source_idx < 0)
    )
    return names, edges, bounds + arrays.lengths_to_offsets(has_remainder)


def _count_spans(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: AttributionRule
) -> dict[str, np.ndarray]:
    """Join token spans to the sections between `edges`, and count per section."""
    count = partial(np.bincount, minlength=len(edges) - 1)
    starts = np.minimum(starts, ends - 1).clip(0)
    first_section = np.searchsorted(edges, starts, "right") - 1
    is_crossing = ends > edges[first_section + 1]
    n_contained = count(first_section[~is_crossing])

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_section = first_section[is_crossing]
    overlap_bounds = arrays.lengths_to_offsets(
        np.searchsorted(edges, ends) - first_section
    )
    token_idx = arrays.parent_row_indices(overlap_bounds)
    section_idx = first_section[token_idx] + arrays.positions_in_row(overlap_bounds)
    starts, ends = starts[token_idx], ends[token_idx]
    overlap = np.minimum(ends, edges[section_idx + 1]) - np.maximum(
        starts, edges[section_idx]
    )
    sort_key = {"majority": -overlap, "first": section_idx, "last": -section_idx}[rule]
    assigned_sections = section_idx[
        np.lexsort((sort_key, token_idx))[overlap_bounds[:-1]]
    ]
    return {
        "n_tokens": n_contained + count(assigned_sections),
        "n_crossing": count(section_idx[overlap > 0]),
        "token_share": n_contained.astype(float)
        + count(section_idx, overlap / (ends - starts)),
    }
