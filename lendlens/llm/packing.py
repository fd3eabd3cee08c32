"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes its own partition and places pieces as they arrive, so there is no shuffle
and a task's state is limited to its open bins, regardless of input size.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm import arrays
from lendlens.llm.corpus import sanitized_text
from lendlens.llm.tokenizer import ChunkedTokenizer
from lendlens.llm.workers import share
from lendlens.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_SEQUENCES_PER_TASK = 2**32


class OpenBins:
    """Tracks up to `limit` open bins. Bit `n` of a bitset is set if some bin has `n` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = self._open = self._started = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fit bin, or a new one, and return its bin id and offset.

        If this exceeds the open-bin limit, the fullest bin is permanently closed.
        """
        if fit_mask := self._spaces >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > size:
            self._put(free_space - size, bin_id)
        if self._open > self._limit:
            self._take(_lowest_set_bit(self._spaces))
        return bin_id, self._capacity - free_space

    def _put(self, free_space: int, bin_id: int) -> None:
        self._by_space[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    open_bins: int = 1024,
    eos_token_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is tokenized and terminated with `eos_token_id`; a null or empty text yields only
    that token. Only documents longer than `capacity` are split, into full pieces and a remainder.
    `piece` is zero-based, `start` is its token offset in the document, and `ids` holds its `length`
    token ids as little-endian uint32 values. Pieces in a sequence are contiguous from offset 0.

    Every row is packed, including duplicates and rows with null ids. Within each batch of a few
    megabytes of text, pieces are placed longest first, with ties in input order. Ties between bins
    go to the most recently used. Sequence ids are unique but not consecutive. Empty input returns
    no rows.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    tokenizer = share(docs.sparkSession, ChunkedTokenizer(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in arrays.iter_sliced_batches(batches, "text"):
            ids, offsets = tokenizer.value.ids(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
            row_idx, piece_idx, lengths = _split_into_pieces(
                np.diff(offsets) + 1, capacity
            )
            order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(lengths), 2), np.int64)
            placements[order] = [
                bins.place(length) for length in lengths[order].tolist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": arrays.binary_array(
                        ids, arrays.lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                    "sequence_id": base_sequence_id + placements[:, 0],
                    "offset": placements[:, 1],
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its binary `ids`, and the `doc_ids` and `lengths` of its pieces.

    The pieces are materialized before the shuffle because a retried packing task may read its
    rows in a different order and produce different placements.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = (
        materialize(pieces).groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _split_into_pieces(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's document index, piece index and length, given the document sizes."""
    offsets = arrays.lengths_to_offsets(-(-sizes // capacity))
    row_idx = arrays.parent_row_indices(offsets)
    piece_idx = arrays.positions_in_row(offsets)
    return (
        row_idx,
        piece_idx,
        np.minimum(sizes[row_idx] - piece_idx * capacity, capacity),
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
