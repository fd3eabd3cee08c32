"""Text likelihood under a unigram subword model, marginalized over all segmentations.

The pieces come from a fixed SentencePiece vocabulary; only their weights are re-estimated on the
corpus. No piece spans two words, so a document's lattice is a chain of word lattices, and its log
probability is the sum of the word log probabilities plus that of the end-of-text token.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendlens.llm import arrays
from lendlens.llm.chunks import EncodingCache
from lendlens.llm.corpus import sanitized_text
from lendlens.llm.word_counts import END, tokens
from lendlens.llm.workers import share
from lendlens.session import shuffle_partitions

# In a lattice, each word is prefixed with a space and end-of-text is encoded as a newline.
_WORD_START, _TEXT_END = " ", "\n"
_WORD_START_IN_FILE = "\N{LOWER ONE EIGHTH BLOCK}"
# Lattices need about ten times as much memory per input byte as other text operations.
_LATTICE_BYTES = 2**18


class _Lattice(NamedTuple):
    """Lattices for a batch of words. Nodes are byte boundaries, numbered word by word."""

    first: np.ndarray
    last: np.ndarray
    word: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray


@dataclass(frozen=True)
class SubwordModel:
    """UTF-8 subword pieces, including every single byte, and their natural log probabilities."""

    pieces: list[bytes]
    log_weights: np.ndarray

    @classmethod
    def load(cls, path: str) -> "SubwordModel":
        """Load pieces and initial weights from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers (negated merge ranks) and are
        converted to weights using Zipf's law. Bytes missing from the vocabulary get the minimum
        weight, so every text has a segmentation.
        """
        sp = SentencePieceProcessor(model_file=path)
        reserved_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in reserved_checks)
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        if np.all(scores == np.round(scores)):
            scores = -np.log(1 + np.minimum(-scores, len(ids)))
        pieces = (
            sp.id_to_piece(i).replace(_WORD_START_IN_FILE, _WORD_START) for i in ids
        )
        weights = {bytes([byte]): scores.min() for byte in range(256)}
        weights |= zip(map(str.encode, pieces), scores)
        log_weights = np.array(list(weights.values()))
        return cls(list(weights), log_weights - np.logaddexp.reduce(log_weights))

    def log10_probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the marginal log10 probability of each text."""
        words = tokens(texts)
        log_probabilities, _ = self._memo.expand(words)
        return pa.array(arrays.row_sums(log_probabilities, words.bounds) / np.log(10))

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighting each word by its count."""
        piece_counts = np.zeros(len(self.pieces))
        for rows in arrays.iter_slices(words, _LATTICE_BYTES):
            lattice = self._lattice(words[rows])
            alpha = self._forward(lattice)
            beta = self._backward(lattice)
            log_context = alpha[lattice.source] + beta[lattice.target]
            log_posterior = (
                log_context
                + self.log_weights[lattice.piece]
                - alpha[lattice.last][lattice.word]
            )
            edge_counts = np.exp(log_posterior) * counts[rows][lattice.word]
            piece_counts += np.bincount(lattice.piece, edge_counts, len(piece_counts))
        return piece_counts

    @cached_property
    def _memo(self) -> EncodingCache:
        return EncodingCache(self._score_words, "f8")

    def _score_words(self, words: list[str]) -> Iterator[bytes]:
        words = pa.array(words, pa.string())
        for rows in arrays.iter_slices(words, _LATTICE_BYTES):
            lattice = self._lattice(words[rows])
            yield from self._forward(lattice)[lattice.last].view("V8").tolist()

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted `256 * parent + byte` keys of non-root nodes, and each node's piece id or -1."""
        prefixes = {
            piece[:size] for piece in self.pieces for size in range(len(piece) + 1)
        }
        nodes = {
            prefix: i
            for i, prefix in enumerate(sorted(prefixes, key=lambda s: (len(s), s)))
        }
        node_to_piece = np.full(len(nodes), -1)
        node_to_piece[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return (
            np.array([256 * nodes[p[:-1]] + p[-1] for p in nodes if p]),
            node_to_piece,
        )

    def _lattice(self, words: pa.Array) -> _Lattice:
        """Build the word lattices by traversing the trie from all byte offsets at once."""
        prefixed = pc.binary_replace_slice(words, 0, 0, _WORD_START)
        data, offsets = arrays.raw_bytes(
            pc.if_else(pc.equal(words, END), _TEXT_END, prefixed)
        )
        transitions, node_to_piece = self._trie
        byte_to_word = arrays.parent_row_indices(offsets)
        start = end = np.arange(len(data))
        node = np.zeros_like(start)
        edges = [np.empty((3, 0), np.int64)]
        while len(start):
            key = 256 * node + data[end]
            node = np.searchsorted(transitions, key, "right")
            end = end + 1
            found = transitions[node - 1] == key
            is_piece = found & (node_to_piece[node] >= 0)
            edges.append(
                np.stack(
                    [start[is_piece], end[is_piece], node_to_piece[node[is_piece]]]
                )
            )
            active = found & (end < offsets[byte_to_word[start] + 1])
            start = start[active]
            end = end[active]
            node = node[active]
        start, end, piece = np.concatenate(edges, axis=1)
        word = byte_to_word[start]
        word_indices = np.arange(len(words))
        first = offsets[:-1] + word_indices
        last = offsets[1:] + word_indices
        return _Lattice(first, last, word, start + word, end + word, piece)

    def _forward(self, lattice: _Lattice) -> np.ndarray:
        return self._path_sums(lattice, lattice.first, lattice.source, lattice.target)

    def _backward(self, lattice: _Lattice) -> np.ndarray:
        return self._path_sums(lattice, lattice.last, lattice.target, lattice.source)

    def _path_sums(
        self,
        lattice: _Lattice,
        origins: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total path weight from its word's origin."""
        log_sums = np.zeros(lattice.last.max(initial=0) + 1)
        depth = np.abs(target - origins[lattice.word])
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        source, target = source[order], target[order]
        log_weights = self.log_weights[lattice.piece[order]]
        log_sums[target] = -np.inf
        level_offsets = arrays.lengths_to_offsets(np.bincount(depth)).tolist()
        for edges in map(slice, level_offsets, level_offsets[1:]):
            np.logaddexp.at(
                log_sums, target[edges], log_sums[source[edges]] + log_weights[edges]
            )
        return log_sums


def fit_weights(
    model: SubwordModel,
    counts: DataFrame,
    num_iterations: int = 2,
    prior_strength: float = 1000.0,
) -> SubwordModel:
    """Re-estimate piece weights from `count_words` output using expectation-maximization.

    The initial weights act as a prior with a total pseudocount of `prior_strength`, so no piece
    gets zero probability and an empty corpus leaves the weights unchanged. Each iteration collects
    one value per piece to the driver.
    """
    prior = prior_strength * np.exp(model.log_weights)
    word_counts = counts.repartition(shuffle_partitions(counts.sparkSession), "word")
    for _ in range(num_iterations):
        piece_counts = prior + _compute_expected_counts(model, word_counts)
        model = replace(model, log_weights=np.log(piece_counts / piece_counts.sum()))
    return model


def lattice_score(spark: SparkSession, model: SubwordModel) -> Column:
    """Return the log10 probability of `text`, including the end-of-text token; always negative.

    A-Z are lowercased and all whitespace is treated alike. A null or empty text is scored as just
    the end-of-text token. Rows are scored independently, without a shuffle.
    """
    shared_model = share(spark, model)

    @F.arrow_udf("double")
    def marginal_log10(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(shared_model.value.log10_probabilities, texts)

    return marginal_log10(sanitized_text())


def _compute_expected_counts(model: SubwordModel, word_counts: DataFrame) -> np.ndarray:
    shared_model = share(word_counts.sparkSession, model)

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared_model.value.pieces))
        for batch in batches:
            counts += shared_model.value.expected_uses(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        word_counts.mapInArrow(e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_counts = np.zeros(len(model.pieces))
    for piece, total in totals.collect():
        piece_counts[piece] = total
    return piece_counts
