"""A Bloom filter cascade: exact membership over a known universe, as a column expression.

Level 0 stores the member keys. Level 1 stores level 0's false positives among the other keys in the
universe, level 2 stores level 1's false positives among the members, and so on until a level has no
false positives. Based on Larisch et al., "CRLite" (2017).

The cascade uses about 1.44 * log2(universe / members) bits per member, so its size scales with the
member set rather than the corpus: 30 MB for ten million keys out of a trillion.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.sources.scratch import materialize

MAX_LEVEL_BYTES = 64 * 2**20

# Each level costs a Spark job, so keep the false positive rate low to limit the number of levels.
_MIN_HASHES = 4


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter of `bits` bits in 64-bit `words`, with hash functions seeded by `depth`."""

    depth: int
    bits: int
    hashes: int
    words: tuple[int, ...] = ()

    def positions(self, key: Column) -> list[Column]:
        """Return the bit positions that a key hashes to."""
        seeded = F.xxhash64(F.lit(self.depth), key)
        return [
            F.pmod(F.xxhash64(seeded, F.lit(n)), F.lit(self.bits))
            for n in range(self.hashes)
        ]

    def accepts(self, key: Column) -> Column:
        """Return true for every inserted key, with occasional false positives."""
        # Spark constant-folds this into one array literal; a list would be sent element by element.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<long>")
        return F.forall(
            F.array(*self.positions(key)),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels ordered by depth. A cascade with no levels contains no keys."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test membership: exact within the universe, with rare false positives outside it."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            is_member = F.when(level.accepts(key), is_member).otherwise(
                level.depth % 2 == 1
            )
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that distinguishes the `key`s in `members` from the rest of `universe`.

    Nulls and duplicates are ignored. The universe is scanned twice, to size level 0 and to probe
    it. Only keys that pass level 0 are shuffled, and only filter bits are collected. Raises
    `ValueError` if a level would exceed `MAX_LEVEL_BYTES`.
    """
    members = materialize(members.select("key").dropna().distinct())
    universe = universe.select("key").dropna()
    build_keys, probe_keys = members, universe
    n_build = members.count()
    n_probe = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = []
    while n_build:
        levels.append(_build_level(len(levels), build_keys, n_build, n_probe))
        false_positives = materialize(
            _exclude_keys(
                probe_keys.filter(levels[-1].accepts(F.col("key"))), build_keys
            )
        )
        build_keys, probe_keys = false_positives, build_keys
        n_build, n_probe = false_positives.count(), n_build
    return BloomCascade(tuple(levels))


def _build_level(depth: int, keys: DataFrame, n_keys: int, n_probe: int) -> BloomLevel:
    """Build a filter sized for about `n_keys` or fewer false positives among `n_probe` keys."""
    n_hashes = max(math.ceil(math.log2(max(n_probe, 1) / n_keys)), _MIN_HASHES)
    level = BloomLevel(depth, math.ceil(n_keys * n_hashes / math.log(2)), n_hashes)
    if level.bits > 8 * MAX_LEVEL_BYTES:
        raise ValueError(
            f"{n_keys} keys need a filter of more than {MAX_LEVEL_BYTES} bytes"
        )
    nonzero_words = (
        keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")))
    )
    words = [0] * (level.bits // 64 + 1)
    for word_idx, word in nonzero_words.toLocalIterator():
        words[word_idx] = word
    return BloomLevel(depth, level.bits, n_hashes, tuple(words))


def _exclude_keys(keys: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the distinct keys not in `excluded`, using a single aggregation."""
    flagged = keys.withColumn("out", F.lit(False)).unionByName(
        excluded.withColumn("out", F.lit(True))
    )
    return (
        flagged.groupBy("key")
        .agg(F.max("out").alias("out"))
        .filter(~F.col("out"))
        .select("key")
    )
