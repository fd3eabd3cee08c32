"""Prefix filtering with token-combination signatures: similar sets always share a signature.

The scheme follows Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are
sorted by ascending frequency. A rare token is a signature by itself. A frequent token would
generate too many candidate pairs, so its frequency class is hashed into *groups*, and a signature
is any k tokens from one group: pairs, or triples for the most frequent class.

Two sets without a common signature share at most k - 1 tokens per group, so each additional token
in a group is a *mismatch*: a token the other set lacks. A prefix is extended until it has more
mismatches than the threshold allows. The mismatch count before each signature also bounds the size
of any set first matched on that signature, which generalizes the positional filter of PPJoin.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter that combines tokens in pairs above frequency `rare`, triples above `common`.

    The two frequency thresholds affect the number of candidates, never the result.
    """

    similarity_pct: int = 80
    rare: int = 16
    common: int = 1024

    def __post_init__(self):
        if not 0 < self.similarity_pct <= 100:
            raise ValueError("similarity_pct must be from 1 to 100")

    def links(self, overlap: int, size: int, other_size: int) -> bool:
        """Return whether two sets sharing `overlap` tokens meet the Jaccard threshold."""
        return 100 * overlap >= self.similarity_pct * (size + other_size - overlap)

    def signatures(
        self, size: int, tokens: list[int], frequencies: list[int]
    ) -> dict[int, int]:
        """Map each of a set's signatures to its *cap*, the maximum size of a set it can match.

        `tokens` are those that also occur in other sets, sorted by frequency and then by value. Two
        similar sets share a signature for which each set's size is within the other's cap.
        """
        size_caps: dict[int, int] = {}
        # A pair is matched using the smaller set's grouping, which depends only on that set's size.
        min_size = self._least_overlap(size)
        for bits in range(min_size.bit_length(), size.bit_length() + 1):
            num_groups = self._groups(2 ** (bits - 1))
            for signature, mismatches in self._walk(
                size, tokens, frequencies, num_groups
            ):
                cap = (size - mismatches) * (
                    100 + self.similarity_pct
                ) // self.similarity_pct - size
                size_caps[signature] = max(cap, size_caps.get(signature, 0))
        return size_caps

    def _walk(
        self, size: int, tokens: list[int], frequencies: list[int], num_groups: int
    ) -> Iterator[tuple[int, int]]:
        """Yield each signature in the extended prefix with the number of mismatches before it."""
        max_mismatches = size - self._least_overlap(size)
        mismatches = size - len(tokens)
        tokens_by_group: dict[tuple[int, int], list[int]] = defaultdict(list)
        for token, frequency in zip(tokens, frequencies):
            if mismatches > max_mismatches:
                return
            num_extra = (
                (frequency > self.rare) + (frequency > self.common) if num_groups else 0
            )
            group = tokens_by_group[num_extra, token % num_groups] if num_extra else []
            for combination in combinations(group, num_extra):
                yield sum(combination, token) % 2**63, mismatches
            mismatches += len(group) >= num_extra
            group.append(token)

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.similarity_pct // 100)

    def _groups(self, size: int) -> int:
        """Return the group count per frequency class, or 0 if the set is too small to combine.

        Each group gets about three prefix tokens. A pair group and a triple group together hold
        three tokens that are not mismatches. The total of those must stay below the minimum
        overlap, or the prefix could extend past the end of the set.
        """
        min_overlap = self._least_overlap(size)
        return min((size - min_overlap) // 2 + 1, (min_overlap - 1) // 3)
