"""Word shingle sets, their MinHash signatures, and their exact intersection sizes."""

from dataclasses import dataclass
from fractions import Fraction
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

from candleflow.llm.batches import lengths_to_offsets

# An odd constant (the golden ratio in 64 bits) used to combine word hashes into a shingle hash.
_FOLD = np.uint64(0x9E3779B97F4A7C15)
_HASHED_AT_ONCE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``threshold``. ``coordinates`` is the signature length. ``miss_rate`` bounds the
    false negative rate: the probability that a pair exactly at the threshold has too few collisions
    to become a candidate. It falls steeply for more similar pairs.
    """

    words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "words must be positive; threshold and miss_rate are shares above 0"
            )
        if not self.least_collisions():
            raise ValueError("this threshold and miss rate need more coordinates")

    def least_collisions(self) -> int:
        """Return the collisions required of a candidate pair, as many as ``miss_rate`` allows."""
        n = self.coordinates
        p = self.threshold
        miss_probability = 0.0
        for collisions in range(n):
            miss_probability += (
                comb(n, collisions) * p**collisions * (1 - p) ** (n - collisions)
            )
            if miss_probability > self.miss_rate:
                return collisions
        return n

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def salts(self) -> np.ndarray:
        """Return one pseudorandom odd salt per signature coordinate."""
        hashes = [
            xxh3_64_intdigest(b"%d" % i, self.seed) for i in range(self.coordinates)
        ]
        return np.array(hashes, np.uint64) | np.uint64(1)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a UTF-8 text's distinct shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    yields one shingle, and a text without words yields none.
    """
    hashes = np.fromiter(
        map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    count = max(len(hashes) - words, 0) + 1
    shingles = hashes[:count]
    for i in range(1, min(words, len(hashes))):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * _FOLD + hashes[
            i : i + count
        ]
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def signature(shingles: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    Each 64-bit value combines a coordinate's salt with the shingle that minimizes its hash. The
    minimum hash itself has too few significant bits: among billions of documents it would collide
    by chance. An empty set has an empty signature.
    """
    if not len(shingles):
        return np.empty(0, np.int64)
    multipliers = salts.astype(np.uint32)[:, None]

    def select_min_shingles(batch: np.ndarray) -> np.ndarray:
        return batch[(multipliers * batch.astype(np.uint32)).argmin(axis=1)]

    min_shingles = select_min_shingles(shingles[:_HASHED_AT_ONCE])
    for start in range(_HASHED_AT_ONCE, len(shingles), _HASHED_AT_ONCE):
        min_shingles = select_min_shingles(
            np.append(np.sort(min_shingles), shingles[start : start + _HASHED_AT_ONCE])
        )
    return (min_shingles ^ salts).view(np.int64)


class IntersectionCounter:
    """Computes exact intersection sizes using bitsets of the shingles found in multiple sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        _, first_indices, inverse, counts = np.unique(
            np.concatenate(sets),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        # Assigning bits by first occurrence packs similar sets into few machine words.
        is_first_shared = np.zeros(len(inverse), bool)
        is_first_shared[first_indices[counts > 1]] = True
        bit_positions = lengths_to_offsets(is_first_shared)
        is_shared = counts[inverse] > 1
        row = np.repeat(np.arange(len(sets)), self.sizes)[is_shared]
        word, bit = np.divmod(bit_positions[first_indices[inverse[is_shared]]], 64)
        self._bits = np.zeros((len(sets), bit_positions[-1] // 64 + 1), np.uint64)
        np.add.at(self._bits, (row, word), np.uint64(1) << bit.astype(np.uint64))

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """Count the shingles that the set at index ``one`` shares with each of ``others``."""
        word_indices = np.flatnonzero(self._bits[one])
        intersection = (
            self._bits[others[:, None], word_indices] & self._bits[one, word_indices]
        )
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
