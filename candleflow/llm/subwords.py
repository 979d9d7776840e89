"""Represent texts as bags of hashed subwords: each word and its character n-grams."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candleflow.llm.batches import lengths_to_offsets

BUCKET_BITS = 22
NUM_BUCKETS = 1 << BUCKET_BITS
SHORTEST, LONGEST = 3, 6

# An odd constant (the golden ratio in 64 bits) for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SubwordBags:
    """Hashed subword features for a batch of texts, computed once per distinct word.

    Words are split on whitespace, lowercased, stripped of surrounding punctuation and wrapped in
    the boundary markers ``<`` and ``>``, which distinguish prefix and suffix n-grams.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        raw_words = word_lists.flatten().dictionary_encode()
        normalized = pc.utf8_trim(
            pc.utf8_lower(raw_words.dictionary), string.punctuation
        )
        words = normalized.dictionary_encode()
        self._words = words.indices.to_numpy()[raw_words.indices.to_numpy()]
        self._texts = pc.list_parent_indices(word_lists).to_numpy()
        self._shape = len(texts), len(words.dictionary)
        self._owners, self._buckets = _hash_subwords(words.dictionary)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's subwords, giving 0 if it has none."""
        return self._totals(values[self._buckets]) / np.maximum(self._totals(None), 1)

    def each(self) -> Iterator[np.ndarray]:
        """Yield the bucket indices of each text's subwords."""
        buckets_by_word = self._buckets[np.argsort(self._owners, kind="stable")]
        offsets = lengths_to_offsets(
            np.bincount(self._owners, minlength=self._shape[1])
        )
        bucket_lists = pa.LargeListArray.from_arrays(offsets, buckets_by_word)
        for start, stop in pairwise(
            np.searchsorted(self._texts, range(self._shape[0] + 1))
        ):
            yield bucket_lists.take(self._words[start:stop]).flatten().to_numpy()

    def _totals(self, values: np.ndarray | None) -> np.ndarray:
        word_totals = np.bincount(self._owners, values, self._shape[1])
        return np.bincount(self._texts, word_totals[self._words], self._shape[0])


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and hash bucket of every subword of ``words``."""
    marked_text = "".join(f"<{word}>" for word in words.to_pylist())
    code_points = np.frombuffer(marked_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    lengths = pc.utf8_length(words).to_numpy() + 2
    char_to_word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    word_indices, hashes = [], []
    rolling_hash = code_points * _HASH_MULTIPLIER
    for n in range(2, LONGEST + 1):
        rolling_hash = (rolling_hash[:-1] ^ code_points[n - 1 :]) * _HASH_MULTIPLIER
        if n >= SHORTEST:
            within_word = np.flatnonzero(
                char_to_word[: len(rolling_hash)] == char_to_word[n - 1 :]
            )
            word_indices.append(char_to_word[within_word])
            hashes.append(rolling_hash[within_word])
    # A short word is already one of its own n-grams. For a longer word, derive the whole-word hash
    # from the sum of its longest n-grams' hashes.
    long_words, starts, counts = np.unique(
        word_indices[-1], return_index=True, return_counts=True
    )
    word_indices.append(long_words[counts > 1])
    hashes.append((np.add.reduceat(hashes[-1], starts) * _HASH_MULTIPLIER)[counts > 1])
    buckets = np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate(word_indices), buckets.view(np.int64)
