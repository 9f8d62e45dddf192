"""Tokenization helpers for column expressions and for flat arrays within a task. ASCII whitespace delimits words."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 * 1024 * 1024


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.bounds[row_indices], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which holds one integer per value."""
        prefix_sums = np.cumulative_sum(weights, include_initial=True)
        return prefix_sums[self.bounds[1:]] - prefix_sums[self.bounds[:-1]]

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values) + 1, bool)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[self.bounds] = True
        return Ragged(values, self.bounds).where(is_new[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``chunk_bytes`` to bound intermediate array sizes.

    Unused Arrow memory is released to the OS after each chunk, because the worker stays alive during later tasks.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize texts, returning the vocabulary and each text's indices into it. Null texts are treated as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    words = Ragged.of_sizes(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    empty_index = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        words if empty_index < 0 else words.where(words.values != empty_index)
    )


class WordEncoder:
    """Encode each word in a batch of texts as a list of numbers, caching the encoding per word.

    ``code`` maps an array of words to an array of lists. The cache is reset once it exceeds ``capacity`` words.
    """

    def __init__(
        self, code: Callable[[pa.Array], pa.ListArray], capacity: int = 2_000_000
    ):
        self._code, self._capacity = code, capacity
        self._words = self._lists = None

    def _lists_of(self, vocabulary: pa.Array) -> pa.ListArray:
        if self._words is None or len(self._words) > self._capacity:
            self._words, self._lists = vocabulary, self._code(vocabulary)
            return self._lists
        # This argument order builds the hash table from the chunk's small vocabulary rather than the large cache.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = vocabulary.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._lists = pa.concat_arrays([self._lists, self._code(new_words)])
        return self._lists.take(cache_indices)

    def __call__(self, texts: pa.Array) -> Ragged:
        vocabulary, words = split_words(texts)
        encodings = self._lists_of(vocabulary).take(words.values)
        return Ragged(
            encodings.values.to_numpy(),
            encodings.offsets.to_numpy()[words.bounds].astype(np.int64),
        )
