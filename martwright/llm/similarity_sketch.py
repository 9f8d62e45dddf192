"""Build word shingle sets and their similarity sketches for a batch of texts.

Based on Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match in a coordinate with
probability equal to the Jaccard similarity of their sets, and the match count obeys the same Chernoff bounds as
independent MinHashes. However, a sketch of size t for n shingles takes about n + t log t steps instead of n * t.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.words import Ragged, concat_ranges, split_words

_EMPTY = np.iinfo(np.uint64).max
_DRAW_BITS = 48
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def hash_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded bijective hash to unsigned 64-bit integers."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero-pad each text so that shingles do not cross document boundaries.
    starts = words.bounds + width * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = word_hashes[words.values]
    shingle_hashes = padded
    for offset in range(1, width):
        shingle_hashes = hash_uint64(shingle_hashes[:-1]) + padded[offset:]
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Ragged.of_sizes(
        shingle_hashes[concat_ranges(starts[:-1], counts)], counts
    ).distinct()


def compute_sketches(shingle_sets: Ragged, sketch_size: int) -> np.ndarray:
    """Return one row of ``sketch_size`` values per set.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the first round that
    fills it. A set is done once all its bins are filled. After ``sketch_size`` random rounds, each further round maps
    all elements to a single bin, so even a one-element set fills every bin.
    """
    bins = np.full((len(shingle_sets.sizes), sketch_size), _EMPTY)
    unfilled = np.flatnonzero(shingle_sets.sizes)
    for round_idx in range(2 * sketch_size):
        if not len(unfilled):
            break
        elements = shingle_sets.take(unfilled)
        hashes = hash_uint64(elements.values, round_idx)
        if round_idx < sketch_size:
            bin_idx = ((hashes >> _DRAW_BITS) * sketch_size >> 64 - _DRAW_BITS).view(
                np.int64
            )
        else:
            bin_idx = round_idx - sketch_size
        values = hashes & (2**_DRAW_BITS - 1) | (round_idx << _DRAW_BITS)
        np.minimum.at(
            bins.reshape(-1),
            np.repeat(unfilled * sketch_size, elements.sizes) + bin_idx,
            values,
        )
        unfilled = unfilled[bins[unfilled].max(axis=1) == _EMPTY]
    return bins


def compute_band_keys(shingle_sets: Ragged, n_bands: int, rows_per_band: int) -> Ragged:
    """Return one signed LSH key per band of each set's sketch, or none for an empty set. Bands do not share keys."""
    sketch_size = n_bands * rows_per_band
    salted_hashes = hash_uint64(
        compute_sketches(shingle_sets, sketch_size)
        + hash_uint64(np.arange(sketch_size, dtype=np.uint64))
    )
    keys = salted_hashes.reshape(-1, n_bands, rows_per_band).sum(axis=2).view(np.int64)
    has_shingles = shingle_sets.sizes > 0
    return Ragged.of_sizes(keys[has_shingles].reshape(-1), has_shingles * n_bands)
