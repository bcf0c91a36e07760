"""Shingling, MinHash banding and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch hashes each MinHash value of a set to a bit and flips it. Values shared by two sets
cancel in the XOR of their sketches, so its population count depends only on the values that
differ. This makes a 64-byte sketch a precise estimator for Jaccard similarities near 1, the range
that matters for deduplication.
"""

from dataclasses import dataclass
from math import ceil, exp, log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordertide.llm.batches import dictionary_encode_words, sizes_to_offsets

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

_FALSE_NEGATIVE_RATE = 1e-6
_CUTOFF_STDDEVS = 5
_SHINGLES_PER_BATCH = 1024
# The constants of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


_SAMPLE_SEEDS = _mix_hash(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * _GAMMA)
# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = _SAMPLE_SEEDS.astype(np.uint32) | 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and similarity threshold for near-duplicate detection.

    Two texts are near duplicates if their sets of `words`-word shingles have a Jaccard similarity
    of at least `percent` percent. Banding and sketch cutoffs are derived from this threshold, so
    that even pairs exactly at it have a false negative rate of only about one in a million.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 10 <= self.percent <= 99:
            raise ValueError(
                "shingles need a word, and the overlap must be 10 to 99 percent"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective (bands, rows per band) that meets the target false negative rate."""
        for rows_per_band in range(16, 0, -1):
            n_bands = ceil(
                log(_FALSE_NEGATIVE_RATE)
                / np.log1p(-((self.percent / 100) ** rows_per_band))
            )
            if n_bands * rows_per_band <= NUM_PERMUTATIONS:
                break
        return n_bands, rows_per_band

    @property
    def typical_distance(self) -> float:
        """The expected Hamming distance between two sketches at the similarity threshold."""
        return (
            SKETCH_BITS
            / 2
            * (1 - exp(-4 * NUM_PERMUTATIONS * (1 - self.percent / 100) / SKETCH_BITS))
        )

    @property
    def greatest_distance(self) -> float:
        """The maximum sketch distance for a candidate: five standard deviations above the expected."""
        threshold = self.percent / 100
        flips = 2 * NUM_PERMUTATIONS * (1 - threshold)
        damping = exp(-4 * flips / SKETCH_BITS)
        sampling_variance = 2 * flips * threshold * damping
        collision_variance = SKETCH_BITS / 4 * (1 - damping) - flips * damping
        return self.typical_distance + _CUTOFF_STDDEVS * sqrt(
            sampling_variance + collision_variance
        )

    def holds(self, intersection_size: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `shingle_size`-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_size` words yields one shingle, and a text with no words yields none.
    """
    words, word_ids, rows = dictionary_encode_words(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[word_ids]
    sets = []
    for word_hashes in np.split(
        hashes, sizes_to_offsets(np.bincount(rows, minlength=len(texts)))[1:-1]
    ):
        n_shingles = max(len(word_hashes) - shingle_size + 1, 1)
        shingles = word_hashes[:n_shingles]
        for shift in range(1, min(shingle_size, len(word_hashes))):
            shingles = shingles * _GAMMA + word_hashes[shift : shift + n_shingles]
        shingles = np.sort(shingles)
        sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return sets


def minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return the MinHash signatures, one row per set.

    The probability that two rows match in a column equals the Jaccard similarity of their sets.
    """
    min_hashes = np.full(
        (len(sets), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, sets):
        high_bits = (shingles >> 32).astype(np.uint32)[:, None]
        for start in range(0, len(high_bits), _SHINGLES_PER_BATCH):
            permuted = high_bits[start : start + _SHINGLES_PER_BATCH] * _PERMUTATIONS
            np.minimum(row, permuted.min(axis=0), out=row)
    return _mix_hash(min_hashes + _SAMPLE_SEEDS)


def band_keys(signatures: np.ndarray, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one hash for each band of `rows_per_band` MinHash values."""
    return (
        signatures[:, : n_bands * rows_per_band]
        .reshape(-1, n_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return the parity bitmap of each MinHash signature, packed into 64-bit words."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    flips = np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures))
    return np.packbits(flips & 1).view(np.uint64).reshape(len(signatures), -1)


def sketch_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each pair of sketches."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def estimate_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between sketches."""
    parity_bias = np.maximum(1 - 2 * distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(0, 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias))
