"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Sets are banded by size. Within a band, a Jaccard threshold bounds the Hamming distance between two
similar sets. Each band partitions the shingle hash space into groups, and each group into three
parts; a signature is a set's projection onto two of a group's three parts. It takes two differing
shingles to change all of a group's signatures, and there are more groups than the distance bound
can cover, so similar sets always share a signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.flat import (
    RaggedArray,
    hash_strings,
    splitmix64,
    concat_ranges,
    split_words,
)

PARTS = 3
MIN_BAND_SIZE = 32

# Using more groups than the recall guarantee needs lets a set drop its most frequent signatures.
GROUPS_PER_DIFFERENCE = 0.75
EXTRA_GROUPS = 16


class Signatures(NamedTuple):
    """Each set's signature `hashes` and the minimum number it must share with any similar set."""

    hashes: RaggedArray
    must_share: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a
    text with no words yields none.
    """
    words, codes = split_words(pc.ascii_lower(texts))
    padding = np.where(codes.sizes > 0, np.maximum(width - codes.sizes, 0), 0)
    hashes = np.insert(
        hash_strings(words)[codes.values], np.repeat(codes.offsets[1:], padding), 0
    )
    padded = RaggedArray.of_sizes(hashes, codes.sizes + padding)
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes *= np.uint64(0xD1342543DE82EF95)
        window_hashes += hashes[offset : offset + len(window_hashes)]

    sizes = np.maximum(padded.sizes - width + 1, 0)
    shingles = splitmix64(
        window_hashes[concat_ranges(padded.offsets[:-1], sizes)]
    ).view(np.int64)
    return RaggedArray.of_sizes(shingles, sizes).distinct()


def compute_fingerprints(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit hashes of each set."""
    return sets.sums(), RaggedArray(splitmix64(sets.values), sets.offsets).sums().view(
        np.int64
    )


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(MIN_BAND_SIZE << np.arange(32), sizes)


def compute_signatures(sets: RaggedArray, percent: int) -> Signatures:
    """Compute signatures that match every pair with a Jaccard similarity of at least `percent`.

    A pair is matched in the band of its smaller set, so a set also gets signatures for each lower
    band that could contain a match. Empty projections collide across unrelated sets, so they are
    dropped unless a set has too few other signatures to guarantee recall. Two such sets both keep
    their empty projections and can match on them.
    """
    min_band = _get_size_band(-(-sets.sizes * percent // 100))
    n_bands = np.where(sets.sizes > 0, _get_size_band(sets.sizes) - min_band + 1, 0)
    bands = RaggedArray.of_sizes(concat_ranges(min_band, n_bands), n_bands)
    banded = sets.take(bands.owners())
    band_max_size = MIN_BAND_SIZE << bands.values
    set_max_distance = (
        np.minimum(banded.sizes, band_max_size) * (100 - percent) // percent
    )
    band_max_distance = band_max_size * (100 - percent) / percent
    n_groups = (GROUPS_PER_DIFFERENCE * band_max_distance).astype(int) + EXTRA_GROUPS

    parts = RaggedArray.of_sizes(
        np.zeros(PARTS * n_groups.sum(), np.int64), PARTS * n_groups
    )
    leading_bits = (banded.values >> 32) + 2**31
    part_idx = leading_bits * np.repeat(parts.sizes, banded.sizes) >> 32
    np.add.at(
        parts.values,
        part_idx + np.repeat(parts.offsets[:-1], banded.sizes),
        banded.values,
    )
    columns = parts.values.reshape(-1, PARTS).T

    # Each projection is the group's total minus one part.
    projections = np.repeat(sum(columns), PARTS) - parts.values
    diffs_to_mismatch = np.minimum(sum(column != 0 for column in columns), 2)
    min_matches = (
        RaggedArray.of_sizes(diffs_to_mismatch, n_groups).sums() - set_max_distance
    )
    keep_mask = (projections != 0) | np.repeat(min_matches < 1, parts.sizes)
    projections += concat_ranges(bands.values << 40, parts.sizes)
    signatures = RaggedArray(projections, parts.offsets[bands.offsets]).where(keep_mask)

    must_share = np.maximum(signatures.sizes, 1)
    np.minimum.at(must_share, bands.owners(), np.maximum(min_matches, 1))
    return Signatures(
        RaggedArray(splitmix64(signatures.values), signatures.offsets), must_share
    )
