"""MinHash signatures in bands, for finding similar sets without comparing all pairs."""

from __future__ import annotations

import numpy as np

from supplyplan.llm.wordhash import mixed


def choose_bands(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows with which a pair of the given similarity shares a band with probability ``recall``.

    Of all choices within ``most_hashes`` it takes the one with most rows in a
    band, which proposes the fewest dissimilar pairs.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        chance = similarity ** rows
        bands = 1 if chance >= recall else int(np.ceil(np.log(1 - recall) / np.log1p(-chance)))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError("this recall needs more hashes")
    return best


def band_keys(shingles: np.ndarray, begin: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One row of band keys for each set; set i has the shingles from begin[i] to begin[i + 1].

    Equal sets have equal keys. No set may be empty.
    """
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    random = np.random.default_rng(bands * 1000 + rows)
    seeds = random.integers(0, 1 << 32, (bands * rows, 3), np.uint32)
    starts = begin[:-1]
    keys = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for flip, first, second in seeds[band * rows:(band + 1) * rows] | np.array([0, 1, 1], np.uint32):
            value = (short ^ flip) * first
            value ^= value >> np.uint32(15)
            value *= second
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(value, starts))
        keys[:, band] = key
    return keys
