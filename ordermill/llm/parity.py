"""Parity sketches of sets, and the bounds needed for an exact similarity join on them.

Each token is XORed into one position of a sketch. Shared tokens cancel out, so the number of
positions where two sketches differ is at most the size of the sets' symmetric difference. Each set
has two sketches. One has a single bit per position, and its Hamming distance prunes candidate
pairs. The other has a few wide *parts*: by the pigeonhole principle, sets that differ in at most
``k`` tokens must agree on at least one of any ``k + 1`` parts, so parts can serve as join keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIN_BAND = 5
_MIN_PARTS = 32
_PARTS_PER_DIFFERENCE = 1.6
_BITS_PER_TOKEN = 8
_BAND_SALT = 0xD1B54A32D192ED03


@dataclass(frozen=True)
class ParityScheme:
    """Sketching scheme for a Jaccard threshold of ``percent``.

    Band ``b`` covers set sizes below ``2 ** b``. Two sets are compared in the band of the smaller
    set, using that band's sketch sizes.
    """

    percent: int

    def max_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return (band, max symmetric difference) for each band where the set may have a match."""
        if not size:
            return []
        own_band = _band_for_size(size)
        lower_bands = range(_band_for_size(-(-size * self.percent // 100)), own_band)
        band_limits = [
            (band, self.max_difference(size, 2**band - 1)) for band in lower_bands
        ]
        return [
            *band_limits,
            (own_band, self.max_difference(size, size * 100 // self.percent)),
        ]

    def signatures(self, tokens: np.ndarray, band: int, slack: int) -> np.ndarray:
        """Return one signature per non-empty part. ``tokens`` must be distinct, sorted hashes.

        Empty parts are omitted because they would cause a cross join. Two matching sets can differ
        in every non-empty part only if each has at most ``slack`` such parts, so these sets all
        get an extra, shared sentinel signature.
        """
        max_diff = 2**band * (100 - self.percent) / self.percent
        n_parts = max(int(max_diff * _PARTS_PER_DIFFERENCE), _MIN_PARTS)
        part_ids = tokens // np.uint64(2**64 // n_parts + 1)
        is_part_start = np.ones(len(tokens), bool)
        np.not_equal(part_ids[1:], part_ids[:-1], out=is_part_start[1:])
        values = np.bitwise_xor.reduceat(tokens, is_part_start.nonzero()[0])
        if len(values) <= slack:
            values = np.append(values, np.uint64(0))
        return (values ^ np.uint64(band * _BAND_SALT % 2**64)).view(np.int64)

    @staticmethod
    def bit_sketch(tokens: np.ndarray, band: int) -> bytes:
        """Return a sketch of ``2 ** band`` bytes, each bit the parity of its token count."""
        n_bits = _BITS_PER_TOKEN << band
        counts = np.bincount(tokens.view(np.int64) & (n_bits - 1), minlength=n_bits)
        return np.packbits(counts & 1).tobytes()


def _band_for_size(size: int) -> int:
    return max(size.bit_length(), _MIN_BAND)
