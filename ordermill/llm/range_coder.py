"""Compress a block of token ids with a range coder and a three-predictor context-mixing model.

Order 0 predicts every id from its frequency so far. Orders 1 and 2 each predict a single id: the
majority successor of the previous one or two ids. The mixing weights depend on the confidence of
those two predictions and are learned online. All state is reset for each block.

A block is split into *lanes* of consecutive ids, each with its own coder. The lanes advance in
lockstep and share the model, so one vectorised operation codes an id in every lane.

Layout, little-endian: ``IDB1``; CRC-32 of the remaining bytes; CRC-32 of the ids; the id count; the
alphabet length in bytes; the alphabet as a deflated bitmap; each lane's 32-bit digit count; the
lanes' 32-bit digits.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from ordermill.llm.batches import offsets

MAX_ALPHABET = 1 << 20

_MAGIC = b"IDB1"
_HEADER_FORMAT = "<4sIIII"
_MAX_LANES, _MIN_LANE_IDS = 4_096, 512
_WEIGHT_BITS = 8
_ORDER_2_SLOTS = 1 << 18
# A prediction's confidence is stored in three bits.
_MAX_CONFIDENCE_LEVEL = 7
# The range stays between 2**30 and 2**62, so that sums and carries fit signed 64-bit integers.
_RANGE_FLOOR_BITS, _DIGIT_BITS = 30, 32
_RANGE_FLOOR = 1 << _RANGE_FLOOR_BITS
_FULL_RANGE = (1 << 62) - 1


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails checksum verification."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of ids with at most ``MAX_ALPHABET`` distinct values."""
    is_present = np.bincount(ids) > 0
    if (alphabet_size := int(is_present.sum())) > MAX_ALPHABET:
        raise ValueError(f"A block can hold at most {MAX_ALPHABET} different ids.")
    num_lanes, num_steps = _lane_shape(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (is_present.cumsum(dtype=np.int32) - 1)[ids]

    model = _ContextMixingModel(alphabet_size, num_lanes)
    encoder = _RangeEncoder(num_lanes, num_steps)
    for step_symbols in np.ascontiguousarray(symbols.reshape(num_lanes, num_steps).T):
        model.predict()
        encoder.narrow(*model.observe(step_symbols), model.bits)
    lengths, digits = encoder.finish()

    alphabet = zlib.compress(np.packbits(is_present).tobytes())
    body = struct.pack("<III", _checksum(ids), len(ids), len(alphabet)) + alphabet
    body += lengths.astype("<u4").tobytes() + digits.astype("<u4").tobytes()
    return _MAGIC + struct.pack("<I", zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into unsigned 32-bit ids, verifying both checksums."""
    header_size = struct.calcsize(_HEADER_FORMAT)
    if len(block) < header_size or block[:8] != _MAGIC + struct.pack(
        "<I", zlib.crc32(block[8:])
    ):
        raise CorruptBlockError("A block of token ids does not match its checksum.")
    *_, ids_checksum, num_ids, alphabet_bytes = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    bitmap = np.frombuffer(
        zlib.decompress(block[header_size : header_size + alphabet_bytes]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype("<u4")
    num_lanes, num_steps = _lane_shape(num_ids)
    payload = np.frombuffer(block, "<u4", offset=header_size + alphabet_bytes).astype(
        np.int64
    )

    model = _ContextMixingModel(len(alphabet), num_lanes)
    decoder = _RangeDecoder(payload[:num_lanes], payload[num_lanes:])
    ids = np.empty((num_steps, num_lanes), "<u4")
    for step in range(num_steps):
        model.predict()
        symbols = model.symbols_at(decoder.targets(model.bits))
        decoder.narrow(*model.observe(symbols))
        ids[step] = alphabet.take(symbols)
    ids = ids.T.ravel()[:num_ids]
    if _checksum(ids) != ids_checksum:
        raise CorruptBlockError("A block decoded to other ids than were encoded.")
    return ids


class _ContextMixingModel:
    """Adaptive model. Arithmetic is exact or correctly rounded, so results match across platforms.

    A symbol's interval is its order-0 interval scaled by the order-0 weight, preceded by the full
    probability mass of order 1 and then of order 2 if they predict that symbol.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._table_bits = min(
            alphabet_size.bit_length() + 4, _RANGE_FLOOR_BITS - _WEIGHT_BITS
        )
        self.bits = self._table_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        # Predicted symbol and confidence for each context; order-2 contexts come first.
        self._followers = np.zeros(_ORDER_2_SLOTS + alphabet_size, np.int32)
        self._contexts = np.zeros((2, num_lanes), np.int64)
        self._last = np.zeros(num_lanes, np.int64)
        # Each order's share of the probability assigned to recent symbols, per mixer context.
        self._credit = np.repeat([[4096], [512], [512]], 128, axis=1)
        self._uncounted: list[np.ndarray] = []
        self._steps = 0
        self._rebuild_order_0()
        self._rebuild_weights()

    def predict(self) -> None:
        """Look up each lane's two predictions and the weights for their mixer context."""
        self._entries = self._followers.take(self._contexts)
        self._guess, self._confidence = (
            self._entries >> 3,
            self._entries & _MAX_CONFIDENCE_LEVEL,
        )
        predictions_agree = self._guess[0] == self._guess[1]
        mixer_context = (
            self._confidence[0] * 16 + self._confidence[1] * 2 + predictions_agree
        )
        self._situation = mixer_context.astype(np.intp)
        weights = self._weights.take(self._situation).view(np.int16).reshape(-1, 4)
        weights = weights.T[:3].astype(np.int32, order="C")
        self._weight, self._mass = weights[0], weights[1:] << self._table_bits

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``targets``."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        mass_below = targets - self._starts.take(self._guess) * self._weight
        order_2_is_lower = self._guess[1] < self._guess[0]
        mass_below[0] -= self._mass[1] * order_2_is_lower
        mass_below[1] -= self._mass[0] * ~order_2_is_lower
        mass_below = np.minimum(
            np.maximum(mass_below, 0, out=mass_below), self._mass, out=mass_below
        )
        order_0_targets = (targets - mass_below[0] - mass_below[1]) / self._weight
        return self._symbol_at.take(order_0_targets.astype(np.intp))

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``symbols`` and return their pre-update interval starts and sizes."""
        indices = symbols.astype(np.intp)
        delta = self._guess - symbols
        hit = delta == 0
        hit_mass = self._mass * hit
        mass_below = self._mass & (delta >> 31)
        order_0_mass = self._sizes.take(indices) * self._weight
        size = order_0_mass + hit_mass[0] + hit_mass[1]
        start = (
            self._starts.take(indices) * self._weight + mass_below[0] + mass_below[1]
        )

        # A hit raises confidence and a miss lowers it. At zero, the symbol replaces the prediction.
        # When lanes share a context, the last write wins.
        zero_confidence = self._confidence == 0
        increment = hit & (self._confidence < _MAX_CONFIDENCE_LEVEL)
        decrement = ~(hit | zero_confidence)
        confidence_change = increment.view(np.int8) - decrement.view(np.int8)
        self._followers[self._contexts] = (
            self._entries - (delta << 3) * zero_confidence + confidence_change
        )
        np.add(indices, _ORDER_2_SLOTS, out=self._contexts[0])
        np.bitwise_and(
            self._last * 40_503 + indices, _ORDER_2_SLOTS - 1, out=self._contexts[1]
        )
        self._last = indices

        self._steps += 1
        self._uncounted.append(indices)
        if self._steps.bit_count() == 1 or self._steps % 128 == 0:
            self._rebuild_order_0()
        if self._steps < 16 or self._steps % 16 == 0:
            self._credit -= self._credit >> 3
            for credit, contribution in zip(self._credit, (order_0_mass, *hit_mass)):
                np.add.at(
                    credit,
                    self._situation,
                    (contribution / size * 1024).astype(np.int64),
                )
            self._rebuild_weights()
        return start, size

    def _rebuild_order_0(self) -> None:
        if self._uncounted:
            pending_symbols = np.concatenate(self._uncounted)
            self._counts += 4 * np.bincount(
                pending_symbols, minlength=len(self._counts)
            )
        free_slots = (1 << self._table_bits) - len(self._counts)
        ends = self._counts.cumsum() * free_slots // self._counts.sum()
        self._sizes = np.diff(ends, prepend=0).astype(np.int32) + 1
        self._starts = self._sizes.cumsum(dtype=np.int32) - self._sizes
        self._uncounted, self._symbol_at = [], None

    def _rebuild_weights(self) -> None:
        total_weight = 1 << _WEIGHT_BITS
        shares = self._credit[1:] * (total_weight - 1) // self._credit.sum(axis=0)
        weights = [
            total_weight - shares.sum(axis=0),
            *shares,
            np.zeros(shares.shape[1]),
        ]
        # Pack each mixer context's weights into one 64-bit word so a single lookup fetches them.
        self._weights = np.column_stack(weights).astype(np.int16).view(np.int64).ravel()


class _RangeEncoder:
    """One range encoder per lane. Carries accumulate in the digits and are propagated at the end."""

    def __init__(self, num_lanes: int, num_steps: int) -> None:
        self._low = np.zeros(num_lanes, np.int64)
        self._range = np.full(num_lanes, _FULL_RANGE)
        self._digits = np.zeros((num_steps + 1, num_lanes), np.int64)
        self._next = np.arange(num_lanes)

    def narrow(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        unit = self._range >> bits
        self._low += unit * start
        self._range = unit * size
        renorm_lanes = (self._range < _RANGE_FLOOR).nonzero()[0]
        low = self._low.take(renorm_lanes)
        positions = self._next.take(renorm_lanes)
        self._digits.ravel()[positions] = low >> _RANGE_FLOOR_BITS
        self._next[renorm_lanes] = positions + len(self._next)
        self._low[renorm_lanes] = (low & (_RANGE_FLOOR - 1)) << _DIGIT_BITS
        self._range[renorm_lanes] <<= _DIGIT_BITS

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush and return per-lane digit counts and digits by lane. Trailing zeros are implicit."""
        self._digits.put(
            self._next, (self._low + _RANGE_FLOOR - 1) >> _RANGE_FLOOR_BITS
        )
        lengths = self._next // len(self._next) + 1
        digits = self._digits[: lengths.max()]
        for position in range(len(digits) - 1, 0, -1):
            digits[position - 1] += digits[position] >> _DIGIT_BITS
        return lengths, digits.T[np.arange(len(digits)) < lengths[:, None]]


class _RangeDecoder:
    """One range decoder per lane. ``_code`` is the coded value's offset from the range start."""

    def __init__(self, lengths: np.ndarray, digits: np.ndarray) -> None:
        digits = np.insert(digits, np.repeat(offsets(lengths)[1:], 2), 0)
        lane_starts = offsets(lengths + 2)[:-1]
        # The range is two bits narrower than two digits, so reads cross digit boundaries.
        self._code = (
            digits[lane_starts] << _RANGE_FLOOR_BITS | digits[lane_starts + 1] >> 2
        )
        self._digits = (digits[:-1] & 3) << _RANGE_FLOOR_BITS | digits[1:] >> 2
        self._next = lane_starts + 1
        self._range = np.full(len(lengths), _FULL_RANGE)

    def targets(self, bits: int) -> np.ndarray:
        self._unit = self._range >> bits
        return (self._code // self._unit).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._code -= self._unit * start
        self._range = self._unit * size
        renorm_lanes = (self._range < _RANGE_FLOOR).nonzero()[0]
        positions = self._next.take(renorm_lanes)
        self._code[renorm_lanes] = self._code.take(
            renorm_lanes
        ) << _DIGIT_BITS | self._digits.take(positions)
        self._next[renorm_lanes] = positions + 1
        self._range[renorm_lanes] <<= _DIGIT_BITS


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = min(-(-num_ids // _MIN_LANE_IDS), _MAX_LANES)
    return num_lanes, -(-num_ids // num_lanes)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
