"""Split a large export document into chunks that can be parsed in parallel.

No parsing or validation happens here. A vectorised scan of quotes and brackets finds the commas
between orders, and each chunk is wrapped as a standalone document. All chunks are well-formed JSON
if and only if the original document is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from ordermill.sources.task_io import Record

PIECE_BYTES = 1 << 20

_IS_PUNCTUATION = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
# Any letter of the key may be written as a Unicode escape.
_ORDERS_NAME_PATTERN = "".join(
    rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in "orders"
)
_ORDERS_KEY_PATTERN = re.compile(
    rf'[{{,]\s*"{_ORDERS_NAME_PATTERN}"\s*:\s*(\[)?'.encode()
)
_CHUNK_PREFIX = b'{"orders":['


def split_document(stream: BinaryIO) -> Iterator[Record]:
    """Yield each chunk's ``content``, the position of its first order, and an ``is_last`` flag.

    If the ``orders`` key is repeated, ``array_no`` is incremented and positions restart at zero.
    Only chunks with the same ``array_no`` as the final chunk contain the document's orders.
    """
    buffer, first_pos, array_no = b"", 0, 0

    def make_chunk(content: bytes, is_last: bool) -> Record:
        return dict(
            first_pos=first_pos, array_no=array_no, is_last=is_last, content=content
        )

    while block := stream.read(max(PIECE_BYTES, len(buffer))):
        buffer += block
        key_count, comma_offsets = (
            _find_order_boundaries(buffer) if len(buffer) >= PIECE_BYTES else (0, [])
        )
        # Keep a comma on each side of the split so a stray comma still makes its chunk malformed.
        if len(comma_offsets) >= 3:
            if first_pos and key_count > 1:
                first_pos, array_no = 0, array_no + 1
            yield make_chunk(buffer[: comma_offsets[-2]] + b"]}", is_last=False)
            buffer = _CHUNK_PREFIX + buffer[comma_offsets[-2] + 1 :]
            first_pos += len(comma_offsets) - 1
    if first_pos and _find_order_boundaries(buffer)[0] > 1:
        first_pos, array_no = 0, array_no + 1
    yield make_chunk(buffer, is_last=True)


def _find_order_boundaries(start: bytes) -> tuple[int, np.ndarray]:
    """Return a document prefix's ``orders`` key count and the offsets of commas between orders.

    The offsets are empty unless the prefix ends inside an orders array.
    """
    masked = start.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(np.frombuffer(masked.translate(_IS_PUNCTUATION), bool))
    tokens = np.frombuffer(masked, np.uint8)[offsets]
    is_quote = tokens == ord('"')
    outside_string = ~(np.logical_xor.accumulate(is_quote) | is_quote)
    offsets = offsets[outside_string]
    tokens = tokens[outside_string]

    depth = np.cumsum(_DEPTH_DELTAS[tokens])
    top_level = offsets[depth < 2].tolist()
    matches = [
        match
        for offset in top_level
        if (match := _ORDERS_KEY_PATTERN.match(start, offset))
    ]
    if not matches or matches[-1].start() != top_level[-1] or not matches[-1][1]:
        return len(matches), offsets[:0]
    return (
        len(matches),
        offsets[(tokens == ord(",")) & (depth == 2) & (offsets > top_level[-1])],
    )
