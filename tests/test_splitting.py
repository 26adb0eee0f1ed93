"""Tests that document splitting preserves every order and never masks malformed JSON."""

from __future__ import annotations

import io
import json
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.sources import splitting

ESCAPED_KEY = r"\u006Frders"

keys = st.sampled_from(["orders", ESCAPED_KEY, "Orders", "other"])
json_strings = st.text('ab"\\,[]{}: é\n', max_size=8) | st.just("orders")
values = st.recursive(
    st.none() | st.integers() | json_strings,
    lambda children: st.lists(children, max_size=5)
    | st.dictionaries(json_strings, children, max_size=3),
    max_leaves=8,
)
json_documents = st.builds(
    lambda before, orders, after, indent: json.dumps(
        {"before": before, "orders": orders, "after": after},
        indent=indent,
        ensure_ascii=False,
    ).encode(),
    values,
    st.lists(values, min_size=5, max_size=30),
    values,
    st.sampled_from([None, 1]),
)


def _pieces(content: bytes, piece_bytes: int) -> list[dict]:
    with patch.object(splitting, "PIECE_BYTES", piece_bytes):
        return list(splitting.split_document(io.BytesIO(content)))


def _parse_orders(content: bytes) -> list | None:
    try:
        orders = json.loads(content.decode())["orders"]
    except (ValueError, KeyError, TypeError):
        return None
    return orders if isinstance(orders, list) else None


@settings(deadline=None, database=None)
@given(json_documents, st.integers(1, 80))
def test_split_preserves_orders_and_positions(content, piece_bytes):
    pieces = _pieces(content, piece_bytes)
    parsed_orders = []
    for piece in pieces:
        assert piece["first_pos"] == len(parsed_orders)
        assert piece["is_last"] == (piece is pieces[-1])
        parsed_orders += _parse_orders(piece["content"])
    assert parsed_orders == _parse_orders(content)


@settings(deadline=None, database=None, max_examples=300)
@given(json_documents, st.integers(1, 80), st.data())
def test_split_does_not_mask_corruption(content, piece_bytes, data):
    # Corrupt the document by inserting, replacing or deleting one byte.
    offset = data.draw(st.integers(0, len(content)))
    replacement = data.draw(st.sampled_from([b"", b",", b'"', b"]", b"}", b"[", b"\\"]))
    corrupted = (
        content[:offset]
        + replacement
        + content[offset + data.draw(st.integers(0, 1)) :]
    )
    all_valid = all(
        _parse_orders(p["content"]) is not None for p in _pieces(corrupted, piece_bytes)
    )
    assert all_valid == (_parse_orders(corrupted) is not None)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(keys, st.lists(values, max_size=15)), max_size=4),
    st.integers(1, 60),
)
def test_duplicate_orders_keys_resolve_to_last_array(members, piece_bytes):
    text = ",".join(
        f'"{key}":{json.dumps(array)}' for key, array in [("orders", [0]), *members]
    )
    content = f"{{{text}}}".encode()
    pieces = _pieces(content, piece_bytes)
    parsed_orders = []
    for piece in (
        piece for piece in pieces if piece["array_no"] == pieces[-1]["array_no"]
    ):
        assert piece["first_pos"] == len(parsed_orders)
        parsed_orders += _parse_orders(piece["content"])
    assert parsed_orders == _parse_orders(content)


@pytest.mark.parametrize("key", ["orders", ESCAPED_KEY])
def test_piece_size_is_bounded_for_large_document(key):
    orders = json.dumps([{"id": n, "note": "a,b]"} for n in range(20_000)])
    content = f'{{"{key}": {orders}}}'.encode()
    assert max(len(piece["content"]) for piece in _pieces(content, 10_000)) < 11_000
