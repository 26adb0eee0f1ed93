"""Two synthetic deliveries and their manually calculated expected results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tests.support.made_up import make_line_item, order


def _order(order_id, user_id, processed_at, total_price, locale, phone, *line_ids):
    return order(
        order_id,
        user_id,
        processed_at=processed_at,
        total_price=total_price,
        customer_locale=locale,
        phone=phone,
        line_items=[make_line_item(line_id) for line_id in line_ids],
    )


_DUPLICATE_ORDER = _order(
    4, 30, "2017-11-01T12:00:00-04:00", "7.00", "en", "555-0103", 104
)

FIRST_DELIVERY = [
    (
        "2017-10-31.json",
        [
            # November in UTC, but the file date puts it in the October partition.
            _order(
                1, 10, "2017-10-31T22:30:00-04:00", "20.00", "en", "555-0101", 101, 102
            ),
            _order(2, 20, "2017-10-31T09:00:00-04:00", "5.50", "en", None),
        ],
    ),
    (
        "2017-11-01.json",
        [
            # Next calendar day but within 24 hours. Its null phone overwrites the earlier value.
            _order(3, 10, "2017-11-01T21:00:00-04:00", "10.10", "fr", None, 103),
            _DUPLICATE_ORDER,
            # Ties with order 4 on processed_at, so the profile still comes from order 4.
            _order(5, 30, "2017-11-01T17:00:00+01:00", "8.00", "de", None, 105),
            _order(9, None, "2017-11-01T00:00:00Z", "1.00", "it", None),
        ],
    ),
    ("2017-11-02.json", []),
]
SECOND_DELIVERY = [
    (
        "2017-12-01.json",
        [
            _order(6, 10, "2017-12-01T10:00:00-05:00", "30.00", "en", "555-0104", 106),
            # Line item 101 is already stored under another order.
            _order(7, 40, "2017-12-01T11:00:00-05:00", "12.00", "en", None, 107, 101),
            _order(10, None, "2017-12-01T00:00:00Z", "2.00", "nl", None),
        ],
    ),
    # Late-arriving order: updates min_processed_at and the totals, but not the profile.
    (
        "2017-10-30.json",
        [_order(8, 20, "2017-10-30T08:00:00-04:00", "4.50", "es", "555-0102", 108)],
    ),
    (
        "2017-12-02.json",
        [_DUPLICATE_ORDER, _order(11, 50, "yesterday", "1.00", "en", None)],
    ),
]

USER_COLUMNS = (
    *("user_id", "customer_locale", "phone", "total_orders", "total_spend"),
    *("min_processed_at", "max_processed_at", "total_days"),
)


def _make_user_row(
    user_id, locale, phone, order_count, spend, first_ts, last_ts, total_days
):
    timestamps = map(datetime.fromisoformat, (first_ts, last_ts))
    return (
        user_id,
        locale,
        phone,
        order_count,
        Decimal(spend),
        *timestamps,
        total_days,
    )


USERS_AFTER_FIRST = [
    _make_user_row(
        None, "it", None, 1, "1.00", "2017-11-01 00:00", "2017-11-01 00:00", 1
    ),
    _make_user_row(
        10, "fr", None, 2, "30.10", "2017-11-01 02:30", "2017-11-02 01:00", 1
    ),
    _make_user_row(
        20, "en", None, 1, "5.50", "2017-10-31 13:00", "2017-10-31 13:00", 1
    ),
    _make_user_row(
        30, "en", "555-0103", 2, "15.00", "2017-11-01 16:00", "2017-11-01 16:00", 1
    ),
]
USERS_AFTER_SECOND = [
    _make_user_row(
        None, "nl", None, 2, "3.00", "2017-11-01 00:00", "2017-12-01 00:00", 31
    ),
    _make_user_row(
        10, "en", "555-0104", 3, "60.10", "2017-11-01 02:30", "2017-12-01 15:00", 31
    ),
    _make_user_row(
        20, "en", None, 2, "10.00", "2017-10-30 12:00", "2017-10-31 13:00", 2
    ),
    USERS_AFTER_FIRST[3],
    _make_user_row(
        40, "en", None, 1, "12.00", "2017-12-01 16:00", "2017-12-01 16:00", 1
    ),
]
ORDERS_PER_MONTH = [("2017_10", 3), ("2017_11", 4), ("2017_12", 3)]
LINE_ITEM_ORDER_IDS = [
    (101, 1),
    (102, 1),
    (103, 3),
    (104, 4),
    (105, 5),
    (106, 6),
    (107, 7),
    (108, 8),
]
STAGED_SPEND = [(None, Decimal("2.00")), (10, Decimal("30.00")), (20, Decimal("4.50"))]
SECOND_DELIVERY_FILE_COUNTS = {"orders__2017_10": 1, "orders__2017_12": 2}
