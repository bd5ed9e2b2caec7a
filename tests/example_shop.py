"""Seven synthetic orders, each exercising one business rule of the mart, with hand-computed expected results."""

from tallyhouse.tables import ITEMS, ORDERS, PAYMENTS, PRODUCTS, TRANSLATION

_PRODUCTS_BY_ORDER = {
    "o1": "p1 p1 p2",
    "o2": "p1",
    "o3": "p3",
    "o4": "p1",
    "o6": "p4 p5",
    "o7": "p3",
}
_PAYMENTS_BY_ORDER = {
    "o1": [10, 5],
    "o2": [20],
    "o4": [99],
    "o5": [7],
    "o6": [8],
    "o7": [12.5],
}

TABLES = {
    TRANSLATION: [("casa", "home"), ("livros", "books")],
    PRODUCTS: [
        ("p1", "casa"),
        ("p2", "casa"),
        ("p3", "livros"),
        ("p4", None),
        ("p5", "untranslated"),
    ],
    ORDERS: [
        ("o1", "c1", "delivered", "2017-01-05 10:00:00"),
        ("o2", "c1", "delivered", "2017-01-31 23:59:59"),
        ("o3", "c2", "delivered", "2017-02-01 00:00:00"),
        ("o4", "c3", "canceled", "2017-01-05 11:00:00"),
        ("o5", "c4", "delivered", "2017-01-06 09:00:00"),
        ("o6", "c5", "delivered", "2017-01-07 09:00:00"),
        ("o7", "c6", "delivered", "2016-09-15 12:00:00"),
    ],
    ITEMS: [
        (order, n, product, "s1")
        for order, products in _PRODUCTS_BY_ORDER.items()
        for n, product in enumerate(products.split(), 1)
    ],
    PAYMENTS: [
        (order, n, "voucher", 1, amount)
        for order, amounts in _PAYMENTS_BY_ORDER.items()
        for n, amount in enumerate(amounts, 1)
    ],
}

INNER_JOIN_MART = [
    ("2016-09", "books", 12.5, 1, 12.5),
    ("2017-01", "home", 65.0, 3, 65 / 3),
]
LEFT_JOIN_MART = [*INNER_JOIN_MART, ("2017-02", "books", 0.0, 1, 0.0)]


def with_purchase_time(order_id: str, purchase_time: str | None) -> dict:
    """Return a copy of `TABLES` with the given order's purchase timestamp replaced."""
    return TABLES | {
        ORDERS: [
            (*row[:3], purchase_time) if row[0] == order_id else row
            for row in TABLES[ORDERS]
        ]
    }
