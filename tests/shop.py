"""Factory functions for synthetic source rows used in tests."""

from datetime import datetime
from decimal import Decimal

from starwright.schema import LOAD_TIMESTAMP

JAN, FEB, MAR = (datetime(2024, month, 1, 8) for month in (1, 2, 3))
SALE_TIMESTAMP = datetime(2023, 12, 5, 15)


def track(track_id, stamp=JAN, price="0.99", **columns):
    return {
        "track_id": track_id,
        "unit_price": price and Decimal(price),
        LOAD_TIMESTAMP: stamp,
        **columns,
    }


def customer(customer_id, stamp=JAN, **columns):
    return {"customer_id": customer_id, LOAD_TIMESTAMP: stamp, **columns}


def invoice(invoice_id, stamp=JAN, **columns):
    defaults = {
        "customer_id": 1,
        "invoice_date": SALE_TIMESTAMP,
        "total": Decimal("0.99"),
    }
    return {"invoice_id": invoice_id, LOAD_TIMESTAMP: stamp, **defaults, **columns}


def line(line_id, stamp=JAN, **columns):
    defaults = {
        "invoice_id": 1,
        "track_id": 1,
        "unit_price": Decimal("0.99"),
        "quantity": 1,
    }
    return {"invoice_line_id": line_id, LOAD_TIMESTAMP: stamp, **defaults, **columns}
