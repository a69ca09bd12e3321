"""Small transaction frames built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillstream.sources.tables import TRANSACTION_SCHEMA

# An hour used as origin by the built cases: 2017-07-22 10:00 UTC.
BASE_HOUR = 416866
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def at_hour(hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return EPOCH + dt.timedelta(hours=hour, minutes=minute, seconds=second)


def tx_rows(spark, rows):
    """rows: dicts with any of the ten fields; the rest get defaults."""
    full = []
    for i, r in enumerate(rows):
        full.append((
            r.get("id", f"id-{i}"), r.get("order_id", f"o-{i}"), r["order_time"],
            r.get("store_number", "1"), r.get("department", "94"), r.get("register", "1"),
            Decimal(str(r.get("amount", "1"))), r.get("upc", "0000000000000000000042"),
            r.get("name", "PEARS"), r.get("description", "PEARS LOOSE")))
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)
