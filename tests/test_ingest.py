import json
from decimal import Decimal

import pytest

from tillstream.functions import messages as msg
from tillstream.operators import ingest as ing
from tillstream.plans import ingest as plans
from tillstream.sources import drops
from tillstream.sources.tables import TRANSACTION_FIELDS

# A made-up line item in the topic's shape.
GOOD = {"id": "9001-0000000000000000000042-1", "order_id": "9001", "order_time": "1500717910000",
        "store_number": "1", "department": "94", "register": "43", "amount": "2.50",
        "upc": "0000000000000000000042", "name": "PEARS", "description": "PEARS LOOSE"}


def _with(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()

CASES = [
    (None, msg.MALFORMED),
    (json.dumps(GOOD)[:60], msg.MALFORMED),
    ("", msg.MALFORMED),
    ("   ", msg.MALFORMED),
    (json.dumps(GOOD).replace('"', "'"), msg.MALFORMED),
    ("[" + json.dumps(GOOD) + "]", msg.MALFORMED),
    ("null", msg.MALFORMED),
    ("42", msg.MALFORMED),
    ("ERR register offline; buffer flushed", msg.MALFORMED),
    ("﻿" + json.dumps(GOOD), msg.MALFORMED),
    ("# export store 1", msg.MALFORMED),
    (_with(upc=_DROP), msg.MISSING),
    (json.dumps({"schema": {"type": "string"}, "payload": json.dumps(GOOD)}), msg.MISSING),
    (_with(order_time="1.5"), msg.BAD_TIME),
    (_with(order_time=" 12 "), msg.BAD_TIME),
    (_with(order_time=None), msg.BAD_TIME),
    (_with(order_time="9223372036854775807"), msg.BAD_TIME),
    (_with(order_time="9223372036855"), msg.BAD_TIME),
    (_with(order_time="2026-05-06T10:15:00Z"), msg.BAD_TIME),
    (_with(order_time="1.5E12"), msg.BAD_TIME),
    (_with(order_time=""), msg.BAD_TIME),
    (_with(amount="abc"), msg.BAD_AMOUNT),
    (_with(amount=None), msg.BAD_AMOUNT),
    (_with(amount="1.23456"), msg.BAD_AMOUNT),
    (_with(amount="-0.00001"), msg.BAD_AMOUNT),
    (_with(amount="1e20"), msg.BAD_AMOUNT),
    (_with(amount="123456789012345.5"), msg.BAD_AMOUNT),
    (_with(amount=" 2.50"), msg.BAD_AMOUNT),
    (_with(amount="$3.99"), msg.BAD_AMOUNT),
    (_with(amount="3,99"), msg.BAD_AMOUNT),
    (_with(amount=""), msg.BAD_AMOUNT),
    (_with(order_time="-42", amount="123456789012345"), msg.BAD_AMOUNT),
    (_with(order_time="1500717910000\n"), msg.BAD_TIME),
    (_with(amount="2.50\n"), msg.BAD_AMOUNT),
    (_with(amount="1e-2147483648"), msg.BAD_AMOUNT),
    (_with(amount="0.5e-2147483647"), msg.BAD_AMOUNT),
    (_with(amount="1e-99999999999999999999"), msg.BAD_AMOUNT),
    (_with(amount="0e40"), None),
    # Valid: negative, zero, trailing zeros, exponent, extra keys, null text fields, trailing text.
    (_with(amount="-6.99"), None),
    (_with(amount="0"), None),
    (_with(amount="1.6000"), None),
    (_with(amount="1.23450000"), None),
    (_with(amount="12.5e-3"), None),
    (_with(amount="+1E2"), None),
    (_with(amount="0.00000"), None),
    (_with(amount="99999999999999.9999"), None),
    (_with(amount=".5"), None),
    (_with(amount="-5."), None),
    (_with(amount="0." + "0" * 60), None),
    (_with(amount="0" * 60 + "1.5" + "0" * 60), None),
    (_with(amount="."), msg.BAD_AMOUNT),
    (_with(order_time="-1000"), None),
    (_with(order_time="0001500717910000"), None),
    (_with(order_time="9223372036854"), None),
    (_with(loyalty_id="LY1"), None),
    (_with(name=None, description=None), None),
    (json.dumps(GOOD) + "}", None),
    (json.dumps(GOOD) + "\r", None),
    ("  " + json.dumps(GOOD) + "  ", None),
    (json.dumps(GOOD).replace('"1"', "1").replace('"43"', "43"), None),
    (json.dumps(GOOD, ensure_ascii=False).replace("PEARS LOOSE", "PÊRAS ÉTÉ"), None),
    (json.dumps(dict(reversed(list(GOOD.items())))), None),
]


def _bare(**numbers):
    """The line item with bare numbers, spelled as given."""
    text = _with(**{field: f"<{field}>" for field in numbers})
    for field, number in numbers.items():
        text = text.replace(f'"<{field}>"', number)
    return text


BARE_NUMBERS = [
    (_bare(amount="1.50"), "1.50", None), (_bare(amount="1E3"), "1E3", None), (_bare(amount="-0.0"), "-0.0", None),
    (_bare(amount="12345678901234.5678"), "12345678901234.5678", None),
    (_bare(amount="12345678901234.56789"), "12345678901234.56789", msg.BAD_AMOUNT),
    (_bare(amount="0.00001"), "0.00001", msg.BAD_AMOUNT), (_bare(order_time="1.5e12", amount="2.0"), "2.0", msg.BAD_TIME),
    (_bare(store_number="1", register="43 ", amount=" 7.10 "), "7.10", None),
    (_bare(amount="01.5"), None, msg.MALFORMED), (_bare(amount="1."), None, msg.MALFORMED), (_bare(amount="+1"), None, msg.MALFORMED),
    (_bare(amount="1.5").replace("{", '{"extra": {"a": 1.50, "b": "}"}, "more": [2.50, "]"], "x": 3.0, ', 1), "1.5", None),
    (_with(name='5: "1.50", 3', description="\\" * 50_000 + "7:1.50 " * 50_000, amount="1.50"), "1.50", None),
    (_bare(amount="1.50")[:-60], None, msg.MALFORMED),
]


def test_bare_numbers_keep_their_text(spark):
    feed = spark.createDataFrame([(0, i, text) for i, (text, _, _) in enumerate(BARE_NUMBERS)], "partition int, offset bigint, value string")
    rows = {r.offset: r for r in ing.check(feed, ["partition", "offset"], "value").collect()}
    for i, (text, amount, error) in enumerate(BARE_NUMBERS):
        assert rows[i].error == error, text[:200]
        if amount:
            assert rows[i].amount == amount
            if error is None:
                assert rows[i].amount_value == Decimal(amount)
    assert rows[12]["name"] == '5: "1.50", 3'


@pytest.fixture(scope="module")
def checked(spark):
    rows = [(0, i, v) for i, (v, _) in enumerate(CASES)]
    feed = spark.createDataFrame(rows, "partition int, offset bigint, value string")
    return {r.offset: r for r in ing.check(feed, ["partition", "offset"], "value").collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_reason_codes(checked, index):
    assert checked[index].error == CASES[index][1], CASES[index][0]


def test_time_and_amount_are_converted_once(spark):
    feed = spark.createDataFrame([(0, 1, json.dumps(GOOD))], "partition int, offset bigint, value string")
    plan = ing.check(feed, ["partition", "offset"], "value")._jdf.queryExecution().executedPlan().toString()
    values, = [line for line in plan.splitlines() if "AS order_ms" in line]
    outcome, = [line for line in plan.splitlines() if "Generate " in line]
    assert "AS amount_value" in values and "try_cast" not in outcome, plan


def test_valid_fields_are_typed_exactly(spark):
    feed = spark.createDataFrame([(0, 1, _with(amount="1.6000", store_number=None)),
                                  (0, 2, json.dumps(GOOD).replace('"1"', "1"))],
                                 "partition int, offset bigint, value string")
    rows = {r.offset: r for r in ing.typed(ing.check(feed, ["partition", "offset"], "value"),
                                           ["partition", "offset"]).collect()}
    assert str(rows[1].amount) == "1.6000" and rows[1].store_number is None
    assert rows[2].store_number == "1"
    assert int(rows[1].order_time.timestamp() * 1000) == 1500717910000


def test_copies_count_once_and_every_message_lands_once(spark, tmp_path):
    rows = [(0, 1, json.dumps(GOOD)), (0, 1, json.dumps(GOOD)), (0, 2, "oops"), (1, 1, json.dumps(GOOD))]
    feed = spark.createDataFrame(rows, "partition int, offset bigint, value string")
    landing = plans.land_feed(feed, str(tmp_path / "landing"))
    landed = plans.read_landing(spark, landing)
    valid = ing.landed_transactions(landed, ["partition", "offset"]).collect()
    bad = ing.landed_quarantine(landed, ["partition", "offset"]).collect()
    assert sorted((r.partition, r.offset) for r in valid) == [(0, 1), (1, 1)]
    assert [(r.offset, r.record, r.error) for r in bad] == [(2, "oops", msg.MALFORMED)]


def test_raw_and_typed_views(spark):
    feed = spark.createDataFrame([(0, 1, _with(amount="abc")), (0, 2, _with(upc=_DROP)), (0, 3, "[]"),
                                  (0, 4, _with(name=None))], "partition int, offset bigint, value string")
    c = ing.check(feed, ["partition", "offset"], "value")
    raw = {r.offset: r for r in ing.raw_fields(c, ["partition", "offset"]).collect()}
    assert sorted(raw) == [1, 2, 4] and raw[2].upc is None and raw[1].amount == "abc"
    typed = {r.offset: r for r in ing.typed_attempt(c, ["partition", "offset"]).collect()}
    assert sorted(typed) == [1, 4]
    assert (typed[1].order_time_ok, typed[1].amount_ok, typed[1].amount) == (True, False, None)
    assert typed[4].name is None and typed[4].amount_ok


def test_drop_files_split_into_numbered_lines(spark, tmp_path):
    # Made-up store export: BOM, comment header, carriage returns and a repeated last line.
    folder = tmp_path / "drops"
    target = folder / "landing" / "pos" / "store=1" / "date=2026-05-09"
    target.mkdir(parents=True)
    lines = ["﻿# export store 1", json.dumps(GOOD) + "\r", "", json.dumps(GOOD) + "\r"]
    (target / "export-1.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    got = drops.read_drop_folder(spark, str(folder)).orderBy("line_no").collect()
    assert [r.path for r in got] == ["landing/pos/store=1/date=2026-05-09/export-1.jsonl"] * 4
    assert [r.line for r in got] == lines
    checked = {r.line_no: r.error for r in plans.checked_drop_lines(drops.read_drop_folder(spark, str(folder)))
               .collect()}
    assert checked == {1: msg.MALFORMED, 2: None, 3: msg.MALFORMED, 4: None}


def test_landed_feed_laws(spark, data_root):
    from tillstream.sources import tables
    feed = tables.feed(spark, f"{data_root}/sf0.01")
    distinct = feed.select("partition", "offset").distinct().count()
    c = plans.checked_feed(feed)
    valid = ing.typed(c, ["partition", "offset"]).count()
    bad = ing.quarantined(c, ["partition", "offset"]).count()
    assert valid + bad == distinct
    recon = plans.ingest_reconciliation(feed).collect()
    assert sum(r.messages for r in recon) == distinct
    assert sum(r.rows for r in recon) == feed.count()
    assert all(r.messages == r.valid + r.bad for r in recon)


def test_drop_reconciliation_laws(spark, data_root):
    from tillstream.sources import tables
    lines = tables.drop_lines(spark, f"{data_root}/sf0.01")
    recon = plans.drop_file_reconciliation(lines).collect()
    assert sum(r.lines for r in recon) == lines.count()
    assert all(r.lines == r.valid_lines + r.bad_lines for r in recon)
    summary = {(r.source, r.error): r.records for r in
               plans.bad_record_summary(tables.feed(spark, f"{data_root}/sf0.01"), lines).collect()}
    assert sum(v for (s, _), v in summary.items() if s == "drops") == sum(r.bad_lines for r in recon)


def test_late_messages_agree_for_any_bucket_size(spark):
    # Made-up offsets: hours rise, then an old hour arrives; a second partition has none late.
    rows = [(0, o, h) for o, h in [(1, 10), (2, 12), (3, 11), (4, 12), (5, 9), (9, 13), (10, 5)]] + \
           [(1, o, o) for o in range(1, 6)]
    hours = spark.createDataFrame(rows, "partition int, offset bigint, epoch_hour bigint")
    expected = [(0, 3, 11, 12, 1), (0, 5, 9, 12, 3), (0, 10, 5, 13, 8)]
    for bucket in (1, 2, 3, 1 << 20):
        got = sorted(map(tuple, ing.late_messages(hours, bucket).collect()))
        assert got == expected, bucket


def test_all_fields_listed_once():
    assert len(set(TRANSACTION_FIELDS)) == 10


def test_kafka_records_decode_to_messages(spark):
    import datetime as dt

    from tillstream.sources.feed import kafka_messages
    # Made-up records in the Kafka source's shape: bytes key and value, a null tombstone.
    records = spark.createDataFrame(
        [(b"1", json.dumps(GOOD).encode(), "pos", 0, 5, dt.datetime(2026, 5, 4), 0),
         (None, None, "pos", 1, 7, dt.datetime(2026, 5, 4), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    msgs = kafka_messages(records)
    assert msgs.columns == ["partition", "offset", "broker_time", "msg_key", "value"]
    checked = {r.offset: r.error for r in ing.check(msgs, ["partition", "offset"], "value").collect()}
    assert checked == {5: None, 7: msg.MALFORMED}
