"""Ingestion operators: distinct messages, validation, landed and quarantined rows.

Validation is narrow (no shuffle).  The one shuffle is the de-duplication of
topic messages, a hash aggregate with map-side partial aggregation, so even
a message copied many times is reduced to one row per map task before it
moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions import messages as msg
from tillstream.functions.time import epoch_hour, long_div

from tillstream.sources.tables import TRANSACTION_FIELDS, TRANSACTION_SCHEMA

MESSAGE_KEY = ["partition", "offset"]
# A message's position and the time it was appended, which tells versions of a transaction apart.
ARRIVAL = [*MESSAGE_KEY, "broker_time"]
LINE_KEY = ["path", "line_no"]


def distinct_messages(feed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (partition, offset, value), with the columns in ``extra``.

    Rows repeating a message are exact copies (a topic position holds one
    value), so this is one row per message.  Grouping by the value as well
    keeps the aggregate a hash aggregate; keeping ``first(value)`` per
    position instead would force a sort-based aggregate over the whole feed.
    """
    return feed.select(*MESSAGE_KEY, *extra, "value").distinct()


def check(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Keys, the original text as ``record`` and the validation columns."""
    parsed = df.select(*keys, F.col(text_col).alias("record"), *msg.parsed_columns(text_col))
    # Converted in a step of its own, as the error and the value would otherwise each convert the text.
    converted = parsed.select("*", *msg.converted_columns())
    # The generator keeps later filters above the parse, which would otherwise be repeated within them.
    return converted.select(*keys, "record", F.inline_outer(F.array(F.struct(*msg.checked_columns("record")))))


def typed(checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Valid rows as typed transactions: keys and the ten fields."""
    fields = [F.timestamp_millis("order_ms").alias("order_time") if f == "order_time"
              else F.col("amount_value").alias("amount") if f == "amount" else F.col(f)
              for f in TRANSACTION_FIELDS]
    return checked.where(F.col("error").isNull()).select(*keys, *fields)


def quarantined(checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rejected rows: keys, the original text and the reason code."""
    return checked.where(F.col("error").isNotNull()).select(*keys, "record", "error")


def raw_fields(checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that are one JSON object, with the ten fields as untyped text."""
    ok = F.col("error").isNull() | (F.col("error") != msg.MALFORMED)
    return checked.where(ok).select(*keys, *TRANSACTION_FIELDS)


def typed_attempt(checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows holding all ten keys, with time and amount converted where possible
    and flags telling which conversions succeeded."""
    ok = F.col("error").isNull() | ~F.col("error").isin(msg.MALFORMED, msg.MISSING)
    fields = [F.timestamp_millis("order_ms").alias("order_time") if f == "order_time"
              else F.col("amount_value").alias("amount") if f == "amount" else F.col(f)
              for f in TRANSACTION_FIELDS]
    return checked.where(ok).select(*keys, *fields,
                                    F.col("order_ms").isNotNull().alias("order_time_ok"),
                                    F.col("amount_value").isNotNull().alias("amount_ok"))


def landing_rows(checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One frame for a single-pass write of both outcomes.

    Valid rows carry the typed fields, rejected rows the original text and
    reason; ``outcome`` ('valid' or 'quarantined') is the partition column, so
    the transactions table and the quarantine table are written by one job
    without parsing the input twice.
    """
    valid = F.col("error").isNull()
    fields = [F.when(valid, F.timestamp_millis("order_ms")).alias("order_time") if f == "order_time"
              else F.when(valid, F.col("amount_value")).alias("amount") if f == "amount"
              else F.when(valid, F.col(f)).alias(f)
              for f in TRANSACTION_FIELDS]
    return checked.select(*keys, *fields,
                          F.when(~valid, F.col("record")).alias("record"), "error",
                          F.when(valid, F.lit("valid")).otherwise(F.lit("quarantined")).alias("outcome"))


def landing_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    """Schema of a landing folder: keys, the ten typed fields, record, error, outcome."""
    return T.StructType([*key_fields, *TRANSACTION_SCHEMA.fields,
                         T.StructField("record", T.StringType()), T.StructField("error", T.StringType()),
                         T.StructField("outcome", T.StringType())])


FEED_LANDING_SCHEMA = landing_schema([T.StructField("partition", T.IntegerType()),
                                      T.StructField("offset", T.LongType()),
                                      T.StructField("broker_time", T.TimestampType())])


def landed_transactions(landing: DataFrame, keys: Sequence[str]) -> DataFrame:
    return landing.where(F.col("outcome") == "valid").select(*keys, *TRANSACTION_FIELDS)


def landed_quarantine(landing: DataFrame, keys: Sequence[str]) -> DataFrame:
    return landing.where(F.col("outcome") == "quarantined").select(*keys, "record", "error")


def valid_hours(checked: DataFrame, keys: Sequence[str], toward_zero: bool = True) -> DataFrame:
    """Keys and the epoch hour of every valid row."""
    return (checked.where(F.col("error").isNull())
                   .select(*keys, epoch_hour(F.timestamp_millis("order_ms"), toward_zero).alias("epoch_hour")))


def late_messages(hours: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Valid messages whose hour is older than a later hour already seen in their partition.

    ``seen_hour`` is the greatest hour among valid messages of the same topic
    partition with a smaller offset.  One partition may hold most messages, so
    the running max is taken within (partition, offset bucket) windows, and the
    max of all earlier buckets comes from a small per-bucket summary joined
    back on the bucket key.
    """
    b = hours.withColumn("bucket", long_div(F.col("offset"), bucket_size))
    before = (Window.partitionBy("partition", "bucket").orderBy("offset")
                    .rowsBetween(Window.unboundedPreceding, -1))
    local = b.withColumn("local_seen", F.max("epoch_hour").over(before))
    summary = local.groupBy("partition", "bucket").agg(F.max("epoch_hour").alias("bucket_max"))
    earlier = Window.partitionBy("partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("partition", "bucket", F.max("bucket_max").over(earlier).alias("carried"))
    seen = F.greatest("local_seen", "carried")
    return (local.join(carried, ["partition", "bucket"])
                 .withColumn("seen_hour", seen)
                 .where(F.col("epoch_hour") < F.col("seen_hour"))
                 .select("partition", "offset", "epoch_hour", "seen_hour",
                         (F.col("seen_hour") - F.col("epoch_hour")).alias("hours_late")))
