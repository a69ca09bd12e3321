"""Column expressions that validate and type one JSON line item.

A message passes when it is one JSON object holding all ten fields, its
``order_time`` is a whole number of milliseconds and its ``amount`` is a plain
numeral that fits ``decimal(18,4)`` exactly.  The first failed check names the
reason; the checks run in this order:

``malformed_json``
    null, or not one JSON object (cut off, empty, single quotes, an array, a
    scalar, plain text, a byte-order mark or comment in front).  Text after a
    complete object is ignored, as is JSON white space around it.
``missing_field``
    one of the ten keys is absent (a key present with JSON null is not
    missing; extra keys are ignored).
``invalid_order_time``
    null, or not an optional minus and digits within +-9223372036854.
``invalid_amount``
    null, not a plain numeral (optional sign, fraction, exponent; no spaces,
    symbols or commas), or not exactly representable in decimal(18,4).

Everything is a built-in expression, so validation runs inside whole-stage
code generation next to the scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.sources.tables import AMOUNT_TYPE, TRANSACTION_FIELDS

MALFORMED = "malformed_json"
MISSING = "missing_field"
BAD_TIME = "invalid_order_time"
BAD_AMOUNT = "invalid_amount"
REASONS = [MALFORMED, MISSING, BAD_TIME, BAD_AMOUNT]

# Greatest magnitude of a millisecond count that still converts to a timestamp.
MAX_ORDER_MS = 9_223_372_036_854

_CORRUPT = "_corrupt_record"
_RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TRANSACTION_FIELDS]
                           + [T.StructField(_CORRUPT, T.StringType())])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                 "columnNameOfCorruptRecord": _CORRUPT}

# The end is \z, as $ would also match before a last line feed.
_MILLIS = r"^-?0*[0-9]{1,13}\z"
_PLAIN_AMOUNT = r"^[+-]?(?:[0-9]++\.?+|[0-9]*+\.[0-9]{1,4}+0*+)\z"
_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMERAL_PARTS = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"


# A bare number of a JSON object, after all that stands before it: other characters, strings, and lists or objects
# with none inside.  The loops are possessive, so long messages need no deep stack.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BEFORE = (rf"(?:[^\"0-9\[\]{{}}-]++|{_STRING}|\{{(?:[^{{}}\"]++|{_STRING})*+\}}|\[(?:[^\[\]\"]++|{_STRING})*+\])*+")
_BARE_NUMBER = (rf"(?s)\G((?:^\s*+\{{)?+{_BEFORE})"
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}])")


def quote_numbers(text: Column) -> Column:
    """A JSON object's text with its bare numbers put in quotes, so that parsing keeps their exact text.

    Without this ``1.50`` would become ``1.5`` and long amounts would be rounded.  Text that isn't a valid number stays as
    it is, so what is malformed remains so.
    """
    may_have_one = text.rlike(r":\s*+-?[0-9]")
    return F.when(may_have_one, F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')).otherwise(text)


def parse_fields(text: Column) -> Column:
    """Struct of the ten fields as text (JSON strings unescaped, bare numbers
    and booleans as their JSON text, absent or null as null) plus the
    corrupt-record marker."""
    return F.from_json(quote_numbers(text), _RAW_SCHEMA, _JSON_OPTIONS)


def order_time_millis(raw: Column) -> Column:
    """The millisecond count of a valid ``order_time`` text, else null."""
    value = raw.try_cast("bigint")
    return F.when(raw.rlike(_MILLIS) & (F.abs(value) <= MAX_ORDER_MS), value)


def exact_amount(raw: Column) -> Column:
    """The exact decimal(18,4) value of a valid ``amount`` text, else null.

    A numeral is exact when, after dropping trailing zeros of its digits, it
    needs at most four places after the point; its magnitude must also fit.
    Without an exponent one pattern tells, so only the rest is taken apart.
    """
    int_part = F.regexp_extract(raw, _NUMERAL_PARTS, 1)
    frac_part = F.regexp_extract(raw, _NUMERAL_PARTS, 2)
    power = F.regexp_extract(raw, _NUMERAL_PARTS, 3)
    # Null, and so never exact, for an exponent beyond a long.
    exponent = F.when(power == "", F.lit(0)).otherwise(power.try_cast("bigint"))
    digits = F.concat(int_part, frac_part)
    significant = F.regexp_replace(digits, "0+$", "")
    trailing_zeros = F.length(digits) - F.length(significant)
    exact = F.length(frac_part) - trailing_zeros - AMOUNT_TYPE.scale <= exponent
    value = F.when(significant == "", F.lit(0).cast(AMOUNT_TYPE)).when(exact, raw.try_cast(AMOUNT_TYPE))
    return F.when(raw.rlike(_PLAIN_AMOUNT), raw.try_cast(AMOUNT_TYPE)).when(raw.rlike(_NUMERAL), value)


def parsed_columns(text_col: str = "value") -> list[Column]:
    """First projection: the parsed struct ``_parsed`` and the key list ``_keys``."""
    text = F.col(text_col)
    return [parse_fields(text).alias("_parsed"), F.json_object_keys(text).alias("_keys")]


def converted_columns() -> list[Column]:
    """Second projection, over ``parsed_columns``: ``order_ms`` and ``amount_value``, null where the text isn't valid."""
    parsed = F.col("_parsed")
    return [order_time_millis(parsed["order_time"]).alias("order_ms"), exact_amount(parsed["amount"]).alias("amount_value")]


def checked_columns(text_col: str = "value") -> list[Column]:
    """Third projection, over both: the ten text fields, ``order_ms``, ``amount_value`` and ``error`` (null when valid)."""
    text, parsed, keys = F.col(text_col), F.col("_parsed"), F.col("_keys")
    is_object = text.isNotNull() & keys.isNotNull() & parsed.isNotNull() & parsed[_CORRUPT].isNull()
    has_all = reduce(and_, [F.array_contains(keys, F.lit(f)) for f in TRANSACTION_FIELDS])
    error = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit(MALFORMED))
              .when(~has_all, F.lit(MISSING))
              .when(F.col("order_ms").isNull(), F.lit(BAD_TIME))
              .when(F.col("amount_value").isNull(), F.lit(BAD_AMOUNT)))
    return ([parsed[f].alias(f) for f in TRANSACTION_FIELDS]
            + [F.col("order_ms"), F.col("amount_value"), error.alias("error")])
