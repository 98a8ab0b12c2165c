"""Parsing of dirty text: dates, event times and JSON transaction events.

Every conversion yields NULL on bad input instead of failing, so the pipeline
runs the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.schemas import TX_EVENT

# A calendar date written exactly as yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An event time: yyyy-MM-dd, T or one space, HH:mm:ss, optionally a dot and 1-6 digits.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# No 'single quotes', and no "NaN" or "Infinity" where a number is due.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: str | Column) -> Column:
    """A date when the text is a real calendar date written yyyy-MM-dd, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def event_time(text: str | Column) -> Column:
    """A UTC timestamp for well-formed event-time text, else NULL (never shifted)."""
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_TEXT), t.try_cast("timestamp"))


def trim_spaces(text: str | Column) -> Column:
    """Remove leading and trailing space characters only (tabs, case and Unicode stay)."""
    return F.trim(_col(text))


def json_object(text: str | Column, data_type: str) -> Column:
    """The text read as ``data_type`` if it is exactly one JSON object, else NULL.

    Spark stops reading after the first complete value.  The text is therefore read as
    the first element of an array that an empty object ends: anything before,
    between or after leaves an array of another length, or none.  The array is handed
    to a function, because a condition and its result would each read the text.
    """
    elements = F.from_json(F.concat(F.lit("["), _col(text), F.lit(",{}]")), f"array<{data_type}>", STRICT_JSON)
    return F.transform(F.array(elements), lambda read: F.when(F.size(read) == 2, read[0]))[0]


def decode_event(value: str | Column) -> Column:
    """A UTF-8 message payload as a struct of the seven event fields, in their JSON types.

    NULL unless the payload is one JSON object.
    """
    fields = ", ".join(f"{name}: variant" for name in TX_EVENT.names)
    return json_object(_col(value).cast("string"), f"struct<{fields}>")


def event_fields(event: str | Column) -> list[Column]:
    """The seven typed fields of a decoded event, each NULL alone when its JSON type is wrong.

    Text counts only where text is due and numbers only where a number is due;
    a fraction is no id.
    """
    columns = []
    for field in TX_EVENT:
        value = _col(event)[field.name]
        found = F.schema_of_variant(value)
        if isinstance(field.dataType, T.StringType):
            fits = found == "STRING"
        elif isinstance(field.dataType, T.LongType):
            fits = found == "BIGINT"
        else:
            fits = found.isin("BIGINT", "DOUBLE") | found.startswith("DECIMAL")
        columns.append(F.when(fits, F.try_variant_get(value, "$", field.dataType.simpleString())).alias(field.name))
    return columns
