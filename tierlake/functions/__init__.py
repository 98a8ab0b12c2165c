"""Column expressions shared by the pipeline's operators (all JVM-side built-ins)."""

from tierlake.functions.hashing import hash_diff
from tierlake.functions.money import money, money_mean, to_cents_decimal
from tierlake.functions.parsing import (decode_event, event_time, json_object,
                                        strict_date, trim_spaces)

__all__ = ["hash_diff", "money", "money_mean", "to_cents_decimal", "decode_event",
           "event_time", "json_object", "strict_date", "trim_spaces"]
