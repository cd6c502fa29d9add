"""Small reusable column expressions and join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that a join will broadcast explicitly.
BROADCAST_ROW_LIMIT = 100_000

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strict_int(text: Column, what: str) -> Column:
    """Integer value of ``text``; raises when non-null text is not an integer.

    No trimming: ``" 1"`` or ``"1.0"`` is not an integer.  Null stays null.
    """
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(value, F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), text)))
    )


def required(value: Column, message: Column | str) -> Column:
    """``value``, or a job failure when it is null."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.coalesce(value, F.raise_error(msg))


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join to a dimension table, broadcasting it only after checking its size.

    The check counts at most ``limit + 1`` rows of ``small``; above the limit
    the join is left to Spark (sort-merge or adaptive re-planning).
    """
    if small.limit(limit + 1).count() <= limit:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def sorted_distinct(values: Column) -> Column:
    """Aggregate: ascending distinct non-null values as an array."""
    return F.sort_array(F.collect_set(values))
