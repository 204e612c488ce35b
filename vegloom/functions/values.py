"""General-purpose column expressions for strings and numbers."""

import json
import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return _reduce_balanced(list(conditions), or_, neutral=False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return _reduce_balanced(list(conditions), and_, neutral=True)


def _reduce_balanced(
    conditions: Sequence[Column], operator: Callable, neutral: bool
) -> Column:
    """Reduce conditions as a balanced tree, so thousands of them do not overflow Spark's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(neutral)
    middle = len(conditions) // 2
    halves = conditions[:middle], conditions[middle:]
    return operator(*(_reduce_balanced(half, operator, neutral) for half in halves))


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build a typed constant array from one JSON literal instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_values(value: Column, mapping: Mapping) -> Column:
    """Look up a value in a small literal map, returning null if the key is missing."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.try_element_at(map_col, value)


def is_floating_type(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore hold NaN."""
    return isinstance(data_type, (DoubleType, FloatType))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = (field.name for field in df.schema if is_floating_type(field.dataType))
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    )


def is_blank(text: Column) -> Column:
    """Return true if a string is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def normalize_text(text: Column, whitespace_chars: str = " ") -> Column:
    """Lowercase text, collapse each run of ``whitespace_chars`` to a single space, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), f"[{whitespace_chars}]+", " "))


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for 64-bit values."""
    dividend = value.cast("long")
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate non-null values into a weighted mean, or null if there are none.

    Weights must be positive.
    """
    return F.sum(value.cast("double") * weight) / F.sum(
        F.when(value.isNotNull(), weight)
    )


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), (position % 64).cast("int")
    )


def null_safe_hash(*columns: str, seed: int = 0) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, reflects which columns are null."""
    return F.xxhash64(
        F.lit(seed), *(expr for name in columns for expr in (F.isnull(name), name))
    )
