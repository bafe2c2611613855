"""Ordered list aggregation and array-to-string formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)


def collect_ordered_list(
    value: Column | str, order_by: Sequence[str], where: Column | None = None
) -> Column:
    """Aggregate ``value`` into an array sorted by ``order_by``, preserving nulls and duplicates.

    This materializes the entire group, so use it only when the list itself is the result.
    """
    value_col = col(value) if isinstance(value, str) else value
    entry = struct(*order_by, value_col.alias("_item"))
    if where is not None:
        entry = when(where, entry)
    return sort_array(collect_list(entry))["_item"]


def array_to_string(
    values: Column, separator: str = ",", null_text: str = "null"
) -> Column:
    """Join array elements into a delimited string. An empty array yields an empty string."""
    return array_join(values.cast("array<string>"), separator, null_text)
