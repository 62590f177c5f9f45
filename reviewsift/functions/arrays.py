"""Per-row statistics and transformations for array columns."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_repeat,
    concat,
    from_json,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reviewsift.functions.numbers import safe_divide


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict; ``F.lit`` would make a JVM call for each element."""
    return from_json(lit(json.dumps(value)), data_type)


def count_in(items: Column, values: Iterable[str]) -> Column:
    """Count the items that appear in ``values``, including duplicates."""
    return size(F.filter(items, lambda item: item.isin(*values)))


def distinct_ratio(items: Column) -> Column:
    """Return the ratio of distinct items to total items, or 0 for an empty array."""
    return safe_divide(size(array_distinct(items)), size(items))


def repetition_ratio(sorted_items: Column) -> Column:
    """Return the ratio of distinct items occurring more than twice to total items. The array must be sorted."""
    shifted = F.slice(sorted_items, 3, size(sorted_items))
    repeated = zip_with(
        sorted_items, shifted, lambda item, lead_item: when(item == lead_item, item)
    )
    return safe_divide(
        size(array_compact(array_distinct(repeated))), size(sorted_items)
    )


def bigrams(items: Column) -> Column:
    """Join each pair of adjacent strings with a space."""
    num_pairs = greatest(size(items) - 1, lit(0))
    return zip_with(
        F.slice(items, 1, num_pairs),
        F.slice(items, 2, num_pairs),
        lambda first, second: concat(first, lit(" "), second),
    )


def total(numbers: Column) -> Column:
    """Return the sum of the array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def sum_of_squares(numbers: Column) -> Column:
    """Return the squared L2 norm of the array."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x * x)


def l2_normalise(numbers: Column) -> Column:
    """Divide each element by the array's L2 norm."""
    norms = array_repeat(sqrt(sum_of_squares(numbers)), size(numbers))
    return zip_with(numbers, norms, lambda x, norm: x / norm)


def mean(numbers: Column) -> Column:
    """Return the mean, or 0 for an empty array."""
    return safe_divide(total(numbers), size(numbers))


def array_stddev(numbers: Column) -> Column:
    """Return the population standard deviation, or 0 for an empty array."""
    means = array_repeat(mean(numbers), size(numbers))
    deviations = zip_with(numbers, means, lambda x, avg: x - avg)
    return sqrt(safe_divide(sum_of_squares(deviations), size(numbers)))


def seeded_shuffle(items: Column, seed: Column) -> Column:
    """Shuffle the array deterministically using the seed."""
    return _shuffle_with_positions(items, seed)["item"]


def drop_random_items(items: Column, count: Column, seed: Column) -> Column:
    """Drop ``count`` random items determined by the seed, preserving the order of the rest."""
    remaining = F.slice(
        _shuffle_with_positions(items, seed), count.cast("int") + 1, size(items)
    )
    return sort_array(remaining)["item"]


def _shuffle_with_positions(items: Column, seed: Column) -> Column:
    """Return ``(position, item)`` structs sorted by a seeded hash of the position."""

    def add_sort_key(item: Column, position: Column) -> Column:
        entry = struct(position.alias("position"), item.alias("item"))
        return struct(xxhash64(seed, position).alias("key"), entry.alias("entry"))

    return sort_array(transform(items, add_sort_key))["entry"]
