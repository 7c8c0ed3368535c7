"""Aggregate expressions shared by operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_in_order(values: list[str], key: list[Column], where: Column | None = None) -> Column:
    """The group's first row by ``key`` (ascending), as a struct of ``values``.

    It is the minimum of a struct whose leading fields are the sort key, so it
    is an ordinary mergeable aggregate: a large group is reduced map-side and
    never sorted in one task.  Negate a numeric key field to order it
    descending; later key fields break ties.  Only rows that meet ``where``
    count; without any, the result is NULL.
    """
    row = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)], *[F.col(v) for v in values])
    return F.min(row if where is None else F.when(where, row))
