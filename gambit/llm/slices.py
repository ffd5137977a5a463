"""Running totals over ordered groups of any size.

Rows are written in their order, cut into slices by range, so that a large group fills many slices. A row's running
total is that of the slices before its own, which come from a table of one row per group and slice, and that of the
rows before it in its slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.sources import fs

SLICE = "slice_"
_EARLIER = (Window.unboundedPreceding, -1)


def in_slices(rows: DataFrame, *order: str) -> DataFrame:
    """The rows as a written table, with the number of their slice; slices ascend by `order`."""
    # Written first: range partitioning reads its input twice.
    rows, _ = fs.materialize(rows, "unordered")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return fs.materialize(ordered.withColumn(SLICE, F.spark_partition_id()), "slices")[0]


def before_slice(value: Column, *group: str) -> Column:
    """Sum of `value` over the group's earlier slices, in a table of one row per group and slice."""
    return F.coalesce(F.sum(value).over(Window.partitionBy(*group).orderBy(SLICE).rowsBetween(*_EARLIER)), F.lit(0))


def before_row(value: Column, group: tuple[str, ...], *order: str) -> Column:
    """Sum of `value` over the rows before this one in its group and slice."""
    window = Window.partitionBy(*group, SLICE).orderBy(*order).rowsBetween(*_EARLIER)
    return F.coalesce(F.sum(value).over(window), F.lit(0))
