"""Forward fill along an ordered key, without putting a whole partition in one task.

A plain ``last(c, ignorenulls=True)`` window partitioned by file would sort every
line of a file in a single task; one archive file may hold a large share of all
lines, so that does not scale. ``carry_forward`` instead cuts the order key into
fixed-size blocks:

1. rows are hash-partitioned by (partition keys, block) and filled within their
   block by a window over that block only (bounded work per window group);
2. each block's last non-null values form a small summary table (one row per
   block, built from the same exchange, so the input is scanned once);
3. a window over the summary, ordered by block, gives each block the values
   carried in from all earlier blocks of its partition;
4. the carried-in values patch the rows that had nothing earlier in their block.

Step 3 holds one row per block, i.e. ``rows / block_size`` rows for the largest
partition. The join in step 4 is an equi-join on (partition keys, block) against
that summary; adaptive execution turns it into a broadcast join when the
measured summary is small and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16


def block_of(order_col: str, block_size: int) -> Column:
    """Block number of an integral order key (monotonic in the key)."""
    return F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint")


def carry_forward(
    df: DataFrame,
    cols: Sequence[str],
    partition_by: Sequence[str],
    order_by: str | Sequence[str],
    block_size: int = DEFAULT_BLOCK_SIZE,
    num_partitions: int | None = None,
    block_col: str | None = None,
    nondecreasing: bool = False,
) -> DataFrame:
    """Replace each column in ``cols`` by its last non-null value at or before the row.

    Rows are ordered by ``order_by`` (one column or several, the first integral)
    within each group of ``partition_by``; values never reset inside a group.
    Blocks are ``first order column // block_size`` unless ``block_col`` names a
    column that already holds a block number monotonic in the order (such as a
    file split's start offset). Returns the input columns with ``cols`` filled.
    Ties in the order have no defined order.

    ``nondecreasing=True`` declares that the non-null values of each column never
    decrease along the order (such as the line number of the latest game start).
    The last value is then simply the largest one, so the block summary is a
    ``max`` hash aggregate with map-side combine, taken before the rows are
    shuffled, instead of a sort of the shuffled rows.
    """
    cols = list(cols)
    keys = list(partition_by)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    blk = "_cf_block"
    block = F.col(block_col) if block_col else block_of(order[0], block_size)
    base = df.withColumn(blk, block)
    part_cols = [*keys, blk]
    base = base.repartition(num_partitions, *part_cols) if num_partitions else base.repartition(*part_cols)

    in_block = Window.partitionBy(*part_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def fill(c, w):
        return F.max(c).over(w) if nondecreasing else F.last(c, ignorenulls=True).over(w)

    local = base.select(
        *[c for c in base.columns if c not in cols],
        *[fill(c, in_block).alias(c) for c in cols],
    )

    # Last non-null value of each block: one row per block.
    if nondecreasing:
        summary = df.withColumn(blk, block).groupBy(*part_cols).agg(*[F.max(c).alias(c) for c in cols])
    else:
        summary = base.groupBy(*part_cols).agg(
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in cols]
        )
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *part_cols,
        *[fill(c, earlier).alias(f"_cf_in_{c}") for c in cols],
    )

    out = local.join(carried, on=part_cols, how="left")
    return out.select(
        *[c for c in df.columns if c not in cols],
        *[F.coalesce(F.col(c), F.col(f"_cf_in_{c}")).alias(c) for c in cols],
    ).select(*df.columns)


def number_rows_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str | Sequence[str],
    name: str = "pos",
    block_size: int = DEFAULT_BLOCK_SIZE,
    block_col: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based place of each row within its partition, in order.

    Same blocked scheme as ``carry_forward``: rows are numbered inside their block,
    block sizes are summed over earlier blocks on a one-row-per-block table, and
    the offset is added, so no task ever holds a whole partition.
    """
    keys = list(partition_by)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    blk = "_nr_block"
    block = F.col(block_col) if block_col else block_of(order[0], block_size)
    base = df.withColumn(blk, block)
    part_cols = [*keys, blk]
    base = base.repartition(*part_cols)
    local = base.withColumn(name, F.row_number().over(Window.partitionBy(*part_cols).orderBy(*order)))
    sizes = base.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("_nr_size"))
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part_cols, F.coalesce(F.sum("_nr_size").over(earlier), F.lit(0)).alias("_nr_offset"))
    out = local.join(offsets, on=part_cols, how="left")
    return out.withColumn(name, (F.col(name) + F.col("_nr_offset")).cast("bigint")).drop(blk, "_nr_offset")


def sum_before(df: DataFrame, partition_by: Sequence[str], order_by: str, value: Column, name: str,
               block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the partition's earlier rows, in the order of an integral column.

    Blocked like ``carry_forward``; both uses of the shuffled rows share one shuffle.
    """
    keys = [*partition_by, "_sb_block"]
    block = F.coalesce(block_of(order_by, block_size), F.lit(0))
    base = df.withColumn("_sb_block", block).repartition(*keys)
    inside = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    sums = base.groupBy(*keys).agg(F.sum(value).alias("_sb_sum"))
    earlier = Window.partitionBy(*partition_by).orderBy("_sb_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, F.coalesce(F.sum("_sb_sum").over(earlier), F.lit(0)).alias("_sb_start"))
    total = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("_sb_start")
    return base.join(starts, keys).withColumn(name, total).drop("_sb_block", "_sb_start")
