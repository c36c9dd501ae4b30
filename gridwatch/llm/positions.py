"""Running sums over an order that no single task could sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwatch.session import materialize

#: Cells into which an order is cut.  A task sorts one cell of one group, so a group of any size is spread out.
CELLS = 4096


def source_key(source: Column) -> Column:
    """A key that is never null and sorts like the source's code points, with null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def running_total(
    df: DataFrame, within: Sequence[str], cell: str, order: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    Groups are the values of ``within``, none null; rows are ordered by ``cell``, then by ``order``.  Each cell is
    summed on its own, and the sums of the cells before it, at most ``CELLS`` per group, are added.  ``df`` is written
    once to the shared checkpoint folder, because both steps read it.
    """
    rows = materialize(df.withColumn("_amount", amount.cast("bigint")), "order")
    keys = [*within, cell]
    earlier_cells = Window.partitionBy(*within).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*keys).agg(F.sum("_amount").alias("_amount"))
    starts = cells.select(*keys, F.coalesce(F.sum("_amount").over(earlier_cells), F.lit(0)).alias("_before"))
    own = F.coalesce(F.sum("_amount").over(earlier_rows), F.lit(0))
    placed = rows.withColumn("_own", own).join(starts, keys)
    return placed.withColumn(name, F.col("_before") + F.col("_own")).drop("_before", "_own", "_amount")
