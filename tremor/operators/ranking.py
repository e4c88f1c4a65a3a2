"""Numbering rows within groups without putting a large group in one task.

``row_number()`` over a window partitioned by a group sends all rows of a
group to one task. When one group holds a large share of all rows (one
lookup circle around the busiest place), that task does most of the work.
Here the rows are instead range-partitioned and sorted on the group *and*
the order columns, so a large group spreads over many tasks. Each row's
number is then its position within its task, plus the number of rows of
its group in earlier tasks. Those counts come from a small table with one
row per (group, task), and only that table is combined across tasks.

The positions are read twice (for the counts and for the numbers), so the
sorted, tagged rows are checkpointed once into the session's checkpoint
folder: both reads then see the same tasks, and a lost executor cannot
make them disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.session import checkpoint_root

_TASK_BITS = 33  # monotonically_increasing_id: task index in the upper bits


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    name: str = "rank",
    small_group_table: bool = True,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group, following ``order_cols``.

    Rows tied on every order column get consecutive numbers in some order.
    ``small_group_table`` broadcasts the per-(group, task) counts; pass
    ``False`` when there may be millions of groups.
    """
    ordered = df.orderBy(*[F.col(g).asc() for g in group_cols], *order_cols)
    mid = F.monotonically_increasing_id()
    checkpoint_root(df.sparkSession)
    tagged = (
        ordered.withColumn("_mid", mid)
        .withColumn("_task", F.shiftright(F.col("_mid"), _TASK_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _TASK_BITS) - 1)))
        .checkpoint(eager=True)
    )
    spans = tagged.groupBy(*group_cols, "_task").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    if small_group_table:
        spans = F.broadcast(spans)
    numbered = tagged.join(spans, [*group_cols, "_task"])
    number = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return numbered.withColumn(name, number).drop("_mid", "_task", "_pos", "_first", "_before")
