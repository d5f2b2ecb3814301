"""Numbers for the rows of groups of any size, without gathering a group in one task.

Each task numbers its own rows of every group as it writes them; the tasks' counts,
summed in task order, then say where each task's numbers start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_starts(rows: DataFrame, task: str, group: str, amount: Column, name: str) -> DataFrame:
    """For every (task, group), the summed ``amount`` of the group in earlier tasks, as ``name``."""
    totals = rows.groupBy(task, group).agg(F.sum(amount).alias(name))
    before = Window.partitionBy(group).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(task, group, F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name))
