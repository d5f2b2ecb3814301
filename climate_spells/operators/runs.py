"""Gaps-and-islands run labelling, the core of wave detection.

A *run* is a maximal stretch of consecutive rows of one station whose candidate flag is
true. Runs are found with two window functions over the date-ordered rows of each
station:

* ``prev_candidate = lag(candidate, 1, false)``: the default applies to a station's first
  row only; a NULL predecessor stays NULL;
* ``block = running sum of (candidate <> prev_candidate)``: an inequality that
  propagates NULL, summed with NULLs ignored.

So a NULL flag leaves the running sum unchanged on its own row and the next, which
bridges NULL days (and can merge two hot spells around a NULL-bounded cool spell); a
series that starts with NULLs has a NULL ``block`` until two adjacent rows are
non-NULL. This is kept on purpose; ``add_calendar_runs`` is the strict alternative.

Both windows share one partitioning and one sort order, so Spark plans a single exchange
(hash on the station key) and a single sort for them, and the aggregate that follows
reuses that partitioning with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def station_window(keys: list[str], order_by: str = "date"):
    return Window.partitionBy(*keys).orderBy(order_by)


def add_blocks(
    df: DataFrame,
    flags: dict[str, tuple[str, str]],
    keys: list[str],
    order_by: str = "date",
) -> DataFrame:
    """For each flag column, add its previous-row flag and run id.

    ``flags`` maps a flag column to the (prev, block) names to add. All flags share one
    window specification, so however many flags there are, Spark evaluates them in one
    sort of each station's rows.
    """
    w = station_window(keys, order_by)
    with_prev = df.select(
        "*", *[F.lag(F.col(f), 1, False).over(w).alias(prev) for f, (prev, _) in flags.items()]
    )
    frame = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return with_prev.select(
        "*",
        *[
            F.sum((F.col(f) != F.col(prev)).cast("int")).over(frame).cast("bigint").alias(block)
            for f, (prev, block) in flags.items()
        ],
    )


def label_runs(
    series: DataFrame,
    candidate: Column,
    keys: list[str] | None = None,
    order_by: str = "date",
) -> DataFrame:
    """Add ``candidate``, ``prev_candidate`` and ``block`` to a per-station daily series.

    Without NULLs the k-th candidate run of a station gets block ``2k - 1``. The frame is
    RANGE-based, so two rows on one date share one block (one row per date is the
    expected input).
    """
    keys = keys or ["station"]
    labelled = series.withColumn("candidate", candidate)
    return add_blocks(labelled, {"candidate": ("prev_candidate", "block")}, keys, order_by)


def summarize_runs(
    labelled: DataFrame,
    severe: Column,
    keys: list[str] | None = None,
    severe_name: str = "severe_days",
) -> DataFrame:
    """One row per (keys, block) group of candidate rows, qualifying or not.

    Candidate rows are kept only after labelling: filtering first would merge every run.
    ``from_date``/``to_date`` are the first and last dates, ``duration_days`` the row count
    (not the date span: missing days do not end a run), ``severe_name`` the count of
    severe rows (a NULL is not severe), ``max_temp_c`` the highest maximum and
    ``min_temp_c`` the lowest minimum (NULLs skipped).
    """
    keys = keys or ["station"]
    return (
        labelled.where(F.col("candidate"))
        .groupBy(*keys, "block")
        .agg(
            F.min("date").alias("from_date"),
            F.max("date").alias("to_date"),
            F.count(F.lit(1)).alias("duration_days"),
            F.count_if(F.coalesce(severe, F.lit(False))).alias(severe_name),
            F.max("max_temp_c").alias("max_temp_c"),
            F.min("min_temp_c").alias("min_temp_c"),
        )
    )


def add_calendar_runs(
    df: DataFrame,
    flags: dict[str, str],
    keys: list[str],
    order_by: str = "date",
) -> DataFrame:
    """For each flag column, add a calendar run id (the name ``flags`` maps it to).

    A candidate row continues a calendar run when the previous row of the station is on
    the day before and is a candidate too; otherwise it starts a new run, so a missing
    day or a NULL flag ends a run. The run id is the running count of starts. The window
    is the one ``add_blocks`` uses, so row runs and calendar runs of any number of rules
    come from a single sort of each station's rows (one row per date is the expected
    input).
    """
    w = station_window(keys, order_by)
    prev_day = F.lag(F.col(order_by)).over(w)
    with_prev = df.select(
        "*", prev_day.alias("_prev_day"), *[F.lag(F.col(f)).over(w).alias(f"_prev_{f}") for f in flags]
    )
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = []
    for f, run in flags.items():
        continues = F.coalesce(F.col(f"_prev_{f}"), F.lit(False)) & (
            F.date_add(F.col("_prev_day"), 1) == F.col(order_by)
        )
        start = F.coalesce(F.col(f), F.lit(False)) & ~F.coalesce(continues, F.lit(False))
        runs.append(F.sum(start.cast("int")).over(frame).cast("bigint").alias(run))
    return with_prev.select("*", *runs).drop("_prev_day", *[f"_prev_{f}" for f in flags])
