"""Stretches of days that were copied from one station or period into another.

Equal days in a row form a run. Within a copied stretch all runs but the first and the last
are whole at both places, so eight runs in a row, by value and length, are a fingerprint that
every copy with ten different days shares. It is kept as a hash of 128 bits, which sorts and
compares fast, and which two different fingerprints never share in practice. Fingerprints that match at the same distance and
follow each other are one copy, which then grows by as much of the next run on either side as
both places share. A stuck sensor is a single run, however long, and gives no fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spells.plans.workspace import materialize

MIN_DAYS = 30
MIN_DISTINCT = 10
#: Of ten different days in a row, so many runs are whole for certain.
FINGERPRINT_RUNS = MIN_DISTINCT - 2


def equal_runs(series: DataFrame) -> DataFrame:
    """The runs of equal days without a gap: station, run (numbered by date), segment (dates
    without a gap), start, days and value. NULL equals NULL only."""
    order = Window.partitionBy("station").orderBy("date")
    value = F.struct("max_temp_c", "min_temp_c")
    days = series.select("station", "date", value.alias("value"))
    days = days.select("*", F.lag("date").over(order).alias("before"), F.lag("value").over(order).alias("value_before"))
    gap = F.coalesce(F.col("before") != F.date_sub("date", 1), F.lit(True))
    same = [F.col(f"value.{c}").eqNullSafe(F.col(f"value_before.{c}")) for c in ("max_temp_c", "min_temp_c")]
    marked = days.select("station", "date", "value", gap.alias("gap"), (gap | ~(same[0] & same[1])).alias("new"))
    count = lambda flag: F.sum(F.col(flag).cast("long")).over(order)
    numbered = marked.select("station", "date", "value", count("gap").alias("segment"), count("new").alias("run"))
    return numbered.groupBy("station", "segment", "run").agg(
        F.min("date").alias("start"), F.count("*").alias("days"), F.first("value").alias("value")
    )


def fingerprints(runs: DataFrame) -> DataFrame:
    """Eight runs in a row from each run on, as two hashes, with their length in days and the
    runs on either side."""
    order = Window.partitionBy("station", "segment").orderBy("run")
    edge = F.struct("value", "days")
    high, low = F.col("value.max_temp_c"), F.col("value.min_temp_c")
    # Hashes pass over NULL, so they also take in which values are NULL.
    coded = runs.withColumn("code", F.xxhash64(high, high.isNull(), low, low.isNull(), "days"))
    codes = [F.lead("code", k).over(order).alias(f"code{k}") for k in range(FINGERPRINT_RUNS)]
    ahead = coded.select(
        "station", "run", "start", *codes,
        F.sum("days").over(order.rowsBetween(0, FINGERPRINT_RUNS - 1)).alias("length"),
        F.lag(edge).over(order).alias("left"),
        F.lead(edge, FINGERPRINT_RUNS).over(order).alias("right"),
    ).where(F.col(f"code{FINGERPRINT_RUNS - 1}").isNotNull())
    names = [f"code{k}" for k in range(FINGERPRINT_RUNS)]
    return ahead.withColumns({"print": F.xxhash64(*names), "print2": F.xxhash64(F.lit(1), *names)}).drop(*names)


def copied_stretches(spark: SparkSession, series: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """One row per pair of copies of at least ``min_days`` days and ten different days that
    can't be made longer: (station, from_date) is the lower start, and days the length."""
    runs = materialize(spark, equal_runs(series), "copied-stretches")
    prints = fingerprints(runs)
    other = prints.select("print", "print2", *[F.col(c).alias(f"other_{c}") for c in ("station", "run", "start", "left", "right")])
    lower = F.struct("station", "run") < F.struct(F.col("other_station").alias("station"), F.col("other_run").alias("run"))
    pairs = prints.join(other, ["print", "print2"]).where(lower).drop("print", "print2").withColumn("shift", F.col("other_run") - F.col("run"))

    def shared(side: str) -> Column:
        """Days that both places share of the run beyond the fingerprints."""
        mine, theirs = F.col(side), F.col(f"other_{side}")
        least = F.least(mine["days"], theirs["days"])
        return F.when(mine.isNotNull() & theirs.isNotNull() & mine["value"].eqNullSafe(theirs["value"]), least).otherwise(0)

    diagonal = ["station", "other_station", "shift"]
    row = F.row_number().over(Window.partitionBy(*diagonal).orderBy("run"))
    ends = pairs.select(*diagonal, "run", "start", "other_start", "length", shared("left").alias("l"), shared("right").alias("r"), (F.col("run") - row).alias("island"))
    first, last = F.min_by(F.struct("run", "start", "other_start", "l"), "run"), F.max_by(F.struct("run", "start", "length", "r"), "run")
    found = ends.groupBy(*diagonal, "island").agg(first.alias("a"), last.alias("z"))
    length = F.datediff("z.start", "a.start") + F.col("z.length") + F.col("a.l") + F.col("z.r")
    found = found.select(
        "station", F.expr("date_sub(a.start, cast(a.l as int))").alias("from_date"), "other_station",
        F.expr("date_sub(a.other_start, cast(a.l as int))").alias("other_from_date"), length.alias("days"),
        F.explode(F.sequence(F.col("a.run") - (F.col("a.l") > 0).cast("int"), F.col("z.run") + FINGERPRINT_RUNS - 1 + (F.col("z.r") > 0).cast("int"))).alias("run"),
    ).where(F.col("days") >= min_days)
    found = materialize(spark, found, "copied-stretches")  # usually few rows next to all runs
    columns = ["station", "from_date", "other_station", "other_from_date", "days"]
    different = found.join(runs.select("station", "run", "value"), ["station", "run"]).groupBy(*columns).agg(F.size(F.collect_set("value")).alias("n"))
    return different.where(F.col("n") >= MIN_DISTINCT).select(*columns)
