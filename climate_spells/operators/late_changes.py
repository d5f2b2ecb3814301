"""What late deliveries did to the waves: created, extended or removed on the day they landed.

A station day is known by its newest delivery, so its value holds from one delivery until
another changes it. With these intervals the series can be read as it stood just before and
just after any delivery. Each late delivery replays only its own stations, around the days
that it changed, and the waves of both states are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spells.functions.temperature import utc_date
from climate_spells.operators.observations import DEFAULT_SINCE, clean_with_lineage, observation_date
from climate_spells.operators.quality import LATE_AFTER_DAYS
from climate_spells.operators.waves import COLD_WAVE, HEAT_WAVE, find_published_waves
from climate_spells.plans.workspace import materialize

#: Days replayed on either side of a change at first: enough to reach another season.
MARGIN_DAYS = 400
#: Replayed periods meet the values of their days by blocks of so many days.
BLOCK_DAYS = 128


def station_day_versions(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Each value that a station day has had: valid from delivery ``since`` until ``until`` (NULL: still).

    A delivery is all rows of one source file, and is named and ordered by (landed_at,
    source_file), where landed_at is its latest load time. ``late`` is true for values of
    deliveries that landed ``late_after_days`` days or more after their last observed day.
    Deliveries that repeat the known value start no new version.
    """
    date = observation_date(raw)
    deliveries = raw.groupBy("source_file").agg(
        F.max("loaded_at").alias("landed_at"), F.max(F.when(date >= F.lit(DEFAULT_SINCE), date)).alias("last_date")
    )
    late = F.datediff(utc_date("landed_at"), F.col("last_date")) >= late_after_days
    deliveries = deliveries.select("source_file", F.struct("landed_at", "source_file").alias("since"), late.alias("late"))
    newest = F.max(F.struct("loaded_at", "source_file", "line_no", "max_temp_c", "min_temp_c")).alias("value")
    # Only the newest row of a delivery counts, and repeats are thinned before the shuffle.
    delivered = clean_with_lineage(raw).groupBy("station", "date", "source_file").agg(newest).join(deliveries, "source_file")
    order = Window.partitionBy("station", "date").orderBy("since")
    known = delivered.withColumn("value", F.max("value").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.lag("value").over(order)
    repeated = [F.col(f"value.{c}").eqNullSafe(F.col(f"before.{c}")) for c in ("max_temp_c", "min_temp_c")]
    changed = known.withColumn("before", before).where(F.col("before").isNull() | ~(repeated[0] & repeated[1]))
    return changed.select(
        "station", "date", "since", F.lead("since").over(order).alias("until"), "late", "value.max_temp_c", "value.min_temp_c"
    )


def _replay(versions: DataFrame, zones: DataFrame) -> DataFrame:
    """The series before and after each zone's delivery ``at``, from ``start`` to ``stop``.

    ``station`` becomes (at, number, after), so that each state is a series of its own.
    """
    block = lambda date: F.floor(F.unix_date(date) / BLOCK_DAYS)
    blocks = zones.withColumn("block", F.explode(F.sequence(block("start"), block("stop")))).withColumnRenamed("station", "number")
    held = versions.withColumn("block", block("date")).withColumnRenamed("station", "number")
    # The zones' file says little about their size as rows, so they are never sent whole to every task.
    held = held.join(blocks.hint("merge"), ["number", "block"]).where("date between start and stop")
    open_end = F.col("until").isNull()
    states = F.array(
        F.when((F.col("since") < F.col("at")) & (open_end | (F.col("until") >= F.col("at"))), False),
        F.when((F.col("since") <= F.col("at")) & (open_end | (F.col("until") > F.col("at"))), True),
    )
    rows = held.withColumn("after", F.explode(F.array_compact(states)))
    return rows.select(F.struct("at", "number", "after").alias("station"), "date", "max_temp_c", "min_temp_c", *zones.drop("station", "at").columns)


def _cut_runs(rows: DataFrame) -> DataFrame:
    """(at, number) of the replays in which a run that a change can touch may go on outside.

    A run ends for certain between two neighbouring rows that are known to differ. If there
    is such a place between the changed days and the edge, what lies beyond it stays as it was.
    """
    order = Window.partitionBy("station").orderBy("date")
    cut = F.lit(False)
    flagged, ends = rows.withColumn("day_before", F.lag("date").over(order)), []
    for i, rule in enumerate((HEAT_WAVE, COLD_WAVE)):
        flagged = flagged.withColumn(f"c{i}", rule.candidate()).withColumn(f"turn{i}", F.col(f"c{i}") != F.lag(f"c{i}").over(order))
        ends += [
            F.max(f"c{i}").alias(f"any{i}"),
            F.max(F.col(f"turn{i}") & (F.col("date") < F.col("first"))).alias(f"left{i}"),
            F.max(F.col(f"turn{i}") & (F.col("day_before") > F.col("last"))).alias(f"right{i}"),
        ]
        closed = lambda side, at_edge: F.coalesce(f"{side}{i}", F.lit(False)) | F.col(at_edge)
        cut = cut | (F.coalesce(f"any{i}", F.lit(False)) & ~(closed("left", "whole_start") & closed("right", "whole_stop")))
    edges = [F.first(c).alias(c) for c in ("whole_start", "whole_stop")]
    return flagged.groupBy("station.at", "station.number").agg(*ends, *edges).where(cut).select("at", "number")


def late_delivery_wave_changes(spark: SparkSession, raw: DataFrame, margin_days: int = MARGIN_DAYS) -> DataFrame:
    """One row per wave that a late delivery created, extended or removed.

    Waves of one kind and station match if their spans share a date. A wave that was there
    only after the delivery is ``created``, one that was there only before is ``removed``, and
    one with more days than each of its matches is ``extended``. Other changes give no row.
    """
    versions = materialize(spark, station_day_versions(raw), "late-changes-versions")
    changes = versions.where("late").groupBy(F.col("since").alias("at"), "station").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    spans = versions.groupBy("station").agg(F.min("date").alias("begin"), F.max("date").alias("end"))
    changes = materialize(spark, changes.join(spans, "station"), "late-changes")
    start, stop = (F.greatest("begin", F.date_sub("first", margin_days)), F.least("end", F.date_add("last", margin_days)))
    zones = changes.withColumns({"start": start, "stop": stop})
    zones = zones.withColumns({"whole_start": F.col("start") == F.col("begin"), "whole_stop": F.col("stop") == F.col("end")})
    near = materialize(spark, _replay(versions, zones.drop("begin", "end")), "late-changes-near")
    cut = materialize(spark, _cut_runs(near), "late-changes-cut")
    series = ["station", "date", "max_temp_c", "min_temp_c"]
    whole = changes.withColumnsRenamed({"begin": "start", "end": "stop"}).join(cut.withColumnRenamed("number", "station"), ["at", "station"])
    settled = near.withColumns({"at": F.col("station.at"), "number": F.col("station.number")}).join(cut, ["at", "number"], "left_anti")
    replayed = settled.select(series).union(_replay(versions, whole).select(series))
    found = find_published_waves(replayed).select("kind", "station.*", "from_date", "to_date", "duration_days")
    # A wave that is the same before and after matches only itself, and is no change.
    found = found.groupBy(*[c for c in found.columns if c != "after"]).agg(F.count("*").alias("states"), F.first("after").alias("after"))
    found = materialize(spark, found.where("states = 1").drop("states"), "late-changes-waves")
    return compare_states(found.where("after").drop("after"), found.where("not after").drop("after"))


def compare_states(after: DataFrame, before: DataFrame) -> DataFrame:
    """Waves created, removed and extended between two states of each (at, number, kind)."""
    key = ["at", "number", "kind"]
    old = before.withColumnsRenamed({"from_date": "old_from", "to_date": "old_to", "duration_days": "old_days"})
    shared = (F.col("from_date") <= F.col("old_to")) & (F.col("old_from") <= F.col("to_date"))
    matches = after.join(old, key).where(shared).select(*key, "from_date", "old_from", "old_days")
    longest = matches.groupBy(*key, "from_date").agg(F.max("old_days").alias("old_days"))
    change = F.when(F.col("old_days").isNull(), "created").when(F.col("duration_days") > F.col("old_days"), "extended")
    gained = after.join(longest, [*key, "from_date"], "left").withColumn("change", change).where("change is not null")
    lost = old.join(matches, [*key, "old_from"], "left_anti").select(
        *key, F.col("old_from").alias("from_date"), F.col("old_to").alias("to_date"), "old_days",
        F.lit("removed").alias("change"), F.lit(None).cast("long").alias("duration_days"),
    )
    return gained.unionByName(lost).select(
        "at.source_file", "at.landed_at", "kind", F.col("number").alias("station"), "from_date", "to_date", "change",
        F.col("old_days").alias("old_duration_days"), F.col("duration_days").alias("new_duration_days"),
    )
