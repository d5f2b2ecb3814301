"""Regional heat events: heat waves of nearby stations that overlap in time, joined.

One weather system shows up as a heat wave at many stations, each with its own dates.
Joining waves that touch in space and time gives one row for the system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.operators.components import connected_components
from climate_spells.operators.wave_stats import wave_days
from climate_spells.plans.workspace import materialize

EARTH_RADIUS_KM = 6371.0
RADIUS_KM = 200.0

# A wave's number is its station's, shifted past every day number up to the year 9999.
_DAY_NUMBERS = 1 << 22


def station_distances(stations: DataFrame, radius_km: float) -> DataFrame:
    """(station, near, km) for every two stations at most ``radius_km`` apart, both ways.

    Stations are put into cubes as wide as the radius, in space around the Earth's centre,
    and each meets only those of its own and the adjoining cubes. So the poles and the date
    line need no special care. Stations without a position have no neighbours.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = stations.where("lat is not null and lon is not null").select(
        F.col("stn").alias("station"),
        lat.alias("lat"),
        lon.alias("lon"),
        *[
            F.floor(part * EARTH_RADIUS_KM / radius_km).alias(cube)
            for cube, part in {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}.items()
        ],
    )
    around = placed.select(F.col("station").alias("near"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "x", "y", "z")
    for cube in ("x", "y", "z"):
        around = around.withColumn(cube, F.explode(F.sequence(F.col(cube) - 1, F.col(cube) + 1)))
    half_chord = F.sqrt(
        F.pow(F.sin((F.col("near_lat") - F.col("lat")) / 2), 2)
        + F.cos("lat") * F.cos("near_lat") * F.pow(F.sin((F.col("near_lon") - F.col("lon")) / 2), 2)
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
    pairs = placed.join(around, ["x", "y", "z"])
    return pairs.where((F.col("station") != F.col("near")) & (distance <= radius_km)).select("station", "near", distance.alias("km"))


def nearby_stations(stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """(station, near) for every two stations at most ``radius_km`` apart, both ways."""
    return station_distances(stations, radius_km).select("station", "near")


def regional_heat_events(spark: SparkSession, heat: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """One row per event: its first day and the lowest station whose wave starts then, its
    last day, stations, waves, wave days and highest maximum.

    Two waves are linked if their spans share a date and their stations lie at most
    ``radius_km`` apart. An event holds all waves that links connect, also through other
    waves; a wave without links is an event of its own.

    Of two spans that share a date, one covers the first day of the other. So only first days
    meet the days of waves nearby, and a station has at most one wave on a day.
    """
    number = F.col("station") * _DAY_NUMBERS + F.unix_date("from_date")
    waves = materialize(spark, heat.withColumn("wave", number), "regional_heat_events")
    days = wave_days(waves.withColumnRenamed("wave", "b"), "b")
    starts = waves.join(nearby_stations(stations, radius_km), "station")
    links = starts.select(F.col("wave").alias("a"), F.col("near").alias("station"), F.col("from_date").alias("date"))
    events = connected_components(spark, links.join(days, ["station", "date"]).select("a", "b"))
    first = F.min(F.struct("from_date", "station"))
    return (
        waves.join(events.withColumnRenamed("node", "wave"), "wave", "left")
        .groupBy(F.coalesce("component", "wave").alias("event"))
        .agg(
            first["station"].alias("first_station"),
            first["from_date"].alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.array_sort(F.collect_set("station")).alias("stations"),
            F.count("*").alias("waves"),
            F.sum("duration_days").alias("wave_days"),
            F.max("max_temp_c").alias("max_temp_c"),
        )
        .drop("event")
    )
