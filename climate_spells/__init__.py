"""Heat-wave and cold-wave detection over daily station observations, on Spark.

The package turns landed station deliveries (or raw export files) into a clean,
deduplicated daily temperature series per station, finds runs of days that meet
a wave rule, and publishes, lists and summarises the resulting waves.

Subpackages:

* ``functions`` -- column expressions (date parsing, unit scaling, rule predicates).
* ``sources``   -- export-file scanning and ingestion, table reads and writes.
* ``operators`` -- series building, run labelling, wave detection, summaries, checks.
* ``plans``     -- multi-step jobs: publishing, landing, merging, full refresh, and
  the ``(spark, data_dir)`` entry points for every job.
* ``streaming`` -- Structured Streaming versions of series upkeep and detection.
"""

from climate_spells.operators.observations import clean_observations, latest_daily_series
from climate_spells.operators.waves import (
    COLD_WAVE,
    HEAT_WAVE,
    WaveRule,
    find_calendar_waves,
    find_cold_waves,
    find_heat_waves,
    find_waves,
)

__all__ = [
    "COLD_WAVE",
    "HEAT_WAVE",
    "WaveRule",
    "clean_observations",
    "find_calendar_waves",
    "find_cold_waves",
    "find_heat_waves",
    "find_waves",
    "latest_daily_series",
]
