"""Streaming upkeep of the daily series and of the published waves."""

from climate_spells.streaming.upkeep import (
    detect_waves_stream,
    landed_row_stream,
    run_series_upkeep,
    run_wave_upkeep,
    upsert_series_stream,
)

__all__ = [
    "detect_waves_stream",
    "landed_row_stream",
    "run_series_upkeep",
    "run_wave_upkeep",
    "upsert_series_stream",
]
