"""Column expressions shared by the operators. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from climate_spells.functions.temperature import (
    compare,
    parse_yyyymmdd,
    tenths_to_celsius,
    utc_date,
)

__all__ = ["compare", "parse_yyyymmdd", "tenths_to_celsius", "utc_date"]
