"""Wave rules and the one parameterised run detector behind every wave kind.

A wave rule says: a run of consecutive day rows where ``day_column day_op
day_threshold`` holds, lasting at least ``min_days`` rows, of which at least
``min_severe_days`` satisfy ``severe_column severe_op severe_threshold``.

The two standard rules:

* heat wave: every day max >= 25 °C, at least 5 days, at least 3 "tropical" days with
  max >= 30 °C (both bounds inclusive);
* cold wave: every day max < 0 °C, at least 5 days, at least 3 "high-frost" days with
  min < -10 °C (both bounds strict).

Detection over several rules happens in one pass: every rule's flag and run id are
computed in the same window (one exchange on station, one sort), the per-rule rows are
then unpivoted and grouped, reusing the station partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climate_spells.functions.temperature import RULE_OPERATORS, compare
from climate_spells.operators.runs import add_blocks, add_calendar_runs, label_runs, summarize_runs
from climate_spells.plans.workspace import materialize

TEMPERATURE_COLUMNS = ("max_temp_c", "min_temp_c")

# Rules evaluated in one detection pass; each adds two window columns. More rules take
# more passes over the stored series.
RULES_PER_PASS = 32


@dataclass(frozen=True)
class WaveRule:
    """A wave definition. Column names refer to the clean series (°C)."""

    name: str
    day_column: str
    day_op: str
    day_threshold: float
    severe_column: str
    severe_op: str
    severe_threshold: float
    min_days: int
    min_severe_days: int

    def __post_init__(self) -> None:
        for c in (self.day_column, self.severe_column):
            if c not in TEMPERATURE_COLUMNS:
                raise ValueError(f"rule {self.name!r}: unknown column {c!r}")
        for op in (self.day_op, self.severe_op):
            if op not in RULE_OPERATORS:
                raise ValueError(f"rule {self.name!r}: unknown operator {op!r}")

    def candidate(self) -> Column:
        return compare(self.day_column, self.day_op, self.day_threshold)

    def severe(self) -> Column:
        return compare(self.severe_column, self.severe_op, self.severe_threshold)


HEAT_WAVE = WaveRule("heat", "max_temp_c", ">=", 25.0, "max_temp_c", ">=", 30.0, 5, 3)
COLD_WAVE = WaveRule("cold", "max_temp_c", "<", 0.0, "min_temp_c", "<", -10.0, 5, 3)

HEAT_COLUMNS = ["station", "block", "from_date", "to_date", "duration_days", "tropical_days", "max_temp_c"]
COLD_COLUMNS = [
    "station", "block", "from_date", "to_date", "duration_days", "high_frost_days", "max_temp_c", "min_temp_c",
]
MULTI_COLUMNS = [
    "station", "block", "from_date", "to_date", "duration_days", "severe_days", "max_temp_c", "min_temp_c",
]


def day_flags(series: DataFrame, heat: WaveRule = HEAT_WAVE, cold: WaveRule = COLD_WAVE) -> DataFrame:
    """Each series day with the heat, cold, tropical and high-frost conditions.

    A flag is NULL when its temperature is NULL.
    """
    return series.select(
        "station",
        "date",
        heat.candidate().alias("heat_candidate"),
        cold.candidate().alias("cold_candidate"),
        heat.severe().alias("tropical"),
        cold.severe().alias("high_frost"),
    )


def find_waves_by_rule(
    series: DataFrame,
    rules: dict[object, WaveRule],
    label: str = "rule",
    keys: list[str] | None = None,
    calendar: frozenset = frozenset(),
) -> DataFrame:
    """Waves for several rules at once, in one pass over the series.

    ``rules`` maps a label value (a rule id or a kind name) to its rule. Rules whose label
    is in ``calendar`` use calendar adjacency (a missing day or NULL flag ends a run; the
    block is then the calendar run id), the others row adjacency. Returns ``label`` plus
    ``MULTI_COLUMNS``: one row per (label, station, from_date).
    """
    keys = keys or ["station"]
    if not rules:
        raise ValueError("no wave rules given")
    items = list(rules.items())
    flagged = series.select(
        *keys,
        "date",
        "max_temp_c",
        "min_temp_c",
        *[r.candidate().alias(f"c{i}") for i, (_, r) in enumerate(items)],
        *[r.severe().alias(f"s{i}") for i, (_, r) in enumerate(items)],
    )
    row_rules = {f"c{i}": (f"p{i}", f"b{i}") for i, (lab, _) in enumerate(items) if lab not in calendar}
    calendar_rules = {f"c{i}": f"b{i}" for i, (lab, _) in enumerate(items) if lab in calendar}
    labelled = add_blocks(flagged, row_rules, keys) if row_rules else flagged
    labelled = add_calendar_runs(labelled, calendar_rules, keys) if calendar_rules else labelled
    marks = F.array(
        *[
            F.struct(
                F.lit(lab).alias("label"),
                F.col(f"c{i}").alias("candidate"),
                F.col(f"b{i}").alias("block"),
                F.col(f"s{i}").alias("severe"),
            )
            for i, (lab, _) in enumerate(items)
        ]
    )
    # A day gives one row for each rule that it is a candidate of, and none for the others.
    per_rule = F.explode(F.filter(marks, lambda m: m["candidate"])).alias("r")
    exploded = (
        labelled.select(*keys, "date", "max_temp_c", "min_temp_c", per_rule)
        .select(
            *keys,
            "date",
            "max_temp_c",
            "min_temp_c",
            F.col("r.label").alias(label),
            F.col("r.candidate").alias("candidate"),
            F.col("r.block").alias("block"),
            F.col("r.severe").alias("severe"),
        )
    )
    runs = summarize_runs(exploded, F.col("severe"), keys=[label, *keys])
    minimums = None
    for lab, r in items:
        cond = (F.col(label) == F.lit(lab)) & (F.col("duration_days") >= r.min_days) & (
            F.col("severe_days") >= r.min_severe_days
        )
        minimums = cond if minimums is None else minimums | cond
    return runs.where(minimums).select(label, *MULTI_COLUMNS)


def find_waves(series: DataFrame, rule: WaveRule, keys: list[str] | None = None) -> DataFrame:
    """Waves of one rule: ``MULTI_COLUMNS``, one row per (station, from_date)."""
    keys = keys or ["station"]
    labelled = label_runs(series, rule.candidate(), keys)
    runs = summarize_runs(labelled, rule.severe(), keys)
    return runs.where(
        (F.col("duration_days") >= rule.min_days) & (F.col("severe_days") >= rule.min_severe_days)
    ).select(*MULTI_COLUMNS)


def find_heat_waves(series: DataFrame, rule: WaveRule = HEAT_WAVE) -> DataFrame:
    """Heat waves in the published heat-table layout (with ``station``)."""
    return find_waves(series, rule).withColumnRenamed("severe_days", "tropical_days").select(*HEAT_COLUMNS)


def find_cold_waves(series: DataFrame, rule: WaveRule = COLD_WAVE) -> DataFrame:
    """Cold waves in the published cold-table layout (with ``station``)."""
    return find_waves(series, rule).withColumnRenamed("severe_days", "high_frost_days").select(*COLD_COLUMNS)


def find_published_waves(series: DataFrame, heat: WaveRule = HEAT_WAVE, cold: WaveRule = COLD_WAVE) -> DataFrame:
    """Heat and cold waves in one table with a ``kind`` column, from one pass.

    ``severe_days`` holds tropical days for heat waves and high-frost days for cold
    waves; ``min_temp_c`` is NULL for heat waves, as the heat table has no minimum.
    """
    both = find_waves_by_rule(series, {"heat": heat, "cold": cold}, label="kind")
    return both.withColumn(
        "min_temp_c", F.when(F.col("kind") == "cold", F.col("min_temp_c")).cast("double")
    )


def run_summary(series: DataFrame, rule: WaveRule = HEAT_WAVE) -> DataFrame:
    """Every candidate run of a rule, qualifying or not, with the heat-table severe name."""
    labelled = label_runs(series, rule.candidate())
    return summarize_runs(labelled, rule.severe(), severe_name="tropical_days").select(
        "station", "block", "from_date", "to_date", "duration_days", "tropical_days", "max_temp_c", "min_temp_c"
    )


def find_calendar_waves(series: DataFrame, rule: WaveRule) -> DataFrame:
    """Waves where a missing day or NULL flag ends a run; no run id.

    Returns station, from_date, to_date, duration_days, severe_days, max_temp_c,
    min_temp_c; on these runs ``duration_days = to_date - from_date + 1``.
    """
    waves = find_waves_by_rule(series, {rule.name: rule}, label="definition", calendar=frozenset({rule.name}))
    return waves.select("station", "from_date", "to_date", "duration_days", "severe_days", "max_temp_c", "min_temp_c")


def find_row_and_calendar_waves(series: DataFrame, rule: WaveRule) -> DataFrame:
    """Waves of one rule under both adjacencies, from one window pass: ``definition`` is
    ``row`` or ``calendar``."""
    return find_waves_by_rule(
        series, {"row": rule, "calendar": rule}, label="definition", calendar=frozenset({"calendar"})
    )


def mark_wave_days(series: DataFrame, rules: dict[str, WaveRule]) -> DataFrame:
    """The series with, per rule name, ``<name>_from``: the start of the wave of that rule
    covering the day (NULL when none).

    A wave covers every row from its first to its last candidate day, candidates or not
    (bridged NULL days included). Run ids never decrease with the date, so all rows
    inside a wave's span carry the wave's run id: a window over (station, run id) gives
    each row its group's first and last candidate day and whether the group qualifies.
    No join and no expansion of waves into days is needed, and the windows reuse the
    station partitioning of the run labels.
    """
    items = list(rules.items())
    flagged = series.select(
        "*",
        *[r.candidate().alias(f"c{i}") for i, (_, r) in enumerate(items)],
        *[r.severe().alias(f"s{i}") for i, (_, r) in enumerate(items)],
    )
    labelled = add_blocks(flagged, {f"c{i}": (f"p{i}", f"b{i}") for i in range(len(items))}, ["station"])
    marks = []
    for i, (name, r) in enumerate(items):
        group = Window.partitionBy("station", f"b{i}")
        cand = F.coalesce(F.col(f"c{i}"), F.lit(False))
        first = F.min(F.when(cand, F.col("date"))).over(group)
        last = F.max(F.when(cand, F.col("date"))).over(group)
        days = F.count_if(cand).over(group)
        severe = F.count_if(cand & F.coalesce(F.col(f"s{i}"), F.lit(False))).over(group)
        inside = (F.col("date") >= first) & (F.col("date") <= last) & (days >= r.min_days) & (severe >= r.min_severe_days)
        marks.append(F.when(inside, first).alias(f"{name}_from"))
    return labelled.select(*series.columns, *marks)


def rules_from_table(rules: DataFrame) -> dict[int, WaveRule]:
    """Read a wave-rule table into rule objects, keyed by ``rule_id``.

    Rules are configuration: they become column expressions of detection passes rather
    than a join against the series.
    """
    out: dict[int, WaveRule] = {}
    for row in rules.orderBy("rule_id").collect():
        out[int(row["rule_id"])] = WaveRule(
            name=row["name"],
            day_column=row["day_column"],
            day_op=row["day_op"],
            day_threshold=float(row["day_threshold"]),
            severe_column=row["severe_column"],
            severe_op=row["severe_op"],
            severe_threshold=float(row["severe_threshold"]),
            min_days=int(row["min_days"]),
            min_severe_days=int(row["min_severe_days"]),
        )
    return out


def _stored(series: DataFrame) -> DataFrame:
    """The series as a table of its own, for plans that read it more than once."""
    return materialize(series.sparkSession, series.select("station", "date", "max_temp_c", "min_temp_c"), "rules")


def waves_for_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Waves of every rule in a rule table, one row per (rule_id, station, from_date).

    Any number of rules: ``RULES_PER_PASS`` at a time share a pass over the series, which
    is stored first if there are several passes. An empty rule table gives no rows.
    """
    items = list(rules_from_table(rules).items())
    groups = [dict(items[i : i + RULES_PER_PASS]) for i in range(0, len(items), RULES_PER_PASS)]
    if not groups:
        return find_waves_by_rule(series, {0: HEAT_WAVE}, label="rule_id").withColumn("rule_id", F.lit(0).cast("bigint")).limit(0)
    series = _stored(series) if len(groups) > 1 else series
    found = [find_waves_by_rule(series, group, label="rule_id") for group in groups]
    return reduce(DataFrame.unionByName, found).withColumn("rule_id", F.col("rule_id").cast("bigint"))


def rule_wave_days(series: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (rule_id, station, date) of a series day inside a wave of that rule,
    with the wave's ``from_date``.

    The waves, few rows, are found first and expanded into their own days, which meet the
    series on (station, date); the series is never expanded by rule.
    """
    series = _stored(series)
    days = waves_for_rules(series, rules).select(
        "rule_id", "station", "from_date", F.explode(F.sequence("from_date", "to_date")).alias("date")
    )
    return days.join(series.select("station", "date"), ["station", "date"]).select("rule_id", "station", "date", "from_date")
