"""CSV exports pushed by phones, read by header name.

Each upload carries its own header, so columns are bound by name rather than
position (Spark's CSV reader binds by position and would silently swap
reordered columns). Everything happens per upload inside one row: split into
lines, find the header, cut at the closing multipart boundary, then explode the
data lines. No shuffle is involved until the caller deduplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import csv_cells, normalize_header
from tidewater.functions.time import local_wall_time

# Health export measures, as normalised column names, in output order.
HEALTH_MEASURES = [
    "active_energy_kcal",
    "apple_exercise_time_min",
    "apple_move_time_min",
    "apple_stand_hour_hours",
    "apple_stand_time_min",
    "body_temperature_f",
    "breathing_disturbances_count",
    "environmental_audio_exposure_dbaspl",
    "flights_climbed_count",
    "headphone_audio_exposure_dbaspl",
    "heart_rate_min_bpm",
    "heart_rate_max_bpm",
    "heart_rate_avg_bpm",
    "heart_rate_variability_ms",
    "number_of_times_fallen_falls",
    "physical_effort_met",
    "respiratory_rate_count_min",
    "resting_energy_kcal",
    "resting_heart_rate_bpm",
    "running_power_watts",
    "running_speed_mi_hr",
    "step_count_steps",
    "walking_speed_mi_hr",
    "walking_step_length_in",
]

# Workout export measures, as normalised column names, in output order
# ("stoke" is the exporter's own spelling).
WORKOUT_MEASURES = [
    "total_energy_kcal",
    "active_energy_kcal",
    "max_heart_rate_bpm",
    "avg_heart_rate_bpm",
    "distance_km",
    "avg_speed_km_hr",
    "step_count_count",
    "step_cadence_spm",
    "swimming_stroke_count_count",
    "swim_stoke_cadence_spm",
    "flights_climbed_count",
    "elevation_ascended_m",
    "elevation_descended_m",
]

# Header names that are renamed after normalisation.
HEADER_ALIASES = {"date": "date_time_pst", "date_time": "date_time_pst", "start": "start_pst", "end": "end_pst"}

BOUNDARY_PREFIX = "--Boundary"


@dataclass(frozen=True)
class ExportSpec:
    """Where an export's CSV starts and which columns it yields."""

    header_starts: tuple[str, ...]
    time_columns: tuple[str, ...]
    text_columns: tuple[str, ...]
    measures: tuple[str, ...]


HEALTH = ExportSpec(("Date,", "Date/Time,"), ("date_time_pst",), (), tuple(HEALTH_MEASURES))
WORKOUT = ExportSpec(("Type,",), ("start_pst", "end_pst"), ("type", "duration"), tuple(WORKOUT_MEASURES))


def _alias(name: Column) -> Column:
    out = F.when(F.lit(False), name)
    for raw, alias in HEADER_ALIASES.items():
        out = out.when(name == raw, F.lit(alias))
    return out.otherwise(name)


def materialize(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Compute ``exprs`` once per row as real columns.

    A one-element ``inline`` is a generator, which the optimizer does not merge
    into later projections; without it, a document-level value such as the
    split of a whole body would be recomputed inside every expression that
    uses it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def locate_csv(docs: DataFrame, text_col: str, spec: ExportSpec) -> DataFrame:
    """Add ``header_found``, ``header_fields`` (raw), ``names`` and ``data`` (lines) per document.

    The CSV starts at the first line beginning with one of ``spec.header_starts``
    (line one when none does) and ends before the last ``--Boundary`` line that
    follows it (the end of text when there is none). Both line endings are accepted.
    """
    keep = [c for c in docs.columns]
    d = materialize(docs, keep, _lines=F.split(F.col(text_col), r"\r?\n"))
    starts = F.transform("_lines", lambda l: reduce(lambda a, b: a | b, [l.startswith(s) for s in spec.header_starts]))
    d = materialize(d, keep + ["_lines"], _found_at=F.array_position(starts, True).cast("int"))
    hp = F.when(F.col("_found_at") > 0, F.col("_found_at")).otherwise(F.lit(1))
    d = materialize(d, keep + ["_lines", "_found_at"], _hp=hp)
    boundary_pos = F.filter(
        F.transform(
            F.col("_lines"),
            lambda l, i: F.when(l.startswith(BOUNDARY_PREFIX) & ((i + 1) > F.col("_hp")), i + 1),
        ),
        lambda p: p.isNotNull(),
    )
    end = F.coalesce(F.array_max(boundary_pos), F.size("_lines") + 1)
    n_data = F.greatest(end - F.col("_hp") - 1, F.lit(0))
    header_line = F.try_element_at(F.col("_lines"), F.col("_hp"))
    d = materialize(
        d,
        keep + ["_lines", "_found_at", "_hp"],
        header_fields=csv_cells(header_line),
        data=F.slice(F.col("_lines"), F.col("_hp") + 1, n_data),
    )
    d = materialize(
        d,
        keep + ["_found_at", "header_fields", "data"],
        names=F.transform("header_fields", lambda h: _alias(normalize_header(h))),
    )
    return d.withColumn("header_found", F.col("_found_at") > 0).drop("_found_at")


def _cell(values: Column, pos: Column) -> Column:
    """Cell at a 1-based header position (0 = column absent); empty text is null."""
    return F.nullif(F.get(values, pos - 1), F.lit(""))


def parse_exports(docs: DataFrame, text_col: str, spec: ExportSpec, keep: list[str]) -> DataFrame:
    """One row per non-empty data line, with the spec's columns typed.

    ``keep`` columns of ``docs`` are carried along; ``line`` is the zero-based
    data-line index. A document with a non-numeric value in a measure column is
    unparsable and yields no rows; ``parse_failed`` marks such documents in
    :func:`export_files`.
    """
    located = locate_csv(docs, text_col, spec)
    wanted = list(spec.time_columns) + list(spec.text_columns) + list(spec.measures)
    positions = {c: F.array_position(F.col("names"), c).cast("int") for c in wanted}
    pos_cols = [f"_pos_{c}" for c in wanted]
    located = materialize(
        located,
        keep,
        _cells=F.transform("data", csv_cells),
        **{f"_pos_{c}": p for c, p in positions.items()},
    )
    measure_pos = F.filter(F.array(*[F.col(f"_pos_{m}") for m in spec.measures]), lambda p: p > 0)

    def bad_cell(values: Column, p: Column) -> Column:
        text = F.get(values, p - 1)
        return F.coalesce((text != "") & text.try_cast("double").isNull(), F.lit(False))

    good = ~F.exists(F.col("_cells"), lambda values: F.exists(measure_pos, lambda p: bad_cell(values, p)))
    rows = located.where(good).select(*keep, *pos_cols, F.posexplode("_cells").alias("line", "_values"))
    blank = (F.size("_values") == 1) & (F.trim(F.get(F.col("_values"), 0)) == "")
    rows = rows.where(~blank)
    values = F.col("_values")
    out = [F.col(k) for k in keep] + [F.col("line").cast("long").alias("line")]
    for c in spec.time_columns:
        out.append(local_wall_time(_cell(values, F.col(f"_pos_{c}"))).alias(c))
    for c in spec.text_columns:
        out.append(_cell(values, F.col(f"_pos_{c}")).alias(c))
    for c in spec.measures:
        out.append(_cell(values, F.col(f"_pos_{c}")).try_cast("double").alias(c))
    return rows.select(*out)


def export_shape(docs: DataFrame, text_col: str, spec: ExportSpec) -> DataFrame:
    """Add ``csv_columns`` and ``csv_rows`` (non-empty data lines); null without a known header."""
    located = locate_csv(docs, text_col, spec)
    found = F.col("header_found") & F.col(text_col).isNotNull()
    return located.withColumn(
        "csv_columns", F.when(found, F.size("header_fields")).cast("long")
    ).withColumn(
        "csv_rows", F.when(found, F.size(F.filter("data", lambda l: F.trim(l) != ""))).cast("long")
    ).drop("header_found", "header_fields", "names", "data")
