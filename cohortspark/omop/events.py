"""Event tables by name: presets of the catalog and the phenotypes.

``event_source(tables, name)`` returns ``(events, date_col, val_col)`` for a
preset (e.g. ``"FirstAfibData"``) or a phenotype (``"hypertension"``,
``"heart_failure"``), so declared plans can name their inputs as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog.presets import BY_NAME, Preset
from ..sources.tables import Tables
from . import clinical, phenotypes, surveys
from ..wearables import sleep


@dataclass(frozen=True)
class EventSource:
    events: DataFrame
    date_col: str
    val_col: str | None
    aggregate: str


def preset_events(t: Tables, p: Preset) -> EventSource:
    """Event table of one preset, with its own date and value column names."""
    if p.kind == "condition":
        ev = clinical.conditions(
            t["condition_occurrence"], t["concept"], p.codes, p.date_col, keep_code=p.codes is None
        )
        return EventSource(ev, p.date_col, None, p.reduction)
    if p.kind == "inpatient":
        ev = clinical.inpatient_conditions(
            t["condition_occurrence"], t["concept"], t["visit_occurrence"], p.codes, p.date_col
        )
        return EventSource(ev, p.date_col, None, p.reduction)
    if p.kind == "hospitalization":
        ev = clinical.hospitalizations(
            t["condition_occurrence"], t["concept"], t["visit_occurrence"], p.codes, p.date_col,
            code_col=p.options.get("keep_code"),
        )
        return EventSource(ev, p.date_col, None, p.reduction)
    if p.kind == "procedure":
        ev = clinical.procedures(t["procedure_occurrence"], t["concept"], p.codes, p.date_col)
        return EventSource(ev, p.date_col, None, p.reduction)
    if p.kind == "medication":
        ev = clinical.medications(t["drug_exposure"], t["concept"], p.codes, p.date_col)
        return EventSource(ev, p.date_col, None, p.reduction)
    if p.kind == "lab":
        ev = clinical.lab_preset_events(t["measurement"], t["concept"], p)
        return EventSource(ev, p.date_col, p.value_name, p.reduction)
    if p.kind == "survey":
        ev = surveys.survey_preset(t["ds_survey"], p)
        return EventSource(ev, p.date_col, f"{p.value_name}_survey_response", p.reduction)
    if p.kind == "sleep":
        seg = sleep.sleep_levels(t["sleep_level"], p.codes, p.options.get("main_only", False))
        if p.reduction in ("first", "last"):
            seg = sleep.sleep_level_edge(t["sleep_level"], p.codes, p.reduction, p.options.get("main_only", True))
        return EventSource(seg, "sleep_date", "sleep_duration", "all")
    raise ValueError(f"unknown preset kind {p.kind!r} of {p.name}")


def event_source(t: Tables, name: str) -> EventSource:
    """Events of a preset or phenotype, by name."""
    if name == "hypertension":
        ev = phenotypes.hypertension(t["drug_exposure"], t["concept"], t["measurement"])
        return EventSource(ev, "hypertension_entry_date", None, "all")
    if name == "heart_failure":
        co = t["condition_occurrence"].where(F.col("person_id").isNotNull())
        ev = phenotypes.heart_failure(co, t["concept"], t["visit_occurrence"])
        return EventSource(ev, "heart_failure_entry_date", None, "all")
    if name in BY_NAME:
        return preset_events(t, BY_NAME[name])
    raise KeyError(f"unknown event source {name!r}")
