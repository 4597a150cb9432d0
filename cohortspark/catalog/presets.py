"""Named feature presets: an extractor, its code set, reduction and output names.

A preset is data, not code: ``kind`` picks the extractor, ``codes`` its code
set, ``reduction`` the feature step's aggregate, ``date_col`` (and for labs
and surveys ``value_name``) the output column names. Jobs that compute many
presets at once read the whole catalog and run one scan per source table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from . import icd_codes as icd
from . import terms


@dataclass(frozen=True)
class Preset:
    name: str
    kind: str  # condition, inpatient, hospitalization, procedure, medication, lab, survey, sleep
    reduction: str
    date_col: str
    codes: Any = None
    value_name: str | None = None
    options: dict = field(default_factory=dict)


def _first_condition(stem: str, codes) -> Preset:
    cls = "First" + "".join(p.capitalize() for p in stem.split("_")) + "Data"
    return Preset(cls, "condition", "first", f"first_{stem}_entry_date", codes)


CONDITIONS: list[Preset] = [
    Preset("AllConditionsData", "condition", "all", "condition_start_entry_date", None),
    _first_condition("actinic_keratosis", icd.ACTINIC_KERATOSIS),
    _first_condition("acute_heart_failure", icd.ACUTE_HEART_FAILURE),
    _first_condition("afib", icd.AFIB),
    _first_condition("anxiety", icd.ANXIETY),
    _first_condition("asthma", icd.ASTHMA),
    _first_condition("cancer", icd.CANCER),
    _first_condition("carpal_tunnel", icd.CARPAL_TUNNEL),
    _first_condition("chronic_kidney_disease", icd.CHRONIC_KIDNEY_DISEASE),
    _first_condition("cirrhosis", icd.CIRRHOSIS),
    _first_condition("copd_exacerbation", icd.COPD_EXACERBATION),
    _first_condition("dementia", icd.DEMENTIA),
    _first_condition("diabetic_hhs", icd.DIABETIC_HHS),
    _first_condition("diabetic_ketoacidosis", icd.DIABETIC_KETOACIDOSIS),
    _first_condition("gerd", icd.GERD),
    _first_condition("gestational_diabetes", icd.GESTATIONAL_DIABETES),
    _first_condition("hcm", icd.HCM),
    _first_condition("hfpef", icd.HFPEF),
    _first_condition("hfref", icd.HFREF),
    _first_condition("hyperlipidemia", icd.HYPERLIPIDEMIA),
    _first_condition("ibd", icd.IBD),
    _first_condition("ibs", icd.IBS),
    _first_condition("insomnia", icd.INSOMNIA),
    _first_condition("insomnia_expanded", icd.INSOMNIA_EXPANDED),
    _first_condition("interstitial_lung_disease", icd.INTERSTITIAL_LUNG_DISEASE),
    _first_condition("ischemic_stroke", icd.ISCHEMIC_STROKE),
    _first_condition("lupus", icd.LUPUS),
    _first_condition("major_depressive_disorder", icd.MAJOR_DEPRESSIVE_DISORDER),
    _first_condition("mi", icd.MI),
    _first_condition("migraine", icd.MIGRAINE),
    _first_condition("narcolepsy", icd.NARCOLEPSY),
    _first_condition("non_alcoholic_liver_disease", icd.NON_ALCOHOLIC_LIVER_DISEASE),
    _first_condition("obesity", icd.OBESITY),
    _first_condition("pad", icd.PAD),
    _first_condition("pnes", icd.PNES),
    _first_condition("pneumonia", icd.PNEUMONIA),
    _first_condition("postpartum_depression", icd.POSTPARTUM_DEPRESSION),
    _first_condition("pots", icd.POTS),
    _first_condition("pregnancy_hypertensive_disorders", icd.PREGNANCY_HYPERTENSIVE_DISORDERS),
    _first_condition("ptsd", icd.PTSD),
    _first_condition("sleep_apnea", icd.SLEEP_APNEA),
    _first_condition("stroke", icd.STROKE),
]

INPATIENT: list[Preset] = [
    Preset("FirstCopdInpatientData", "inpatient", "first", "first_copd_inpatient_entry_date", icd.COPD),
    Preset("FirstHfInpatientData", "inpatient", "first", "first_hf_inpatient_entry_date", icd.HEART_FAILURE),
    Preset("FirstMiInpatientData", "inpatient", "first", "first_mi_inpatient_entry_date", icd.MI),
    Preset(
        "FirstPneumoniaInpatientData", "inpatient", "first",
        "first_pneumonia_inpatient_entry_date", icd.PNEUMONIA,
    ),
]

HOSPITALIZATIONS: list[Preset] = [
    Preset("AllHfHospitalizationData", "hospitalization", "all", "hf_hospitalization_entry_date", icd.HEART_FAILURE),
    Preset(
        "AllHospitalizationData", "hospitalization", "all", "hospitalization_entry_date", None,
        options={"keep_code": "hospitalization_icd_code"},
    ),
    Preset("AllMiHospitalizationData", "hospitalization", "all", "mi_hospitalization_entry_date", icd.MI),
    Preset(
        "FirstCopdHospitalizationData", "hospitalization", "first",
        "first_copd_hospitalization_entry_date", icd.COPD,
    ),
    Preset(
        "FirstHfHospitalizationData", "hospitalization", "first",
        "first_hf_hospitalization_entry_date", icd.HEART_FAILURE,
    ),
    Preset(
        "FirstMiHospitalizationData", "hospitalization", "first",
        "first_mi_hospitalization_entry_date", icd.MI,
    ),
    Preset(
        "FirstPneumoniaHospitalizationData", "hospitalization", "first",
        "first_pneumonia_hospitalization_entry_date", icd.PNEUMONIA,
    ),
]

PROCEDURES: list[Preset] = [
    Preset("AllCabgData", "procedure", "all", "all_cabg_entry_date", terms.CABG),
    Preset("AllPciData", "procedure", "all", "all_pci_entry_date", terms.PCI),
    Preset("AllThrombolysisData", "procedure", "all", "all_thrombolysis_entry_date", terms.THROMBOLYSIS),
    Preset("FirstBariatricSurgeryData", "procedure", "first", "first_bariatric_surgery_entry_date", terms.BARIATRIC_SURGERY),
    Preset("FirstCaBypassGraftData", "procedure", "first", "first_ca_bypass_graft_entry_date", terms.CABG),
    Preset("FirstCabgData", "procedure", "first", "first_cabg_entry_date", terms.CABG),
    Preset("FirstCpapData", "procedure", "first", "first_cpap_entry_date", terms.CPAP),
    Preset("FirstStentData", "procedure", "first", "first_stent_entry_date", terms.STENT),
    Preset(
        "FirstTotalHipArthoplastyData", "procedure", "first",
        "first_total_hip_arthoplasty_entry_date", terms.TOTAL_HIP_ARTHROPLASTY,
    ),
    Preset(
        "FirstTotalKneeArthoplastyData", "procedure", "first",
        "first_total_knee_arthoplasty_entry_date", terms.TOTAL_KNEE_ARTHROPLASTY,
    ),
]


def _first_med(stem: str, term_list) -> Preset:
    cls = "First" + "".join(p.capitalize() for p in stem.split("_")) + "Data"
    return Preset(cls, "medication", "first", f"first_{stem}_entry_date", term_list)


MEDICATIONS: list[Preset] = [
    _first_med("ace_inhibitors", terms.ACE_INHIBITORS),
    _first_med("acei_arb_meds", terms.ACE_INHIBITORS + terms.ARB_MEDS),
    _first_med("anti_hypertensives", terms.ANTI_HYPERTENSIVES),
    _first_med("arb_meds", terms.ARB_MEDS),
    _first_med("aspirin", terms.ASPIRIN),
    _first_med("beta_blockers", terms.BETA_BLOCKERS),
    _first_med("calcium_channel_blockers", terms.CALCIUM_CHANNEL_BLOCKERS),
    _first_med("diuretics", terms.DIURETICS),
    _first_med("glp1_meds", terms.GLP1_MEDS),
    _first_med("liraglutide", terms.LIRAGLUTIDE),
    _first_med("loop_diuretics", terms.LOOP_DIURETICS),
    _first_med("mineralocorticoid_antagonists", terms.MINERALOCORTICOID_ANTAGONISTS),
    _first_med("semaglutide", terms.SEMAGLUTIDE),
    _first_med("sglt2_inhibitors", terms.SGLT2_INHIBITORS),
    _first_med("statins", terms.STATINS),
]

_LAB_CLASS = {
    "alp": "Alp", "alt": "Alt", "asp": "Asp", "bun": "Bun", "hdl": "Hdl", "ldl": "Ldl",
    "hgba1c": "Hgba1c", "non_hdl": "NonHdl", "carbon_dioxide": "CarbonDioxide",
    "fasting_glucose": "FastingGlucose", "fasting_insulin": "FastingInsulin",
}

LABS: list[Preset] = [
    Preset(
        "All" + _LAB_CLASS.get(stem, stem.capitalize()) + "Data",
        "lab",
        "all",
        f"all_{stem}_entry_date",
        {"concept_names": names},
        value_name=f"all_{stem}_value",
    )
    for stem, names in terms.LAB_NAMES.items()
]

# Survey presets: (class name, column stem, value name, question concept id).
_SURVEYS = [
    ("AlcoholData", "alcohol", "alcohol", 1586198),
    ("AlcoholDrinks6Data", "alcohol_drinks_6", "alcohol_drinks_6", 1586213),
    ("AlcoholDrinksData", "alcohol_drinks", "alcohol_drinks", 1586201),
    ("AlcoholDrinksTypicalData", "alcohol_drinks_typical", "alcohol_drinks_typical", 1586207),
    ("EducationData", "education", "education", 1585940),
    ("EmploymentData", "employment", "employment", 1585952),
    ("GenderIdentityData", "gender_identity", "gender_identity", 1585838),
    ("HealthInsuranceData", "health_insurance", "health_insurance", 1585386),
    ("IncomeData", "income", "income", 1585375),
    ("RentOwnData", "rent_own", "rent_own", 1585370),
    ("SexualOrientationData", "sexual_orientation", "sexual_orientation", 1585899),
    ("SmokingCurrentData", "smoking_current", "smoking", 1585860),
    ("SmokingData", "smoking", "smoking", 1585857),
    ("SmokingStopAgeData", "smoking_stop_age", "smoking_stop_age", 1585870),
    ("StableHouseConcernData", "stable_house_concern", "stable_house_concern", 1585886),
]

SURVEYS: list[Preset] = [
    Preset(cls, "survey", "all", f"{stem}_entry_date", [qid], value_name=value)
    for cls, stem, value, qid in _SURVEYS
]

_ASLEEP = ["deep", "light", "rem", "asleep"]

SLEEP_LEVELS: list[Preset] = [
    Preset(f"All{lvl.capitalize()}SleepData", "sleep", "all", "sleep_date", [lvl], options={"main_only": False})
    for lvl in ("asleep", "awake", "deep", "light", "rem", "restless", "unknown", "wake")
] + [
    Preset("FirstAsleepData", "sleep", "first", "sleep_date", _ASLEEP, options={"main_only": True}),
    Preset("FirstDeepSleepData", "sleep", "first", "sleep_date", ["deep"], options={"main_only": True}),
    Preset("FirstLightSleepData", "sleep", "first", "sleep_date", ["light"], options={"main_only": True}),
    Preset("FirstWakeSleepData", "sleep", "first", "sleep_date", ["wake"], options={"main_only": True}),
    Preset("LastAsleepData", "sleep", "last", "sleep_date", _ASLEEP, options={"main_only": True}),
]

ALL_PRESETS: list[Preset] = (
    CONDITIONS + INPATIENT + HOSPITALIZATIONS + PROCEDURES + MEDICATIONS + LABS + SURVEYS + SLEEP_LEVELS
)

BY_NAME: dict[str, Preset] = {p.name: p for p in ALL_PRESETS}


def preset(name: str) -> Preset:
    """Look a preset up by its class-style name, e.g. ``"FirstAfibData"``."""
    try:
        return BY_NAME[name]
    except KeyError as exc:
        raise KeyError(f"no preset named {name!r}") from exc
