"""ICD-9-CM and ICD-10-CM code sets, as SQL LIKE patterns.

Each set maps ``"icd9"`` and ``"icd10"`` to patterns tested against a
diagnosis row's raw source value (``%`` any run, ``_`` one character,
case-sensitive, untrimmed). The lists are kept exactly as the phenotype
definitions publish them, including entries a clinician may want to review;
those carry a note.
"""

from __future__ import annotations


def _categories(letter: str, first: int, last: int) -> list[str]:
    """Three-character categories ``first..last``, each bare and with ``.%``."""
    out = []
    for n in range(first, last + 1):
        code = f"{letter}{n:02d}" if letter else f"{n:03d}"
        out += [code, f"{code}.%"]
    return out


# Actinic keratosis.
ACTINIC_KERATOSIS = {"icd9": ["702.0"], "icd10": ["L57.0"]}

# Acute heart failure. Note: 429.23 is probably meant as 428.23.
ACUTE_HEART_FAILURE = {
    "icd9": ["428.21", "429.23", "428.31", "428.33", "428.41", "428.43"],
    "icd10": ["I50.21", "I50.23", "I50.31", "I50.33", "I50.41", "I50.43"],
}

# Atrial fibrillation and flutter.
AFIB = {
    "icd9": ["427.3", "427.31", "427.32"],
    "icd10": ["I48", "I48.0", "I48.1", "I48.2", "I48.3", "I48.4", "I48.9", "I48.91", "I48.92"],
}

# Anxiety.
ANXIETY = {"icd9": ["300.00", "300.01", "300.02"], "icd10": ["F41.9", "F41.0", "F41.1"]}

# Asthma.
ASTHMA = {"icd9": ["493", "493.%"], "icd10": ["J45", "J45.%"]}

# Cancer: ICD-9 categories 104-209 and ICD-10 C00-C96 and D00-D49, each bare
# and with any subcode. Note: ICD-9 probably means to start at 140, and
# D10-D49 include benign growths.
CANCER = {
    "icd9": _categories("", 104, 209),
    "icd10": _categories("C", 0, 96) + _categories("D", 0, 49),
}

# Carpal tunnel syndrome.
CARPAL_TUNNEL = {"icd9": ["354.0"], "icd10": ["G56.0", "G56.00", "G56.01", "G56.02", "G56.03"]}

# Chronic kidney disease.
CHRONIC_KIDNEY_DISEASE = {"icd9": ["585", "585.%"], "icd10": ["N18", "N18.%"]}

# Cirrhosis.
CIRRHOSIS = {
    "icd9": ["571", "571.1", "571.2", "571.5", "571.6"],
    "icd10": ["K70.3", "K70.3%", "K71.7", "K74.%", "K70.2"],
}

# COPD exacerbation.
COPD_EXACERBATION = {"icd9": ["491.21"], "icd10": ["J44.1", "J44.0"]}

# Chronic obstructive pulmonary disease.
COPD = {
    "icd9": [
        "491", "491.0", "491.1", "491.2", "491.20", "491.21", "491.22", "491.8", "491.9",
        "492", "492.0", "492.8", "496", "496.0", "493.21", "493.22",
    ],
    "icd10": ["J44.%", "J43.%", "J42", "J41.%"],
}

# Dementia.
DEMENTIA = {
    "icd9": ["331.0", "331.82", "290.4", "290.40", "290.41", "290.42", "290.43"],
    "icd10": [
        "G30", "F00", "G30.0", "G30.1", "G30.8", "G30.9", "F00.0", "F00.1", "F00.2", "F00.9",
        "G31.8", "F02.8", "F01", "F01.0", "F01.1", "F01.2", "F01.3", "F01.8", "F01.9",
    ],
}

# Type 1 diabetes (code set without a preset of its own).
DIABETES_T1 = {
    "icd9": [
        "250.01", "250.11", "250.21", "250.31", "250.41", "250.51", "250.61", "250.71",
        "250.81", "250.91", "250.03", "250.13", "250.23", "250.33", "250.43", "250.53",
        "250.63", "250.73", "250.83", "250.93",
    ],
    "icd10": [
        "E10.9", "E10.65", "E10.10", "E10.69", "E10.11", "E10.641", "E10.29", "E10.21",
        "E10.36", "E10.319", "E10.39", "E10.311", "E10.40", "E10.51", "E10.649", "E10.621",
        "E10.628", "E10.630", "E10.638", "E10.620", "E10.622", "E10.618", "E10.8",
    ],
}

# Type 2 diabetes (code set without a preset of its own).
DIABETES_T2 = {
    "icd9": [
        "250.00", "250.02", "250.20", "250.22", "250.30", "250.32", "250.40", "250.42",
        "250.50", "250.52", "250.60", "250.62", "250.70", "250.72", "250.80", "250.82",
        "250.90", "250.92",
    ],
    "icd10": [
        "E11.9", "E11.65", "E11.01", "E11.00", "E11.641", "E11.29", "E11.21", "E11.319",
        "E11.39", "E11.36", "E11.311", "E11.40", "E11.51", "E11.630", "E11.638", "E11.620",
        "E11.622", "E11.621", "E11.618", "E11.628", "E11.69", "E11.649", "E11.8",
    ],
}

# Diabetic hyperosmolar hyperglycemic state.
DIABETIC_HHS = {
    "icd9": ["250.20", "250.21", "250.22", "250.23"],
    "icd10": ["E11.00", "E11.01", "E10.00", "E10.01"],
}

# Diabetic ketoacidosis.
DIABETIC_KETOACIDOSIS = {
    "icd9": ["250.10", "250.11", "250.12", "250.13"],
    "icd10": ["E10.10", "E10.11", "E11.10", "E11.11"],
}

# Gastro-oesophageal reflux disease.
GERD = {"icd9": ["530.11", "530.81"], "icd10": ["K21", "K21.%"]}

# Gestational diabetes. Note: 24.439 lacks its leading O.
GESTATIONAL_DIABETES = {
    "icd9": [
        "648.00", "648.01", "648.02", "648.03", "648.04",
        "648.80", "648.81", "648.82", "648.83", "648.84",
    ],
    "icd10": [
        "O24.410", "O24.414", "O24.419", "O24.420", "O24.424", "O24.429", "O24.430",
        "O24.434", "24.439", "O24.4", "O24.41", "O24.42", "O24.43", "O24.415", "O24.435",
    ],
}

# Hypertrophic cardiomyopathy.
HCM = {"icd9": ["425.11", "425.18", "425.1"], "icd10": ["I42.1", "I42.2"]}

# Heart failure, any type (also the heart-failure hospitalization set).
HEART_FAILURE = {"icd9": ["425", "425.%", "428", "428.%"], "icd10": ["I42", "I42.%", "I50", "I50.%"]}

# Heart failure with preserved ejection fraction (diastolic): 428.3, 428.30-428.39,
# I50.3, I50.30-I50.39. The published list is damaged (script text inside it);
# this is its evident intent.
HFPEF = {
    "icd9": ["428.3"] + [f"428.3{d}" for d in range(10)],
    "icd10": ["I50.3"] + [f"I50.3{d}" for d in range(10)],
}

# Heart failure with reduced ejection fraction (systolic and combined).
HFREF = {
    "icd9": (
        ["428.2"] + [f"428.2{d}" for d in range(10)] + ["428.4"] + [f"428.4{d}" for d in range(10)]
    ),
    "icd10": (
        ["I50.2"] + [f"I50.2{d}" for d in range(10)] + ["I50.4"] + [f"I50.4{d}" for d in range(10)]
    ),
}

# Hyperlipidemia.
HYPERLIPIDEMIA = {"icd9": ["272.%"], "icd10": ["E78.%", "E88.%"]}

# Inflammatory bowel disease.
IBD = {
    "icd9": ["555.0", "555.1", "555.2", "555.9", "556.0", "556.1", "556.2", "556.9"],
    "icd10": ["K50.0", "K50.1", "K50.8", "K50.9", "K51.0", "K51.1", "K51.2", "K51.9"],
}

# Irritable bowel syndrome. Note: K59.0 is probably meant as K58.0.
IBS = {"icd9": ["564.1"], "icd10": ["K59.0", "K58.1", "K58.2", "K58.9"]}

# Insomnia, broad.
INSOMNIA_EXPANDED = {"icd9": ["307.%", "780.51", "780.52"], "icd10": ["F51.%", "G47.%"]}

# Insomnia.
INSOMNIA = {
    "icd9": ["307.41", "327.01", "327.02", "327.09", "780.52", "307.42", "327.0", "327.00"],
    "icd10": [
        "F51.04", "G47.00", "G47.0", "G47.09", "F51.05", "G47.01", "F51.02", "F51.03",
        "F51.01", "F51.09",
    ],
}

# Interstitial lung disease.
INTERSTITIAL_LUNG_DISEASE = {
    "icd9": ["515.%", "516.%", "135", "501", "508.1", "518.89"],
    "icd10": ["J84.%", "D86.0", "J61", "J70.1", "J98.4"],
}

# Ischemic stroke. Note: 436.% misses a bare 436.
ISCHEMIC_STROKE = {
    "icd9": [
        "433.01", "433.11", "433.21", "433.31", "433.81", "433.91",
        "434.01", "434.11", "434.91", "436.%",
    ],
    "icd10": ["I63.%", "G46.3", "G46.4"],
}

# Lupus.
LUPUS = {"icd9": ["710.%", "695.4%"], "icd10": ["M32.%", "L93.%"]}

# Major depressive disorder.
MAJOR_DEPRESSIVE_DISORDER = {
    "icd9": [
        "296.21", "296.22", "296.23", "296.24", "296.25", "296.26", "296.2", "296.31", "296.32",
        "296.33", "296.34", "296.35", "296.36", "296.3", "300.4", "293.83", "311",
    ],
    "icd10": [
        "F32.0", "F32.1", "F32.2", "F32.3", "F32.4", "F32.5", "F32.9", "F33", "F33.1", "F33.2",
        "F33.3", "F33.41", "F33.42", "F33.9", "F34.1", "F06.30", "F32.9",
    ],
}

# Myocardial infarction. Note: includes chronic ischemic disease (I25).
MI = {
    "icd9": ["410", "410.%", "411", "411.%"],
    "icd10": ["I21", "I21.%", "I22", "I22.%", "I23", "I23.%", "I24", "I24.%", "I25", "I25.%"],
}

# Migraine.
MIGRAINE = {"icd9": ["346.%"], "icd10": ["G43.%"]}

# Narcolepsy.
NARCOLEPSY = {
    "icd9": ["347.0", "347.01", "347.00"],
    "icd10": ["G47.41", "G47.411", "G47.419", "G47.42", "G47.421", "G47.429"],
}

# Non-alcoholic fatty liver disease.
NON_ALCOHOLIC_LIVER_DISEASE = {
    "icd9": ["571.8", "571.9"],
    "icd10": ["K76.0", "K74.1", "K76.89", "K76.8", "K74.2", "K75.81"],
}

# Obesity.
OBESITY = {"icd9": ["278.0%", "278.1%", "V85.3%", "V85.4%"], "icd10": ["E66", "E66.%"]}

# Peripheral artery disease.
PAD = {"icd9": ["443.9", "443.8"], "icd10": ["I73.8", "I73.9", "I70.20", "I70.21", "I70.22"]}

# Psychogenic non-epileptic seizures.
PNES = {"icd9": ["300.11", "300.12", "300.13"], "icd10": ["F44.4", "F44.5", "F44.8", "F44.9"]}

# Pneumonia.
PNEUMONIA = {
    "icd9": [
        "480", "480.%", "481", "481.%", "482", "482.%", "483", "483.%", "484", "484.%",
        "485", "485.%", "486", "486.%", "487.0", "488.11", "488.81",
    ],
    "icd10": [
        "J09.X1", "J09.X2", "J10.00", "J10.01", "J10.08", "J10.1", "J11.0", "J11.08", "J11.1",
        "J12.0", "J12.1", "J12.2", "J12.3", "J12.81", "J12.89", "J12.9", "J13", "J13.%", "J14",
        "J14.%", "J15.3", "J15.4", "J15.7", "J15.9", "J16.0", "J16.8", "J18.0", "J18.1",
        "J18.8", "J18.9",
    ],
}

# Postpartum depression.
POSTPARTUM_DEPRESSION = {
    "icd9": [
        "300.4", "309.0", "311", "311.%", "295", "295.%", "296", "296.%", "297", "297.%",
        "298", "298.%",
    ],
    "icd10": ["F53.0", "O90.6", "F53", "F53.1"],
}

# Postural orthostatic tachycardia syndrome.
POTS = {"icd9": ["337.9"], "icd10": ["G90.A", "G90.9"]}

# Hypertensive disorders of pregnancy. Note: 013.% has a zero for the letter O.
PREGNANCY_HYPERTENSIVE_DISORDERS = {
    "icd9": [
        "642.40", "642.41", "642.42", "642.43", "642.44", "642.50", "642.51", "642.52",
        "642.53", "642.54", "642.60", "642.61", "642.62", "642.63", "642.64", "642.70",
        "642.71", "642.72", "642.73", "642.74",
    ],
    "icd10": [
        "O13", "013.%", "O14", "O14.00", "O14.02", "O14.03", "O14.04", "O14.05", "O14.10",
        "O14.12", "O14.13", "O14.90", "O14.92", "O14.93", "O14.14", "O14.15", "O14.94",
        "O14.95", "O14.1", "O15.00", "O15.02", "O15.03", "O15.1", "O15.9", "O14.20", "O14.22",
        "O14.23", "O14.24", "O14.25", "O11", "O11.1", "O11.2", "O11.3", "O11.4", "O11.5",
        "O11.9",
    ],
}

# Post-traumatic stress disorder.
PTSD = {"icd9": ["309.81"], "icd10": ["F43.10", "F43.11", "F43.12"]}

# Sleep apnea.
SLEEP_APNEA = {"icd9": ["780.51", "780.53", "780.57", "327.2%"], "icd10": ["G47.3%"]}

# Stroke (the same list as ischemic stroke).
STROKE = ISCHEMIC_STROKE
