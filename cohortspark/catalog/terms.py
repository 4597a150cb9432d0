"""Drug-name terms, lab concept names, CPT-4 codes and survey question ids.

Drug terms are matched inside the lower-cased concept name (``%`` and ``_``
keep their LIKE meaning, so ``dextrose%lidocaine`` means both words in that
order). Lab names are whole concept names, case-sensitive. Procedure codes
are CPT-4 concept codes. Survey codes are question concept ids.
"""

from __future__ import annotations

# ACE inhibitors, generic and brand names.
ACE_INHIBITORS = [
    "fosinopril", "monopril", "ramipril", "altace", "captopril", "capoten", "moexipril",
    "univasc", "lisinopril", "zestril", "prinivil", "enalapril", "vasotec", "epaned",
    "quinapril", "accupril", "trandolapril", "mavik", "gopten", "odrik", "benazepril",
    "lotensin", "perindopril", "aceon",
]

# Anti-hypertensive and related cardiovascular drugs. Note: includes
# lidocaine, statins and sildenafil, which widens any phenotype built on it.
ANTI_HYPERTENSIVES = [
    "acebutolol", "atenolol", "betaxolol", "bisoprolol", "carvedilol", "esmolol", "labetalol",
    "metoprolol", "nadolol", "nebivolol", "pindolol", "propranolol", "sotalol", "timolol",
    "acetazolamide", "dichlorphenamide", "methazolamide", "adenosine", "amiodarone",
    "bretylium", "dextrose%lidocaine", "disopyramide", "dofetilide", "dronedarone",
    "flecainide", "ibutilide", "lidocaine", "mexiletine", "procainamide", "propafenone",
    "quinidine", "alfuzosin", "doxazosin", "prazosin", "silodosin", "tamsulosin", "terazosin",
    "alirocumab", "atorvastatin", "bempedoic_acid", "bempedoic_acid%ezetimibe",
    "cholestyramine", "colesevelam", "colestipol", "evinacumab-dgnb", "evolocumab",
    "ezetimibe", "ezetimibe%rosuvastatin", "ezetimibe%simvastatin", "fenofibrate",
    "fenofibric acid", "fluvastatin", "gemfibrozil", "icosapent ethyl",
    "inv-cirb#20-18_(preventable)_atorvastatin_40mg%pbo", "lomitapide", "lovastatin",
    "omega-3 acid", "pitavastatin", "pravastatin", "rosuvastatin", "simvastatin", "aliskiren",
    "aliskiren%hydrochlorothiazide", "amlodipine%benazepril",
    "amlodipine%hydrochlorothiazide%olmesartan", "amlodipine%hydrochlorothiazide%valsartan",
    "amlodipine%olmesartan", "amlodipine%perindopril", "amlodipine%telmisartan",
    "amlodipine%valsartan", "atenolol%chlorthalidone", "azilsartan%chlorthalidone",
    "benazepril%hydrochlorothiazide", "bendroflumethiazide%nadolol",
    "bisoprolol%hydrochlorothiazide", "candesartan%hydrochlorothiazide",
    "captopril%hydrochlorothiazide", "enalapril%hydrochlorothiazide",
    "eprosartan%hydrochlorothiazide", "fosinopril%hydrochlorothiazide",
    "hydralazine%isosorbide", "hydrochlorothiazide%irbesartan",
    "hydrochlorothiazide%lisinopril", "hydrochlorothiazide%losartan",
    "hydrochlorothiazide%methyldopa", "hydrochlorothiazide%metoprolol",
    "hydrochlorothiazide%moexipril", "hydrochlorothiazide%olmesartan",
    "hydrochlorothiazide%propranolol", "hydrochlorothiazide%quinapril",
    "hydrochlorothiazide%telmisartan", "hydrochlorothiazide%valsartan", "sacubitril%valsartan",
    "trandolapril%verapamil", "amiloride", "amiloride%hydrochlorothiazide", "eplerenone",
    "finerenone", "hydrochlorothiazide%spironolactone", "hydrochlorothiazide%triamterene",
    "spironolactone", "triamterene", "amlodipine", "amlodipine%atorvastatin",
    "amlodipine%celecoxib", "clevidipine", "diltiazem", "felodipine", "isradipine",
    "nicardipine", "nifedipine", "nimodipine", "nisoldipine", "verapamil", "amyl nitrite",
    "isosorbide dinitrate", "isosorbide mononitrate", "nitroglycerin", "ranolazine",
    "azilsartan", "candesartan", "eprosartan", "irbesartan", "losartan", "olmesartan",
    "telmisartan", "valsartan", "benazepril", "captopril", "enalapril", "enalaprilat",
    "fosinopril", "lisinopril", "moexipril", "perindopril", "quinapril", "ramipril",
    "trandolapril", "bumetanide", "ethacrynic acid", "furosemide", "torsemide",
    "caffeine%magnesium_salicylate", "mannitol", "pamabrom", "spironolactone",
    "chlorothiazide", "chlorthalidone", "hydrochlorothiazide", "indapamide", "metolazone",
    "clonidine", "guanabenz", "guanfacine", "hydralazine", "iloprost", "lofexidine",
    "macitentan", "mecamylamine", "methyldopa", "methyldopate", "metyrosine", "minoxidil",
    "riociguat", "sildenafil", "sodium nitroprusside", "tadalafil", "ethanolamine_oleate",
    "morrhuate_sodium", "polidocanol", "sodium_tetradecyl_sulfate", "isoxsuprine", "papaverine",
]

# Angiotensin receptor blockers.
ARB_MEDS = [
    "eprosartan", "teveten", "azilsartan", "medoxomil", "edarbi", "olmesartan", "benicar",
    "valsartan", "diovan", "telmisartan", "micardis", "losartan", "cozaar", "candesartan",
    "atacand", "irbesartan", "avapro",
]

# Aspirin, with a common misspelling.
ASPIRIN = ["aspirin", "asprin"]

# Beta blockers.
BETA_BLOCKERS = [
    "betaxolol", "kerlone", "betoptic", "acebutolol", "sectral", "atenolol", "tenormin",
    "metoprolol", "metoprolol succinate", "toprol-xl", "metoprolol tartrate", "lopressor",
    "metoprolol succinate er", "metoprolol tartrate", "dutoprolol", "nebivolol", "bystolic",
    "bisoprolol", "zebeta", "esmolol", "brevibloc", "propranolol", "innopran xl", "inderal",
    "inderal la", "nadolol", "corgard", "carvedilol", "coreg", "coreg cr", "labetalol",
    "normodyne", "trandate", "timolol", "blocadren", "timoptic", "istalol", "betimol",
    "carteolol", "cartrol", "penbutolol", "levatol", "pindolol", "visken",
]

# Calcium channel blockers.
CALCIUM_CHANNEL_BLOCKERS = [
    "amlodipine", "norvasc", "diltiazem", "cardizem", "tiazac", "felodipine", "isradipine",
    "nicardipine", "cardenesr", "cardene sr", "cardene-sr", "nifedipine", "procardia",
    "nisoldipine", "sular", "verapamil", "calan", "verelan", "covera-hs", "covera hs",
    "coverahs", "lotrel", "caduet", "bepridil", "vascor", "clevidipine", "cleviprex",
    "isoptin", "plendil", "lacidipine", "caldine", "lacimen", "lacipil", "midotens", "motens",
    "lercanidipine", "lercadip", "zanadip", "dynacirc", "adalat", "nifediac", "nifedical",
    "nimodipine", "nimotop", "prestalia", "teczem", "lexxel", "carmen ace", "coripren",
    "tarka", "azor", "tribenzor", "twynsta", "exforge", "exforge hct",
]

# Type 1 diabetes drugs (term set without a preset of its own).
DIABETES_T1 = [
    "insulin", "pramlintide", "insulin glulisine", "insulin lispro", "insulin aspart",
    "insulin glargine", "insulin detemir", "insulin degludec", "insulin NPH",
]

# Type 2 diabetes drugs (term set without a preset of its own).
DIABETES_T2 = [
    "acetohexamide", "tolazamide", "chlorpropamide", "glipizide", "glyburide", "glimepiride",
    "repaglinide", "nateglinide", "metformin", "rosiglitazone", "pioglitazone",
    "troglitazone", "acarbose", "miglitol", "sitagliptin", "exenatide", "saxagliptin",
    "linagliptin", "liraglutide", "semaglutide", "canagliflozin", "dapagliflozin",
    "empagliflozin", "alogliptin", "colesevelam", "albiglutide", "dulaglutide", "lixisenatide",
]

# Diuretics.
DIURETICS = [
    "furosemide", "lasix", "bumetanide", "bumex", "torsemide", "demadex", "ethacrynic acid",
    "edecrin", "metolazone", "zaroxolyn", "spironolactone", "aldactone", "hydrochlorothiazide",
    "microzide", "amiloride", "midamor", "triamterene", "dyrenium", "eplerenone", "inspra",
]

# GLP-1 receptor agonists.
GLP1_MEDS = [
    "lixisenatide", "adlyxin", "albiglutide", "tanzeum", "exenatide", "bydureon bcise",
    "bydureon", "byetta", "liraglutide", "saxenda", "victoza", "dulaglutide", "trulicity",
    "semaglutide", "ozempic", "rybelsus", "tirzepatide", "mounjaro", "zepbound",
]

# Liraglutide.
LIRAGLUTIDE = ["liraglutide", "saxenda", "victoza"]

# Loop diuretics.
LOOP_DIURETICS = [
    "bumetanide", "bumex", "ethacrynic acid", "ethacrynate", "edecrin", "sodium edicrin",
    "torsemide", "demadex", "furosemide", "lasix",
]

# Mineralocorticoid receptor antagonists.
MINERALOCORTICOID_ANTAGONISTS = ["spironolactone", "aldactone", "eplerenone", "inspra"]

# Semaglutide.
SEMAGLUTIDE = ["semaglutide", "ozempic", "rybelsus", "wegovy"]

# SGLT2 inhibitors.
SGLT2_INHIBITORS = [
    "empagliflozin", "jardiance", "canagliflozin", "invokana", "dapagliflozin", "farxiga",
    "ertugliflozin", "steglatro",
]

# Statins.
STATINS = [
    "atorvastatin", "lipitor", "simvastatin", "zocor", "rosuvastatin", "crestor", "pravastatin",
    "pravachol", "fluvastatin", "lescol", "lovastatin", "mevacor", "vytorin", "caduet",
]

# Lab concept names (whole names, case-sensitive).
LAB_NAMES = {
    "albumin": [
        "Albumin",
        "Albumin | Serum or Plasma | Chemistry - non-challenge",
        "Albumin [Mass/volume] in Serum or Plasma",
    ],
    "alp": [
        "Alkaline phosphatase",
        "Alkaline phosphatase [Enzymatic activity/volume] in Serum or Plasma",
        "Alkaline phosphatase | Serum or Plasma | Chemistry - non-challenge",
    ],
    "alt": [
        "Alanine aminotransferase",
        "Alanine aminotransferase [Enzymatic activity/volume] in Serum or Plasma",
        "Alanine aminotransferase | Serum or Plasma | Chemistry - non-challenge",
    ],
    "asp": [
        "Aspartate aminotransferase",
        "Aspartate aminotransferase | Serum or Plasma | Chemistry - non-challenge",
        "Aspartate aminotransferase [Enzymatic activity/volume] in Serum or Plasma",
    ],
    "bilirubin": [
        "Bilirubin",
        "Bilirubin | Serum or Plasma | Chemistry - non-challenge",
        "Bilirubin.total [Mass/volume] in Serum or Plasma",
    ],
    "bun": ["Urea nitrogen [Mass/volume] in Serum or Plasma"],
    "calcium": [
        "Calcium",
        "Calcium | Serum or Plasma | Chemistry - non-challenge",
        "Calcium [Mass/volume] in Serum or Plasma",
    ],
    "carbon_dioxide": [
        "Carbon dioxide",
        "Carbon dioxide | Serum or Plasma | Chemistry - non-challenge",
        "Carbon dioxide, total [Moles/volume] in Serum or Plasma",
    ],
    "chloride": [
        "Chloride",
        "Chloride [Moles/volume] in Serum or Plasma",
        "Chloride | Serum or Plasma | Chemistry - non-challenge",
    ],
    "cholesterol": ["Cholesterol [Mass/volume] in Serum or Plasma"],
    "creatinine": [
        "Creatinine",
        "Creatinine | Serum or Plasma | Chemistry - non-challenge",
        "Creatinine [Mass/volume] in Serum or Plasma",
    ],
    "fasting_glucose": [
        "Fasting glucose [Mass/volume] in Serum or Plasma",
        "Fasting glucose [Moles/volume] in Blood",
    ],
    "fasting_insulin": [
        "Insulin [Units/volume] in Serum or Plasma --fasting",
        "Insulin [Units/volume] in Serum or Plasma --12 hours fasting",
    ],
    "glucose": ["Glucose [Mass/volume] in Serum or Plasma", "Glucose [Mass/volume] in Blood"],
    "hdl": ["Cholesterol in HDL [Mass/volume] in Serum or Plasma"],
    "hemoglobin": ["Hemoglobin [Mass/volume] in Blood"],
    "hgba1c": [
        "Hemoglobin A1c/Hemoglobin.total in Blood by Electrophoresis",
        "Hemoglobin A1c/Hemoglobin.total in Blood by calculation",
        "Hemoglobin A1c/Hemoglobin.total in Blood by IFCC protocol",
        "Hemoglobin A1c/Hemoglobin.total in Blood",
        "Hemoglobin A1c/Hemoglobin.total in Blood by HPLC",
    ],
    "insulin": [
        "Insulin",
        "Insulin | Serum or Plasma | Chemistry - non-challenge",
        "Insulin [Units/volume] in Serum or Plasma",
    ],
    "ldl": [
        "Cholesterol in LDL [Mass/volume] in Serum or Plasma by calculation",
        "Cholesterol in LDL [Mass/volume] in Serum or Plasma",
        "Cholesterol in LDL [Mass/volume] in Serum or Plasma by Direct assay",
        "Cholesterol in LDL [Mass/volume] in Serum or Plasma by Electrophoresis",
    ],
    "non_hdl": ["Cholesterol non HDL [Mass/volume] in Serum or Plasma"],
    "potassium": [
        "Potassium",
        "Potassium [Moles/volume] in Serum or Plasma",
        "Potassium | Serum or Plasma | Chemistry - non-challenge",
    ],
    "sodium": [
        "Sodium",
        "Sodium | Serum or Plasma | Chemistry - non-challenge",
        "Sodium [Moles/volume] in Serum or Plasma",
    ],
    "trigs": [
        "Triglyceride [Mass/volume] in Serum or Plasma",
        "Triglyceride [Mass/volume] in Blood",
    ],
}

# CPT-4 codes of coronary artery bypass grafting (also the bypass-graft set).
CABG = [
    "33510", "33511", "33512", "33513", "33514", "33516", "33517", "33518", "33519", "33521",
    "33522", "33523", "33533", "33534", "33535", "33536",
]

# CPT-4 and other codes of percutaneous coronary intervention.
PCI = [
    "92944", "92943", "92941", "92938", "92937", "92934", "92933", "92929", "92928", "92924",
    "92925", "92921", "92920", "37247", "37246", "1029697", "1021168", "1021167", "1021166",
    "1021165", "1021164", "1021163", "0715T", "0659T",
]

# Coronary thrombolysis.
THROMBOLYSIS = ["92977", "92975", "1012986"]

# Bariatric surgery.
BARIATRIC_SURGERY = ["43644", "43645", "43775", "43845", "43846", "43847"]

# CPAP initiation.
CPAP = ["94660"]

# Coronary stents.
STENT = [
    "92920", "92921", "92924", "92925", "92928", "92929", "92933", "92934", "92937", "92938",
    "92941", "92943", "92944", "92975", "92977", "92973", "92974", "92978", "92979",
]

# Total hip arthroplasty.
TOTAL_HIP_ARTHROPLASTY = ["27130", "27132", "27134", "27137", "27138"]

# Total knee arthroplasty.
TOTAL_KNEE_ARTHROPLASTY = ["27445", "27447", "27486", "27487"]

# Condition type concepts of inpatient and outpatient claim headers.
INPATIENT_HEADERS = list(range(38000200, 38000215))
OUTPATIENT_HEADERS = list(range(38000230, 38000245))

# Visit concepts: inpatient or emergency room, and outpatient.
INPATIENT_OR_EMERGENCY = [9201, 9203]
OUTPATIENT = [9202]
