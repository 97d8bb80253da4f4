"""Names, labels and patterns of the health-visit domain.

Everything the operators need to know about the visit workbooks lives here, so
the operators themselves stay generic (keys, edges, keywords and formats are
arguments).
"""

from __future__ import annotations

# Lineage columns every landed row carries: file name, arrival order of the
# file, sheet row number.  Arrival order is (_file_seq, _row_seq).
SOURCE_FILE = "_source_file"
FILE_SEQ = "_file_seq"
ROW_SEQ = "_row_seq"
LINEAGE = [SOURCE_FILE, FILE_SEQ, ROW_SEQ]

# The 24 columns a visit workbook must have, in sheet order.
REQUIRED_COLUMNS = [
    "PCTE_IDE", "PCTE_SEXO", "PCTE_FEC_NAC", "PCTE_ANIOS_EN_MESES",
    "PCTE_PESO", "PCTE_TALLA", "PCTE_ULT_IMC_EDAD_Z",
    "PCTE_CAT_PESO_EDAD_Z", "PCTE_CAT_IMC_EDAD_Z", "PCTE_CAT_PESO_LONGTALLA_Z",
    "ATEMED_CIE10", "ATEMED_DES_CIE10",
    "ENT_COD_PROV", "ENT_DES_PROV",
    "ENT_COD_CANT", "ENT_DES_CANT",
    "ENT_COD_PARR", "ENT_DES_PARR", "ENT_DES_TIP_PARR",
    "ENT_ID", "ENT_RUC", "ENT_NOM", "ENT_SIM_TIP_EST", "ENT_DES_TIP_EST",
]

CHILD_ID = "PCTE_IDE"
SEX = "PCTE_SEXO"
BIRTH_DATE = "PCTE_FEC_NAC"
AGE = "PCTE_ANIOS_EN_MESES"
WEIGHT = "PCTE_PESO"
HEIGHT = "PCTE_TALLA"
ZSCORE = "PCTE_ULT_IMC_EDAD_Z"
DIAGNOSIS_CODE = "ATEMED_CIE10"
DIAGNOSIS_TEXT = "ATEMED_DES_CIE10"
PROVINCE_CODE = "ENT_COD_PROV"
CANTON_CODE = "ENT_COD_CANT"
PARISH_CODE = "ENT_COD_PARR"
CENTRE_ID = "ENT_ID"
CENTRE_TAX_ID = "ENT_RUC"
VISIT_DATE = "ATEMED_FECHA"  # comes in a table of its own, by sheet row

# Measurements parsed as numbers and filled with the file median.
NUMERIC_COLUMNS = [AGE, WEIGHT, HEIGHT, ZSCORE]

# Identifier texts that lose a spreadsheet '.0' suffix after deduplication.
CODE_COLUMNS = [CHILD_ID, PROVINCE_CODE, CANTON_CODE, PARISH_CODE]

# Descriptive texts that are trimmed, upper-cased and stripped of punctuation.
TEXT_COLUMNS = [
    "ATEMED_CIE10", "ATEMED_DES_CIE10",
    "ENT_DES_PROV", "ENT_DES_CANT", "ENT_DES_PARR", "ENT_DES_TIP_PARR",
    "ENT_NOM", "ENT_SIM_TIP_EST", "ENT_DES_TIP_EST",
]

# Anthropometric category labels; a missing one becomes UNKNOWN_CATEGORY.
CATEGORY_COLUMNS = ["PCTE_CAT_PESO_EDAD_Z", "PCTE_CAT_IMC_EDAD_Z", "PCTE_CAT_PESO_LONGTALLA_Z"]
UNKNOWN_CATEGORY = "DESCONOCIDO"

# Derived columns of a cleaned visit.
AGE_BAND = "INTERVALO_EDAD"
LEVEL = "NIVEL_CATEGORIZADO"

# Age bands in months: right-closed upper edges and their labels; ages above
# the last edge fall in the last label.
AGE_BAND_EDGES = [12, 24, 36, 60]
AGE_BAND_LABELS = ["0-12 meses", "13-24 meses", "25-36 meses", "37-60 meses", "Mayor a 60 meses"]

# Severity keywords searched in the diagnosis text, highest priority first,
# and the label of a diagnosis that names none of them.
LEVEL_KEYWORDS = ["SEVERA", "MODERADA", "LEVE"]
UNCLASSIFIED = "NO ESPECIFICADA"

# Dimension keys are this prefix plus the first three letters of the label.
KEY_PREFIX = "00"

# Birth-date formats accepted, each with the shape a text must have first.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd", False),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss", True),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy", False),
]

# A decimal number: optional sign, digits with optional point or point then
# digits, optional exponent, surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# A spreadsheet float artefact at the end of an identifier: '.' then zeros.
ZERO_SUFFIX_PATTERN = r"\.0+\z"

# Surrounding white space, Unicode spaces included, and punctuation (anything
# but a letter, digit, '_' or white space, in any script).
EDGE_SPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
PUNCTUATION_PATTERN = r"[^\p{L}\p{N}_\s\p{Z}]"

# Cell texts a workbook reader turns into null.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "nan", "NaN", "#N/A"]

# Landing folders are /landing/visitas/<name>; deeper folders hold backups.
LANDING_FOLDER_PATTERN = r"^/landing/visitas/[^/]+$"
WORKBOOK_SUFFIX = ".xlsx"

# Stored snowflake: table names and their key columns.
MEASUREMENTS = "mediciones"
CHILDREN = "ninos"
CENTRES = "centros_salud"
PROVINCES = "provincias"
CANTONS = "cantones"
PARISHES = "parroquias"
AGE_BANDS = "intervalos"
LEVELS = "niveles"
SNOWFLAKE_TABLES = [MEASUREMENTS, CHILDREN, CENTRES, PROVINCES, CANTONS, PARISHES, AGE_BANDS, LEVELS]
MEASUREMENT_KEY = ["nino_id", "diagnostico_id", "fecha"]

# The cohort table and its 14 grouping columns, in order.
COHORT_TABLE = "mediciones_agrupadas"
COHORT_KEYS = [
    "idnivel", "simbolo_nivel_desnutricion", "descripcion_nivel_desnutricion",
    "provincia_id", "nombre_provincia", "canton_id", "nombre_canton",
    "parroquia_id", "nombre_parroquia", "centro_id", "sexo",
    "idintervalo", "nombre_intervalo_edad", "INTERVALO_EDAD_GRUPO",
]
# A measurement with everything the report knows about it, in order.
ENRICHED_COLUMNS = [
    "nino_id", "fecha", "peso", "talla", "diagnostico_id", "edad_meses", "imc_z", "centro_id",
    "provincia_id", "nombre_provincia", "canton_id", "nombre_canton", "parroquia_id", "nombre_parroquia",
    "sexo", "fecha_nacimiento_nino", "idintervalo", "nombre_intervalo_edad",
    "idnivel", "simbolo_nivel_desnutricion", "descripcion_nivel_desnutricion",
    "INTERVALO_EDAD_GRUPO", "edad_meses_calculada",
]
DETAIL_FIELDS = ["nino_id", "fecha", "peso", "talla", "diagnostico_id", "edad_meses", "imc_z"]

# Dimensions small enough to broadcast, with the row bound checked first.
BROADCAST_MAX_ROWS = 200_000
