"""Reference SQL for DuckDB: what each job returns, stated independently.

Each ``*_SQL`` constant computes one job's rows over the input tables,
registered as views under their table names (``visit_rows``,
``workbook_files``, ``mediciones``, ...).  The tests run both and compare.
The SQL restates the rules directly (row_number for ordered picks, anti
joins for upserts), so it shares no code with the Spark jobs; only the
literal patterns, labels and keywords of :mod:`crecer.config` are reused.

Only jobs with a fixed answer have SQL here: the approximate, nested-list,
workbook-reading and schema-reading jobs are tested by other means.
"""

from __future__ import annotations

from crecer import config

REQ = config.REQUIRED_COLUMNS
TEXT = config.TEXT_COLUMNS
CATS = config.CATEGORY_COLUMNS
NUMS = config.NUMERIC_COLUMNS
KEYS = config.COHORT_KEYS
LINEAGE = "_source_file, _file_seq, _row_seq"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(items) -> str:
    return "[" + ", ".join(_lit(i) for i in items) + "]"


# --- scalar expressions -------------------------------------------------------


def _ws_trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _num(x: str) -> str:
    return rf"(CASE WHEN regexp_matches({x}, '{config.NUMBER_PATTERN}') THEN TRY_CAST({_ws_trim(x)} AS DOUBLE) END)"


def _whole(x: str) -> str:
    n = _num(x)
    return (
        rf"(CASE WHEN regexp_matches({x}, '^\s*[+-]?\d+(\.0*)?\s*$') "
        rf"THEN TRY_CAST(regexp_replace({_ws_trim(x)}, '\.0*$', '') AS BIGINT) "
        rf"WHEN {n} = floor({n}) AND abs({n}) < 9223372036854775808.0 THEN TRY_CAST({n} AS BIGINT) END)"
    )


def _strip_zeros(x: str) -> str:
    return rf"regexp_replace({x}, '\.0+$', '')"


def _date(x: str) -> str:
    t = _ws_trim(x)
    return (
        "COALESCE("
        rf"CASE WHEN regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN try_strptime({t}, '%Y-%m-%d')::DATE END, "
        rf"CASE WHEN regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') "
        rf"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')::DATE END, "
        rf"CASE WHEN regexp_matches({t}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN try_strptime({t}, '%m/%d/%Y')::DATE END)"
    )


def _band(x: str, null_label: str | None = None) -> str:
    e, lab = config.AGE_BAND_EDGES, config.AGE_BAND_LABELS
    parts = [f"WHEN {x} <= {e[0]} THEN {_lit(lab[0])}"]
    for edge, label in zip(e[1:], lab[1:-1]):
        parts.append(f"WHEN {x} <= {edge} THEN {_lit(label)}")
    parts.append(f"WHEN {x} > {e[-1]} THEN {_lit(lab[-1])}")
    if null_label is not None:
        parts.append(f"WHEN {x} IS NULL THEN {_lit(null_label)}")
    return "(CASE " + " ".join(parts) + " END)"


def _norm(x: str) -> str:
    u = rf"upper(regexp_replace(COALESCE({x}, 'NAN'), '{config.EDGE_SPACE_PATTERN}', '', 'g'))"
    return rf"regexp_replace(CASE WHEN {u} = 'NAN' THEN '' ELSE {u} END, '{config.PUNCTUATION_PATTERN}', '', 'g')"


def _classify(x: str) -> str:
    whens = " ".join(f"WHEN contains({x}, {_lit(k)}) THEN {_lit(k)}" for k in config.LEVEL_KEYWORDS)
    return f"(CASE {whens} ELSE {_lit(config.UNCLASSIFIED)} END)"


def _key(x: str) -> str:
    return f"('00' || upper(substr({x}, 1, 3)))"


# --- shared CTE chains --------------------------------------------------------

_COUNTS = ",\n    ".join(
    f"count({_whole(c) if c == 'ENT_ID' else c}) AS n_{c}" for c in REQ if c != "ENT_RUC"
)
_EMPTY_ITEMS = ", ".join(
    f"CASE WHEN COALESCE(c.n_{c}, 0) = 0 THEN {_lit(c)} END" for c in REQ if c != "ENT_RUC"
)

STATUS_CTES = f"""
discovered AS (
  SELECT path, file_name, file_seq, header,
         list_transform(header, lambda h: regexp_replace(h, '{config.EDGE_SPACE_PATTERN}', '', 'g')) AS th
  FROM workbook_files
  WHERE regexp_matches(folder, '{config.LANDING_FOLDER_PATTERN}') AND lower(file_name) LIKE '%.xlsx'
),
file_counts AS (
  SELECT _file_seq,
    {_COUNTS}
  FROM visit_rows GROUP BY _file_seq
),
status_lists AS (
  SELECT d.path, d.file_name, CAST(d.file_seq AS INTEGER) AS file_seq, d.header IS NULL AS unreadable,
    CASE WHEN d.header IS NULL THEN CAST([] AS VARCHAR[])
         ELSE list_sort(list_filter({_list(REQ)}, lambda x: NOT list_contains(d.th, x))) END AS missing_columns,
    CASE WHEN d.header IS NULL THEN CAST([] AS VARCHAR[])
         ELSE list_sort(list_filter([{_EMPTY_ITEMS}], lambda x: x IS NOT NULL AND list_contains(d.th, x))) END AS empty_columns
  FROM discovered d LEFT JOIN file_counts c ON c._file_seq = d.file_seq
),
status AS (
  SELECT path, file_name, file_seq,
    CASE WHEN unreadable OR len(missing_columns) > 0 OR len(empty_columns) > 0 THEN 'failed' ELSE 'ok' END AS status,
    missing_columns, empty_columns
  FROM status_lists
)"""

_RAW_COLS = ", ".join([LINEAGE, *REQ])
_TYPED = ",\n    ".join(
    [
        LINEAGE,
        f"{_strip_zeros('PCTE_IDE')} AS PCTE_IDE",
        "PCTE_SEXO",
        f"{_date('PCTE_FEC_NAC')} AS PCTE_FEC_NAC",
        *[f"{_num(c)} AS {c}" for c in NUMS],
        *[f"COALESCE({c}, 'DESCONOCIDO') AS {c}" for c in CATS],
        *[f"{_norm(c)} AS {c}" for c in ["ATEMED_CIE10", "ATEMED_DES_CIE10"]],
        f"{_strip_zeros('ENT_COD_PROV')} AS ENT_COD_PROV",
        f"{_norm('ENT_DES_PROV')} AS ENT_DES_PROV",
        f"{_strip_zeros('ENT_COD_CANT')} AS ENT_COD_CANT",
        f"{_norm('ENT_DES_CANT')} AS ENT_DES_CANT",
        f"{_strip_zeros('ENT_COD_PARR')} AS ENT_COD_PARR",
        f"{_norm('ENT_DES_PARR')} AS ENT_DES_PARR",
        f"{_norm('ENT_DES_TIP_PARR')} AS ENT_DES_TIP_PARR",
        "ENT_ID",
        "ENT_RUC",
        *[f"{_norm(c)} AS {c}" for c in ["ENT_NOM", "ENT_SIM_TIP_EST", "ENT_DES_TIP_EST"]],
        f"{_band(_num('PCTE_ANIOS_EN_MESES'))} AS INTERVALO_EDAD",
    ]
)
_CLEAN_COLS = ", ".join([LINEAGE, *REQ, "INTERVALO_EDAD", "NIVEL_CATEGORIZADO"])

CLEAN_CTES = f"""
ok_rows AS (
  SELECT {_RAW_COLS} FROM visit_rows
  WHERE _file_seq IN (SELECT file_seq FROM status WHERE status = 'ok')
),
ids AS (
  SELECT * REPLACE ({_whole('ENT_ID')} AS ENT_ID, {_strip_zeros('ENT_RUC')} AS ENT_RUC) FROM ok_rows
),
deduped AS (
  SELECT * FROM ids
  QUALIFY row_number() OVER (PARTITION BY _file_seq, PCTE_IDE, PCTE_FEC_NAC ORDER BY _row_seq DESC) = 1
),
typed AS (
  SELECT
    {_TYPED}
  FROM deduped
),
classified AS (
  SELECT *, {_classify('ATEMED_DES_CIE10')} AS NIVEL_CATEGORIZADO FROM typed
),
pre AS (
  SELECT {_CLEAN_COLS} FROM classified
  WHERE PCTE_IDE IS NOT NULL AND PCTE_FEC_NAC IS NOT NULL AND PCTE_PESO IS NOT NULL
    AND PCTE_TALLA IS NOT NULL AND NIVEL_CATEGORIZADO <> 'NO ESPECIFICADA'
),
medians AS (
  SELECT _file_seq, max(_source_file) AS _source_file,
    CAST(median(PCTE_ANIOS_EN_MESES) AS DOUBLE) AS median_age,
    CAST(median(PCTE_PESO) AS DOUBLE) AS median_weight,
    CAST(median(PCTE_TALLA) AS DOUBLE) AS median_height,
    CAST(median(PCTE_ULT_IMC_EDAD_Z) AS DOUBLE) AS median_z
  FROM pre GROUP BY _file_seq
),
cleaned AS (
  SELECT pre.* REPLACE (
    COALESCE(PCTE_ANIOS_EN_MESES, m.median_age) AS PCTE_ANIOS_EN_MESES,
    COALESCE(PCTE_PESO, m.median_weight) AS PCTE_PESO,
    COALESCE(PCTE_TALLA, m.median_height) AS PCTE_TALLA,
    COALESCE(PCTE_ULT_IMC_EDAD_Z, m.median_z) AS PCTE_ULT_IMC_EDAD_Z)
  FROM pre LEFT JOIN medians m USING (_file_seq)
),
rejects AS (
  SELECT _source_file, _file_seq, _row_seq, PCTE_IDE,
    list_filter([CASE WHEN INTERVALO_EDAD IS NULL THEN 'no_age_band' END,
                 CASE WHEN ENT_ID IS NULL THEN 'no_centre_id' END,
                 CASE WHEN ENT_COD_PARR IS NULL THEN 'no_parish_code' END], lambda r: r IS NOT NULL) AS reasons
  FROM cleaned
  WHERE INTERVALO_EDAD IS NULL OR ENT_ID IS NULL OR ENT_COD_PARR IS NULL
),
batch AS (
  SELECT * FROM cleaned
  WHERE INTERVALO_EDAD IS NOT NULL AND ENT_ID IS NOT NULL AND ENT_COD_PARR IS NOT NULL
)"""

_LAST = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY _file_seq DESC, _row_seq DESC) = 1"

# Batch rows per table, then the merged tables (stored anti-joined, plus batch).
MERGE_CTES = f"""
b_mediciones AS (
  SELECT PCTE_IDE AS nino_id, ATEMED_CIE10 AS diagnostico_id, PCTE_FEC_NAC AS fecha,
    ENT_COD_PARR AS parroquia_id, ENT_ID AS centro_id,
    CAST(trunc(PCTE_ANIOS_EN_MESES) AS INTEGER) AS edad_meses,
    PCTE_PESO AS peso, PCTE_TALLA AS talla, PCTE_ULT_IMC_EDAD_Z AS imc_z
  FROM batch {_LAST.format(k="PCTE_IDE, ATEMED_CIE10, PCTE_FEC_NAC")}
),
b_ninos AS (
  SELECT PCTE_IDE AS _id, PCTE_FEC_NAC AS fecha_nac, PCTE_SEXO AS sexo,
    {_key('NIVEL_CATEGORIZADO')} AS idnivel, {_key('INTERVALO_EDAD')} AS idintervalo
  FROM batch {_LAST.format(k="PCTE_IDE")}
),
b_centros AS (
  SELECT ENT_ID AS _id, ENT_RUC AS ruc, ENT_NOM AS nombre, ENT_SIM_TIP_EST AS simbolo_tipo,
    ENT_DES_TIP_EST AS descripcion_tipo,
    CASE WHEN regexp_matches(ENT_COD_PARR, '^\\d+$') THEN TRY_CAST(ENT_COD_PARR AS BIGINT) END AS parroquia_id
  FROM batch
  QUALIFY row_number() OVER (PARTITION BY ENT_ID ORDER BY _file_seq DESC, _row_seq ASC) = 1
),
b_provincias AS (
  SELECT ENT_COD_PROV AS _id, ENT_DES_PROV AS nombre FROM batch
  WHERE ENT_COD_PROV IS NOT NULL {_LAST.format(k="ENT_COD_PROV")}
),
b_cantones AS (
  SELECT ENT_COD_CANT AS _id, ENT_DES_CANT AS nombre, ENT_COD_PROV AS provincia_id FROM batch
  WHERE ENT_COD_CANT IS NOT NULL {_LAST.format(k="ENT_COD_CANT")}
),
b_parroquias AS (
  SELECT ENT_COD_PARR AS _id, ENT_DES_PARR AS nombre, ENT_DES_TIP_PARR AS tipo, ENT_COD_CANT AS canton_id
  FROM batch {_LAST.format(k="ENT_COD_PARR")}
),
b_intervalos AS (
  SELECT DISTINCT {_key('INTERVALO_EDAD')} AS _id, INTERVALO_EDAD AS descripcion FROM batch
),
b_niveles AS (
  SELECT DISTINCT {_key('NIVEL_CATEGORIZADO')} AS _id, NIVEL_CATEGORIZADO AS descripcion FROM batch
),
m_mediciones AS (
  SELECT nino_id, diagnostico_id, fecha, parroquia_id, centro_id,
    CAST(trunc(edad_meses) AS INTEGER) AS edad_meses, peso, talla, imc_z
  FROM {{stored_mediciones}} s
  WHERE NOT EXISTS (SELECT 1 FROM b_mediciones b
                    WHERE b.nino_id = s.nino_id AND b.diagnostico_id = s.diagnostico_id AND b.fecha = s.fecha)
  UNION ALL SELECT * FROM b_mediciones
),
m_ninos AS (
  SELECT _id, fecha_nac, sexo, idnivel, idintervalo FROM {{stored_ninos}} s
  WHERE NOT EXISTS (SELECT 1 FROM b_ninos b WHERE b._id = s._id)
  UNION ALL SELECT * FROM b_ninos
),
m_centros AS (
  SELECT _id, ruc, nombre, simbolo_tipo, descripcion_tipo, parroquia_id FROM {{stored_centros}} s
  WHERE NOT EXISTS (SELECT 1 FROM b_centros b WHERE b._id = s._id)
  UNION ALL SELECT * FROM b_centros
),
m_provincias AS (
  SELECT _id, nombre FROM {{stored_provincias}} s WHERE NOT EXISTS (SELECT 1 FROM b_provincias b WHERE b._id = s._id)
  UNION ALL SELECT * FROM b_provincias
),
m_cantones AS (
  SELECT _id, nombre, provincia_id FROM {{stored_cantones}} s
  WHERE NOT EXISTS (SELECT 1 FROM b_cantones b WHERE b._id = s._id)
  UNION ALL SELECT * FROM b_cantones
),
m_parroquias AS (
  SELECT _id, nombre, tipo, canton_id FROM {{stored_parroquias}} s
  WHERE NOT EXISTS (SELECT 1 FROM b_parroquias b WHERE b._id = s._id)
  UNION ALL SELECT * FROM b_parroquias
),
m_intervalos AS (
  SELECT _id, descripcion FROM {{stored_intervalos}} s WHERE NOT EXISTS (SELECT 1 FROM b_intervalos b WHERE b._id = s._id)
  UNION ALL SELECT * FROM b_intervalos
),
m_niveles AS (
  SELECT _id, descripcion FROM {{stored_niveles}} s WHERE NOT EXISTS (SELECT 1 FROM b_niveles b WHERE b._id = s._id)
  UNION ALL SELECT * FROM b_niveles
)"""

_STORED = {
    "stored_mediciones": "mediciones",
    "stored_ninos": "ninos",
    "stored_centros": "centros_salud",
    "stored_provincias": "provincias",
    "stored_cantones": "cantones",
    "stored_parroquias": "parroquias",
    "stored_intervalos": "intervalos",
    "stored_niveles": "niveles",
}
_EMPTY = {
    "stored_mediciones": "(SELECT * FROM mediciones WHERE false)",
    "stored_ninos": "(SELECT * FROM ninos WHERE false)",
    "stored_centros": "(SELECT * FROM centros_salud WHERE false)",
    "stored_provincias": "(SELECT * FROM provincias WHERE false)",
    "stored_cantones": "(SELECT * FROM cantones WHERE false)",
    "stored_parroquias": "(SELECT * FROM parroquias WHERE false)",
    "stored_intervalos": "(SELECT * FROM intervalos WHERE false)",
    "stored_niveles": "(SELECT * FROM niveles WHERE false)",
}

MERGE_INTO_STORED = MERGE_CTES.format(**_STORED)
MERGE_INTO_EMPTY = MERGE_CTES.format(**_EMPTY)

_LOAD = f"WITH {STATUS_CTES},{CLEAN_CTES},"
FACT_COLS = "nino_id, diagnostico_id, fecha, parroquia_id, centro_id, edad_meses, peso, talla, imc_z"


def _enrich_cte(t: dict[str, str]) -> str:
    """Enriched measurements over the given table (or CTE) names."""
    e = "m.edad_meses_t"
    return f"""
enriched AS (
  SELECT m.nino_id, m.fecha, m.peso, m.talla, m.diagnostico_id, {e} AS edad_meses, m.imc_z,
    CAST(m.centro_id AS VARCHAR) AS centro_id,
    prov._id AS provincia_id, prov.nombre AS nombre_provincia,
    can._id AS canton_id, can.nombre AS nombre_canton,
    parro._id AS parroquia_id, parro.nombre AS nombre_parroquia,
    n.sexo AS sexo, n.fecha_nac AS fecha_nacimiento_nino,
    i._id AS idintervalo, i.descripcion AS nombre_intervalo_edad,
    l._id AS idnivel, CAST(NULL AS VARCHAR) AS simbolo_nivel_desnutricion,
    l.descripcion AS descripcion_nivel_desnutricion,
    {_band(e, config.AGE_BAND_LABELS[-1])} AS INTERVALO_EDAD_GRUPO,
    CASE WHEN m.fecha IS NULL OR n.fecha_nac IS NULL THEN NULL
         ELSE datediff('month', n.fecha_nac, m.fecha)
              - CASE WHEN day(m.fecha) < day(n.fecha_nac)
                      AND NOT (m.fecha = last_day(m.fecha) AND n.fecha_nac = last_day(n.fecha_nac))
                     THEN 1 ELSE 0 END END AS edad_meses_calculada
  FROM (SELECT *, CAST(trunc(edad_meses) AS INTEGER) AS edad_meses_t FROM {t['mediciones']}) m
  LEFT JOIN {t['parroquias']} parro ON m.parroquia_id = parro._id
  LEFT JOIN {t['cantones']} can ON parro.canton_id = can._id
  LEFT JOIN {t['provincias']} prov ON can.provincia_id = prov._id
  LEFT JOIN {t['ninos']} n ON m.nino_id = n._id
  LEFT JOIN {t['intervalos']} i ON n.idintervalo = i._id
  LEFT JOIN {t['niveles']} l ON n.idnivel = l._id
)"""


ENRICH_STORED = _enrich_cte(
    {n: n for n in ["mediciones", "parroquias", "cantones", "provincias", "ninos", "intervalos", "niveles"]}
)
ENRICH_MERGED = _enrich_cte(
    {n: f"m_{n}" for n in ["mediciones", "parroquias", "cantones", "provincias", "ninos", "intervalos", "niveles"]}
)

_K = ", ".join(KEYS)
_COHORT_COUNTS_BODY = f"""
SELECT {_K}, CAST(count(DISTINCT nino_id) AS BIGINT) AS total_ninos_unicos,
       CAST(count(*) AS BIGINT) AS measurements
FROM enriched GROUP BY {_K}"""
_COHORTS = f"cohorts AS (SELECT {_K}, count(*) AS n FROM enriched GROUP BY {_K})"


# --- the queries ------------------------------------------------------------

DISCOVER_WORKBOOKS_SQL = f"""
SELECT path, folder, file_name, size_bytes,
  CAST(row_number() OVER (PARTITION BY folder ORDER BY file_name) AS INTEGER) AS name_rank
FROM workbook_files
WHERE regexp_matches(folder, '{config.LANDING_FOLDER_PATTERN}') AND lower(file_name) LIKE '%.xlsx'
"""

INGEST_STATUS_SQL = f"WITH {STATUS_CTES}\nSELECT * FROM status"

STREAM_FILE_STATUS_SQL = (
    f"WITH {STATUS_CTES}\nSELECT * FROM status WHERE file_seq IN (SELECT _file_seq FROM visit_rows)"
)

DUPLICATE_WORKBOOK_FILES_SQL = """
WITH landed AS (SELECT * FROM workbook_files WHERE file_seq IS NOT NULL),
g AS (
  SELECT content_sha256, count(*) AS copies, arg_min(path, file_seq) AS first_path
  FROM landed GROUP BY content_sha256 HAVING count(*) >= 2
)
SELECT l.path, l.content_sha256, CAST(l.file_seq AS INTEGER) AS file_seq, g.first_path,
       l.path = g.first_path AS is_first, CAST(g.copies AS BIGINT) AS copies
FROM landed l JOIN g USING (content_sha256)
"""

REPEATED_LANDED_ROWS_SQL = """
WITH r AS (
  SELECT _file_seq, _row_seq, count(*) AS c, max(_source_file) AS _source_file
  FROM visit_rows GROUP BY _file_seq, _row_seq
)
SELECT _file_seq, max(_source_file) AS _source_file,
  CAST(count(*) FILTER (WHERE c >= 2) AS BIGINT) AS repeated_rows,
  CAST(sum(c - 1) AS BIGINT) AS extra_copies
FROM r GROUP BY _file_seq HAVING count(*) FILTER (WHERE c >= 2) > 0
"""

DEDUP_KEEP_LAST_SQL = f"""
SELECT {_RAW_COLS} FROM (SELECT DISTINCT {_RAW_COLS} FROM visit_rows)
QUALIFY row_number() OVER (PARTITION BY _file_seq, PCTE_IDE, PCTE_FEC_NAC ORDER BY _row_seq DESC) = 1
"""

PARSE_BIRTH_DATES_SQL = f"""
SELECT raw, {_date('raw')} AS parsed
FROM (SELECT DISTINCT PCTE_FEC_NAC AS raw FROM visit_rows WHERE PCTE_FEC_NAC IS NOT NULL)
"""

PARSE_NUMBERS_SQL = f"""
SELECT raw, {_num('raw')} AS value FROM (
  {' UNION '.join(f'SELECT {c} AS raw FROM visit_rows' for c in NUMS)}
) WHERE raw IS NOT NULL
"""

_ID_COLS = ["ENT_ID", "ENT_RUC", "PCTE_IDE", "ENT_COD_PROV", "ENT_COD_CANT", "ENT_COD_PARR"]
CLEAN_CENTRE_IDENTIFIERS_SQL = f"""
SELECT column_name, raw,
  CASE WHEN column_name = 'ENT_ID' THEN CAST({_whole('raw')} AS VARCHAR) ELSE {_strip_zeros('raw')} END AS cleaned,
  {_whole('raw')} AS as_bigint
FROM (
  {' UNION '.join(f"SELECT '{c}' AS column_name, {c} AS raw FROM visit_rows" for c in _ID_COLS)}
) WHERE raw IS NOT NULL
"""

BAND_AGES_SQL = f"""
SELECT age, {_band('age')} AS band, {_band('age', config.AGE_BAND_LABELS[-1])} AS band_catch_all,
  CASE WHEN {_band('age')} IS NOT NULL THEN {_key(_band('age'))} END AS band_key
FROM (SELECT DISTINCT {_num('PCTE_ANIOS_EN_MESES')} AS age FROM visit_rows)
"""

NORMALIZE_VISIT_TEXT_SQL = f"""
SELECT column_name, raw, {_norm('raw')} AS normalized FROM (
  {' UNION '.join(f"SELECT '{c}' AS column_name, {c} AS raw FROM visit_rows" for c in TEXT)}
)
"""

FILL_CATEGORIES_SQL = f"""
SELECT column_name, raw, COALESCE(raw, 'DESCONOCIDO') AS filled FROM (
  {' UNION '.join(f"SELECT '{c}' AS column_name, {c} AS raw FROM visit_rows" for c in CATS)}
)
"""

CLASSIFY_SEVERITY_SQL = f"""
SELECT raw, normalized, level,
  CASE WHEN level <> 'NO ESPECIFICADA' THEN {_key('level')} END AS level_key
FROM (
  SELECT raw, {_norm('raw')} AS normalized, {_classify(_norm('raw'))} AS level
  FROM (SELECT DISTINCT ATEMED_DES_CIE10 AS raw FROM visit_rows)
)
"""

CLEAN_VISITS_SQL = f"{_LOAD[:-1]}\nSELECT * FROM cleaned"

FILE_MEDIANS_SQL = f"{_LOAD[:-1]}\nSELECT * FROM medians"

IMPUTE_MEDIANS_SQL = f"""{_LOAD[:-1]}
SELECT * FROM (
  {' UNION ALL '.join(
      f"SELECT p._file_seq, p._row_seq, '{c}' AS column_name, m.{m} AS imputed "
      f"FROM pre p JOIN medians m USING (_file_seq) WHERE p.{c} IS NULL AND m.{m} IS NOT NULL"
      for c, m in zip(NUMS, ['median_age', 'median_weight', 'median_height', 'median_z']))}
)
"""

REJECT_ROWS_SQL = f"{_LOAD[:-1]}\nSELECT * FROM rejects"

REJECTION_SUMMARY_SQL = f"""WITH {STATUS_CTES},
d AS (SELECT DISTINCT {_RAW_COLS} FROM visit_rows),
okf AS (SELECT file_seq FROM status WHERE status = 'ok'),
kept AS (
  SELECT * REPLACE ({_whole('ENT_ID')} AS ENT_ID) FROM d WHERE _file_seq IN (SELECT file_seq FROM okf)
  QUALIFY row_number() OVER (PARTITION BY _file_seq, PCTE_IDE, PCTE_FEC_NAC ORDER BY _row_seq DESC) = 1
),
t AS (
  SELECT _file_seq, _row_seq,
    {_strip_zeros('PCTE_IDE')} AS id, {_date('PCTE_FEC_NAC')} AS born,
    {_num('PCTE_PESO')} AS w, {_num('PCTE_TALLA')} AS h,
    {_classify(_norm('ATEMED_DES_CIE10'))} AS lvl,
    {_band(_num('PCTE_ANIOS_EN_MESES'))} AS band, ENT_ID AS cid, ENT_COD_PARR AS parr
  FROM kept
),
st AS (
  SELECT d._file_seq, d._source_file,
    CASE WHEN d._file_seq NOT IN (SELECT file_seq FROM okf) THEN 'failed_file'
         WHEN t._row_seq IS NULL THEN 'duplicate'
         WHEN t.id IS NULL OR t.born IS NULL THEN 'missing_key'
         WHEN t.w IS NULL OR t.h IS NULL THEN 'missing_measure'
         WHEN t.lvl = 'NO ESPECIFICADA' THEN 'unclassified'
         WHEN t.band IS NULL OR t.cid IS NULL OR t.parr IS NULL THEN 'rejected'
         ELSE 'loaded' END AS stage
  FROM d LEFT JOIN t ON d._file_seq = t._file_seq AND d._row_seq = t._row_seq
)
SELECT _file_seq, max(_source_file) AS _source_file, stage, CAST(count(*) AS BIGINT) AS rows
FROM st GROUP BY _file_seq, stage
"""

_PROFILE_PARTS = []
for _c in REQ:
    if _c == "PCTE_FEC_NAC":
        _inv = f"count(*) FILTER (WHERE {_c} IS NOT NULL AND {_date(_c)} IS NULL)"
    elif _c in NUMS:
        _inv = f"count(*) FILTER (WHERE {_c} IS NOT NULL AND {_num(_c)} IS NULL)"
    elif _c == "ENT_ID":
        _inv = f"count(*) FILTER (WHERE {_c} IS NOT NULL AND {_whole(_c)} IS NULL)"
    else:
        _inv = "0"
    _PROFILE_PARTS.append(
        f"SELECT _file_seq, max(_source_file) AS _source_file, '{_c}' AS column_name, "
        f"CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {_c} IS NULL) AS BIGINT) AS nulls, "
        f"CAST({_inv} AS BIGINT) AS invalid FROM d GROUP BY _file_seq"
    )
COLUMN_QUALITY_PROFILE_SQL = (
    f"WITH d AS (SELECT DISTINCT {_RAW_COLS} FROM visit_rows)\n" + "\nUNION ALL\n".join(_PROFILE_PARTS)
)

DEDUP_KEEP_FIRST_CENTRES_SQL = f"""{_LOAD[:-1]}
SELECT _file_seq, ENT_ID, _row_seq, ENT_RUC, ENT_NOM, ENT_SIM_TIP_EST, ENT_DES_TIP_EST, ENT_COD_PARR
FROM cleaned WHERE ENT_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _file_seq, ENT_ID ORDER BY _row_seq) = 1
"""

_MERGED = f"WITH {STATUS_CTES},{CLEAN_CTES},{MERGE_INTO_STORED}\n"
LOAD_SNOWFLAKE_SQL = f"WITH {STATUS_CTES},{CLEAN_CTES},{MERGE_INTO_EMPTY}\nSELECT {FACT_COLS} FROM m_mediciones"
INCREMENTAL_MERGE_SQL = f"{_MERGED}SELECT {FACT_COLS} FROM m_mediciones"
FACT_MEASUREMENTS_SQL = INCREMENTAL_MERGE_SQL
DIM_CENTRES_SQL = f"{_MERGED}SELECT * FROM m_centros"
DIM_CHILDREN_SQL = f"{_MERGED}SELECT * FROM m_ninos"
DIM_PROVINCES_SQL = f"{_MERGED}SELECT * FROM m_provincias"
DIM_CANTONS_SQL = f"{_MERGED}SELECT * FROM m_cantones"
DIM_PARISHES_SQL = f"{_MERGED}SELECT * FROM m_parroquias"
DIM_AGE_BANDS_SQL = f"{_MERGED}SELECT * FROM m_intervalos"
DIM_LEVELS_SQL = f"{_MERGED}SELECT * FROM m_niveles"

_COUNT_CTES = """
writes AS (
  SELECT *, row_number() OVER (PARTITION BY PCTE_IDE, ATEMED_CIE10, PCTE_FEC_NAC
                               ORDER BY _file_seq, _row_seq) AS nth
  FROM batch
),
flagged AS (
  SELECT w._file_seq,
    (w.nth = 1 AND NOT EXISTS (SELECT 1 FROM mediciones s WHERE s.nino_id = w.PCTE_IDE
       AND s.diagnostico_id = w.ATEMED_CIE10 AND s.fecha = w.PCTE_FEC_NAC)) AS is_insert
  FROM writes w
),
counts AS (
  SELECT s.file_seq AS _file_seq, s.file_name AS _source_file,
    CAST(count(f._file_seq) FILTER (WHERE f.is_insert) AS BIGINT) AS inserted,
    CAST(count(f._file_seq) FILTER (WHERE NOT f.is_insert) AS BIGINT) AS updated
  FROM status s LEFT JOIN flagged f ON f._file_seq = s.file_seq
  WHERE s.status = 'ok' GROUP BY s.file_seq, s.file_name
)"""

UPSERT_COUNTS_SQL = f"WITH {STATUS_CTES},{CLEAN_CTES},{_COUNT_CTES}\nSELECT * FROM counts"

SNAPSHOT_DIFF_SQL = f"""{_MERGED}
SELECT n.nino_id, n.diagnostico_id, n.fecha,
  CASE WHEN NOT bool_or(s.nino_id IS NOT NULL) THEN 'inserted'
       WHEN bool_or(s.nino_id IS NOT NULL AND NOT (
            n.parroquia_id IS NOT DISTINCT FROM s.parroquia_id AND n.centro_id IS NOT DISTINCT FROM s.centro_id
            AND n.edad_meses IS NOT DISTINCT FROM CAST(trunc(s.edad_meses) AS INTEGER)
            AND n.peso IS NOT DISTINCT FROM s.peso AND n.talla IS NOT DISTINCT FROM s.talla
            AND n.imc_z IS NOT DISTINCT FROM s.imc_z)) THEN 'updated'
       ELSE 'unchanged' END AS change
FROM m_mediciones n LEFT JOIN mediciones s
  ON s.nino_id = n.nino_id AND s.diagnostico_id = n.diagnostico_id AND s.fecha = n.fecha
GROUP BY n.nino_id, n.diagnostico_id, n.fecha
"""

RUN_FULL_LOAD_SQL = f"""WITH {STATUS_CTES},{CLEAN_CTES},{_COUNT_CTES},
raw_n AS (SELECT _file_seq, count(*) AS n FROM (SELECT DISTINCT * FROM visit_rows) GROUP BY _file_seq),
dd_n AS (
  SELECT _file_seq, count(*) AS n FROM (
    SELECT _file_seq FROM (SELECT DISTINCT {_RAW_COLS} FROM visit_rows)
    QUALIFY row_number() OVER (PARTITION BY _file_seq, PCTE_IDE, PCTE_FEC_NAC ORDER BY _row_seq DESC) = 1)
  GROUP BY _file_seq
),
cl_n AS (SELECT _file_seq, count(*) AS n FROM cleaned GROUP BY _file_seq),
rj_n AS (SELECT _file_seq, count(*) AS n FROM rejects GROUP BY _file_seq)
SELECT s.path, s.file_name, s.status,
  CAST(COALESCE(r.n, 0) AS BIGINT) AS raw_rows,
  CAST(CASE WHEN s.status = 'ok' THEN COALESCE(d.n, 0) ELSE 0 END AS BIGINT) AS deduped_rows,
  CAST(CASE WHEN s.status = 'ok' THEN COALESCE(c.n, 0) ELSE 0 END AS BIGINT) AS cleaned_rows,
  CAST(CASE WHEN s.status = 'ok' THEN COALESCE(j.n, 0) ELSE 0 END AS BIGINT) AS rejected_rows,
  CAST(CASE WHEN s.status = 'ok' THEN COALESCE(u.inserted, 0) ELSE 0 END AS BIGINT) AS inserted,
  CAST(CASE WHEN s.status = 'ok' THEN COALESCE(u.updated, 0) ELSE 0 END AS BIGINT) AS updated
FROM status s
LEFT JOIN raw_n r ON r._file_seq = s.file_seq
LEFT JOIN dd_n d ON d._file_seq = s.file_seq
LEFT JOIN cl_n c ON c._file_seq = s.file_seq
LEFT JOIN rj_n j ON j._file_seq = s.file_seq
LEFT JOIN counts u ON u._file_seq = s.file_seq
"""

ENRICH_MEASUREMENTS_SQL = f"WITH {ENRICH_STORED}\nSELECT * FROM enriched"
COHORT_COUNTS_SQL = f"WITH {ENRICH_STORED}{_COHORT_COUNTS_BODY}"
STREAM_COHORT_COUNTS_SQL = f"{_MERGED.rstrip()},{ENRICH_MERGED}{_COHORT_COUNTS_BODY}"
COHORT_COUNT_SQL = f"WITH {ENRICH_STORED}, {_COHORTS}\nSELECT CAST(count(*) AS BIGINT) AS cohorts FROM cohorts"
AVG_COHORT_SIZE_SQL = (
    f"WITH {ENRICH_STORED}, {_COHORTS}\n"
    "SELECT CAST(avg(n) AS DOUBLE) AS promedio_mediciones_por_grupo FROM cohorts"
)
COHORTS_BY_LEVEL_SQL = f"""WITH {ENRICH_STORED}, {_COHORTS}
SELECT idnivel, descripcion_nivel_desnutricion, CAST(count(*) AS BIGINT) AS count
FROM cohorts GROUP BY idnivel, descripcion_nivel_desnutricion
"""
COHORTS_BY_SEX_SQL = f"""WITH {ENRICH_STORED}, {_COHORTS}
SELECT sexo, CAST(count(*) AS BIGINT) AS count FROM cohorts GROUP BY sexo
"""
TOP_LEVELS_SQL = f"""WITH {ENRICH_STORED}, {_COHORTS},
lv AS (SELECT idnivel, descripcion_nivel_desnutricion, CAST(count(*) AS BIGINT) AS count
       FROM cohorts GROUP BY idnivel, descripcion_nivel_desnutricion)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, idnivel ASC NULLS LAST,
         descripcion_nivel_desnutricion ASC NULLS LAST) AS INTEGER) AS rank,
         idnivel, descripcion_nivel_desnutricion, count FROM lv
) WHERE rank <= 5
"""
RANKED_SEXES_SQL = f"""WITH {ENRICH_STORED}, {_COHORTS},
sx AS (SELECT sexo, CAST(count(*) AS BIGINT) AS count FROM cohorts GROUP BY sexo)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, sexo ASC NULLS LAST) AS INTEGER) AS rank, sexo, count FROM sx
) WHERE rank <= 20
"""
_DETAIL_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in config.DETAIL_FIELDS)
FLATTEN_COHORT_DETAILS_SQL = f"""WITH {ENRICH_STORED}
SELECT {_K},
  CAST(row_number() OVER (PARTITION BY {_K} ORDER BY {_DETAIL_ORDER}) AS INTEGER) AS pos,
  {', '.join(config.DETAIL_FIELDS)}
FROM enriched
"""
MULTI_COHORT_CHILDREN_SQL = f"""WITH {ENRICH_STORED},
pc AS (SELECT nino_id, {_K}, count(*) AS n FROM enriched WHERE nino_id IS NOT NULL GROUP BY nino_id, {_K})
SELECT nino_id, CAST(count(*) AS BIGINT) AS cohorts, CAST(sum(n) AS BIGINT) AS measurements
FROM pc GROUP BY nino_id HAVING count(*) >= 2
"""
AGE_BAND_DISAGREEMENT_SQL = f"""WITH {ENRICH_STORED}
SELECT idintervalo, INTERVALO_EDAD_GRUPO, CAST(count(*) AS BIGINT) AS measurements,
  COALESCE(idintervalo = {_key('INTERVALO_EDAD_GRUPO')}, false) AS agrees
FROM enriched GROUP BY idintervalo, INTERVALO_EDAD_GRUPO
"""
LEVEL_COUNTS_BY_PROVINCE_SQL = f"""WITH {ENRICH_STORED}
SELECT provincia_id, nombre_provincia, idnivel, descripcion_nivel_desnutricion,
  CAST(count(DISTINCT nino_id) AS BIGINT) AS children, CAST(count(*) AS BIGINT) AS measurements
FROM enriched GROUP BY provincia_id, nombre_provincia, idnivel, descripcion_nivel_desnutricion
"""
MEASUREMENTS_PER_CENTRE_SQL = """
SELECT m.centro_id, (SELECT max(nombre) FROM centros_salud c WHERE c._id = m.centro_id) AS nombre,
  CAST(count(*) AS BIGINT) AS measurements, CAST(count(DISTINCT nino_id) AS BIGINT) AS children,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM mediciones) AS share
FROM mediciones m GROUP BY m.centro_id
"""
ORPHAN_DIMENSION_KEYS_SQL = """
SELECT 'mediciones.parroquia_id' AS relation, parroquia_id AS key, CAST(count(*) AS BIGINT) AS rows
FROM mediciones WHERE parroquia_id IS NOT NULL AND parroquia_id NOT IN (SELECT _id FROM parroquias WHERE _id IS NOT NULL)
GROUP BY parroquia_id
UNION ALL
SELECT 'mediciones.nino_id', nino_id, count(*) FROM mediciones
WHERE nino_id IS NOT NULL AND nino_id NOT IN (SELECT _id FROM ninos WHERE _id IS NOT NULL) GROUP BY nino_id
UNION ALL
SELECT 'mediciones.centro_id', CAST(centro_id AS VARCHAR), count(*) FROM mediciones
WHERE centro_id IS NOT NULL AND centro_id NOT IN (SELECT _id FROM centros_salud WHERE _id IS NOT NULL) GROUP BY centro_id
UNION ALL
SELECT 'ninos.idintervalo', idintervalo, count(*) FROM ninos
WHERE idintervalo IS NOT NULL AND idintervalo NOT IN (SELECT _id FROM intervalos WHERE _id IS NOT NULL) GROUP BY idintervalo
UNION ALL
SELECT 'ninos.idnivel', idnivel, count(*) FROM ninos
WHERE idnivel IS NOT NULL AND idnivel NOT IN (SELECT _id FROM niveles WHERE _id IS NOT NULL) GROUP BY idnivel
UNION ALL
SELECT 'parroquias.canton_id', canton_id, count(*) FROM parroquias
WHERE canton_id IS NOT NULL AND canton_id NOT IN (SELECT _id FROM cantones WHERE _id IS NOT NULL) GROUP BY canton_id
UNION ALL
SELECT 'cantones.provincia_id', provincia_id, count(*) FROM cantones
WHERE provincia_id IS NOT NULL AND provincia_id NOT IN (SELECT _id FROM provincias WHERE _id IS NOT NULL) GROUP BY provincia_id
UNION ALL
SELECT 'centros_salud.parroquia_id', CAST(parroquia_id AS VARCHAR), count(*) FROM centros_salud
WHERE parroquia_id IS NOT NULL AND parroquia_id NOT IN (
  SELECT TRY_CAST(_id AS BIGINT) FROM parroquias WHERE TRY_CAST(_id AS BIGINT) IS NOT NULL)
GROUP BY parroquia_id
"""

CHILD_HISTORY_SQL = f"""{_LOAD[:-1]}
SELECT PCTE_IDE, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT _file_seq) AS BIGINT) AS files,
  CAST(count(DISTINCT PCTE_FEC_NAC) AS BIGINT) AS birth_dates,
  list_sort(list_distinct(list(NIVEL_CATEGORIZADO))) AS levels,
  arg_max(NIVEL_CATEGORIZADO, _file_seq * 100000000000 + _row_seq) AS latest_level,
  CAST(max(_file_seq) AS INTEGER) AS latest_file_seq
FROM cleaned GROUP BY PCTE_IDE
"""
LEVEL_CHANGES_SQL = f"""{_LOAD[:-1]}
SELECT b.PCTE_IDE AS nino_id, n.idnivel AS stored_idnivel, {_key('b.NIVEL_CATEGORIZADO')} AS new_idnivel
FROM (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY PCTE_IDE ORDER BY _file_seq DESC, _row_seq DESC) = 1) b
JOIN ninos n ON n._id = b.PCTE_IDE
WHERE n.idnivel IS DISTINCT FROM {_key('b.NIVEL_CATEGORIZADO')}
"""
CENTRE_ATTRIBUTE_CONFLICTS_SQL = f"""{_LOAD[:-1]}
, v AS (SELECT DISTINCT ENT_ID, ENT_NOM, ENT_RUC, ENT_SIM_TIP_EST, ENT_DES_TIP_EST, ENT_COD_PARR
        FROM cleaned WHERE ENT_ID IS NOT NULL)
SELECT ENT_ID, CAST(count(*) AS BIGINT) AS variants,
  list_sort(list_distinct(list(ENT_NOM) FILTER (WHERE ENT_NOM IS NOT NULL))) AS names,
  (SELECT CAST(count(DISTINCT _file_seq) AS BIGINT) FROM cleaned c WHERE c.ENT_ID = v.ENT_ID) AS files
FROM v GROUP BY ENT_ID HAVING count(*) > 1
"""
PARISH_CODE_CONFLICTS_SQL = f"""{_LOAD[:-1]}
, v AS (SELECT DISTINCT ENT_COD_PARR, ENT_DES_PARR, ENT_COD_CANT FROM cleaned WHERE ENT_COD_PARR IS NOT NULL)
SELECT ENT_COD_PARR, CAST(count(*) AS BIGINT) AS variants,
  list_sort(list_distinct(list(ENT_DES_PARR) FILTER (WHERE ENT_DES_PARR IS NOT NULL))) AS names,
  list_sort(list_distinct(list(ENT_COD_CANT) FILTER (WHERE ENT_COD_CANT IS NOT NULL))) AS cantons
FROM v GROUP BY ENT_COD_PARR HAVING count(*) >= 2
"""
_CANON = (
    f"CASE WHEN regexp_matches({_strip_zeros(_ws_trim('id'))}, '^\\d+$') "
    f"AND length({_strip_zeros(_ws_trim('id'))}) < 10 "
    f"THEN lpad({_strip_zeros(_ws_trim('id'))}, 10, '0') ELSE {_strip_zeros(_ws_trim('id'))} END"
)
CHILD_ID_VARIANTS_SQL = f"""
WITH ids AS (
  SELECT PCTE_IDE AS id, count(*) AS n FROM (SELECT DISTINCT * FROM visit_rows)
  WHERE PCTE_IDE IS NOT NULL GROUP BY PCTE_IDE
  UNION ALL
  SELECT _id, count(*) FROM ninos WHERE _id IS NOT NULL GROUP BY _id
),
per_text AS (SELECT id, sum(n) AS n FROM ids GROUP BY id)
SELECT {_CANON} AS canonical, list_sort(list(id)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM per_text GROUP BY canonical HAVING count(*) >= 2
"""
MEASUREMENT_KEY_OVERRIDES_SQL = f"""{_LOAD[:-1]}
SELECT PCTE_IDE AS nino_id, ATEMED_CIE10 AS diagnostico_id, PCTE_FEC_NAC AS fecha,
  CAST(count(DISTINCT _file_seq) AS BIGINT) AS files,
  CAST(arg_max(_file_seq, _file_seq * 100000000000 + _row_seq) AS INTEGER) AS winning_file_seq,
  CAST(arg_max(_row_seq, _file_seq * 100000000000 + _row_seq) AS BIGINT) AS winning_row_seq
FROM batch GROUP BY PCTE_IDE, ATEMED_CIE10, PCTE_FEC_NAC HAVING count(DISTINCT _file_seq) >= 2
"""
LEVELS_BY_FILE_SQL = f"""{_LOAD[:-1]}
SELECT _file_seq, max(_source_file) AS _source_file, NIVEL_CATEGORIZADO,
  CAST(count(DISTINCT PCTE_IDE) AS BIGINT) AS children, CAST(count(*) AS BIGINT) AS visits
FROM cleaned GROUP BY _file_seq, NIVEL_CATEGORIZADO
"""

CATEGORY_BY_LEVEL_SQL = f"""{_LOAD[:-1]}
, cells AS (
  {' UNION ALL '.join(f"SELECT _file_seq, '{c}' AS column_name, {c} AS category, NIVEL_CATEGORIZADO, PCTE_IDE FROM cleaned" for c in CATS)}
)
SELECT _file_seq, column_name, category, NIVEL_CATEGORIZADO,
  CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT PCTE_IDE) AS BIGINT) AS children
FROM cells GROUP BY _file_seq, column_name, category, NIVEL_CATEGORIZADO
"""
REJECTED_BY_CENTRE_SQL = f"""{_LOAD[:-1]}
, r AS (
  SELECT c.ENT_ID, c._file_seq, unnest(j.reasons) AS reason
  FROM rejects j JOIN cleaned c ON c._file_seq = j._file_seq AND c._row_seq = j._row_seq
)
SELECT ENT_ID, reason, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT _file_seq) AS BIGINT) AS files
FROM r GROUP BY ENT_ID, reason
"""
CENTRE_LEVEL_TREND_SQL = f"""{_LOAD[:-1]}
SELECT ENT_ID, _file_seq, NIVEL_CATEGORIZADO,
  CAST(count(DISTINCT PCTE_IDE) AS BIGINT) AS children, CAST(count(*) AS BIGINT) AS visits
FROM cleaned GROUP BY ENT_ID, _file_seq, NIVEL_CATEGORIZADO
"""

_HISTORY = f"""{_LOAD[:-1]},
days AS (SELECT DISTINCT _file_seq, _row_seq, {_date('ATEMED_FECHA')} AS fecha_visita FROM visit_dates),
seen AS (
  SELECT {_CANON.replace("id", "PCTE_IDE")} AS nino_id, d.fecha_visita, CAST(r._file_seq AS INTEGER) AS _file_seq, r._row_seq,
    {_whole('ENT_ID')} AS centro_id, {_classify(_norm('ATEMED_DES_CIE10'))} AS nivel,
    {_num('PCTE_PESO')} AS peso, {_num('PCTE_TALLA')} AS talla, {_num('PCTE_ULT_IMC_EDAD_Z')} AS imc_z,
    {_strip_zeros('ENT_COD_CANT')} AS canton
  FROM ok_rows r JOIN days d ON d._file_seq = r._file_seq AND d._row_seq = r._row_seq
),
daily AS (
  SELECT * FROM seen
  WHERE nino_id IS NOT NULL AND fecha_visita IS NOT NULL AND peso IS NOT NULL AND talla IS NOT NULL
  {_LAST.format(k="nino_id, fecha_visita")}
),
history AS (
  SELECT * EXCLUDE (canton), CAST(fecha_visita - lag(fecha_visita) OVER w AS INTEGER) AS dias,
    peso - lag(peso) OVER w AS cambio_peso, talla - lag(talla) OVER w AS cambio_talla,
    imc_z - lag(imc_z) OVER w AS cambio_imc_z,
    CASE WHEN regexp_full_match(canton, '\\d{{1,3}}') THEN lpad(canton, 4, '0') ELSE canton END AS canton_id
  FROM daily WINDOW w AS (PARTITION BY nino_id ORDER BY fecha_visita)
)"""
GROWTH_HISTORY_SQL = f"{_HISTORY}\nSELECT * EXCLUDE (canton_id) FROM history"
# An episode starts at a diagnosis that follows none, and ends before the next visit without one.
MALNUTRITION_EPISODES_SQL = f"""{_HISTORY},
ill AS (SELECT * FROM history WHERE nivel <> 'NO ESPECIFICADA'),
ends AS (
  SELECT i.*, (SELECT min(h.fecha_visita) FROM history h WHERE h.nino_id = i.nino_id
               AND h.fecha_visita > i.fecha_visita AND h.nivel = 'NO ESPECIFICADA') AS healthy
  FROM ill i
)
SELECT nino_id, min(fecha_visita), max(fecha_visita), count(*),
  CASE WHEN bool_or(nivel = 'SEVERA') THEN 'SEVERA' WHEN bool_or(nivel = 'MODERADA') THEN 'MODERADA' ELSE 'LEVE' END,
  (max({{'d': fecha_visita, 'c': centro_id}})).c, healthy
FROM ends GROUP BY nino_id, healthy
"""
MONTHLY_PREVALENCE_SQL = f"""{_HISTORY},
last AS (
  SELECT CAST(date_trunc('month', fecha_visita) AS DATE) AS mes, canton_id, nivel FROM history
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', fecha_visita), canton_id, nino_id ORDER BY fecha_visita DESC) = 1
)
SELECT mes, canton_id, (SELECT max(nombre) FROM cantones c WHERE c._id = canton_id), count(*),
  count(*) FILTER (nivel = 'SEVERA'), count(*) FILTER (nivel = 'MODERADA'), count(*) FILTER (nivel = 'LEVE'),
  count(*) FILTER (nivel <> 'NO ESPECIFICADA') / count(*)
FROM last GROUP BY mes, canton_id
"""
OUTDATED_CHILD_LEVELS_SQL = f"""{_HISTORY},
saved AS (SELECT PCTE_IDE, {_CANON.replace("id", "PCTE_IDE")} AS nino_id, NIVEL_CATEGORIZADO, _file_seq, _row_seq FROM batch {_LAST.format(k="PCTE_IDE")}),
newest AS (
  SELECT nino_id, nivel, fecha_visita FROM history WHERE nivel <> 'NO ESPECIFICADA'
  QUALIFY row_number() OVER (PARTITION BY nino_id ORDER BY fecha_visita DESC) = 1
)
SELECT PCTE_IDE, NIVEL_CATEGORIZADO, d.fecha_visita, n.nivel, n.fecha_visita
FROM saved s JOIN days d ON d._file_seq = s._file_seq AND d._row_seq = s._row_seq JOIN newest n ON n.nino_id = s.nino_id
WHERE n.fecha_visita > d.fecha_visita AND n.nivel <> NIVEL_CATEGORIZADO
"""
WRONG_UNIT_MEASURES_SQL = f"""{_LOAD[:-1]},
cells AS (
  SELECT *, 'PCTE_PESO' AS columna, PCTE_PESO AS valor FROM cleaned
  UNION ALL SELECT *, 'PCTE_TALLA', PCTE_TALLA FROM cleaned
),
compared AS (SELECT *, median(valor) OVER (PARTITION BY columna, INTERVALO_EDAD) AS mediana FROM cells)
SELECT _file_seq, _row_seq, columna, _source_file, PCTE_IDE, ENT_ID, valor, mediana
FROM compared WHERE valor >= 30 * mediana OR valor <= mediana / 30
"""
MERGE_CHILD_IDS_SQL = f"""
SELECT _id, {_CANON.replace("id", "nino_id")} AS child, diagnostico_id, fecha, parroquia_id, centro_id, edad_meses, peso, talla, imc_z
FROM mediciones QUALIFY row_number() OVER (PARTITION BY child, diagnostico_id, fecha ORDER BY _id DESC NULLS LAST) = 1
"""
_IDS = "idnivel, provincia_id, canton_id, parroquia_id, centro_id, sexo, idintervalo, INTERVALO_EDAD_GRUPO"
COHORT_CHANGES_SQL = f"""
WITH both_times AS (
  SELECT {_IDS}, nino_id, true AS old FROM ({ENRICH_MEASUREMENTS_SQL})
  UNION ALL SELECT {_IDS}, nino_id, false FROM ({_MERGED.rstrip()},{ENRICH_MERGED} SELECT * FROM enriched)
)
SELECT {_IDS}, count(DISTINCT nino_id) FILTER (old), count(DISTINCT nino_id) FILTER (NOT old),
  count(*) FILTER (old), count(*) FILTER (NOT old)
FROM both_times GROUP BY {_IDS}
"""


def all_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every job with a fixed answer."""
    return {
        "discover_workbooks": DISCOVER_WORKBOOKS_SQL,
        "ingest_status": INGEST_STATUS_SQL,
        "stream_file_status": STREAM_FILE_STATUS_SQL,
        "duplicate_workbook_files": DUPLICATE_WORKBOOK_FILES_SQL,
        "repeated_landed_rows": REPEATED_LANDED_ROWS_SQL,
        "rejection_summary": REJECTION_SUMMARY_SQL,
        "column_quality_profile": COLUMN_QUALITY_PROFILE_SQL,
        "load_snowflake": LOAD_SNOWFLAKE_SQL,
        "incremental_merge": INCREMENTAL_MERGE_SQL,
        "load_files_one_at_a_time": INCREMENTAL_MERGE_SQL,
        "resume_after_stop": INCREMENTAL_MERGE_SQL,
        "stream_visit_ingest": INCREMENTAL_MERGE_SQL,
        "fact_measurements": FACT_MEASUREMENTS_SQL,
        "dim_centres": DIM_CENTRES_SQL,
        "dim_children": DIM_CHILDREN_SQL,
        "dim_provinces": DIM_PROVINCES_SQL,
        "dim_cantons": DIM_CANTONS_SQL,
        "dim_parishes": DIM_PARISHES_SQL,
        "dim_age_bands": DIM_AGE_BANDS_SQL,
        "dim_levels": DIM_LEVELS_SQL,
        "upsert_counts": UPSERT_COUNTS_SQL,
        "snapshot_diff": SNAPSHOT_DIFF_SQL,
        "run_full_load": RUN_FULL_LOAD_SQL,
        "enrich_measurements": ENRICH_MEASUREMENTS_SQL,
        "cohort_counts": COHORT_COUNTS_SQL,
        "stream_cohort_counts": STREAM_COHORT_COUNTS_SQL,
        "cohort_count": COHORT_COUNT_SQL,
        "avg_cohort_size": AVG_COHORT_SIZE_SQL,
        "cohorts_by_level": COHORTS_BY_LEVEL_SQL,
        "cohorts_by_sex": COHORTS_BY_SEX_SQL,
        "top_levels": TOP_LEVELS_SQL,
        "ranked_sexes": RANKED_SEXES_SQL,
        "flatten_cohort_details": FLATTEN_COHORT_DETAILS_SQL,
        "multi_cohort_children": MULTI_COHORT_CHILDREN_SQL,
        "age_band_disagreement": AGE_BAND_DISAGREEMENT_SQL,
        "level_counts_by_province": LEVEL_COUNTS_BY_PROVINCE_SQL,
        "measurements_per_centre": MEASUREMENTS_PER_CENTRE_SQL,
        "orphan_dimension_keys": ORPHAN_DIMENSION_KEYS_SQL,
        "child_history": CHILD_HISTORY_SQL,
        "level_changes": LEVEL_CHANGES_SQL,
        "centre_attribute_conflicts": CENTRE_ATTRIBUTE_CONFLICTS_SQL,
        "parish_code_conflicts": PARISH_CODE_CONFLICTS_SQL,
        "child_id_variants": CHILD_ID_VARIANTS_SQL,
        "measurement_key_overrides": MEASUREMENT_KEY_OVERRIDES_SQL,
        "levels_by_file": LEVELS_BY_FILE_SQL,
        "category_by_level": CATEGORY_BY_LEVEL_SQL,
        "rejected_by_centre": REJECTED_BY_CENTRE_SQL,
        "centre_level_trend": CENTRE_LEVEL_TREND_SQL,
    }
