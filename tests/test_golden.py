"""A hand-built two-file case run through cleaning, loading and the report.

File A then file B, one centre and parish; every value is invented for the
test.  The expected cohorts follow from the rules: keep-last per raw key in
a file, per-file median filling, rejection of rows with no age band, latest
row wins per key, the child's newest level and band relabel old rows.
"""

from __future__ import annotations

import pytest

from crecer import config, schemas
from crecer.operators import cleaning, cohorts, quality, snowflake
from crecer.sources.tables import declared_view, empty_snowflake

CONSTANTS = {
    "PCTE_CAT_PESO_EDAD_Z": "Bajo peso",
    "PCTE_CAT_IMC_EDAD_Z": "Normal",
    "PCTE_CAT_PESO_LONGTALLA_Z": "Emaciado",
    "ENT_COD_PROV": "01",
    "ENT_DES_PROV": "Azuay",
    "ENT_COD_CANT": "0101",
    "ENT_DES_CANT": "Cuenca",
    "ENT_COD_PARR": "010150",
    "ENT_DES_PARR": "Centro",
    "ENT_DES_TIP_PARR": "Urbana",
    "ENT_ID": "77",
    "ENT_RUC": "0101010101001.0",
    "ENT_SIM_TIP_EST": "CS",
    "ENT_DES_TIP_EST": "Centro de salud",
}

# file, row, child, sex, born, age, weight, height, z, code, diagnosis
VISITS = [
    ("A", 1, "1", "Mujer", "2023-01-10", "12", "7.0", "70", "-3.0", "E43", "Desnutrición severa"),
    ("A", 2, "2", "Mujer", "2023-02-01", "11", "7.5", "71", None, "E43", "Desnutrición severa"),
    ("A", 3, "3", "Hombre", "2022-01-05", "24", "9.0", "80", "-2.0", "E44.0", "Desnutrición moderada"),
    ("A", 4, "3", "Hombre", "2022-01-05", "25", "9.5", "81", "-1.0", "Z00.1", "Control de rutina"),
    ("A", 5, "4", "Hombre", "2021-01-01", "36", "11.0", "90", "-1.0", "E44.1", "Desnutrición leve"),
    ("A", 6, "5", "Hombre", "sin fecha", "20", "9.0", "79", "-1.0", "E44.1", "Desnutrición leve"),
    ("A", 7, "6", "Mujer", "2022-06-01", "19", "9,5", "78", "-1.0", "E44.1", "Desnutrición leve"),
    ("A", 8, "7", "Hombre", "2022-03-01", None, "9.0", "78", None, "E44.1", "Desnutrición leve"),
    ("B", 1, "1", "Mujer", "2023-01-10", "13", "7.75", "72", "-2.5", "E44.0", "Desnutrición moderada"),
    ("B", 2, "4", "Hombre", "2021-01-01", "37", "11.5", "91", "-0.5", "E44.1", "Desnutrición leve"),
    ("B", 3, "8", "Mujer", "2023-03-01", "12", "7.25", "70", "-3.5", "E43", "Desnutrición severa"),
    ("B", 4, "2", "Mujer", "2023-02-01", "12", "7.75", "72", "-3.0", "E41", "Marasmo, desnutrición severa"),
]
SEQ = {"A": 1, "B": 2}


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for f, r, child, sex, born, age, w, h, z, code, diag in VISITS:
        rec = dict(CONSTANTS)
        rec.update(
            {
                config.SOURCE_FILE: f"{f}.xlsx", config.FILE_SEQ: SEQ[f], config.ROW_SEQ: r,
                "PCTE_IDE": child, "PCTE_SEXO": sex, "PCTE_FEC_NAC": born,
                "PCTE_ANIOS_EN_MESES": age, "PCTE_PESO": w, "PCTE_TALLA": h,
                "PCTE_ULT_IMC_EDAD_Z": z, "ATEMED_CIE10": code, "ATEMED_DES_CIE10": diag,
                "ENT_NOM": f"Centro {f}-{r}",
            }
        )
        rows.append(tuple(rec[c] for c in schemas.RAW_VISITS.fieldNames()))
    raw = spark.createDataFrame(rows, schemas.RAW_VISITS)
    files = spark.createDataFrame(
        [(f"/landing/visitas/g/{f}.xlsx", f"{f}.xlsx", "/landing/visitas/g", s, config.REQUIRED_COLUMNS)
         for f, s in SEQ.items()],
        "path string, file_name string, folder string, file_seq int, header array<string>",
    )
    status = quality.ingest_status(files, raw)
    cleaned = cleaning.clean_visits(raw, status)
    stored = empty_snowflake(spark)
    batch = snowflake.keyable(cleaned)
    merged = snowflake.merge_snowflake(stored, batch)
    views = {n: declared_view(n, merged[n]) for n in config.SNOWFLAKE_TABLES if n != config.CENTRES}
    enriched = cohorts.enrich(views)
    table = cohorts.cohort_table(enriched)
    return {
        "status": status, "cleaned": cleaned, "rejects": snowflake.reject_rows(cleaned),
        "merged": merged, "enriched": enriched, "cohorts": table,
        "counts": snowflake.upsert_counts(batch, stored[config.MEASUREMENTS], status),
    }


def test_files_ok(golden):
    assert {r["status"] for r in golden["status"].collect()} == {"ok"}


def test_cleaned_rows_and_imputation(golden):
    got = {(r[config.FILE_SEQ], r[config.ROW_SEQ]): r for r in golden["cleaned"].collect()}
    assert sorted(got) == [(1, 1), (1, 2), (1, 5), (1, 8), (2, 1), (2, 2), (2, 3), (2, 4)]
    assert got[(1, 2)]["PCTE_ULT_IMC_EDAD_Z"] == -2.0
    assert got[(1, 8)]["PCTE_ANIOS_EN_MESES"] == 12.0 and got[(1, 8)]["INTERVALO_EDAD"] is None
    assert got[(1, 1)]["ATEMED_CIE10"] == "E43" and got[(2, 1)]["ATEMED_CIE10"] == "E440"
    assert got[(1, 1)]["ENT_RUC"] == "0101010101001"


def test_rejects(golden):
    rows = golden["rejects"].collect()
    assert [(r[config.FILE_SEQ], r[config.ROW_SEQ], list(r["reasons"])) for r in rows] == [(1, 8, ["no_age_band"])]


def test_counts(golden):
    got = {r[config.FILE_SEQ]: (r["inserted"], r["updated"]) for r in golden["counts"].collect()}
    assert got == {1: (3, 0), 2: (3, 1)}


def test_tables(golden):
    merged = golden["merged"]
    assert merged[config.MEASUREMENTS].count() == 6
    assert merged[config.CHILDREN].count() == 4
    centre = merged[config.CENTRES].collect()
    assert [(c["_id"], c["nombre"], c["parroquia_id"]) for c in centre] == [(77, "CENTRO B1", 10150)]
    assert {r["_id"] for r in merged[config.LEVELS].collect()} == {"00SEV", "00MOD", "00LEV"}


def test_cohorts(golden):
    got = {
        (r["idnivel"], r["sexo"], r["idintervalo"], r["INTERVALO_EDAD_GRUPO"]): (
            r["total_ninos_unicos"], sorted((d["nino_id"], d["diagnostico_id"]) for d in r["MEDICIONES_DETALLE"])
        )
        for r in golden["cohorts"].collect()
    }
    assert got == {
        ("00LEV", "Hombre", "0037-", "37-60 meses"): (1, [("4", "E441")]),
        ("00MOD", "Mujer", "0013-", "0-12 meses"): (1, [("1", "E43")]),
        ("00MOD", "Mujer", "0013-", "13-24 meses"): (1, [("1", "E440")]),
        ("00SEV", "Mujer", "000-1", "0-12 meses"): (2, [("2", "E41"), ("2", "E43"), ("8", "E43")]),
    }


def test_summaries(golden):
    table = golden["cohorts"]
    assert cohorts.cohort_count(table).first()["cohorts"] == 4
    assert cohorts.avg_cohort_size(cohorts.cohort_sizes(table)).first()[0] == 1.5
    by_level = {r["idnivel"]: r["count"] for r in cohorts.cohorts_by_level(table).collect()}
    assert by_level == {"00MOD": 2, "00LEV": 1, "00SEV": 1}
    by_sex = [(r["rank"], r["sexo"], r["count"]) for r in cohorts.ranked_sexes(cohorts.cohorts_by_sex(table)).collect()]
    assert by_sex == [(1, "Mujer", 3), (2, "Hombre", 1)]
    top = [(r["rank"], r["idnivel"]) for r in cohorts.top_levels(cohorts.cohorts_by_level(table), k=2).collect()]
    assert top == [(1, "00MOD"), (2, "00LEV")]
    preview = cohorts.cohort_preview(golden["enriched"], 3).collect()
    assert [r["idnivel"] for r in preview] == ["00LEV", "00MOD", "00MOD"]
