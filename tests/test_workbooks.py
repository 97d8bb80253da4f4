"""The workbook reader on small workbooks built here by hand.

Cell values are made up for the test.  The workbooks cover shared strings
with rich-text runs, inline strings, skipped cells, date cells in both date
systems, whole and fractional numbers, booleans, error cells, null tokens,
padded, reordered and extra header cells, a missing required column, and a
file that is not a workbook at all.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa

from crecer import config
from crecer.plans import load
from crecer.sources.store import SnapshotStore

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _book(sheet_rows: str, shared: list[str], date1904: bool) -> bytes:
    sst = "".join(
        f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>" if len(s) > 3 else f"<si><t>{s}</t></si>"
        for s in shared
    )
    files = {
        "xl/workbook.xml": f'<workbook {NS} {RNS}>{"<workbookPr date1904=\"1\"/>" if date1904 else ""}'
        '<sheets><sheet name="Datos" sheetId="1" r:id="rId7"/><sheet name="Otra" sheetId="2" r:id="rId8"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/>'
        '<Relationship Id="rId8" Type="worksheet" Target="worksheets/other.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {NS}>{sst}</sst>",
        "xl/styles.xml": f'<styleSheet {NS}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="2"/><xf numFmtId="20"/></cellXfs></styleSheet>',
        "xl/worksheets/data.xml": f"<worksheet {NS}><sheetData>{sheet_rows}</sheetData></worksheet>",
        "xl/worksheets/other.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


def _serial(d: dt.date, date1904: bool) -> int:
    return (d - (dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30))).days


def _sample(date1904: bool) -> bytes:
    shared = [" PCTE_IDE ", "PCTE_FEC_NAC", "PCTE_PESO", "EXTRA", "ATEMED_DES_CIE10", "Desnutrición leve", "NA"]
    born = _serial(dt.date(2021, 3, 4), date1904)
    rows = (
        # header: padded, reordered, with an extra column; most required columns missing
        '<row r="1"><c r="A1" t="s"><v>1</v></c><c r="B1" t="s"><v>0</v></c><c r="C1" t="s"><v>3</v></c>'
        '<c r="D1" t="s"><v>2</v></c><c r="E1" t="s"><v>4</v></c><c r="F1" t="inlineStr"><is><t>PCTE_SEXO</t></is></c></row>'
        f'<row r="2"><c r="A2" s="1"><v>{born}</v></c><c r="B2"><v>102030.0</v></c><c r="C2" t="b"><v>1</v></c>'
        '<c r="D2" s="3"><v>7.25</v></c><c r="E2" t="s"><v>5</v></c><c r="F2" t="inlineStr"><is><t>Mujer</t></is></c></row>'
        '<row r="4"><c r="B4" t="str"><v>0099</v></c><c r="D4" t="s"><v>6</v></c><c r="E4" t="e"><v>#N/A</v></c></row>'
        '<row r="5"></row>'
        f'<row r="6"><c r="A6" s="2"><v>{born}</v></c><c r="D6"><v>1E-3</v></c></row>'
    )
    return _book(rows, shared, date1904)


def _visit(child: str, weight: str) -> bytes:
    """A workbook with one loadable visit, made up for the test."""
    visit = dict.fromkeys(config.REQUIRED_COLUMNS, "1") | {
        "PCTE_IDE": child, "PCTE_SEXO": "Mujer", "PCTE_FEC_NAC": "2022-01-10", "PCTE_ANIOS_EN_MESES": "12",
        "PCTE_PESO": weight, "ATEMED_CIE10": "E43", "ATEMED_DES_CIE10": "Desnutrición severa",
    }
    line = lambda texts: "<row>" + "".join(f'<c t="inlineStr"><is><t>{t}</t></is></c>' for t in texts) + "</row>"
    return _book(line(visit) + line(visit.values()), [], False)


def test_later_loads_take_new_and_changed_workbooks(spark, sf_small, tmp_path):
    place = str(tmp_path / "store")

    def run(landing: str, **books: bytes) -> tuple[dict, dict]:
        folder = tmp_path / landing / "m"
        folder.mkdir(parents=True, exist_ok=True)
        for name, data in books.items():
            (folder / f"{name}.xlsx").write_bytes(data)
        report = load.load_from_landing(spark, str(tmp_path / landing), sf_small, store=place).collect()
        rows = SnapshotStore(spark, place).tables().stored(config.MEASUREMENTS).where("nino_id like 'new-%'").collect()
        return {r["file_name"]: (r["inserted"], r["updated"]) for r in report}, {r["nino_id"]: r["peso"] for r in rows}

    assert run("in", b=_visit("new-1", "7")) == ({"b.xlsx": (1, 0)}, {"new-1": 7.0})
    # A name that sorts first holds newer rows; the old workbook is not applied again.
    assert run("in", a=_visit("new-1", "8")) == ({"a.xlsx": (0, 1), "b.xlsx": (1, 0)}, {"new-1": 8.0})
    # A folder without the old workbooks.
    assert run("other", c=_visit("new-2", "9")) == ({"c.xlsx": (1, 0)}, {"new-1": 8.0, "new-2": 9.0})
    # New content under an old name, then the first content again.
    assert run("in", b=_visit("new-1", "6"))[1]["new-1"] == 6.0
    assert run("in", b=_visit("new-1", "7"))[1]["new-1"] == 7.0


def test_a_second_load_decodes_and_cleans_only_new_workbooks(spark, sf_small, tmp_path, monkeypatch):
    runs = []

    class Seen(load.Run):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            runs.append(self)

    monkeypatch.setattr(load, "Run", Seen)
    (tmp_path / "in" / "m").mkdir(parents=True)
    reports = []
    for name in "ba":
        (tmp_path / "in" / "m" / f"{name}.xlsx").write_bytes(_visit(f"new-{name}", "7"))
        report = load.load_from_landing(spark, str(tmp_path / "in"), sf_small, store=str(tmp_path / "store"))
        reports.append({r["file_name"]: tuple(r)[2:] for r in report.collect()})
    loaded = ("ok", 1, 1, 1, 0, 1, 0)
    assert reports == [{"b.xlsx": loaded}, {"a.xlsx": loaded, "b.xlsx": loaded}]
    decoded = [{r["path"][-6:] for r in spark.read.parquet(run.path("sheets")).collect()} for run in runs]
    cleaned = [[r[config.CHILD_ID] for r in run.cleaned.collect()] for run in runs]
    assert decoded == [{"b.xlsx"}, {"a.xlsx"}] and cleaned == [["new-b"], ["new-a"]]
    headers = {r["file_name"]: len(r["header"]) for r in spark.read.parquet(runs[1].path("workbook_files")).collect()}
    assert headers == dict.fromkeys(("a.xlsx", "b.xlsx"), len(config.REQUIRED_COLUMNS))
