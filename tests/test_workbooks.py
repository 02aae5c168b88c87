"""Workbook decoding, on small workbooks made up for the test."""

from __future__ import annotations

import io
import zipfile
from xml.etree import ElementTree as ET

from finmart import session as fs
from finmart.sources.workbook import read_workbooks, sheet_rows, workbook_files

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet: str, shared: list[str] = (), styles: str = "") -> bytes:
    parts = {"xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>',
             "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                           '<Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>',
             "xl/worksheets/s.xml": f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>",
             "xl/sharedStrings.xml": f"<sst {MAIN}>" + "".join(f"<si><r><t>{t[:1]}</t></r><r><t>{t[1:]}</t></r></si>" for t in shared) + "</sst>"}
    if styles:
        parts["xl/styles.xml"] = f"<styleSheet {MAIN}><cellXfs>{styles}</cellXfs></styleSheet>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_workbooks_in_a_folder(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook('<row r="1"><c t="inlineStr"><is><t>x</t></is></c></row><row r="2"><c><v>1</v></c></row>'))
    (tmp_path / "notes.txt").write_text("not a workbook")
    rows, rejected = read_workbooks(workbook_files(spark, str(tmp_path)), fs.fresh_path(spark, "workbooks"))
    assert [(r.source_row, r.cells) for r in rows.collect()] == [(2, {"x": "1"})] and rejected.count() == 0


def test_each_element_of_a_sheet_is_looked_at_once(monkeypatch):
    seen = []
    monkeypatch.setattr(ET, "iterparse", lambda part, events, parse=ET.iterparse: (seen.append(1) or e for e in parse(part, events)))
    cells = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c></row>' for n in range(2, 102))
    rows = list(sheet_rows(workbook('<row r="1"><c r="A1" t="s"><v>0</v></c></row>' + cells, ["a"])))
    assert rows == [(n, {"a": str(n)}) for n in range(2, 102)]
    assert len(seen) < 101 * 3 + 10
