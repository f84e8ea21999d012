"""The workbook reader on a hand-built sheet: shared strings, skipped cells, serial dates.

The names and figures below are made up for the test.
"""

from __future__ import annotations

import tempfile
import zipfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from stride.sources.workbooks import read_hr_workbooks, read_sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

SHARED = ["ID salarié", "Nom", "Prénom", "Salaire brut", "Date d'embauche", "Moyen de déplacement",
          "Dupont", "Léa", "Marche/running"]


def _write(path: Path) -> None:
    shared = "".join(f"<si><t>{s}</t></si>" for s in SHARED)
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c><c r="F1" t="s"><v>5</v></c></row>'
        '<row r="2"><c r="A2"><v>4242</v></c><c r="B2" t="s"><v>6</v></c><c r="C2" t="s"><v>7</v></c>'
        '<c r="D2"><v>31799.88</v></c><c r="E2"><v>41915</v></c><c r="F2" t="s"><v>8</v></c></row>'
        '<row r="4"><c r="A4"><v>10001</v></c><c r="C4" t="inlineStr"><is><t>Noé</t></is></c></row>'
    )
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="RH" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Type="{REL}/worksheet" Target="worksheets/data.xml"/></Relationships>',
        "xl/worksheets/data.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{shared}</sst>',
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        for name, body in parts.items():
            z.writestr(name, body)


def test_reader_decodes_shared_strings_gaps_and_dates(spark):
    root = Path(tempfile.mkdtemp(prefix="books-"))
    _write(root / "entite_a" / "rh.xlsx")
    rows = {r.source_row: r for r in read_hr_workbooks(spark, str(root)).collect()}
    assert set(rows) == {2, 4}
    first = rows[2]
    assert (first.employee_id, first.last_name, first.first_name) == (4242, "Dupont", "Léa")
    assert first.gross_salary == Decimal("31799.88") and first.commute_mode == "Marche/running"
    assert first.hire_date == datetime(2014, 10, 3)
    assert first.source_file == "entite_a/rh.xlsx"
    second = rows[4]
    assert (second.employee_id, second.last_name, second.first_name) == (10001, None, "Noé")
    assert second.hire_date is None and second.gross_salary is None
    cells = read_sheet_rows(spark, str(root)).filter("source_row = 4").first().cells
    assert cells == {"ID salarié": "10001", "Prénom": "Noé"}
