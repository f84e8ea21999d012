"""Checks of delivered workbooks and dated HR versions. All names and figures are made up."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime
from decimal import Decimal

import pandas as pd

from stride.operators import history
from stride.plans import workbooks
from stride.session import new_work_dir
from stride.sources.workbooks import HR_HEADERS, SPORT_HEADERS, _sheet_decoder, delivery_check, sheet_rows, workbook_rows
from stride.streaming.outputs import VersionedTable
from tests.conftest import data_dir

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
WALK, CAR = "Marche/running", "Voiture"


def workbook(*rows: tuple) -> bytes:
    """An .xlsx file with one sheet of inline texts."""
    cells = "".join(f'<row r="{i}">' + "".join(
        f'<c r="{chr(65 + k)}{i}" t="inlineStr"><is><t>{v}</t></is></c>' for k, v in enumerate(row) if v is not None) + "</row>"
        for i, row in enumerate(rows, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


def test_delivery_check_of_odd_files(spark):
    hr = [h for h in HR_HEADERS if h != "Fin de contrat"]
    files = [
        ("hr.xlsx", workbook([*hr, "Taille d'habit"], [1], [1], [2], [None] * 9 + ["x"], [""])),
        ("sport.xlsx", workbook(list(SPORT_HEADERS))), ("other.xlsx", workbook(["Salaire"], [1])),
        ("broken.xlsx", b"no workbook"), ("none.xlsx", None), ("cut.xlsx", workbook(["a"])[:60]), ("blank.xlsx", workbook()),
    ]
    got = {r["path"]: tuple(r)[1:] for r in delivery_check(spark.createDataFrame(files, "path string, content binary")).collect()}
    nothing = (None,) * 4
    assert got == {
        "hr.xlsx": ("hr", ["Fin_de_contrat"], ["Taille_dhabit"], 4, 1), "sport.xlsx": ("sports", [], [], 0, 0),
        "other.xlsx": ("other", *nothing), "blank.xlsx": ("other", *nothing), "broken.xlsx": ("unreadable", *nothing),
        "none.xlsx": ("unreadable", *nothing), "cut.xlsx": ("unreadable", *nothing)}


def test_long_sheets_and_many_files_are_decoded_in_parts():
    long = workbook(["ID salarié", "BU"], *([i, "x"] for i in range(2, 100)))
    with zipfile.ZipFile(io.BytesIO(long)) as z:
        sheet = z.read("xl/worksheets/sheet1.xml")
    cut = io.BytesIO()
    with zipfile.ZipFile(cut, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet[:-40])      # breaks off in its last row
    files = pd.DataFrame({"path": ["long", "cut", *map(str, range(20))],
                          "content": [long, cut.getvalue(), *[workbook(["BU"], ["y"])] * 20]})
    frames = list(_sheet_decoder(rows_at_once=10)(iter([files])))
    assert max(map(len, frames)) == 10
    rows = pd.concat(frames)
    found = rows[rows["path"] == "long"]
    assert found["source_row"].tolist() == list(range(1, 100))
    assert found["cells"].tolist()[1:] == [{"ID salarié": str(i), "BU": "x"} for i in range(2, 100)]
    assert rows[rows["path"] == "cut"]["source_row"].isna().tolist() == [True]
    assert len(rows) == 99 + 1 + 2 * 20


def test_only_hr_workbooks_are_taken_for_hr(spark):
    files = [("a.xlsx", workbook(["ID salarié", "Salaire brut"], [1, 5])), ("b.xlsx", workbook(["ID salarié", "Ville"], [2, "x"])),
             ("c.pdf", b"no workbook"), ("d.xlsx", b"no workbook")]
    rows = workbook_rows(sheet_rows(spark.createDataFrame(files, "path string, content binary"))).collect()
    assert [(r["kind"], r["employee_id"], r["gross_salary"]) for r in rows] == [("hr", 1, Decimal("5.00"))]


def test_all_delivered_files_are_checked(spark):
    folder = str(data_dir() / "sf0.01")
    got = workbooks.workbook_delivery_check(spark, folder).toPandas()
    assert sorted(got["path"]) == sorted(spark.read.parquet(f"{folder}/workbook_files.parquet").toPandas()["path"])
    assert got["data_rows"].sum() == workbooks.read_workbooks(spark, folder).count()


def test_versions_over_several_deliveries(spark):
    first, second = datetime(2027, 1, 5), datetime(2027, 2, 5)
    schema = ("employee_id long, commute_mode string, gross_salary decimal(12,2), source_file string, source_row long, modified_at timestamp")
    table = VersionedTable(f"{new_work_dir(spark, 'history')}/states", ["employee_id"])
    money = Decimal("20000.00")
    deliveries = [
        [(1, WALK, money, "a", 2, None), (1, CAR, money, "b", 2, None), (2, WALK, None, "a", 3, None), (3, CAR, money, "a", 4, None)],
        [(1, CAR, money, "c", 2, first), (1, WALK, money, "d", 2, first), (2, WALK, None, "c", 3, first), (4, None, None, "c", 4, first)],
        [(1, WALK, money, "e", 9, second), (1, CAR, money, "e", 8, second), (4, WALK, money, "e", 2, second)]]
    for number, rows in enumerate([*deliveries, deliveries[2]]):
        history.add_delivery(spark, table, spark.createDataFrame(rows, schema), number)
    assert spark.read.parquet(f"{table.path}/batch_id=3").count() == 0
    got = sorted(map(tuple, history.versions(table.current(spark, history.STATES_SCHEMA), second).collect()))
    none, bonus = Decimal("0.00"), Decimal("1000.00")
    assert got == [
        (1, 1, None, first, CAR, money, none), (1, 2, first, None, WALK, money, bonus), (2, 1, None, None, WALK, None, None),
        (3, 1, None, second, CAR, money, none), (4, 1, first, second, None, None, none), (4, 2, second, None, WALK, money, bonus)]


def test_history_equals_a_plain_replay(spark):
    folder = str(data_dir() / "sf0.01")
    files = spark.read.parquet(f"{folder}/workbook_files.parquet").select("path", "modified_at").toPandas().set_index("path")["modified_at"]
    states = {}
    stored = spark.read.parquet(f"{folder}/employees.parquet").select("employee_id", "commute_mode", "gross_salary", "source_file", "source_row").collect()
    for r in sorted(stored, key=lambda r: (r["source_file"], r["source_row"])):
        states[r["employee_id"]] = [(None, r["commute_mode"], r["gross_salary"])]
    listed = set()
    rows = workbooks.read_workbooks(spark, folder).where("kind = 'hr'").collect()
    for r in sorted(rows, key=lambda r: (files[r["source_file"]], r["source_file"], r["source_row"])):
        own, at = states.setdefault(r["employee_id"], []), files[r["source_file"]]
        listed.add(r["employee_id"])
        if own and own[-1][0] == at:
            own.pop()
        own.append((at, r["commute_mode"], r["gross_salary"]))
    want, latest = set(), max(files[r["source_file"]] for r in rows)
    for employee, own in states.items():
        kept = [s for i, s in enumerate(own) if not i or s[1:] != own[i - 1][1:]]
        for i, s in enumerate(kept):
            end = kept[i + 1][0] if i + 1 < len(kept) else None if employee in listed else latest
            want.add((employee, i + 1, *(None if t is None else pd.Timestamp(t).to_pydatetime() for t in (s[0], end)), *s[1:]))
    got = workbooks.hr_history(spark, folder).drop("commute_bonus").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
