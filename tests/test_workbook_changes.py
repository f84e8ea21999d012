"""Delivered workbooks as typed rows, and what they change."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from stride.plans import workbooks
from tests.conftest import data_dir

COMPARED = ["commute_mode", "gross_salary", "home_address"]


def test_both_kinds_of_workbook_are_read(spark):
    rows = workbooks.read_workbooks(spark, str(data_dir() / "sf0.01")).cache()
    files = spark.read.parquet(str(data_dir() / "sf0.01" / "workbook_files.parquet"))
    assert rows.select("source_file").distinct().count() == files.count()
    hr, sport = rows.where("kind = 'hr'"), rows.where("kind = 'sport'")
    assert hr.where("gross_salary is not null and hire_date is not null").count() > 0.8 * hr.count() > 0
    assert sport.where("declared_sport is not null").count() > 0.3 * sport.count() > 0
    assert hr.where("contract_end is not null").count() > 0
    assert rows.where("employee_id is null").count() == 0 and rows.agg(F.min("source_row")).first()[0] == 2


def test_changes_equal_a_comparison_row_by_row(spark):
    folder = str(data_dir() / "sf0.01")
    sides = []
    for rows in (spark.read.parquet(f"{folder}/employees.parquet"), workbooks.read_workbooks(spark, folder).where("kind = 'hr'")):
        table = rows.select("employee_id", *COMPARED, "source_file", "source_row").toPandas()
        # Code-point order of the files, as Python compares text.
        table = table.astype({"source_file": object}).sort_values(["source_file", "source_row"])
        sides.append({r.employee_id: tuple(None if pd.isna(v) else v for v in (r.commute_mode, r.gross_salary, r.home_address))
                      for r in table.itertuples()})
    old, new = sides
    want = {i: "joined" if i not in old else "left" if i not in new else "changed" for i in old.keys() | new.keys() if old.get(i) != new.get(i)}
    want |= {i: "joined" for i in new.keys() - old.keys()} | {i: "left" for i in old.keys() - new.keys()}
    got = workbooks.hr_workbook_changes(spark, folder).collect()
    assert {r["employee_id"]: r["change"] for r in got} == want and len(got) == len(want)
    for r in got:
        none = (None, None, None)
        assert tuple(r[f"old_{c}"] for c in COMPARED) == old.get(r["employee_id"], none)
        assert tuple(r[f"new_{c}"] for c in COMPARED) == new.get(r["employee_id"], none)
