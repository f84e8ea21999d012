"""Reading folders of spreadsheet workbooks (.xlsx) into typed rows.

A workbook cannot be split, so the unit of parallelism is the file:
``binaryFile`` lists the folder, and ``mapInPandas`` decodes each workbook
on an executor (unzip, first sheet, shared and inline strings) into one
row per sheet row with a map from header text to cell text. Column
mapping, typing and date conversion are then ordinary Spark expressions.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stride.llm.batches import bound_batches

# Sheet headers of the HR workbooks and the column each one feeds.
HR_HEADERS = {
    "ID salarié": ("employee_id", "bigint"),
    "Nom": ("last_name", "string"),
    "Prénom": ("first_name", "string"),
    "BU": ("business_unit", "string"),
    "Type de contrat": ("contract_type", "string"),
    "Moyen de déplacement": ("commute_mode", "string"),
    "Salaire brut": ("gross_salary", "decimal(12,2)"),
    "Adresse du domicile": ("home_address", "string"),
    "Date d'embauche": ("hire_date", "timestamp_ntz"),
    "Fin de contrat": ("contract_end", "timestamp_ntz"),
}

# Sheet headers of the declared-sport workbooks.
SPORT_HEADERS = {
    "ID salarié": ("employee_id", "bigint"),
    "Pratique d'un sport": ("declared_sport", "string"),
}

# Headers that only one kind of workbook has, and the one that both share.
HR_MARK, SPORT_MARK, ID_HEADER = "Salaire brut", "Pratique d'un sport", "ID salarié"

RAW_SCHEMA = "path string, source_row long, cells map<string,string>, header array<string>, filled boolean"

# Day zero of spreadsheet date serial numbers.
SERIAL_EPOCH = "1899-12-30 00:00:00"


def normalize_header(header: str) -> str:
    """A column name with spaces turned into ``_`` and ASCII apostrophes dropped."""
    return header.replace(" ", "_").replace("'", "")


def normalized_header(header: Column) -> Column:
    """``normalize_header`` for a column of names."""
    return F.replace(F.replace(header, F.lit(" "), F.lit("_")), F.lit("'"), F.lit(""))


def normalize_headers(df: DataFrame) -> DataFrame:
    """``df`` with ``normalize_header`` applied to all column names."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def _sheet_decoder(rows_at_once: int = 4096):
    """The per-partition decoder, built here so it ships by value to executors.

    It holds one workbook's texts and ``rows_at_once`` rows, however many files and rows there are.
    """
    def decode(batches):
        import io
        import re
        import zipfile
        import xml.etree.ElementTree as ET
        from itertools import islice

        import pandas as pd

        ns = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"

        def column_of(ref):
            letters = re.match(r"[A-Z]+", ref).group(0)
            index = 0
            for ch in letters:
                index = index * 26 + (ord(ch) - 64)
            return index

        def text_of(node):
            return "".join(t.text or "" for t in node.iter(ns + "t"))

        def first_sheet(z):
            names = set(z.namelist())
            try:
                book = ET.fromstring(z.read("xl/workbook.xml"))
                rid = next(book.iter(ns + "sheet")).get(rel_ns + "id")
                rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
                for rel in rels:
                    if rel.get("Id") == rid:
                        target = rel.get("Target").lstrip("/")
                        return target if target.startswith("xl/") else "xl/" + target
            except (KeyError, StopIteration):
                pass
            return "xl/worksheets/sheet1.xml" if "xl/worksheets/sheet1.xml" in names else None

        def shared_texts(z):
            texts = []
            if "xl/sharedStrings.xml" in z.namelist():
                for _, node in ET.iterparse(z.open("xl/sharedStrings.xml")):
                    if node.tag == ns + "si":
                        texts.append(text_of(node))
                        node.clear()
            return texts

        def sheet_values(z, sheet, shared):
            """Each row's number, and its values by column."""
            for _, row in ET.iterparse(z.open(sheet)):
                if row.tag != ns + "row":
                    continue
                number = int(row.get("r"))
                values = {}
                for cell in row.iter(ns + "c"):
                    kind = cell.get("t")
                    v = cell.find(ns + "v")
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        value = text_of(cell)
                    else:
                        value = v.text if v is not None else None
                    values[column_of(cell.get("r"))] = value
                row.clear()
                yield number, values

        def rows_of(content):
            """The header (row 1), then all other rows: number, cells, header in sheet order, whether any cell is filled.

            The whole sheet is read before the first row is given, since a file with an error anywhere has no rows.
            Only its first rows are kept from that; a longer sheet is read again.
            """
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                shared, sheet = shared_texts(z), first_sheet(z)
                header, kept, longer = {}, [], False
                for number, values in sheet_values(z, sheet, shared):
                    if number == 1:
                        header = {k: values[k] for k in sorted(values) if values[k]}
                    elif len(kept) < rows_at_once:
                        kept.append((number, values))
                    else:
                        longer = True
                names = list(header.values())
                yield 1, {}, names, bool(names)
                if longer:
                    kept = (row for row in sheet_values(z, sheet, shared) if row[0] != 1)
                for number, values in kept:
                    yield number, {header[k]: v for k, v in values.items() if k in header}, names, any(values.values())

        def all_files():
            for pdf in batches:
                for path, content in zip(pdf["path"], pdf["content"]):
                    try:
                        for row in rows_of(content):
                            yield path, *row
                    except Exception:  # whatever is wrong with a file, the others are read
                        yield path, None, None, None, None

        rows = all_files()
        while out := list(islice(rows, rows_at_once)):
            frame = pd.DataFrame(out, columns=["path", "source_row", "cells", "header", "filled"])
            yield frame.astype({"source_row": "Int64", "filled": "boolean"})
    return decode


def read_sheet_rows(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """One row per data row of the first sheet of every workbook below ``folder``.

    ``source_file`` is the workbook's path relative to ``folder``;
    ``source_row`` is the sheet row number (the header is row 1); ``cells``
    maps header text to cell text. Empty cells are absent from the map.
    """
    bound_batches(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    rows = files.mapInPandas(_sheet_decoder(), RAW_SCHEMA).where("source_row > 1")
    base = urlparse(folder).path if ":" in folder.split("/")[0] else folder
    base = base.rstrip("/") + "/"
    relative = F.substring(F.col("path"), F.instr(F.col("path"), F.lit(base)) + F.lit(len(base)), 1 << 30)
    return rows.select(relative.alias("source_file"), "source_row", "cells", "header")


def _typed(cell: Column, spark_type: str) -> Column:
    text = F.nullif(cell, F.lit(""))
    if spark_type == "timestamp_ntz":
        serial = text.try_cast("double")
        from_serial = F.timestamp_add("SECOND", F.round(serial * 86400).cast("long"),
                                      F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
        return F.coalesce(from_serial, text.try_cast("timestamp_ntz"))
    if spark_type.startswith("decimal"):
        return F.round(text.try_cast("decimal(38,10)"), 2).cast(spark_type)
    if spark_type == "bigint":
        return text.try_cast("decimal(38,10)").try_cast("bigint")
    return cell


def typed_rows(sheet_rows: DataFrame, headers: dict[str, tuple[str, str]]) -> DataFrame:
    """Sheet rows projected onto named, typed columns plus file and row numbers."""
    columns = [_typed(F.col("cells").getItem(h), t).alias(name) for h, (name, t) in headers.items()]
    return sheet_rows.select(*columns, "source_file", "source_row")


def all_rows(files: DataFrame) -> DataFrame:
    """Rows of workbooks held as a table of ``path`` and ``content``, headers included.

    A file's header is its row 1; a file that is no readable workbook has one
    row without a number.
    """
    bound_batches(files.sparkSession)
    return files.select("path", "content").mapInPandas(_sheet_decoder(), RAW_SCHEMA).withColumnRenamed("path", "source_file")


def sheet_rows(files: DataFrame) -> DataFrame:
    """Data rows of the .xlsx files in a table of ``path`` and ``content``, in the form of ``read_sheet_rows``."""
    workbooks = files.where(F.lower("path").endswith(".xlsx"))
    return all_rows(workbooks).where("source_row > 1").select("source_file", "source_row", "cells", "header")


def kind_of(header: Column) -> Column:
    """What a workbook with this header holds: ``hr``, ``sport`` or ``other``."""
    return (F.when(F.array_contains(header, HR_MARK), "hr").when(F.array_contains(header, SPORT_MARK), "sport").otherwise("other"))


def workbook_rows(rows: DataFrame) -> DataFrame:
    """HR and declared-sport rows of mixed workbooks as one table; ``kind`` is ``hr`` or ``sport``.

    Workbooks are told apart by their headers, others are left out; the
    columns of the other kind are null.
    """
    columns = {name: _typed(F.col("cells").getItem(h), t).cast(t).alias(name)
               for headers in (HR_HEADERS, SPORT_HEADERS) for h, (name, t) in headers.items()}
    return (rows.withColumn("kind", kind_of(F.col("header"))).where("kind <> 'other'")
            .select("kind", *columns.values(), "source_file", "source_row"))


def delivery_check(files: DataFrame) -> DataFrame:
    """One row per delivered file: its kind, its columns against those expected, its rows and repeated ids.

    Column names are given in normalised form. Files of no known kind, or
    that can't be read, have no figures.
    """
    expected = {"hr": list(HR_HEADERS), "sport": list(SPORT_HEADERS)}
    number = F.when((F.col("source_row") > 1) & F.col("filled"), F.nullif(F.col("cells")[ID_HEADER], F.lit("")))
    ids = F.coalesce(_typed(number, "bigint").cast("string"), number).alias("id")
    per_id = (all_rows(files).withColumn("data", (F.col("source_row") > 1) & F.col("filled"))
              .groupBy("source_file", F.when(F.col("source_row").isNotNull(), kind_of(F.col("header"))).alias("kind"), ids)
              .agg(F.sum(F.col("data").cast("long")).alias("rows"), F.any_value("header").alias("header")))
    found = per_id.groupBy("source_file", "kind").agg(
        F.sum("rows").alias("data_rows"), F.count_if(F.col("id").isNotNull() & (F.col("rows") > 1)).alias("repeated_ids"),
        F.any_value("header").alias("header"))

    def of_kind(column) -> Column:
        return F.when(F.col("kind") == "hr", column("hr")).when(F.col("kind") == "sport", column("sport"))

    def named(columns: Column) -> Column:
        return F.transform(columns, normalized_header)

    wanted = {kind: F.array(*map(F.lit, headers)) for kind, headers in expected.items()}
    known = F.col("kind").isin(*expected)
    return found.select(
        F.col("source_file").alias("path"),
        F.when(F.col("kind") == "sport", "sports").otherwise(F.coalesce("kind", F.lit("unreadable"))).alias("kind"),
        of_kind(lambda k: named(F.filter(wanted[k], lambda c: ~F.array_contains("header", c)))).alias("missing_columns"),
        of_kind(lambda k: named(F.filter("header", lambda c: ~F.array_contains(wanted[k], c)))).alias("extra_columns"),
        F.when(known, F.col("data_rows")).alias("data_rows"), F.when(known, F.col("repeated_ids")).alias("repeated_ids"))


def read_hr_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """HR rows from every HR workbook below ``folder``."""
    return typed_rows(read_sheet_rows(spark, folder), HR_HEADERS)


def read_sport_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Declared-sport rows from every declaration workbook below ``folder``."""
    return typed_rows(read_sheet_rows(spark, folder), SPORT_HEADERS)
