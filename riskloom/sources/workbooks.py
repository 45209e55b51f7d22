"""Ingest of spreadsheet workbooks (.xlsx) as all-text tables.

Many workbooks are read as binary files and parsed one file per task with
the standard library (an .xlsx file is a zip of XML parts). Every sheet row
becomes (file, 0-based sheet row, cells as text); the header row of each
file names its cells, so workbooks whose columns come in another order line
up by name. Header names are stripped. Nothing but header names reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - ord("A") + 1)
    return n - 1


def _sheet_rows(content: bytes, sheet: str | int) -> Iterator[tuple[int, list[str | None]]]:
    import io
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = book.findall("m:sheets/m:sheet", _NS)
        chosen = sheets[sheet] if isinstance(sheet, int) else next(s for s in sheets if s.get("name") == sheet)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == chosen.get(_REL))
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        data = ET.fromstring(z.read(part))
        for row in data.iter(f"{{{_NS['m']}}}row"):
            r = int(row.get("r")) - 1
            cells: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    text = v.text if v is not None else None
                cells[_column_index(c.get("r"))] = text
            width = max(cells) + 1 if cells else 0
            yield r, [cells.get(i) for i in range(width)]


def workbook_rows(spark: SparkSession, path: str, sheet: str | int = 0) -> DataFrame:
    """(_file, _row, cells) for every sheet row of every workbook under ``path`` (a file, folder or glob)."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    sheet_arg = sheet

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                rows = list(_sheet_rows(bytes(content), sheet_arg))
                yield pd.DataFrame({"_file": p, "_row": [r for r, _ in rows], "cells": [c for _, c in rows]})

    # One workbook per task: the binary rows are spread before parsing.
    n = max(1, files.rdd.getNumPartitions())
    return files.repartition(max(n, spark.sparkContext.defaultParallelism)).mapInPandas(
        parse, "_file string, _row int, cells array<string>"
    )


def read_workbooks(spark: SparkSession, path: str, sheet: str | int = 0, header_row: int = 0,
                   columns: list[str] | None = None) -> DataFrame:
    """All-text table of the rows below each file's header row, with ``_file`` and ``_row``.

    Columns are the header names (stripped) of all files, or ``columns``
    when given; a file lacking a column gives null there.
    """
    rows = workbook_rows(spark, path, sheet)
    header = rows.where(F.col("_row") == header_row).select(
        "_file", F.transform("cells", lambda c: F.trim(F.coalesce(c, F.lit("")))).alias("names")
    )
    names = columns or sorted({n for r in header.collect() for n in r["names"] if n})
    body = rows.where(F.col("_row") > header_row).join(F.broadcast(header), "_file")
    keyed = body.select("_file", "_row", F.map_from_arrays(
        F.slice("names", 1, F.size("cells")), F.slice("cells", 1, F.size("names"))
    ).alias("m"))
    return keyed.select(*[F.col("m").getItem(n).alias(n) for n in names], "_file", "_row")
