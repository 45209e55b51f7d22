"""Workbook ingest on tiny .xlsx files built by the test (values made up for the test)."""

from __future__ import annotations

import zipfile

from riskloom.sources import workbooks as W


def _xlsx(path, rows, shared=True):
    """Write a minimal one-sheet workbook; rows are lists of text (None = empty cell)."""
    strings: list[str] = []
    xml_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for i, v in enumerate(values):
            if v is None:
                continue
            ref = f"{chr(ord('A') + i)}{r}"
            if shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="Datos" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")


def test_headers_align_columns_across_files(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    _xlsx(folder / "a.xlsx", [["title"], [None], [" CODE ", "DATE"], ["001", "1/2/2021"], ["002", None]])
    _xlsx(folder / "b.xlsx", [["title"], [None], ["DATE", "CODE"], ["3/4/2022", "003"]], shared=False)
    df = W.read_workbooks(spark, str(folder / "*.xlsx"), sheet="Datos", header_row=2)
    got = sorted((r["CODE"], r["DATE"], r["_file"].rsplit("/", 1)[-1], r["_row"]) for r in df.collect())
    assert got == [("001", "1/2/2021", "a.xlsx", 3), ("002", None, "a.xlsx", 4), ("003", "3/4/2022", "b.xlsx", 3)]


def test_column_letters():
    assert [W._column_index(r) for r in ("A1", "Z9", "AA10", "AB2")] == [0, 25, 26, 27]
