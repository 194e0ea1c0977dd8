"""Workbook ingest on small hand-built `.xlsx` files (names and results are made up for the test)."""

import io
import zipfile

from caseflow.sources.workbooks import first_sheet_rows, ingest_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _workbook(rows: list[list]) -> bytes:
    """A one-sheet workbook with inline-string cells; None leaves a cell out."""
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = "".join(
            f'<c r="{_letters(c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
            for c, v in enumerate(row) if v is not None
        )
        sheet_rows.append(f'<row r="{r}">{cells}</row>')
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
                           '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PKG}">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_read_first_sheet_keeps_gaps():
    rows = list(first_sheet_rows(_workbook([["a", "b", "c"], ["1", None, "3"]])))
    assert rows == [["a", "b", "c"], ["1", None, "3"]]


def test_ingest_unions_headers_in_path_order(spark, tmp_path):
    # Two workbooks whose headers overlap; the later path adds a column.
    (tmp_path / "a.xlsx").write_bytes(_workbook([["name", "result"], ["ANN", "POSITIVE"], ["BO", None]]))
    (tmp_path / "b.xlsx").write_bytes(_workbook([["result", "name", "zip"], ["NEGATIVE", "CY", "90001"]]))
    (tmp_path / "empty.xlsx").write_bytes(_workbook([]))
    df = ingest_workbooks(spark, str(tmp_path))
    assert df.columns == ["name", "result", "zip"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("ANN", "POSITIVE", None), ("BO", None, None), ("CY", "NEGATIVE", "90001")]
