"""Upload-folder workbooks: discovery, decoding, header checks, ingestion and quarantine.

The workbooks are generated here with ``zipfile``; their contents are made up
for the tests (product names, codes and the corrupt file alike).
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from martguard.sources import workbooks as wb
from martguard.sources.xlsx import NotAWorkbook, decode_first_sheet

FOLDER = "/landing/upload/master/product/"

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    name = ""
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def make_xlsx(sheets: list[list[list[object]]], shared: bool = True) -> bytes:
    """Build a workbook; each sheet is rows of cells (None = absent, int/float = number, str = text)."""
    strings: list[str] = []
    sheet_xml = []
    for rows in sheets:
        out = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row, start=1):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, bool):
                    cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                elif isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif shared and (c + r) % 2 == 0:
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml.append(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>')
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types/>')
        entries = "".join(
            f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'{rels}<Relationship Id="rIdS" Type="sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        )
        for i, xml in enumerate(sheet_xml, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
    return buf.getvalue()


HEADER = ["Ingredient", "Product", "Brand", "Manufacturer", "ATC"]

GOOD = make_xlsx(
    [
        [
            HEADER,
            ["amlodipine", "Cenovoka 정 10mg", "Cenovoka", "Vopiko제약", "C08CA01"],
            [123, "Cenovoka 정 20mg", "Cenovoka", None, 2],
            ["nan", "Telyvaly 정", "Telyvaly", "Rulovo제약", " c09da17"],
            [None, None, None, None, None],
            ["0012", "Name with  blanks ", "B", "M", "X01"],
        ],
        [["Notes"], ["ignored second sheet"]],
    ]
)
REORDERED = make_xlsx(
    [[["Product", "Remark", "ATC", "Brand", "Manufacturer", "Ingredient"], ["Zeta 캡슐", "r", "A01", "Zeta", "K", "x"]]]
)
MISSING = make_xlsx([[["Product", "Brand", "Manufacturer", "ATC"], ["Miss 정", "Miss", "M", "A02"]]])
REPEATED = make_xlsx([[["Ingredient", "Product", "Brand", "Brand", "ATC"], ["x", "Dup", "Dup", "Dup2", "A01"]]])
HEADER_ONLY = make_xlsx([[HEADER]])
CORRUPT = GOOD[: len(GOOD) // 2]


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        (FOLDER + "제품마스터_2401.xlsx", GOOD),
        (FOLDER + "a reordered 파일.xlsx", REORDERED),
        (FOLDER + "missing.xlsx", MISSING),
        (FOLDER + "repeated.xlsx", REPEATED),
        (FOLDER + "header_only.xlsx", HEADER_ONLY),
        (FOLDER + "corrupt.xlsx", CORRUPT),
        (FOLDER + "~$제품마스터_2401.xlsx", b"\x00lock"),
        (FOLDER + "OLD.XLSX", GOOD),
        (FOLDER + "d.csv", b"Ingredient,Product\nx,y\n"),
        (FOLDER + "archive/old.xlsx", GOOD),
        ("/landing/upload/master/manufacturer/m.xlsx", GOOD),
    ]
    return spark.createDataFrame(
        [(p, len(b), bytearray(b)) for p, b in rows], "path string, length bigint, content binary"
    )


def test_decoder_reads_strings_numbers_and_gaps():
    rows = decode_first_sheet(GOOD)
    assert rows[0] == (1, HEADER)
    assert rows[2] == (3, ["123", "Cenovoka 정 20mg", "Cenovoka", None, "2"])
    assert rows[3][1][0] == "nan"
    assert rows[-1] == (6, ["0012", "Name with  blanks ", "B", "M", "X01"])
    with pytest.raises(NotAWorkbook):
        decode_first_sheet(CORRUPT)
    with pytest.raises(NotAWorkbook):
        decode_first_sheet(b"Ingredient,Product\n")


def test_discovery_skips_lock_files_other_types_and_subfolders(files):
    names = [r["file_name"] for r in wb.discover_workbooks(files, FOLDER).collect()]
    assert names == sorted(names)
    assert set(names) == {
        "제품마스터_2401.xlsx", "a reordered 파일.xlsx", "missing.xlsx", "repeated.xlsx", "header_only.xlsx", "corrupt.xlsx",
    }
    first = wb.first_workbook(files, FOLDER).collect()
    assert [r["file_name"] for r in first] == ["a reordered 파일.xlsx"]
    assert wb.first_workbook(files, "/empty/").count() == 0
    with pytest.raises(wb.NoWorkbookFound):
        wb.require_workbook(wb.first_workbook(files, "/empty/"), "/empty/")


def test_header_check(files):
    grid = wb.decode_workbooks(wb.candidate_files(files, FOLDER))
    report = {r["file_name"]: r for r in wb.header_check(grid, HEADER).collect()}
    assert report["corrupt.xlsx"]["readable"] is False and report["corrupt.xlsx"]["missing"] is None
    assert report["missing.xlsx"]["missing"] == ["Ingredient"] and not report["missing.xlsx"]["accepted"]
    assert report["repeated.xlsx"]["repeated"] == ["Brand"] and not report["repeated.xlsx"]["accepted"]
    assert report["a reordered 파일.xlsx"]["extra"] == ["Remark"] and report["a reordered 파일.xlsx"]["accepted"]
    assert report["header_only.xlsx"]["data_rows"] == 0 and report["header_only.xlsx"]["accepted"]
    assert report["제품마스터_2401.xlsx"]["data_rows"] == 4


def test_ingest_binds_by_name_keeps_text_and_quarantines(files):
    rows, quarantine = wb.ingest_workbooks(files, FOLDER, HEADER, 251231)
    got = {(r["source_file"], r["row_no"]): r for r in rows.collect()}
    assert len(got) == 5
    reordered = got[("a reordered 파일.xlsx", 2)]
    assert (reordered["Ingredient"], reordered["Product"], reordered["ATC"]) == ("x", "Zeta 캡슐", "A01")
    numbers = got[("제품마스터_2401.xlsx", 3)]
    assert (numbers["Ingredient"], numbers["ATC"], numbers["Manufacturer"]) == ("123", "2", None)
    assert got[("제품마스터_2401.xlsx", 4)]["Ingredient"] == "nan"
    assert got[("제품마스터_2401.xlsx", 6)]["Product"] == "Name with  blanks "
    assert got[("제품마스터_2401.xlsx", 6)]["Ingredient"] == "0012"
    assert all(r["Create_Date"] == 251231 for r in got.values())
    assert dict(rows.dtypes)["Create_Date"] == "int"
    reasons = {r["file_name"]: r["reason"] for r in quarantine.collect()}
    assert set(reasons) == {"corrupt.xlsx", "missing.xlsx", "repeated.xlsx"}
    assert reasons["corrupt.xlsx"] == "unreadable"


def test_read_upload_folder_lists_real_files(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    with open(os.path.join(folder, "b.xlsx"), "wb") as f:
        f.write(GOOD)
    with open(os.path.join(folder, "~$b.xlsx"), "wb") as f:
        f.write(b"\x00lock")
    files = wb.read_upload_folder(spark, folder)
    found = wb.discover_workbooks(files, folder)
    assert [r["file_name"] for r in found.collect()] == ["b.xlsx"]


def test_read_workbooks_binds_extra_columns(files):
    chosen = wb.candidate_files(files, FOLDER).where(F.col("file_name") == "a reordered 파일.xlsx")
    rows, quarantine = wb.read_workbooks(chosen, ["Product", "Ingredient"], extra=["Remark"])
    assert [tuple(r) for r in rows.collect()] == [("Zeta 캡슐", "x", "r", "a reordered 파일.xlsx", 2)]
    assert quarantine.count() == 0


def test_decoder_handles_rich_text_booleans_formulas_and_errors():
    sheet = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="b"><v>1</v></c><c r="C1" t="str"><f>A1</f><v>calc</v></c>'
        '<c r="D1" t="e"><v>#N/A</v></c><c r="F1"><v>45292</v></c></row>'
        '<row><c t="inlineStr"><is><r><t>Ri</t></r><r><t xml:space="preserve">ch </t></r></is></c></row>'
        "</sheetData></worksheet>"
    )
    sst = f'<sst xmlns="{MAIN}"><si><r><t>제</t></r><r><t>품</t></r><rPh><t>jepum</t></rPh></si></sst>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="A" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/data.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/data.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    rows = decode_first_sheet(buf.getvalue())
    assert rows == [(1, ["제품", "TRUE", "calc", "#N/A", None, "45292"]), (2, ["Rich "])]


def damage(content: bytes, part: str, change) -> bytes:
    """The workbook with one part changed."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, change(data) if name.endswith(part) else data)
    return out.getvalue()


def test_a_damaged_workbook_does_not_stop_the_others(spark):
    # Deliberately damaged copies of one made-up workbook, and one whose header has a blank cell instead of a name.
    header = ["Ingredient", "Product", "Brand", "Manufacturer", "ATC"]
    good = make_xlsx([[header, ["a", "P1", "B", "M", "X1"]]])
    packed = bytearray(damage(good, "-", bytes))
    entry = packed.index(b"sheet1.xml") + len("sheet1.xml")
    packed[entry + 4 : entry + 24] = b"\xff" * 20
    locked = bytearray(good)
    with zipfile.ZipFile(io.BytesIO(good)) as z:
        for info in z.infolist():
            locked[info.header_offset + 6] |= 1
    at = locked.find(b"PK\x01\x02")
    while at >= 0:
        locked[at + 8] |= 1
        at = locked.find(b"PK\x01\x02", at + 4)
    contents = {
        "blank.xlsx": make_xlsx([[[None, *header[1:]], ["a", "P2", "B", "M", "X1"]]]),
        "cell.xlsx": damage(good, "sheet1.xml", lambda data: data.replace(b'r="A1"', b'r="11"')),
        "good.xlsx": good,
        "locked.xlsx": bytes(locked),
        "packed.xlsx": bytes(packed),
    }
    files = spark.createDataFrame(
        [(f"/in/{name}", name, bytearray(data)) for name, data in contents.items()],
        "path string, file_name string, content binary",
    )
    rows, quarantine = wb.read_workbooks(files, header)
    assert [r["Product"] for r in rows.collect()] == ["P1"]
    reasons = {r["file_name"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {
        "blank.xlsx": "missing headers: Ingredient",
        "cell.xlsx": "unreadable",
        "locked.xlsx": "unreadable",
        "packed.xlsx": "unreadable",
    }
