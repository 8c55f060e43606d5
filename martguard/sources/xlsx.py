"""Decode the first sheet of an Office Open XML workbook into a grid of text.

A small per-file helper run on executors by :mod:`martguard.sources.workbooks`;
all validation and column binding happen afterwards in Spark. Values keep
their stored text: shared and inline strings untrimmed, numbers as stored
digits, booleans as TRUE/FALSE, errors and cached formula results as written.
Absent cells are ``None``.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd

REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
STRICT_REL_ID = "{http://purl.oclc.org/ooxml/officeDocument/relationships}id"


#: Columns that the file format allows.
MAX_COLUMNS = 16_384


class NotAWorkbook(ValueError):
    """The bytes are not a readable workbook with at least one sheet."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(node: ET.Element, name: str) -> list[ET.Element]:
    return [c for c in node if _local(c.tag) == name]


def _text_runs(node: ET.Element) -> str:
    """Concatenate the ``t`` elements of a string item, skipping phonetic runs."""
    parts: list[str] = []

    def walk(n: ET.Element) -> None:
        for c in n:
            name = _local(c.tag)
            if name == "rPh":
                continue
            if name == "t":
                parts.append(c.text or "")
            else:
                walk(c)

    walk(node)
    return "".join(parts)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    if "xl/workbook.xml" not in names:
        raise NotAWorkbook("no xl/workbook.xml")
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = [s for c in wb if _local(c.tag) == "sheets" for s in c if _local(s.tag) == "sheet"]
    if not sheets:
        raise NotAWorkbook("workbook has no sheet")
    rid = sheets[0].get(REL_ID) or sheets[0].get(STRICT_REL_ID)
    targets: dict[str, str] = {}
    if "xl/_rels/workbook.xml.rels" in names:
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target", "") for r in rels}
    target = targets.get(rid)
    if target is None:
        raise NotAWorkbook("first sheet has no part")
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    if path not in names:
        raise NotAWorkbook(f"missing sheet part {path}")
    return path


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_runs(si) for si in sst if _local(si.tag) == "si"]


def _cell_value(c: ET.Element, strings: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        inline = _children(c, "is")
        return _text_runs(inline[0]) if inline else None
    v = _children(c, "v")
    if not v:
        return None
    raw = v[0].text or ""
    if kind == "s":
        return strings[int(raw)]
    if kind == "b":
        return "TRUE" if raw.strip() == "1" else "FALSE"
    return raw


def decode_first_sheet(content: bytes) -> list[tuple[int, list[str | None]]]:
    """Rows of the first sheet as ``(row_number, cells)``, in row order.

    ``cells[i]`` is the text of column i+1, ``None`` where the cell is absent.
    Raises :class:`NotAWorkbook` for anything that is not a readable workbook.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheet_path = _first_sheet_path(z)
        strings = _shared_strings(z)
        sheet = ET.fromstring(z.read(sheet_path))
        return _sheet_rows(sheet, strings)
    except NotAWorkbook:
        raise
    except Exception as exc:  # a damaged file can fail at any step; it must not stop the files beside it
        raise NotAWorkbook(f"{type(exc).__name__}: {exc}") from exc


def _sheet_rows(sheet: ET.Element, strings: list[str]) -> list[tuple[int, list[str | None]]]:
    rows: dict[int, list[str | None]] = {}
    last_row = 0
    for data in (d for d in sheet if _local(d.tag) == "sheetData"):
        for row in _children(data, "row"):
            r = row.get("r")
            row_no = int(r) if r else last_row + 1
            last_row = row_no
            cells: list[str | None] = []
            col = 0
            for c in _children(row, "c"):
                ref = c.get("r")
                col = _column_index(ref) if ref else col + 1
                if not 1 <= col <= MAX_COLUMNS:
                    raise NotAWorkbook(f"bad cell {ref}")
                try:
                    value = _cell_value(c, strings)
                except (IndexError, ValueError) as exc:
                    raise NotAWorkbook(f"bad cell {ref}: {exc}") from exc
                if col > len(cells):
                    cells.extend([None] * (col - len(cells)))
                cells[col - 1] = value
            rows[row_no] = cells
    return sorted(rows.items())


def decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: ``path, file_name, content`` to one grid row per file.

    The grid row holds ``readable``, ``error``, the ``header`` (first sheet
    row) and the later ``rows`` as ``(row_no, cells)``.
    """
    for pdf in batches:
        out = []
        for path, name, content in zip(pdf["path"], pdf["file_name"], pdf["content"]):
            try:
                grid = decode_first_sheet(bytes(content))
                header = grid[0][1] if grid else []
                rows = [{"row_no": r, "cells": cells} for r, cells in grid[1:]]
                out.append((path, name, True, None, header, rows))
            except NotAWorkbook as exc:
                out.append((path, name, False, str(exc), None, None))
        yield pd.DataFrame(out, columns=["path", "file_name", "readable", "error", "header", "rows"])
