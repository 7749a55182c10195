"""A small values-only ``.xlsx`` codec.

Shops download reports and upload catalogs as spreadsheets. Only cell values
matter here, so a workbook is a zip of a few XML parts: inline strings and
plain numbers on write, shared or inline strings and numbers on read. It
runs inside tasks and needs only the standard library.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable
from typing import IO
from xml.sax.saxutils import escape

# Rows per worksheet in the spreadsheet format, header row included.
SHEET_ROW_LIMIT = 1_048_576

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _cell(ref: str, v) -> str:
    if v is None or v == "":
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)) or type(v).__name__ == "Decimal":
        return f'<c r="{ref}"><v>{v}</v></c>'
    text = escape(str(v))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def row_xml(number: int, values: list) -> str:
    """One row of a sheet; rows count from 1."""
    cells = "".join(_cell(f"{_col_name(c)}{number}", v) for c, v in enumerate(values))
    return f'<row r="{number}">{cells}</row>'


def write_workbook(to: IO[bytes], sheets: list[tuple[str, Iterable[bytes]]]) -> None:
    """A workbook of ``(sheet name, XML of its rows in pieces)``, written piece by piece."""
    with zipfile.ZipFile(to, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/'
            f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Types xmlns="http://schemas.'
                   'openxmlformats.org/package/2006/content-types"><Default Extension="rels" ContentType="'
                   'application/vnd.openxmlformats-package.relationships+xml"/><Default Extension="xml" '
                   'ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="'
                   'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   f"{overrides}</Types>")
        z.writestr("_rels/.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG}">'
                   f'<Relationship Id="rId1" Type="{_REL}/officeDocument" Target="xl/workbook.xml"/>'
                   "</Relationships>")
        names = "".join(f'<sheet name="{escape(n[:31])}" sheetId="{i}" r:id="rId{i}"/>'
                        for i, (n, _) in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{_NS}" '
                   f'xmlns:r="{_REL}"><sheets>{names}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG}">'
                   f"{rels}</Relationships>")
        for i, (_, pieces) in enumerate(sheets, 1):
            with z.open(f"xl/worksheets/sheet{i}.xml", "w", force_zip64=True) as part:
                part.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS}"><sheetData>'.encode())
                for piece in pieces:
                    part.write(piece)
                part.write(b"</sheetData></worksheet>")


def xlsx_bytes(sheets: list[tuple[str, list[list]]]) -> bytes:
    """A workbook of ``(sheet name, rows)``; the first row is the header."""
    buf = io.BytesIO()
    write_workbook(buf, [(name, [row_xml(i, row).encode() for i, row in enumerate(rows, 1)]) for name, rows in sheets])
    return buf.getvalue()


def _ref_col(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group()
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def read_first_sheet(data: bytes) -> tuple[str, list[list[str]]]:
    """The first sheet's name and its rows of cell texts ('' for empty cells, [] for empty rows)."""
    import xml.etree.ElementTree as ET
    ns = {"m": _NS}
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", ns)
        name = first.get("name")
        parts = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
        # Targets are relative to the workbook part, or absolute with a leading slash.
        part = posixpath.join("/xl", parts[first.get(f"{{{_REL}}}id")]).lstrip("/")
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS}}}t")) for si in sst.findall("m:si", ns)]
        root = ET.fromstring(z.read(posixpath.normpath(part)))
    rows: list[list[str]] = []
    for row in root.iter(f"{{{_NS}}}row"):
        cells: dict[int, str] = {}
        for c in row.findall("m:c", ns):
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS}}}t"))
            else:
                v = c.find("m:v", ns)
                text = v.text if v is not None and v.text is not None else ""
                if kind == "s" and text:
                    text = shared[int(text)]
            cells[_ref_col(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.extend([] for _ in range(int(row.get("r", len(rows) + 1)) - len(rows) - 1))  # rows left out of the file
        rows.append([cells.get(i, "") for i in range(width)])
    return name, rows
