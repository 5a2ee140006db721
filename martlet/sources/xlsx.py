"""First sheet of an Office Open XML workbook (.xlsx), read with the standard library.

Used when no Excel engine is installed on the executors. Handles shared
strings, inline strings, numbers and booleans; formulas yield their
cached value. Missing cells are None.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no first sheet")


def _elements(part, tag: str):
    """Each ``tag`` element of an XML part in turn, forgotten once it has been used."""
    name, parents = f"{{{_NS['m']}}}{tag}", []
    for event, node in ElementTree.iterparse(part, events=("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == name:
            yield node
            if parents:
                parents[-1].remove(node)


def _cell_value(cell, shared: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find("m:is", _NS)
        return _text(node) if node is not None else None
    value_node = cell.find("m:v", _NS)
    raw = value_node.text if value_node is not None else None
    if kind == "b":
        return raw == "1" if raw is not None else None
    if raw is None or kind in ("str", "e"):
        return raw
    if kind == "s":
        return shared[int(raw)]
    return int(raw) if re.fullmatch(r"-?[0-9]+", raw) else float(raw)


def first_sheet_rows(content: bytes) -> list[list]:
    """Rows of the first sheet, padded with None to the widest row.

    The sheet is read row by row: its XML tree would take many times the
    memory of its values.
    """
    rows: list[list] = []
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        with book.open(_first_sheet_path(book)) as part:
            for row in _elements(part, "row"):
                r = int(row.get("r")) - 1
                while len(rows) <= r:
                    rows.append([])
                values = rows[r]
                for position, cell in enumerate(row.findall("m:c", _NS)):
                    ref = cell.get("r")
                    c = _column_index(_REF.match(ref).group(1)) if ref else position
                    values.extend([None] * (c + 1 - len(values)))
                    values[c] = _cell_value(cell, shared)
    width = max(map(len, rows), default=0)
    for values in rows:
        values.extend([None] * (width - len(values)))
    return rows
