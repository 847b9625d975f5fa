"""Cell texts of the first sheet of an .xlsx workbook, read as a stream of rows."""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that show a date or a time.
_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_NOT_CODE = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _text(element: ElementTree.Element) -> str:
    """The text of a string item: its own or that of its formatting runs, without phonetic guides."""
    parts = []
    for child in element:
        if _name(child) == "t":
            parts.append(child.text or "")
        elif _name(child) == "r":
            parts += [t.text or "" for t in child if _name(t) == "t"]
    return _unescape("".join(parts))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    units = _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)
    return units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _date_styles(archive: zipfile.ZipFile, part: str) -> list[bool]:
    """For each cell style whether it shows dates."""
    if part not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read(part))
    own = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter() if _name(f) == "numFmt"}
    dates = _DATE_FORMATS | {i for i, code in own.items() if re.search("[dmyhs]", _NOT_CODE.sub("", code), re.IGNORECASE)}
    dates -= {i for i, code in own.items() if code.lower() == "general"}
    return [int(xf.get("numFmtId", 0)) in dates for group in root if _name(group) == "cellXfs" for xf in group]


def number_text(value: float) -> str:
    """The shortest plain decimal text of a double: ``64``, ``64.5``."""
    text = format(Decimal(repr(value)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def date_text(serial: float, from_1904: bool) -> str:
    """A spreadsheet day number as ``yyyy-MM-dd HH:mm:ss``, to the nearest second; a number if no such day exists."""
    # Spreadsheets count a 29 February 1900, which never was.
    start = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 31 if serial < 60 else 30)
    try:
        return (start + dt.timedelta(seconds=round(serial * 86400))).isoformat(" ")
    except OverflowError:
        return number_text(serial)


def _column(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Row number and non-empty cells (by column, from 0) of each stored row of the first sheet.

    An error value is None. Numbers, dates and booleans become text. Raises an
    exception if the content is no readable workbook.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first = next(s for s in book.iter() if _name(s) == "sheet").get(_RELATION)
    links = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    parts = {link.get("Id"): posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/") for link in links}
    kinds = {link.get("Type", "").rpartition("/")[2]: parts[link.get("Id")] for link in links}
    from_1904 = any(_name(p) == "workbookPr" and p.get("date1904") in ("1", "true") for p in book)
    is_date = _date_styles(archive, kinds.get("styles", ""))
    shared = []
    if "sharedStrings" in kinds:
        shared = [_text(item) for item in ElementTree.fromstring(archive.read(kinds["sharedStrings"]))]

    def cell_text(cell: ElementTree.Element) -> str | None:
        kind, style = cell.get("t", "n"), int(cell.get("s", 0))
        if kind == "inlineStr":
            return "".join(_text(c) for c in cell if _name(c) == "is")
        value = next((c.text or "" for c in cell if _name(c) == "v"), "")
        if kind == "e":
            return None
        if not value or kind == "d":
            return value
        if kind == "s":
            return shared[int(value)]
        if kind == "str":
            return _unescape(value)
        if kind == "b":
            return "True" if value.strip() in ("1", "true") else "False"
        number = float(value)
        return date_text(number, from_1904) if style < len(is_date) and is_date[style] else number_text(number)

    row_number = 0
    with archive.open(parts[first]) as sheet:
        for _, element in ElementTree.iterparse(sheet):
            if _name(element) != "row":
                continue
            row_number, column, cells = int(element.get("r", row_number + 1)), -1, {}
            for cell in element:
                column = _column(cell.get("r")) if cell.get("r") else column + 1
                if (text := cell_text(cell)) != "":
                    cells[column] = text
            element.clear()
            yield row_number, cells
