"""CSV exports and workbooks with their own headers, decoded into raw rows. All file contents are made up."""

import datetime as dt
import io
import zipfile

import pytest

from casereports.schema import INBOUND_FILES_SCHEMA
from casereports.sources.inbound_files import (csv_records, file_headers, file_rows, ingest_files, rejected_files,
                                               workbook_records)
from casereports.sources.workbook_cells import date_text, number_text

LOADED = dt.datetime(2025, 7, 1, 8)
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str, strings: str = "") -> bytes:
    """A workbook whose first listed sheet is stored in the second file."""
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{RELATIONS}"><sheets>'
                   '<sheet name="Lines" sheetId="7" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="rId{i}" Type="{RELATIONS}/{kind}" Target="{part}"/>' for i, (kind, part) in enumerate(
                [("worksheet", "worksheets/a.xml"), ("worksheet", "/xl/worksheets/b.xml"),
                 ("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")], 1)) + "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yy"/>'
                   '<numFmt numFmtId="171" formatCode="0.0&quot; days&quot;"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{strings}</sst>")
        z.writestr("xl/worksheets/a.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/b.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return target.getvalue()


def ingest(spark, contents: list[bytes], records, path):
    files = [(f"in/{i}", "ds-a", LOADED, c) for i, c in enumerate(contents)]
    return ingest_files(spark.createDataFrame(files, INBOUND_FILES_SCHEMA), records, str(path / "files"))


def test_csv_records():
    text = '﻿a,b\r\n"x,""y""\n z","back\\slash"\r\n\r\n,\r\n""\r\nlone\rreturn,1'
    assert list(csv_records(text.encode())) == [
        ["a", "b"], ['x,"y"\n z', "back\\slash"], ["", ""], [""], ["lone\rreturn", "1"]]


def test_csv_files(spark, tmp_path):
    long_text = "word " * 60_000
    done = ingest(spark, [
        f' Serious ,note,SAFETYREPORTID,,\nserious ,x,A\n,,\nNA,y," B",1,2,3\n"{long_text}"\n'.encode(),
        b"safetyreportid,serious\r\n",
        b"serious, SERIOUS\nyes,no\n",
        b"safetyreportid\nA\n\xff\n",
        b"",
    ], csv_records, tmp_path)
    rows = file_rows(done).orderBy("source_file", "row_pos").collect()
    assert [(r.source_file, r.row_pos, r.safetyreportid, r.serious, r.case_narrative) for r in rows] == [
        ("in/0", 1, "A", "serious ", None), ("in/0", 2, None, None, None), ("in/0", 3, " B", "NA", None),
        ("in/0", 4, None, long_text, None)]
    assert {r.loaded_at for r in rows} == {LOADED}
    headers = {r.source_file: r.headers for r in file_headers(done).collect()}
    assert headers == {"in/0": [" Serious ", "note", "SAFETYREPORTID", "", ""], "in/1": ["safetyreportid", "serious"], "in/4": []}
    assert {r.source_file: r.reason for r in rejected_files(done).collect()} == {
        "in/2": "colliding headers: serious", "in/3": "not valid UTF-8 at byte 17"}


def test_workbooks(spark, tmp_path):
    strings = ("<si><t>SafetyReportId</t></si><si><r><t>Head</t></r><r><t>ache </t></r><rPh><t>guide</t></rPh></si>"
               "<si><t>serious</t></si>")
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t> Serious</t></is></c>'
        '<c r="D1" t="inlineStr"><is><t>receivedate</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" s="1"><v>45000.5</v></c></row>'
        '<row r="4"><c r="A4"><v>6.45E1</v></c><c r="C4" t="e"><v>#N/A</v></c><c r="D4" s="2"><v>45000</v></c></row>'
        '<row><c><v>64.0</v></c><c/><c t="str"><f>1+1</f><v>two_x0041_</v></c><c s="3"><v>7</v></c></row>'
        '<row r="9"><c r="A9" t="inlineStr"><is><t></t></is></c></row>')
    twice = '<row r="1"><c t="s"><v>2</v></c><c t="s"><v>2</v></c></row>'
    done = ingest(spark, [workbook(rows, strings), workbook(twice, strings), b"no workbook", workbook("")],
                  workbook_records, tmp_path)
    found = [(r.row_pos, r.safetyreportid, r.serious, r.receivedate) for r in file_rows(done).orderBy("row_pos").collect()]
    assert found == [(1, "Headache ", "True", "2023-03-15 12:00:00"), (2, None, None, None),
                     (3, "64.5", None, "2023-03-15 00:00:00"), (4, "64", "twoA", "7")]
    reasons = {r.source_file: r.reason.split(":")[0] for r in rejected_files(done).collect()}
    assert reasons == {"in/1": "colliding headers", "in/2": "unreadable"}
    assert {r.source_file for r in file_headers(done).collect()} == {"in/0", "in/3"}


@pytest.mark.parametrize("value, text", [(64.0, "64"), (64.5, "64.5"), (1e21, "1" + "0" * 21), (1e-7, "0.0000001"), (100.0, "100")])
def test_number_text(value, text):
    assert number_text(value) == text


def test_dates_of_both_calendars():
    assert date_text(1.0, False) == "1900-01-01 00:00:00"
    assert date_text(61.0, False) == "1900-03-01 00:00:00"
    assert date_text(0.999999, True) == "1904-01-02 00:00:00"
    assert date_text(1e12, False) == "1000000000000"
