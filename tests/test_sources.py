"""Workbook reading on a made-up workbook, and JDBC partition predicates."""

from __future__ import annotations

import io
import zipfile

from clinicflow.sources.jdbc import partition_predicates
from clinicflow.sources.workbooks import read_workbooks, uploaded_workbooks, workbook_records

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(path):
    """Write a small made-up workbook: sheet 2 is active; row 1 is blank."""
    sheet2 = (f'<worksheet xmlns="{MAIN}"><sheetData>'
              '<row r="1"></row>'
              '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c>'
              '<c r="D2" t="inlineStr"><is><t>Age</t></is></c></row>'
              '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><v>9100000001</v></c>'
              '<c r="C3"><v>7</v></c><c r="D3"><f>1+29</f><v>30</v></c></row>'
              '<row r="4"></row>'
              '<row r="5"><c r="A5" t="inlineStr"><is><t>Bo</t></is></c></row>'
              '</sheetData></worksheet>')
    parts = {
        "xl/workbook.xml": (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><bookViews>'
                            '<workbookView activeTab="1"/></bookViews><sheets>'
                            '<sheet name="Old" sheetId="1" r:id="rId1"/>'
                            '<sheet name="New" sheetId="2" r:id="rId2"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
            'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>'),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": sheet2,
        "xl/sharedStrings.xml": (f'<sst xmlns="{MAIN}"><si><t>Patient Name</t></si>'
                                 '<si><t>Mobile-Number</t></si><si><t>Asha</t></si></sst>'),
    }
    with zipfile.ZipFile(path, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)


def test_workbook_active_sheet_cached_values(tmp_path):
    _xlsx(tmp_path / "a.xlsx")
    recs = workbook_records((tmp_path / "a.xlsx").read_bytes())
    assert [dict(r) for r in recs] == [
        {"PATIENT_NAME": "Asha", "MOBILE_NUMBER": "9100000001", "AGE": "30"},
        {"PATIENT_NAME": "Bo", "MOBILE_NUMBER": None, "AGE": None}]


def test_workbooks_read_in_parallel(spark, tmp_path):
    for i in range(3):
        _xlsx(tmp_path / f"w{i}.xlsx")
    (tmp_path / "skip.csv").write_text("x\n")
    df = read_workbooks(spark, str(tmp_path))
    assert df.select("path").distinct().count() == 3
    assert df.where("header = 'AGE' AND value = '30'").count() == 3


def test_jdbc_predicates_cover_each_key_once():
    preds = partition_predicates("appointment", 4)
    assert preds[0] == "MOD(CAST(SUBSTR(appointment_id, 2) AS INTEGER), 4) = 0"
    assert len(preds) == 4 and len(set(preds)) == 4
    assert partition_predicates("availability", 2)[1].startswith(
        "MOD(CAST(SUBSTR(availability_id, 3)")


def test_damaged_workbooks_give_one_unreadable_row(spark, tmp_path):
    _xlsx(tmp_path / "a.xlsx")
    whole = (tmp_path / "a.xlsx").read_bytes()

    def with_sheet(old: str, new: str) -> bytes:
        """The workbook with a piece of its parts replaced, to damage it."""
        out = io.BytesIO()
        with zipfile.ZipFile(io.BytesIO(whole)) as a, zipfile.ZipFile(out, "w") as b:
            for name in a.namelist():
                b.writestr(name, a.read(name).decode().replace(old, new))
        return out.getvalue()

    files = {1: whole, 2: b"no workbook", 3: None, 4: whole[:300], 5: with_sheet("<v>0</v>", "<v>999</v>"),
             6: with_sheet('Id="rId2"', 'Id="rId9"'), 7: with_sheet(' r="', ' r="ZZZZZZ')}
    df = spark.createDataFrame([*files.items()], "file_id long, content binary")
    got = uploaded_workbooks(df).collect()
    assert {r.file_id for r in got if r.readable} == {1}
    assert sorted(r.file_id for r in got if not r.readable) == [2, 3, 4, 5, 6, 7]
    assert {(r.record_no, r.header, r.value) for r in got if r.readable} == {
        (no, h, v) for no, record in enumerate(workbook_records(whole), 1) for h, v in record}
