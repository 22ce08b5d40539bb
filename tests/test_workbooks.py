"""Workbooks built in the test (made-up values) read back through the workbook reader."""

import io
import zipfile

from cityvoice.sources.workbooks import congestion_readings, first_sheet_rows, read_workbooks, union_periods


def _xlsx(rows, shared=False):
    strings = []

    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if v is None:
            return ""
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def test_first_sheet_rows_reads_inline_and_shared_strings():
    rows = [["No", "road", "speed"], [1, "A", 12.5], [2, "B", None]]
    assert first_sheet_rows(_xlsx(rows)) == [["No", "road", "speed"], ["1", "A", "12.5"], ["2", "B"]]
    assert first_sheet_rows(_xlsx(rows, shared=True))[1] == ["1", "A", "12.5"]


def test_union_by_name_skips_missing_files(spark):
    files = [
        ("jan.xlsx", 200, _xlsx([["No", "road", "speed"], [1, "A", 10]])),
        ("feb.xlsx", 200, _xlsx([["road", "level"], ["B", "slow"]], shared=True)),
        ("mar.xlsx", 404, None),
    ]
    df = spark.createDataFrame(files, "file_name string, http_status int, content binary")
    out = union_periods(read_workbooks(df))
    assert out.columns == ["file_name", "row_no", "road", "level", "speed"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("feb.xlsx", 0, "B", "slow", None), ("jan.xlsx", 0, "A", None, "10")]


def test_workbook_files_from_a_folder(spark, scratch_dir):
    import os

    from cityvoice.sources.workbooks import read_workbook_files

    for name, rows in [("a.xlsx", [["No", "road"], [1, "A"]]), ("b.xlsx", [["road"], ["B"], ["C"]])]:
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(_xlsx(rows))
    out = union_periods(read_workbook_files(spark, scratch_dir))
    assert sorted(tuple(r) for r in out.collect()) == [("a.xlsx", 0, "A"), ("b.xlsx", 0, "B"), ("b.xlsx", 1, "C")]


def test_congestion_readings_have_fixed_columns(spark):
    files = [
        ("jan.xlsx", 200, _xlsx([["No", "ถนน", "ความเร็วเฉลี่ย (กม./ชม.)"], [1, "A", 10.5], [2, "B", None], [3, "", "fast"]])),
        ("feb.xlsx", 200, _xlsx([[" ระดับการจราจร", "ถนน", "new"], ["slow", "C", "x"]])),
    ]
    out = congestion_readings(read_workbooks(spark.createDataFrame(files, "file_name string, http_status int, content binary")))
    assert out.columns == ["file_name", "row_no", "road", "direction", "district", "time_slot", "average_speed", "level"]
    got = {(r["road"], r["average_speed"], r["level"]) for r in out.collect()}
    assert got == {("A", 10.5, None), ("B", None, None), (None, None, None), ("C", None, "slow")}
