"""Page extraction on hand-written pages whose expected fields are known.

The pages, names and numbers below are made up for the test.
"""

import pytest

from cityvoice.functions.html import page_facts
from cityvoice.operators import pages

INDEX = (
    '<html><body><span class="mw-page-title-main">index</span>'
    '<table role="presentation"><tr><td>'
    '<a href="/wiki/A&amp;B" title="A">a</a><br>'
    '<a href="/wiki/B" title="B">b</a>'
    '<a title="no href">x</a><a href="/wiki/none">no title</a>'
    '<a href="/wiki/A&amp;B" title="A">again</a>'
    '<a href="/wiki/C" title="C">c</a>'
    "</td></tr></table>"
    '<div><a href="/wiki/outside" title="outside">o</a></div>'
    "</body></html>"
)

PAGE_A = (
    '<html><body><h1><span class="mw-page-title-main">เขตอัลฟา</span></h1>'
    '<table class="infobox geography vcard"><tbody>'
    "<tr><th>อักษรโรมัน</th><td>Khet Alpha</td></tr>"
    "<tr><th>&#160;• ทั้งหมด</th><td>12,345 คน</td></tr>"
    "<tr><th>&#160;• ความหนาแน่น</th><td>1,234.5 คน/ตร.กม.</td></tr>"
    "<tr><th>รหัสไปรษณีย์</th><td>10200</td></tr>"
    "<tr><th>รหัสภูมิศาสตร์</th><td>1099</td></tr>"
    "<tr><th>ที่อยู่<br>สำนักงาน</th><td>  1 Road  </td></tr>"
    "</tbody></table>"
    "<h2>วัดและมัสยิด</h2><ul><li>วัดหนึ่ง<li>วัดสอง</ul>"
    "<h3>ตลาด</h3><p>none here</p>"
    "<h2>โรงเรียน</h2><ul><li>โรงเรียน <b>หนึ่ง</b></li><li>กลุ่ม<ul><li>ย่อย</li></ul></li></ul>"
    '<table class="wikitable"><tr><th>no</th><th>อักษรไทย</th><th>อักษรโรมัน</th>'
    "<th>พื้นที่ (ตร.กม.)</th></tr>"
    '<tr><td>1.</td><td> แขวงหนึ่ง </td><td>One</td><td>1.5</td><td rowspan="2">map</td></tr>'
    "<tr><td>2.</td><td>แขวงสอง</td></tr>"
    "<tr><th>total</th></tr></table>"
    "</body></html>"
)

PAGE_B = "<html><body><p>no title span</p></body></html>"
PAGE_C = '<html><body><span class="mw-page-title-main">เขตซี</span><p>no infobox, no table</p></body></html>'


@pytest.fixture()
def wiki(spark):
    rows = [
        (1, "https://w.example/wiki/index", INDEX),
        (2, "https://w.example/wiki/A&B", PAGE_A),
        (3, "https://w.example/wiki/B", PAGE_B),
        (4, "https://w.example/wiki/C", PAGE_C),
        (5, "https://w.example/wiki/unlinked", PAGE_A),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    parsed = pages.parse_pages(df)
    links = pages.extract_links(parsed, "https://w.example")
    return parsed, links, pages.linked_pages(parsed, links)


def test_links_keep_repeats_and_skip_incomplete_anchors(wiki):
    _, links, _ = wiki
    got = [(r["position"], r["title"], r["url"]) for r in links.orderBy("position").collect()]
    assert got == [
        (0, "A", "https://w.example/wiki/A&B"),
        (1, "B", "https://w.example/wiki/B"),
        (2, "A", "https://w.example/wiki/A&B"),
        (3, "C", "https://w.example/wiki/C"),
    ]


def test_infobox_fields(wiki):
    _, _, linked = wiki
    got = {r["page_id"]: r.asDict() for r in pages.extract_infobox(linked).collect()}
    assert set(got) == {2, 4}
    a = got[2]
    assert a["thai_name"] == "อัลฟา"
    assert a["english_name"] == "Alpha"
    assert (a["population"], a["density"], a["postal_code"], a["geocode"]) == (12345, "1234.5", "10200", "1099")
    assert a["office_address"] == "1 Road"
    c = got[4]
    assert c["thai_name"] == "ซี" and c["population"] is None and c["office_address"] is None


def test_section_lists_follow_the_rules(wiki):
    _, _, linked = wiki
    got = {(r["page_id"], r["kind"]): r["items"] for r in pages.extract_section_lists(linked).collect()}
    # the unclosed first item runs to the end of its list
    assert got[(2, "worship")] == ["วัดหนึ่งวัดสอง", "วัดสอง"]
    # a heading without its own list takes the next list in the document
    assert got[(2, "commerce")] == ["โรงเรียนหนึ่ง", "กลุ่มย่อย", "ย่อย"]
    assert got[(2, "education")] == ["โรงเรียนหนึ่ง", "กลุ่มย่อย", "ย่อย"]
    assert got[(2, "transport")] == []
    assert got[(4, "worship")] == []


def test_table_rows_pair_cells_with_headers(wiki):
    _, _, linked = wiki
    got = [r.asDict() for r in pages.extract_table(linked).orderBy("page_id", "row_no").collect()]
    assert got == [
        dict(page_id=2, row_no=0, thai_name="แขวงหนึ่ง", english_name="One", area="1.5", population="", density=""),
        dict(page_id=2, row_no=1, thai_name="แขวงสอง", english_name="", area="", population="", density=""),
    ]


def test_districts_without_table_keep_one_row(wiki):
    _, _, linked = wiki
    rows = pages.expand_children(pages.extract_infobox(linked), pages.extract_table(linked)).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r["page_id"], []).append(r)
    assert len(by_page[2]) == 2 and len(by_page[4]) == 1
    assert by_page[4][0]["subdistrict_thai_name"] is None and by_page[4][0]["row_no"] is None


def test_facts_of_page_without_markup():
    facts = page_facts("")
    assert facts["title"] is None and facts["links"] == [] and facts["wikitable"] is None


def test_real_pages_parse(spark, sf_small):
    from cityvoice.plans import gazetteer

    info = gazetteer.district_infobox(spark, sf_small)
    assert info.count() == info.select("page_id").distinct().count() > 0
    lists = gazetteer.district_section_lists(spark, sf_small)
    assert lists.count() == 6 * info.count()


def test_density_takes_ascii_digits_only(spark):
    page = PAGE_A.replace("1,234.5", "๑,๒๓๔")
    parsed = pages.parse_pages(spark.createDataFrame([(2, "u", page)], "page_id long, url string, html string"))
    row = pages.extract_infobox(parsed).first()
    assert row["density"] is None and row["population"] == 12345


def test_thousands_of_unclosed_items_parse():
    facts = page_facts("<h2>x</h2><ul>" + "<li>a" * 5000 + "</ul>")
    assert facts["title"] is None


def test_gazetteer_rows_follow_the_parts(wiki, spark):
    parsed, _, linked = wiki
    df = pages.build_gazetteer(parsed.sparkSession.createDataFrame(
        [(1, "https://th.wiki.example/wiki/index", INDEX),
         (2, "https://th.wiki.example/wiki/A&B", PAGE_A),
         (4, "https://th.wiki.example/wiki/C", PAGE_C)],
        "page_id long, url string, html string"))
    rows = {(r["page_id"], r["row_no"]): r.asDict() for r in df.collect()}
    assert set(rows) == {(2, 0), (2, 1), (4, None)}
    a = rows[(2, 0)]
    assert a["District_Thai_Name"] == "อัลฟา" and a["District_Population_2566"] == 12345
    assert a["District_Place_of_worship"] == ["วัดหนึ่งวัดสอง", "วัดสอง"]
    assert a["SubDistrict_Thai_Name"] == "แขวงหนึ่ง" and rows[(2, 1)]["SubDistrict_English_Name"] == ""
    assert rows[(4, None)]["SubDistrict_Thai_Name"] is None
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan  # pages were parsed once, before this plan
