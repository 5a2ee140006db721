"""File sources, exports and the warehouse, on small files written by the tests.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import tracemalloc
import zipfile
from decimal import Decimal

import pytest

from martlet.plans import exports, ingest
from martlet.schemas import RAW_SCHEMAS
from martlet.sources import files
from martlet.sources.generate import generate_activities
from martlet.sources.warehouse import Warehouse
from martlet.sources.xlsx import first_sheet_rows


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="martlet-src-")


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_files_align_by_header_name(spark, folder):
    write(f"{folder}/a.csv", "id,a,b\n1,x,y\n")
    write(f"{folder}/b.csv", "id,b,a\n2,q,p\n")
    write(f"{folder}/c.csv", "id,a\n3,z\n")
    df = files.read_csv_files(spark, f"{folder}/*.csv")
    assert rows(df.select("id", "a", "b")) == [("1", "x", "y"), ("2", "p", "q"), ("3", "z", None)]


def test_csv_quoting_tokens_and_blank_header(spark, folder):
    write(f"{folder}/q.csv", ',id,name\n0,1,"Smith, ""Jo""\nline two"\n1,2,NA\n2,3,\n3,4, padded \n')
    df = ingest.load_customers(spark, f"{folder}/q.csv")
    assert df.columns == ["id", "name", "_c0"]
    assert rows(df.select("id", "name")) == [(1, 'Smith, "Jo"\nline two'), (2, None), (3, None), (4, " padded ")]


def test_csv_glob_without_match_is_an_error(spark, folder):
    with pytest.raises(Exception):
        files.read_csv_files(spark, f"{folder}/none-*.csv")


def test_column_oriented_json(spark, folder):
    write(f"{folder}/doc.json", '{"k":{"0":1,"1":2},"ok":{"0":true,"1":null},"v":{"1":"z","2":"y"}}')
    df = files.read_json_documents(spark, f"{folder}/doc.json")
    assert rows(df.select("k", "ok", "v")) == sorted([("1", "true", None), ("2", None, "z"), (None, None, "y")],
                                                     key=repr)


def test_json_labels_restart_per_file_and_epochs(spark, folder):
    for i in range(2):
        doc = {"id": {"0": 10 * i, "1": 10 * i + 1}, "customer_id": {"0": 5, "1": None},
               "succeeded": {"0": True, "1": False}, "attempted_at": {"0": 1704067200000, "1": 1704067200000}}
        write(f"{folder}/logins-{i}.json", json.dumps(doc))
    write(f"{folder}/records.json", json.dumps([{"id": 7, "succeeded": False,
                                                 "attempted_at": "2024-01-02T03:04:05.123456"}]))
    df = ingest.load_login_attempts(spark, f"{folder}/*.json")
    got = rows(df)
    assert len(got) == 5
    assert (7, None, False, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)) in got
    assert (0, 5, True, dt.datetime(2024, 1, 1)) in got


def test_cells_of_json_documents_carry_no_path(spark, folder):
    for n in (1, 2):
        spark.createDataFrame([(f'{{"id": {{"0": {n}, "1": {n + 10}}}, "name": {{"1": "x"}}}}',)], "value string").coalesce(
            1).write.text(f"{folder}/apart/{n}")
    df = files.read_json_documents(spark, f"{folder}/apart/*/*.txt")
    assert sorted((r["id"], r["name"]) for r in df.collect()) == [("1", None), ("11", "x"), ("12", "x"), ("2", None)]
    assert "file_path" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_only_uneven_column_documents_are_put_together_from_cells(spark, folder):
    write(f"{folder}/even-1.json", '{"a": {"0": 1, "1": null}, "b": {"0": "x", "1": "y"}}')
    write(f"{folder}/even-2.json", '{"b": {"5": "z"}}')
    even = [("1", "x"), (None, "y"), (None, "z")]
    df = files.read_json_documents(spark, f"{folder}/even-*.json")
    assert rows(df) == sorted(even, key=repr)
    assert "Aggregate" not in df._jdf.queryExecution().optimizedPlan().toString()
    write(f"{folder}/uneven-1.json", '{"a": {"0": 2, "1": 3}, "b": {"1": "p", "0": "q"}}')
    write(f"{folder}/uneven-2.json", '{"a": null, "b": {"0": "r"}}')
    write(f"{folder}/none.json", '{}')
    df = files.read_json_documents(spark, f"{folder}/*.json")
    assert rows(df) == sorted([*even, ("2", "q"), ("3", "p"), (None, "r")], key=repr)


def test_avro_keeps_nullable_bigints(spark, folder):
    df = spark.createDataFrame([(1, 2, 3, 4, None), (2, 2, 3, 4, 5)], RAW_SCHEMAS["order_item"])
    files.write_avro(df, f"{folder}/items")
    back = ingest.load_order_items(spark, f"{folder}/items")
    assert back.schema == RAW_SCHEMAS["order_item"]
    assert rows(back) == rows(df)


def test_workbooks_first_sheet_only(spark, folder):
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="inlineStr"><is><t>id</t></is></c><c r="B1" t="inlineStr"><is><t>name</t>'
             '</is></c></row><row r="2"><c r="A2"><v>1</v></c><c r="B2" t="inlineStr"><is><t>Kitchen </t></is>'
             '</c></row><row r="3"><c r="A3"><v>2</v></c></row>'
             '<row r="4"><c r="A4"><v>3</v></c><c r="B4" t="inlineStr"><is><t>NA</t></is></c></row>'
             '<row r="5"><c r="A5"><v>4</v></c><c r="B5" t="inlineStr"><is><t>None</t></is></c></row>'
             '</sheetData></worksheet>')
    other = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1"><v>99</v></c></row></sheetData></worksheet>')
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    path = f"{folder}/book.xlsx"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/'
                   f'main" xmlns:r="{rel}"><sheets><sheet name="a" sheetId="1" r:id="rId1"/>'
                   '<sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>'))
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", other)
    with open(path, "rb") as handle:
        assert first_sheet_rows(handle.read()) == [["id", "name"], [1, "Kitchen "], [2, None], [3, "NA"], [4, "None"]]
    df = ingest.load_workbook_table(spark, f"{folder}/*.xlsx", "product_category")
    # Words that mean "missing" elsewhere are text here; only an empty cell is null.
    assert rows(df) == [(1, "Kitchen "), (2, None), (3, "NA"), (4, "None")]


def _workbook(sheet_rows: str) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      '<sheet name="a" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'))
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>id</t></si><si><r><t>na</t></r><r><t>me</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_rows}</sheetData></worksheet>')
    return content.getvalue()


def test_a_sheet_takes_little_more_memory_than_its_values():
    n = 20_000
    content = _workbook("".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="B{r}" t="inlineStr"><is><t>name {r}</t></is></c></row>'
                                for r in range(1, n + 1)))
    tracemalloc.start()
    try:
        found = first_sheet_rows(content)
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert found == [[r, f"name {r}"] for r in range(1, n + 1)]
    assert most < 1.5 * kept


def test_workbooks_with_gaps_and_other_columns_are_united_by_header(spark, folder):
    first = _workbook('<row r="1"><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
                      '<row r="2"><c r="A2"><v>1</v></c><c r="C2"><v>2.5</v></c></row>'
                      '<row r="4"><c r="B4" t="str"><v>x</v></c></row>')
    second = _workbook('<row r="1"><c r="A1" t="s"><v>1</v></c></row><row r="2"><c r="A2" t="b"><v>1</v></c></row>')
    assert first_sheet_rows(first) == [["id", "name", None], [1, None, 2.5], [None, None, None], [None, "x", None]]
    for name, content in (("a", first), ("b", second)):
        with open(f"{folder}/{name}.xlsx", "wb") as handle:
            handle.write(content)
    df = files.read_workbooks(spark, f"{folder}/*.xlsx")
    assert df.columns == ["_c2", "id", "name"]
    assert rows(df) == sorted([("2.5", "1", None), (None, None, None), (None, None, "x"), (None, None, "True")], key=str)


def test_replacing_a_table_keeps_only_the_second_version(spark, folder):
    warehouse = Warehouse(spark, f"{folder}/wh")
    warehouse.replace(spark.createDataFrame([(1, "a")], "id bigint, name string"), "order")
    second = spark.createDataFrame([(2, 3.5, True)], "id bigint, score double, flag boolean")
    table = warehouse.replace(second, "order")
    assert table.columns == ["id", "score", "flag"]
    assert rows(table) == [(2, 3.5, True)]


def test_csv_export_round_trip_is_exact(spark, folder):
    schema = "s string, d double, t timestamp_ntz, m decimal(18,2)"
    data = [("", float("inf"), dt.datetime(2024, 1, 31, 23, 59, 59, 999999), Decimal("1.50")),
            (None, None, None, None), (' "q", x\ny ', -0.0001, dt.datetime(2022, 1, 1), Decimal("0.00")),
            ("  lead", float("-inf"), dt.datetime(2023, 2, 1, 0, 0, 0, 1), Decimal("9999.99"))]
    df = spark.createDataFrame(data, schema)
    exports.write_csv(df, f"{folder}/out")
    assert rows(exports.read_csv(spark, f"{folder}/out", df.schema)) == rows(df)


def test_activities_do_not_depend_on_partitioning(spark):
    one = generate_activities(spark, 1000, seed=3, partitions=1)
    many = generate_activities(spark, 1000, seed=3, partitions=7)
    assert rows(one) == rows(many)
    first = one.orderBy("timestamp").first()
    assert first["timestamp"] == dt.datetime(2021, 1, 1)
    assert {r[0] for r in one.select("action_type").distinct().collect()} <= {"walk", "run", "sit", "sleep"}


def test_activities_are_drawn_evenly_and_anew_for_each_seed(spark):
    n = 20_000
    one, other = [generate_activities(spark, n, seed=s) for s in (1, 2)]
    pairs = [r["count"] for r in one.groupBy("action_type", "person_id").count().collect()]
    assert len(pairs) == 16 and all(abs(c - n / 16) <= 5 * (n * 15 / 256) ** 0.5 for c in pairs)
    assert one.subtract(other).count() > n / 2


def test_activity_files_keep_text_and_times(spark, folder):
    """Spaces, quotes and line breaks survive, and missing-value tokens are null; made up for the test."""
    for name, text in (("a", 'action_type,timestamp,person_id\n" run, ""fast""\nhome ",2021-01-01T00:00:00.000001,3\n'),
                       ("b", "person_id,timestamp,action_type\n,,NA\n4,2021-01-02T00:00:00.000000,sit\n")):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(text)
    table = ingest.ingest_activities(spark, f"{folder}/*.csv", Warehouse(spark, f"{folder}/warehouse"))
    assert rows(table) == sorted([(' run, "fast"\nhome ', dt.datetime(2021, 1, 1, 0, 0, 0, 1), 3), (None, None, None),
                                  ("sit", dt.datetime(2021, 1, 2), 4)], key=repr)
