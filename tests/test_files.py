import json
import os

from pyspark.sql.types import _parse_datatype_string

from tablesync.sources import discover, read_documents, read_files


def test_read_files_sets_bad_lines_apart(spark, scratch):
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    with open(f"{feed}/a_202401.json", "w") as f:
        f.write(json.dumps({"id": 1, "name": "ñandú ", "amount": "1.0000000005"}) + "\n")
        f.write(json.dumps({"id": 2, "name": "", "amount": None}) + "\n")
    with open(f"{feed}/a_bad.json", "w") as f:
        # Broken lines made up for this test.
        f.write('{"id": 3, "name": \n')
        f.write("not json\n")
    schema = _parse_datatype_string("id bigint, name string, amount decimal(38,10)")
    rows, bad = read_files(spark, feed, "json", schema)
    got = {r.id: (r.name, r.file_name) for r in rows.collect()}
    assert got == {1: ("ñandú ", "a_202401.json"), 2: ("", "a_202401.json")}
    assert sorted(r.file_name for r in bad.collect()) == ["a_bad.json", "a_bad.json"]


def test_rows_and_rejected_lines_come_from_one_reading(spark, scratch):
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    # Lines made up for this test: repeated, empty and odd ones among good ones.
    lines = ['{"id": 1, "name": "a"}', '{"id": 1, "name": "a"}', "", "  ", "{}", "null", "[]", '{"id": "x", "name": "b"}', '{"name": null, "more": 1}', '{"id": 2} tail', '"text"']
    with open(f"{feed}/odd.json", "w") as f:
        f.write("\n".join(lines))
    open(f"{feed}/empty.json", "w").close()
    rows, bad = read_files(spark, feed, "json", _parse_datatype_string("id bigint, name string"))
    with open(f"{feed}/odd.json", "w") as f:
        f.write('{"id": 9, "name": "delivered later"}\n')
    got = sorted((r.id or 0, r.name or "", r.file_name) for r in rows.collect())
    assert got == [(0, "", "odd.json"), (0, "", "odd.json"), (1, "a", "odd.json"), (1, "a", "odd.json"), (2, "", "odd.json")]
    assert sorted(r.record for r in bad.collect()) == ['"text"', "[]", "null", '{"id": "x", "name": "b"}']


def test_read_documents_keeps_arrays(spark, scratch):
    path = f"{scratch}/docs"
    os.makedirs(path)
    with open(f"{path}/part.json", "w") as f:
        f.write(json.dumps({"account_no": 7, "movements": [{"mov_id": 1, "status": "A"}, {"mov_id": 2, "status": None}]}))
    schema = _parse_datatype_string("account_no bigint, movements array<struct<mov_id:bigint,status:string>>")
    row = read_documents(spark, path, schema).collect()[0]
    assert row.account_no == 7 and [(m.mov_id, m.status) for m in row.movements] == [(1, "A"), (2, None)]


def test_discover_catalogues_datasets(spark, scratch):
    zone = f"{scratch}/zone"
    spark.range(10).repartition(3).write.parquet(f"{zone}/alpha")
    spark.createDataFrame([("x", 1.5)], "s string, d double").write.parquet(f"{zone}/beta")
    os.makedirs(f"{zone}/_hidden")
    got = {r.dataset: r for r in discover(spark, zone).collect()}
    assert set(got) == {"alpha", "beta"}
    assert got["alpha"].row_count == 10 and got["alpha"].file_count == 3
    assert [(c.name, c.type) for c in got["beta"].columns] == [("s", "string"), ("d", "double")]


def test_read_files_csv_sets_bad_lines_apart(spark, scratch):
    feed = f"{scratch}/csv"
    os.makedirs(feed)
    with open(f"{feed}/f1.csv", "w") as f:
        # The third line is made up to be malformed (a text value in a numeric column).
        f.write("id,name\n1,a\n2,b\nnot-a-number,c\n")
    schema = _parse_datatype_string("id bigint, name string")
    rows, bad = read_files(spark, feed, "csv", schema, {"header": "true"})
    assert sorted((r.id, r.name, r.file_name) for r in rows.collect()) == [(1, "a", "f1.csv"), (2, "b", "f1.csv")]
    assert [(r.file_name, r.record) for r in bad.collect()] == [("f1.csv", "not-a-number,c")]
