"""Foreign export files: parsing, conforming, quarantine, merge."""

import datetime as dt


from lapse.plans.ingest import merge_dumps
from lapse.sources.dumps import import_files, split_csv, split_json

# Export files made up for the test.
CSV = (
    "﻿id|name|available|valid|page_rank|censored\r\n"
    "1|a.com|true||0.0005|false\r\n"
    '2|""|false|true|1.2345|\r\n'
    '3|"multi\r\nline|x.com"|true|true|2|true\r\n'
    "4|short.com|true\r\n"
    "5|b.com|yes|true|1|false\r\n"
    "|c.com|true|true|1|false\r\n"
    "\r\n"
    "7|sp ace.com|true|true|1|false\r\n"
    "18446744073709551616|big.com|true|true|1|false\r\n"
    '8|"x""q.com"|true|true|-1.0005|false'
)
PROD_CSV = "id|name|valid|page_rank\n10|p.com|true|\n11|q.com||3\n"
JSON = (
    '{"id": "20", "name": "j.com", "valid": false, "page_rank": 1.2345}\n'
    '{"id": 21, "name": "k.com", "valid": null}\n'
    '{"id": 22, "name": "l.com", "valid": "Y"}\n'
    '{"id": 23, "name": "m.co\n'
    '{"name": "n.com"}\n'
)


def files(spark):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [("f1.csv", "csv", CSV, t), ("f2.csv", "csv", PROD_CSV, t + dt.timedelta(days=1)), ("f3.jsonl", "json", JSON, t)],
        "path string, format string, body string, written_at timestamp_ntz",
    )


def test_csv_lines_and_quoting():
    recs = split_csv(CSV)
    by_line = {r["line"]: r for r in recs}
    assert by_line[2]["valid"] is None and by_line[3]["name"] == ""
    assert by_line[4]["name"] == "multi\nline|x.com"
    assert by_line[6]["error"] == "field_count"
    assert by_line[12]["name"] == 'x"q.com'
    assert 9 not in by_line


def test_json_lines():
    recs = {r["line"]: r for r in split_json(JSON)}
    assert recs[1]["id"] == "20" and recs[1]["page_rank"] == "1.2345" and recs[1]["valid"] == "false"
    assert recs[2]["page_rank"] is None
    assert recs[3]["error"] == "bad_value" and recs[4]["error"] == "parse"
    assert set(recs[1]["present"]) == {"id", "name", "valid", "page_rank"}


def test_import_conforms_and_quarantines(spark):
    ok, bad = import_files(files(spark))
    got = {(r.path, r.line): r for r in ok.collect()}
    reasons = {(r.path, r.line): r.reason for r in bad.collect()}
    assert str(got[("f1.csv", 2)].page_rank) == "0.001"
    assert str(got[("f1.csv", 12)].page_rank) == "-1.001"
    assert got[("f1.csv", 3)].name == "" and got[("f1.csv", 3)].censored is None
    assert got[("f2.csv", 2)].page_rank is None and got[("f2.csv", 2)].available is None
    assert got[("f3.jsonl", 2)].page_rank is None
    assert reasons == {
        ("f1.csv", 6): "field_count", ("f1.csv", 7): "bad_value", ("f1.csv", 8): "null_id",
        ("f1.csv", 10): "space", ("f1.csv", 11): "bad_id",
        ("f3.jsonl", 3): "bad_value", ("f3.jsonl", 4): "parse", ("f3.jsonl", 5): "null_id",
    }


def test_newest_file_wins_in_merge(spark):
    clash = spark.createDataFrame(
        [("old.csv", "csv", "id|name|valid|page_rank\n1|a.com|false|1\n", dt.datetime(2026, 1, 1)),
         ("new.csv", "csv", "id|name|valid|page_rank\n2|a.com|true|2\n", dt.datetime(2026, 2, 1))],
        "path string, format string, body string, written_at timestamp_ntz",
    )
    from lapse.schema import empty_domains

    out = merge_dumps(clash, empty_domains(spark), write=False).result.collect()
    assert [(r.id, r.name, r.valid, str(r.page_rank)) for r in out] == [(2, "a.com", True, "2.000")]


def test_dump_files_from_storage(spark, scratch):
    from pathlib import Path

    from lapse.sources.dumps import load_dump_files

    Path(scratch, "a.csv").write_text(PROD_CSV)
    Path(scratch, "b.csv").write_text("id|name|valid|page_rank\n12|r.com|true|1\n")
    ok, bad = import_files(load_dump_files(spark, f"{scratch}/*.csv", "csv"))
    assert sorted(r.name for r in ok.collect()) == ["p.com", "q.com", "r.com"]
    assert bad.count() == 0
