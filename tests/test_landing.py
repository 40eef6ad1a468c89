"""Validation and decoding of landed responses."""

import datetime as dt
import json

from landing_rows import holiday_body, landing, stock_body

from trendscan.sources.landing import decode_holidays, decode_index, decode_stock, validate_responses

D = dt.date(2024, 1, 2)

# The response bodies below are made up for the tests.
STOCK_OK = json.dumps(
    {
        "OutBlock_1": [
            {"ISU_SRT_CD": "000010", "MKT_NM": "KOSPI", "TDD_OPNPRC": "70,000", "TDD_HGPRC": "71,500", "TDD_LWPRC": "69,800",
             "TDD_CLSPRC": "71,000", "ACC_TRDVOL": "1,200", "ACC_TRDVAL": "85,200,000", "EXTRA": "ignored"}
        ]
    }
)
INDEX_OK = json.dumps(
    {
        "output": [
            {"IDX_NM": "코스피 200", "OPNPRC_IDX": "-", "HGPRC_IDX": "-", "LWPRC_IDX": "-", "CLSPRC_IDX": "-", "ACC_TRDVOL": "-", "ACC_TRDVAL": "-"},
            {"IDX_NM": "코스피", "OPNPRC_IDX": "2,600.50", "HGPRC_IDX": "2,675.00", "LWPRC_IDX": "2,590.25", "CLSPRC_IDX": "2,669.81",
             "ACC_TRDVOL": "400,000", "ACC_TRDVAL": "9,000,000"},
        ]
    },
    ensure_ascii=False,
)
T = "2024-01-02T18:00:00"


def test_decode_stock_record(spark):
    lan = landing(spark, [(1, D, "stock", 200, STOCK_OK, T)])
    row = decode_stock(lan).collect()[0]
    assert (row["dt"], row["code"], row["pos"]) == (D, "000010", 0)
    assert [row[c] for c in ["open", "high", "low", "close", "volume", "volume_valued"]] == [70000, 71500, 69800, 71000, 1200, 85200000]


def test_decode_index_keeps_only_the_benchmark(spark):
    lan = landing(spark, [(1, D, "index", 200, INDEX_OK, T)])
    rows = decode_index(lan).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["code"], r["pos"], r["open"], r["high"], r["low"], r["close"]) == ("kospi", 1, 2600.5, 2675.0, 2590.25, 2669.81)


def test_reasons_in_order(spark):
    bad_close = stock_body([("000010", "1", "1", "1", "-", "1", "1")])
    empty_code = stock_body([("", "1", "1", "1", "1", "1", "1")])
    no_benchmark = json.dumps({"output": [{"IDX_NM": "코스피 200", "CLSPRC_IDX": "1"}]}, ensure_ascii=False)
    rows = [
        (1, D, "stock", 500, "<html>made-up error page</html>", T),
        (2, D, "stock", None, None, T),
        (3, D, "stock", 200, "<html>", T),
        (4, D, "stock", 200, "{}", T),
        (5, D, "stock", 200, '{"OutBlock_1": []}', T),
        (6, D, "stock", 200, STOCK_OK[:40], T),
        (7, D, "stock", 200, bad_close, T),
        (8, D, "stock", 200, stock_body([("000010", "1", "1", "1", "", "1", "1")]), T),
        (9, D, "index", 200, no_benchmark, T),
        (10, D, "bonds", 200, STOCK_OK, T),
        (11, D, "stock", 200, empty_code, T),
        (12, D, "holiday", 200, holiday_body(["2024-1-5", "2024-02-30"]), T),
        (13, D, "stock", 200, "[1, 2]", T),
        (14, D, "stock", 200, STOCK_OK, T),
        (14, D, "stock", 200, STOCK_OK, T),
    ]
    got = {r["fetch_id"]: r["reason"] for r in validate_responses(landing(spark, rows)).collect()}
    assert got == {
        1: "status", 2: "status", 3: "not_json", 4: "no_records", 5: "no_records", 6: "not_json", 7: "bad_value",
        8: "bad_value", 9: "no_records", 10: "dataset", 11: "bad_value", 12: "bad_value", 13: "not_json", 14: None,
    }
    # invalid responses give no bars at all, and an exact duplicate row counts once
    assert decode_stock(landing(spark, rows)).count() == 1


def test_holidays_union_and_unpadded_dates(spark):
    rows = [
        (1, dt.date(2024, 1, 2), "holiday", 200, holiday_body(["2024-01-01", "2024-2-9"]), T),
        (2, dt.date(2024, 6, 1), "holiday", 200, holiday_body(["2024-02-09", "2024-02-12"]), T),
        (3, dt.date(2024, 6, 1), "holiday", 503, holiday_body(["2024-03-01"]), T),
    ]
    got = sorted(r["holiday"] for r in decode_holidays(landing(spark, rows)).collect())
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 2, 9), dt.date(2024, 2, 12)]


def test_malformed_bodies(spark):
    """Made-up bodies: text after the object, and arrays that hold more than records."""
    good = json.dumps({"output": [{"IDX_NM": "코스피", **dict.fromkeys(("OPNPRC_IDX", "HGPRC_IDX", "LWPRC_IDX", "CLSPRC_IDX", "ACC_TRDVOL", "ACC_TRDVAL"), "1.5")}]})
    bodies = [
        ("index", good, None),
        ("index", good + " tail", "not_json"),
        ("index", good + good, "not_json"),
        ("index", good + "," + good, "not_json"),
        ("index", good.replace("[{", '["x", {'), None),
        ("stock", '{"OutBlock_1": ["x"]}', "bad_value"),
        ("stock", '{"OutBlock_1": "x"}', "no_records"),
        ("holiday", '{"block1": [5, {"calnd_dd_dy": "2024-01-01"}]}', "bad_value"),
        ("holiday", "[]", "not_json"),
        ("holiday", "", "not_json"),
    ]
    rows = landing(spark, [(i, D, dataset, 200, body, "2024-01-02T20:00:00") for i, (dataset, body, _) in enumerate(bodies)])
    assert {r.fetch_id: r.reason for r in validate_responses(rows).collect()} == {i: reason for i, (*_, reason) in enumerate(bodies)}
    assert sorted((r.fetch_id, r.pos, r.close) for r in decode_index(rows).collect()) == [(0, 0, 1.5), (4, 1, 1.5)]
