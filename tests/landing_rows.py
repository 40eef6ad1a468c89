"""Builders for landing rows. Every body here is made up for the tests."""

import datetime as dt
import json

from trendscan.sources.schemas import LANDING_SCHEMA

STOCK_FIELDS = ["TDD_OPNPRC", "TDD_HGPRC", "TDD_LWPRC", "TDD_CLSPRC", "ACC_TRDVOL", "ACC_TRDVAL"]


def stock_body(records):
    """records: (code, open, high, low, close, volume, value) as text."""
    out = [{"ISU_SRT_CD": c, "MKT_NM": "KOSPI", "ISU_ABBRV": "made-up name", **dict(zip(STOCK_FIELDS, v))} for c, *v in records]
    return json.dumps({"OutBlock_1": out}, ensure_ascii=False)


def holiday_body(days):
    return json.dumps({"block1": [{"calnd_dd_dy": d, "holdy_nm": "made-up"} for d in days]}, ensure_ascii=False)


def landing(spark, rows):
    """rows: (fetch_id, dt, dataset, status, body, fetched_at)."""
    fixed = [(f, d, ds, st, b, t if isinstance(t, dt.datetime) else dt.datetime.fromisoformat(t)) for f, d, ds, st, b, t in rows]
    return spark.createDataFrame(fixed, LANDING_SCHEMA)
