"""Declared schemas for the stored tables, landed responses and the JSON
envelopes of the exchange's data service. Every input is read with one of
these, never inferred, so codes such as ``005930`` stay text."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_FIELDS = ["open", "high", "low", "close", "volume", "volume_valued"]

BARS_SCHEMA = T.StructType(
    [T.StructField("dt", T.DateType()), T.StructField("code", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS]
)
BAR_COLUMNS = [f.name for f in BARS_SCHEMA.fields]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("dt", T.DateType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Feed field names for the stock response, in the order of PRICE_FIELDS.
STOCK_CODE_FIELD = "ISU_SRT_CD"
STOCK_MARKET_FIELD = "MKT_NM"
STOCK_PRICE_FIELDS = ["TDD_OPNPRC", "TDD_HGPRC", "TDD_LWPRC", "TDD_CLSPRC", "ACC_TRDVOL", "ACC_TRDVAL"]

# Feed field names for the index response, in the order of PRICE_FIELDS.
INDEX_NAME_FIELD = "IDX_NM"
INDEX_PRICE_FIELDS = ["OPNPRC_IDX", "HGPRC_IDX", "LWPRC_IDX", "CLSPRC_IDX", "ACC_TRDVOL", "ACC_TRDVAL"]

# Holiday calendar field: the holiday as year-month-day text.
HOLIDAY_DATE_FIELD = "calnd_dd_dy"

# Record array key of each dataset's response body.
RECORD_KEYS = {"stock": "OutBlock_1", "index": "output", "holiday": "block1"}
DATASETS = list(RECORD_KEYS)


def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


STOCK_RECORD = _text_struct([STOCK_CODE_FIELD, STOCK_MARKET_FIELD] + STOCK_PRICE_FIELDS)
INDEX_RECORD = _text_struct([INDEX_NAME_FIELD] + INDEX_PRICE_FIELDS)
HOLIDAY_RECORD = _text_struct([HOLIDAY_DATE_FIELD])

# One envelope for all three datasets, so each body is parsed once whatever
# its dataset; fields not listed here are ignored by the parser.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(RECORD_KEYS["stock"], T.ArrayType(STOCK_RECORD)),
        T.StructField(RECORD_KEYS["index"], T.ArrayType(INDEX_RECORD)),
        T.StructField(RECORD_KEYS["holiday"], T.ArrayType(HOLIDAY_RECORD)),
    ]
)

# The benchmark the loader keeps current: the index record named exactly
# "코스피" (KOSPI) is stored under the code "kospi".
BENCHMARK_NAME = "코스피"
BENCHMARK_CODE = "kospi"
