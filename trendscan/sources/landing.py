"""Validation and decoding of landed exchange responses.

Every response is parsed once with the declared envelope (all fields as
text, unknown fields ignored) and judged on its own row, so validation and
decoding run map-side with no shuffle of the large bodies. Exact duplicate
rows (at-least-once delivery repeats a ``fetch_id``) are removed afterwards
on the compact decoded rows.

Checks, in order; ``reason`` names the first failure:

1. ``dataset``    -- not ``stock``, ``index`` or ``holiday``;
2. ``status``     -- not HTTP 200, or no status (timeout);
3. ``not_json``   -- no body, or the body is not a JSON object;
4. ``no_records`` -- the dataset's record array is missing, not an array or
   empty; for ``index``, no record is named exactly like the benchmark;
5. ``bad_value``  -- a kept record lacks a used field or holds a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendscan.functions.dates import parse_ymd
from trendscan.functions.numeric import feed_number, is_feed_number
from trendscan.sources.schemas import (
    BENCHMARK_CODE,
    BENCHMARK_NAME,
    DATASETS,
    ENVELOPE_SCHEMA,
    HOLIDAY_DATE_FIELD,
    INDEX_NAME_FIELD,
    INDEX_PRICE_FIELDS,
    PRICE_FIELDS,
    RECORD_KEYS,
    STOCK_CODE_FIELD,
    STOCK_PRICE_FIELDS,
)

VERDICT_COLUMNS = ["fetch_id", "dt", "dataset", "fetched_at", "valid", "reason"]
QUARANTINE_COLUMNS = ["fetch_id", "dt", "dataset", "status", "reason", "fetched_at", "body"]


def _records(dataset: str) -> Column:
    return F.col(f"_env.{RECORD_KEYS[dataset]}")


def _kept_index_records(name: str) -> Column:
    return F.filter(_records("index"), lambda r: r[INDEX_NAME_FIELD] == F.lit(name))


def _stock_record_ok(r: Column) -> Column:
    code = r[STOCK_CODE_FIELD]
    ok = code.isNotNull() & (F.length(code) > 0)
    for f in STOCK_PRICE_FIELDS:
        ok = ok & is_feed_number(r[f])
    return ok


def _index_record_ok(r: Column) -> Column:
    ok = F.lit(True)
    for f in INDEX_PRICE_FIELDS:
        ok = ok & is_feed_number(r[f])
    return ok


def _holiday_record_ok(r: Column) -> Column:
    return parse_ymd(r[HOLIDAY_DATE_FIELD]).isNotNull()


def _non_empty(arr: Column) -> Column:
    return F.coalesce(F.size(arr) > 0, F.lit(False))


def _all_ok(arr: Column, check) -> Column:
    return F.coalesce(F.forall(arr, check), F.lit(False))


def _parsed(landing: DataFrame) -> DataFrame:
    """Adds ``_env``, the parsed body, or null unless the body is one JSON object.

    The parser ignores what follows a value and gives up an array that holds
    anything but records. So the body is read as the only element of an array,
    where other text can't follow it, and a record array that was given up is
    read again element by element; what isn't a record has only null fields."""
    alone = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(ENVELOPE_SCHEMA))
    parsed = landing.withColumn("_alone", alone).withColumn("_env", F.when(F.size("_alone") == 1, F.col("_alone")[0])).drop("_alone")
    elements = F.from_json("body", T.StructType([T.StructField(f.name, T.ArrayType(T.StringType())) for f in ENVELOPE_SCHEMA.fields]))

    def records(dataset: str) -> Column:
        key = RECORD_KEYS[dataset]
        record = ENVELOPE_SCHEMA[key].dataType.elementType
        given_up = (F.col("dataset") == dataset) & _records(dataset).isNull()
        return F.when(given_up, F.transform(elements[key], lambda e: F.from_json(e, record))).otherwise(_records(dataset)).alias(key)

    return parsed.withColumn("_env", F.when(F.col("_env").isNotNull(), F.struct(*(records(d) for d in RECORD_KEYS))))


def parse_responses(landing: DataFrame, benchmark_name: str = BENCHMARK_NAME) -> DataFrame:
    """Adds ``_env`` (the parsed body), ``valid`` and ``reason`` to each
    landing row."""
    parsed = _parsed(landing)
    ds = F.col("dataset")
    has_records = (
        F.when(ds == "stock", _non_empty(_records("stock")))
        .when(ds == "index", _non_empty(_kept_index_records(benchmark_name)))
        .otherwise(_non_empty(_records("holiday")))
    )
    values_ok = (
        F.when(ds == "stock", _all_ok(_records("stock"), _stock_record_ok))
        .when(ds == "index", _all_ok(_kept_index_records(benchmark_name), _index_record_ok))
        .otherwise(_all_ok(_records("holiday"), _holiday_record_ok))
    )
    reason = (
        F.when(~F.coalesce(ds.isin(*DATASETS), F.lit(False)), F.lit("dataset"))
        .when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("status"))
        .when(F.col("_env").isNull(), F.lit("not_json"))
        .when(~has_records, F.lit("no_records"))
        .when(~values_ok, F.lit("bad_value"))
    )
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_responses(landing: DataFrame, benchmark_name: str = BENCHMARK_NAME) -> DataFrame:
    """One verdict per distinct landed response: ``(fetch_id, dt, dataset,
    fetched_at, valid, reason)``. Judged map-side; duplicates are dropped on
    the compact verdict rows."""
    verdicts = parse_responses(landing, benchmark_name).select(*VERDICT_COLUMNS)
    return verdicts.dropDuplicates(["fetch_id"])


def _undated() -> Column:
    """A price response without a date belongs to no day. A holiday calendar
    only stands for its year, which its records name too."""
    return F.col("dt").isNull() & (F.col("dataset") != "holiday")


def _typed(record: Column, pos: Column, code: Column, fields: list[str]) -> Column:
    prices = [feed_number(record[f]).alias(out) for f, out in zip(fields, PRICE_FIELDS)]
    return F.struct(pos.cast("int").alias("pos"), code.alias("code"), *prices)


def decoded_responses(
    landing: DataFrame, benchmark_name: str = BENCHMARK_NAME, benchmark_code: str = BENCHMARK_CODE
) -> DataFrame:
    """Each landing row parsed once: the verdict columns plus ``bars``, the
    typed records of a valid price response (``pos``, ``code`` and the six
    prices). Stock responses keep every record; index responses keep the
    benchmark's own records, stored under ``benchmark_code``. Other rows
    get null ``bars``. Only invalid responses keep their ``body``, for the
    quarantine, so whatever is cached or shuffled afterwards is compact."""
    parsed = parse_responses(landing, benchmark_name)
    ds = F.col("dataset")
    stock = F.transform(
        _records("stock"), lambda r, i: _typed(r, i, r[STOCK_CODE_FIELD], STOCK_PRICE_FIELDS)
    )
    index = F.filter(
        F.transform(
            _records("index"),
            lambda r, i: F.struct(r[INDEX_NAME_FIELD].alias("_name"), _typed(r, i, F.lit(benchmark_code), INDEX_PRICE_FIELDS).alias("_bar")),
        ),
        lambda e: e["_name"] == F.lit(benchmark_name),
    )
    bars = F.when(F.col("valid") & (ds == "stock"), stock).when(
        F.col("valid") & (ds == "index"), F.transform(index, lambda e: e["_bar"])
    )
    return parsed.select(*VERDICT_COLUMNS, "status", F.when(~F.col("valid") | _undated(), F.col("body")).alias("body"), bars.alias("bars"))


def invalid_responses(decoded: DataFrame) -> DataFrame:
    """The responses of :func:`decoded_responses` that failed a check or name
    no date, as landed and with the reason; exact duplicates once."""
    aside = decoded.where(~F.col("valid") | _undated()).withColumn("reason", F.coalesce("reason", F.lit("no_date")))
    return aside.select(*QUARANTINE_COLUMNS).dropDuplicates(["fetch_id"])


def explode_bars(decoded: DataFrame, dataset: str) -> DataFrame:
    """``(fetch_id, fetched_at, dt, pos, code, prices...)`` of one dataset's
    valid responses with a date; ``bars`` is null for invalid ones.

    ``explode_outer`` and a null check after it keep the parse in one
    projection: with a plain ``explode`` the optimizer infers a non-empty
    filter on ``bars`` and pushes it below the projection, which makes every
    body parse again inside that filter."""
    rows = decoded.where((F.col("dataset") == dataset) & F.col("dt").isNotNull())
    exploded = rows.select("fetch_id", "fetched_at", "dt", F.explode_outer("bars").alias("_b"))
    return exploded.where(F.col("_b").isNotNull()).select("fetch_id", "fetched_at", "dt", "_b.*")


def decode_stock(landing: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed bar per record of every valid stock response: ``(fetch_id,
    fetched_at, dt, pos, code, open, high, low, close, volume,
    volume_valued)``; ``dt`` is the requested date and ``pos`` the record's
    0-based position. Repeated fetches each give their rows; only exact
    duplicate landing rows are collapsed (skipped with ``dedupe=False`` when
    a later keep-latest step makes them harmless)."""
    out = explode_bars(decoded_responses(landing.where(F.col("dataset") == "stock")), "stock")
    return out.dropDuplicates(["fetch_id", "pos"]) if dedupe else out


def decode_index(
    landing: DataFrame, name: str = BENCHMARK_NAME, code: str = BENCHMARK_CODE, dedupe: bool = True
) -> DataFrame:
    """The benchmark's own record of every valid index response, stored
    under ``code``; records of other indexes are ignored whatever they hold."""
    out = explode_bars(decoded_responses(landing.where(F.col("dataset") == "index"), name, code), "index")
    return out.dropDuplicates(["fetch_id", "pos"]) if dedupe else out


def listed_holidays(landing: DataFrame) -> DataFrame:
    """``(holiday, since)``: every date that a valid holiday response lists,
    weekend dates included, and the day on which the first one arrived."""
    parsed = parse_responses(landing.where(F.col("dataset") == "holiday"))
    listed = parsed.select(F.to_date("fetched_at").alias("since"), F.explode_outer(F.when(F.col("valid"), _records("holiday"))).alias("_r"))
    days = listed.where(F.col("_r").isNotNull()).select(parse_ymd(F.col(f"_r.{HOLIDAY_DATE_FIELD}")).alias("holiday"), "since")
    return days.groupBy("holiday").agg(F.min("since").alias("since"))


def decode_holidays(landing: DataFrame) -> DataFrame:
    """``(holiday)``: the union of the dates listed by all valid holiday responses."""
    return listed_holidays(landing).select("holiday")
