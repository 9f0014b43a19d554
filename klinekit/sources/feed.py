"""Decoding landed feed pages into typed candles and rejects.

A feed page is one reply of the exchange: a JSON array of 12-field arrays in
feed column order. Pages are decoded with ``from_json`` into the raw JSON text
of each element, ``posexplode`` numbers the elements, and each element is
parsed and validated with built-in expressions only. Elements that cannot
become candles, and payloads that are not JSON arrays, go to a rejects table
with a reason instead of failing the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klinekit import schema as S

# A decimal field: plain notation, at most 8 fractional digits.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# The values of a compact JSON array as written, quotes included. Nested values
# come in pieces, but only the last field may hold one.
_JSON_VALUES = r'"(?:[^"\\]|\\.)*+"|[^,\[\]"]+'


# What nearly all candles look like: such numbers fit their types and need no further check.
PLAIN_INTEGER = "(?:0|-?[1-9][0-9]{0,17})"
PLAIN_DECIMAL = r"[0-9]{1,20}(?:\.[0-9]{0,8})?"
_PLAIN_ELEMENT = r"^\[" + ",".join(
    PLAIN_INTEGER if name in S.INTEGER_COLUMNS else f'"{PLAIN_DECIMAL}"' for name in S.FEED_COLUMNS[:-1]) + r',"[0-9A-Za-z.]*"\]\z'


def typed_fields(fields: Column) -> dict[str, Column]:
    """The fields of an element by name, each with its type; null where it has no such value."""
    return {name: F.get(fields, i).try_cast(S.CANDLE[name].dataType) for i, name in enumerate(S.FEED_COLUMNS)}


def field_problem(fields: Column, written: Column | None = None) -> Column:
    """What is wrong with the first bad field of an element; null if all are good.

    Times and counts must be JSON numbers, prices and volumes JSON strings.
    ``written`` has the JSON of the fields; without it, quotes don't matter. All
    fields go through one expression: a check for each would be more code than
    Spark compiles.
    """
    names = S.FEED_COLUMNS[:-1]
    decimals = F.array(*(F.lit(name in S.DECIMAL_COLUMNS) for name in names))
    reasons = F.array(*(F.lit(f"{name} is not " + (
        "a decimal with at most 8 fractional digits that fits" if name in S.DECIMAL_COLUMNS else "an integer")) for name in names))

    def good(text: Column, i: Column) -> Column:
        decimal = F.get(decimals, i)
        fits = F.when(decimal, text.rlike(_DECIMAL_TEXT) & text.try_cast(S.PRICE).isNotNull()).otherwise(
            text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull())
        quoted = decimal if written is None else F.coalesce(F.get(written, i).startswith('"'), F.lit(False))
        return text.isNotNull() & (quoted == decimal) & fits

    first_bad = F.array_position(F.transform(F.slice(fields, 1, len(names)), good), F.lit(False))
    return F.get(reasons, (first_bad - 1).cast("int"))


def parse_elements(pages: DataFrame) -> DataFrame:
    """One row per payload element, or per unparsable payload, with its verdict.

    Columns: the page's ``symbol``, ``page_id``, ``start_time``,
    ``request_limit``, ``fetched_at``; ``pos`` (null for a payload that is not a
    JSON array), ``raw`` (element or payload text), the 12 typed candle fields
    and ``reason`` (null for a valid element). Duplicate landings of a page
    are not removed here.

    Pages are dealt anew before they are decoded: they are few and long, so one
    file of them would keep a single task busy.
    """
    page = ["symbol", "page_id", "start_time", "request_limit", "fetched_at"]
    part = lambda pos, raw, plain: F.struct(pos.alias("pos"), raw.alias("raw"), plain.alias("_plain"))
    elements = F.transform(F.from_json("payload", "array<string>"), lambda raw, i: part(i, raw, F.coalesce(raw.rlike(_PLAIN_ELEMENT), F.lit(False))))
    whole = F.array(part(F.lit(None).cast("int"), F.col("payload"), F.lit(False)))
    elements = pages.select(*page, "payload").repartition("page_id", "fetched_at").select(*page, F.inline(F.coalesce(elements, whole)))

    # An element is split once: filters on its fields can't move below inline() and split it again for each check.
    split = F.struct(
        F.when(F.col("_plain"), F.split(F.translate("raw", '[]"', ""), ",")).otherwise(F.from_json("raw", "array<string>")).alias("_fields"),
        F.when(~F.col("_plain"), F.regexp_extract_all("raw", F.lit(_JSON_VALUES), 0)).alias("_written"))
    elements = elements.select("*", F.inline(F.array(split)))
    fields = F.col("_fields")
    reason = (
        F.when(F.col("_plain"), F.lit(None))
        .when(F.col("pos").isNull(), F.lit("payload is not a JSON array"))
        .when(fields.isNull(), F.lit("element is not an array"))
        .when(F.size(fields) != len(S.FEED_COLUMNS), F.concat(F.lit("expected 12 fields, got "), F.size(fields).cast("string")))
        .otherwise(field_problem(fields, F.col("_written")))
    )
    return elements.select(*page, "pos", "raw", *(value.alias(name) for name, value in typed_fields(fields).items()), reason.alias("reason"))


def finished_candles(elements: DataFrame) -> DataFrame:
    """Valid, finished elements (``close_time < fetched_at``) as decoded candle rows,
    keeping the page's ``start_time`` and ``request_limit`` for range clipping."""
    return elements.where(F.col("reason").isNull() & (F.col("close_time") < F.col("fetched_at"))).select(
        *S.DECODED.fieldNames(), "start_time", "request_limit"
    )


def rejects(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("reason").isNotNull()).select(*S.REJECTS.fieldNames())


def decode_feed_pages(pages: DataFrame) -> DataFrame:
    """Typed, finished one-minute candles, one per valid payload element.

    A page landed twice counts once. Unfinished valid elements are dropped
    without a reject; the same minute from several pages gives several rows.
    """
    return finished_candles(parse_elements(pages)).dropDuplicates(["page_id", "pos"]).select(*S.DECODED.fieldNames())


def feed_rejects(pages: DataFrame) -> DataFrame:
    """Unparsable payloads (``pos`` null, ``raw`` the payload) and invalid elements."""
    return rejects(parse_elements(pages)).dropDuplicates(["page_id", "pos"])


def page_summary(pages: DataFrame) -> DataFrame:
    """Per non-empty JSON-array page: element count and the open times of its first
    and last element (null when that field is not an integer)."""
    parsed = pages.dropDuplicates(["page_id"]).select(
        "symbol", "page_id", F.from_json("payload", "array<string>").alias("_e")
    ).where(F.size("_e") > 0)

    def open_time_of(element: Column) -> Column:
        text = F.get(F.from_json(element, "array<string>"), 0)
        return F.when(text.rlike(_INTEGER_TEXT) & ~element.startswith('["'), text.try_cast("bigint"))

    return parsed.select(
        "symbol", "page_id", F.size("_e").cast("bigint").alias("n_rows"),
        open_time_of(F.get("_e", 0)).alias("first_open_time"),
        open_time_of(F.element_at("_e", -1)).alias("last_open_time"),
    )
