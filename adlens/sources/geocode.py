"""Stored reverse-geocoding responses, parsed per row as variants.

Each body is parsed on its own with ``try_parse_json``; a malformed document
becomes NULL and affects no other row. Fields are read with
``try_variant_get`` so that an item of an unexpected type is skipped instead
of failing the whole array, as a typed ``from_json`` would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = ("malformed", "status", "no_regeocode", "no_pois")
_DUPLICATES = "spark.sql.variant.allowDuplicateKeys"
#: Text that is a decimal number. A cast alone would also take suffixes as in "1d".
_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _get(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, kind)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _text(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    item = _get(v, path, "variant")
    return F.when(F.schema_of_variant(item) == "STRING", F.variant_get(item, "$", "string"))


def _non_empty_object(v: Column, path: str) -> Column:
    m = _get(v, path, "map<string,variant>")
    return F.coalesce(F.size(m) > 0, F.lit(False))


def _status_ok(doc: Column) -> Column:
    """True for a number, or numeric text, whose whole part is not 0; ``true`` is no number."""
    s = _get(doc, "$.status", "double")
    boolean = F.schema_of_variant(_get(doc, "$.status", "variant")) == "BOOLEAN"
    text = _text(doc, "$.status")
    finite = ~F.isnan(s) & (F.abs(s) < F.lit(float("inf")))
    return F.coalesce(~boolean & (text.isNull() | text.rlike(_NUMBER)) & finite & (F.abs(s) >= 1), F.lit(False))


def _whole_document(body: Column) -> Column:
    """The body as a variant when it is exactly one JSON value, else NULL.

    The parser stops after the first value, so the body must be all there is inside an array and
    inside an object. Text that closes one of them early leaves the other one open.
    """
    items = _get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.when((F.size(items) == 1) & member.isNotNull(), F.get(items, F.lit(0)))


def parse_responses(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``reason`` (NULL when valid), ``pois`` and ``areas`` to each response.

    ``pois`` holds the items of ``regeocode.pois`` that are objects, as
    ``struct<businessarea string, type string>`` with each field NULL unless
    it is text. ``areas`` lists the text names of the objects in
    ``regeocode.addressComponent.businessAreas``; it is empty unless the
    status is a non-zero number and both enclosing objects have keys.
    """
    # An object that repeats a key is still complete; the last value counts. Spark reads this setting when
    # it takes the expression in, so the caller's own comes back at once.
    conf = responses.sparkSession.conf
    before = conf.get(_DUPLICATES)
    conf.set(_DUPLICATES, "true")
    try:
        parsed = responses.withColumn("_doc", _whole_document(F.col(body_col)))
    finally:
        conf.set(_DUPLICATES, before)
    is_obj = _is_object(F.col("_doc"))
    status_ok = _status_ok(F.col("_doc"))
    regeo_ok = _non_empty_object(F.col("_doc"), "$.regeocode")
    raw_pois = _get(F.col("_doc"), "$.regeocode.pois", "array<variant>")
    pois_ok = F.coalesce(F.size(raw_pois) > 0, F.lit(False))
    reason = (
        F.when(~is_obj, F.lit("malformed"))
        .when(~status_ok, F.lit("status"))
        .when(~regeo_ok, F.lit("no_regeocode"))
        .when(~pois_ok, F.lit("no_pois"))
    )
    pois = F.transform(
        F.filter(F.coalesce(raw_pois, F.array().cast("array<variant>")), _is_object),
        lambda x: F.struct(_text(x, "$.businessarea").alias("businessarea"), _text(x, "$.type").alias("type")),
    )
    raw_areas = _get(F.col("_doc"), "$.regeocode.addressComponent.businessAreas", "array<variant>")
    area_ok = is_obj & status_ok & regeo_ok & _non_empty_object(F.col("_doc"), "$.regeocode.addressComponent")
    names = F.transform(F.filter(F.coalesce(raw_areas, F.array().cast("array<variant>")), _is_object), lambda x: _text(x, "$.name"))
    areas = F.when(area_ok, F.filter(names, lambda n: n.isNotNull())).otherwise(F.array().cast("array<string>"))
    return (
        parsed.withColumn("reason", reason)
        .withColumn("pois", pois)
        .withColumn("areas", areas)
        .drop("_doc")
    )
