"""Decode the multiplexed record stream into typed entity rows.

Every payload is parsed once, against the union of all entity fields, and
each entity is then a filter on the parsed ``record_type`` plus a projection.
Broken JSON, non-object payloads and unknown tags yield no entity row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions import finite

_DOUBLE_FIELDS = sorted(
    {n for fields in schemas.ENTITY_FIELDS.values() for n, t in fields if isinstance(t, T.DoubleType)}
)
_TEXT_FIELDS = sorted({n for fields in schemas.ENTITY_FIELDS.values() for n, t in fields if isinstance(t, T.StringType)})
# String fields with a bare JSON number, outside of other strings.
_NUMBER_IN_TEXT = (
    r'(?<!\\)("(?:' + "|".join(_TEXT_FIELDS) + r')"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
)

# A line that is a decimal number, as the parser writes it.
_DECIMAL_LINE = r"(?m)^-?\d+\.\d+(?:E-?\d+)?$"


def payload_text(data: str = "data"):
    """Payload bytes as UTF-8 text."""
    return F.col(data).cast("string")


def json_object(text, fields: str):
    """``text`` parsed as exactly one JSON object with ``fields``; NULL for anything else.

    The parser by itself stops at the end of the first object.  The text is therefore read
    as the first element of an array that a marker object closes: with text after the
    object, or with several objects, the marker is not the second of two elements.
    """
    closed = F.concat(F.lit("["), text, F.lit(',{"_end":true}]'))
    parsed = F.from_json(closed, f"array<struct<{fields},_end:boolean>>", {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))["_end"], F.get(parsed, F.lit(0)))


def decode_records(records: DataFrame) -> DataFrame:
    """One row per stream record: position columns, ``record_type`` and every entity field.

    ``from_json`` keeps a field NULL when its JSON type does not fit (a number
    sent as a string, a fraction in an integer field) without dropping the
    rest of the record.  A decimal number in a text field loses its text (``7.10`` comes out as
    ``7.1``), so the few records with such a field are parsed again with the number quoted.
    A JSON string such as "NaN" would still read as a floating-point special value, so
    non-finite numbers become NULL too.
    """
    fields = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schemas.payload_schema())
    quoted = json_object(F.regexp_replace(payload_text(), _NUMBER_IN_TEXT, '$1"$2"'), fields)
    texts = F.concat_ws("\n", *[F.col(f"p.{n}") for n in _TEXT_FIELDS])
    parsed = records.select(
        "sequence_number", "data",
        F.col("arrival_ts").cast("timestamp_ntz").alias("arrival_ts"),
        json_object(payload_text(), fields).alias("p"),
    ).withColumn("p", F.when(texts.rlike(_DECIMAL_LINE), quoted).otherwise(F.col("p")))
    parsed = parsed.select("sequence_number", "arrival_ts", *[F.col(f"p.{n}") for n in schemas.payload_schema().fieldNames()])
    return parsed.select(
        *[finite(c).alias(c) if c in _DOUBLE_FIELDS else F.col(c) for c in parsed.columns]
    )


def entity_rows(decoded: DataFrame, entity: str) -> DataFrame:
    """Landed rows of one entity, every copy kept, in the entity's fixed schema."""
    cols = [f.name for f in schemas.entity_schema(entity).fields]
    return decoded.filter(F.col("record_type") == entity).select(*cols)


def entity(records: DataFrame, entity: str) -> DataFrame:
    """Decode ``records`` and keep one entity."""
    return entity_rows(decode_records(records), entity)


def latest_version(df: DataFrame, keys: list[str], order: tuple[str, ...] = ("arrival_ts", "sequence_number")) -> DataFrame:
    """One row per key: the version with the greatest ``order`` values.

    An aggregate rather than a window, so that each task first reduces its
    own rows (map-side) and a hot key never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*df.columns)


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """Collapse re-sent copies: one row per non-NULL ``key``, the latest arrival."""
    return latest_version(df.filter(F.col(key).isNotNull()), [key])


def record_type_audit(records: DataFrame) -> DataFrame:
    """Per ``record_type`` as sent: records, distinct payloads and whether the tag is known.

    The tag is parsed as a variant so that only a JSON string counts as a
    tag; a number or an object in that field, a non-object payload and
    broken JSON all group under NULL.  Distinct payloads are counted by
    their SHA-256 digest, so the distinct step shuffles 32 bytes per payload
    instead of the payload itself.
    """
    tag = json_object(payload_text(), "record_type:variant").getField("record_type")
    typed = records.select(
        F.when(F.schema_of_variant(tag) == "STRING", F.variant_get(tag, "$", "string")).alias("record_type"),
        F.unhex(F.sha2(F.col("data"), 256)).alias("digest"),
    )
    return typed.groupBy("record_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("digest").alias("distinct_payloads"),
    ).select(
        "record_type",
        F.coalesce(F.col("record_type").isin(*schemas.ENTITIES), F.lit(False)).alias("known"),
        "records",
        "distinct_payloads",
    )
