"""Typed access to JSON payload fields, entirely on the JVM.

Payloads are parsed once into a VARIANT with ``try_parse_json`` (malformed
text gives NULL).  A field's JSON type is read from ``schema_of_variant``,
so a number sent as a string ("135") can be told apart from the number 135,
which ``from_json`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# A plain decimal number written as text: optional sign, digits, optional
# fraction, optional surrounding spaces ("135", " -1.5 ", ".5").
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _path(key: str) -> str:
    if key.replace("_", "").isalnum():
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def parse_object(text: Column | str) -> Column:
    """The payload as a VARIANT when it is a JSON object, else NULL."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT<"), v)


def parse_filled_object(text: Column | str) -> Column:
    """The payload as a VARIANT when it is a JSON object with at least one key, else NULL."""
    v = parse_object(text)
    return F.when(F.schema_of_variant(v) != "OBJECT<>", v)


def parse_object_or_empty(text: Column | str) -> Column:
    """The payload as a VARIANT object; anything else becomes ``{}``."""
    return F.coalesce(parse_object(text), F.parse_json(F.lit("{}")))


def field_type(obj: Column, key: str) -> Column:
    """JSON type name of ``obj[key]`` (BIGINT, DECIMAL(p,s), DOUBLE, STRING, ...)."""
    return F.schema_of_variant(F.try_variant_get(obj, _path(key), "variant"))


def is_number(obj: Column, key: str) -> Column:
    return F.coalesce(field_type(obj, key).rlike(_NUMBER_TYPE), F.lit(False))


def number_field(obj: Column, key: str) -> Column:
    """``obj[key]`` as double when it is a JSON number, else NULL."""
    return F.when(is_number(obj, key), F.try_variant_get(obj, _path(key), "double"))


def whole_number_field(obj: Column, key: str, dtype: str = "int") -> Column:
    """``obj[key]`` when it is a JSON number with no fraction that fits ``dtype``, else NULL."""
    x = number_field(obj, key)
    return F.when(x % 1 == 0, x.try_cast(dtype))


def string_field(obj: Column, key: str) -> Column:
    """``obj[key]`` when it is a JSON string, else NULL."""
    return F.when(field_type(obj, key) == "STRING",
                  F.try_variant_get(obj, _path(key), "string"))


def numeric_text_field(obj: Column, key: str) -> Column:
    """A JSON number, or a string holding a plain decimal number, as double."""
    text = string_field(obj, key)
    return F.coalesce(
        number_field(obj, key),
        F.when(text.rlike(PLAIN_DECIMAL), F.trim(text).cast("double")),
    )


def has_key(obj: Column, key: str) -> Column:
    """True when the key is present, whatever its value (JSON null included)."""
    return F.coalesce(field_type(obj, key).isNotNull(), F.lit(False))


def has_value(obj: Column, key: str) -> Column:
    """True when the key is present with a non-null value."""
    t = field_type(obj, key)
    return F.coalesce(t.isNotNull() & (t != "VOID"), F.lit(False))


def try_object_field(obj: Column, key: str) -> Column:
    """``obj[key]`` as a VARIANT when it is a JSON object, else NULL."""
    sub = F.try_variant_get(obj, _path(key), "variant")
    return F.when(F.schema_of_variant(sub).startswith("OBJECT<"), sub)
