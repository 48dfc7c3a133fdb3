"""JSON decoding that keeps the JSON kind of every value.

Request inputs are JSON lists of tagged values.  Spark's ``from_json`` with a
``variant`` field keeps the parsed value (NaN and Infinity included) and
``schema_of_variant`` names its kind, while a parallel ``string`` field keeps
the number's text, which tells ``1`` from ``1.0`` and a 20-digit integer from
a decimal.  Everything stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One request input: its wire tag, its value and the optional file location keys.
INPUT_ELEMENTS = (
    "array<struct<type:string,value:variant,file_name:string,file_path:string,file_url:string>>"
)
# The same list with each value kept as text (strings unquoted, numbers as written).
INPUT_VALUE_TEXTS = "array<struct<value:string>>"
# Any JSON list, element by element, as raw text.
RAW_LIST = "array<string>"

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# Every element of a JSON list with its kind kept.
VALUE_LIST = "array<variant>"


def list_elements(text: Column, schema: str, per_element: Callable[[Column], Column]) -> Column:
    """The elements of a JSON list as structs of ``schema``; null when the text is not a JSON list.

    Spark gives up the whole list when one element is a number, text or list,
    so only such lists are read again, element by element: ``per_element``
    builds the struct from an element's variant.  JSON null gives a null struct.
    """
    whole, values = F.from_json(text, schema), F.from_json(text, VALUE_LIST)
    return F.when(looks_like_list(text), F.coalesce(whole, F.transform(values, per_element)))


def looks_like_list(text: Column) -> Column:
    """True when the text starts, after white space, with '['."""
    return F.coalesce(text.rlike(r"^\s*\["), F.lit(False))


def json_kind(value: Column, text: Column | None = None) -> Column:
    """The JSON kind of a variant value.

    Returns ``absent`` (SQL NULL), ``null``, ``integer`` (fits 64 bits),
    ``bigint`` (an integer beyond 64 bits), ``number``, ``string``,
    ``boolean``, ``object`` or ``array``.  ``text`` is the value's JSON text
    when known; without it a scale-0 decimal of 19 or more digits counts as an
    integer beyond 64 bits.
    """
    sch = F.schema_of_variant(value)
    is_dec = sch.startswith("DECIMAL")
    if text is not None:
        integral = F.coalesce(text.rlike(r"^-?[0-9]+$"), F.lit(False))
    else:
        precision = F.regexp_extract(sch, r"^DECIMAL\((\d+),0\)$", 1)
        integral = (precision != "") & (precision.try_cast("int") >= 19)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(sch == "VOID", F.lit("null"))
        .when(sch.isin(*INTEGER_TYPES), F.lit("integer"))
        .when((is_dec | sch.isin("DOUBLE", "FLOAT")) & integral, F.lit("bigint"))
        .when(is_dec | sch.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .when(sch.startswith("OBJECT"), F.lit("object"))
        .when(sch.startswith("ARRAY"), F.lit("array"))
    )


def public_kind(kind: Column) -> Column:
    """Collapse internal kinds to JSON kinds: integers of any size are 'integer'."""
    return (
        F.when(kind == "bigint", F.lit("integer"))
        .when(kind.isin("absent", "null"), F.lit(None).cast("string"))
        .otherwise(kind)
    )


def wire_tag(kind: Column) -> Column:
    """The wire tag a value of this kind would carry."""
    return (
        F.when(kind.isin("absent", "null"), F.lit("none"))
        .when(kind.isin("integer", "bigint"), F.lit("integer"))
        .when(kind == "number", F.lit("fp"))
        .when(kind == "object", F.lit("dictionary"))
        .otherwise(kind)
    )


def as_object(value: Column) -> Column:
    """A JSON object variant as map<string, variant> (null for other kinds)."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column) -> Column:
    """A JSON array variant as array<variant> (null for other kinds)."""
    return F.try_variant_get(value, "$", "array<variant>")


def object_texts(text: Column) -> Column:
    """A JSON object's members as map<string, string> of raw texts."""
    return F.from_json(text, "map<string,string>")


def json_integer(text: Column, key: str) -> Column:
    """The value at top-level ``key`` of a JSON object when it is a JSON integer in 64 bits."""
    v = F.try_variant_get(F.try_parse_json(text), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(v).isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def plain_number_text(d: Column) -> Column:
    """Shortest decimal text of a double without exponent, keeping '.0' when integral."""
    s = d.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    neg = mant.startswith("-")
    m = F.regexp_replace(mant, "^-", "")
    digits = F.regexp_replace(m, r"\.", "")
    point = F.instr(m, ".") - 1
    pos = point + exp
    n = F.length(digits)
    expanded = (
        F.when(pos <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -pos), digits))
        .when(pos >= n, F.concat(digits, F.repeat(F.lit("0"), pos - n), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), pos), F.lit("."), F.substr(digits, pos + 1)))
    )
    trimmed = F.regexp_replace(expanded, r"(\.\d*?[0-9])0+$", "$1")
    signed = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), trimmed)
    return F.when(~s.contains("E"), s).otherwise(signed)
