"""Column helpers over semi-structured JSON held as Spark variants.

Change events arrive as schemaless JSON. Parsing them into ``VARIANT`` keeps the
three cases a record can be in apart -- a key that is absent (SQL NULL), a key
holding JSON ``null`` (a variant null) and a key holding a value -- and lets every
field be read with a type of our choosing without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path(name: str) -> str:
    """JSONPath for one top-level key, quoted so that any key text is allowed."""
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def get(v: Column, name: str) -> Column:
    """The variant under ``name``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, path(name), "variant")


def members(v: Column, types: dict[str, str]) -> Column:
    """The members of a JSON object named in ``types`` as one struct, absent ones NULL; SQL NULL for other values.

    One pass over the object. Looked up one by one, each absent member costs more than reading a present one.
    """
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'`{name}`: {t}' for name, t in types.items())}>")


def get_as(v: Column, name: str, type_name: str) -> Column:
    return F.try_variant_get(v, path(name), type_name)


def as_type(v: Column, type_name: str) -> Column:
    return F.try_variant_get(v, "$", type_name)


def is_present(v: Column) -> Column:
    """True when the key exists, even if it holds JSON null."""
    return v.isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_nullish(v: Column) -> Column:
    """Absent or JSON null: what a dict ``get`` would return as ``None``."""
    return v.isNull() | F.is_variant_null(v)


def _object_probe(v: Column) -> Column:
    """True when the variant holds a JSON object.

    Casting to a one-field struct of variant succeeds for any object without
    walking its contents, which makes it the cheap test for large values that
    are usually objects (envelopes, row images). On other values the failed cast
    is slower, so small values are typed with :func:`kind` instead.
    """
    return F.try_variant_get(v, "$", "struct<zz:variant>").isNotNull()


def kind(v: Column) -> Column:
    """Coarse JSON type of a small variant: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN or NULL.

    SQL NULL when the value is absent. Reads the value's schema, which is cheap
    for scalars and small objects; use :func:`is_object` on large documents.
    """
    names = {"STRIN": "STRING", "VOID": "NULL", "BOOLE": "BOOLEAN", "OBJEC": "OBJECT", "ARRAY": "ARRAY"}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    # The schema is looked up, not compared with each name: every comparison would derive it again.
    return F.when(v.isNotNull(), F.coalesce(F.element_at(known, F.substring(F.schema_of_variant(v), 1, 5)), F.lit("NUMBER")))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (cheap for large objects)."""
    return F.coalesce(_object_probe(v), F.lit(False))


def text(v: Column) -> Column:
    """A value as text: strings as they are, other JSON as its JSON text; NULL for null."""
    return as_type(v, "string")


def is_truthy(v: Column) -> Column:
    """JSON truthiness as a dynamic language sees it: not null, "", 0, false, [] or {}."""
    k, t = kind(v), text(v)
    # Few values read like an empty or zero one. Only those have their type looked at.
    unclear = t.rlike(r"^(-?0|false$|\{\}$|\[\]$|$)")
    filled = ((k == "STRING") & (t != "")) | ((k == "NUMBER") & F.coalesce(as_type(v, "double") != 0.0, F.lit(True)))
    return F.when(t.isNull(), F.lit(False)).when(unclear, filled).otherwise(F.lit(True))


def whole_number(v: Column, type_name: str = "bigint") -> Column:
    """Reads a value the way ``int()`` would: 2.7 gives 2, true gives 1, "12" gives 12.

    NULL when the value is absent, null, unreadable (``"n/a"``, ``"2.7"``) or out of
    range for ``type_name``.
    """
    return F.when(~F.is_variant_null(v), as_type(v, type_name))


def parse_json_text(s: Column) -> Column:
    return F.try_parse_json(s)


def parse_whole(s: Column) -> Column:
    """Parses text that is one JSON value and nothing else; NULL otherwise.

    The parser stops after the first value, so the text is read as the first item of a list whose
    last item must follow it.
    """
    items = F.try_parse_json(F.concat(F.lit("["), s, F.lit(', "end"]')))
    alone = (F.try_variant_get(items, "$[1]", "string") == "end") & F.try_variant_get(items, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(items, "$[0]", "variant"))
