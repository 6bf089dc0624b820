"""Typed access into JSON text, kept inside the JVM.

Text is parsed once into a VARIANT; fields are then read by path with their JSON
type checked, so a number is never mistaken for a string, or a boolean for a
number.  All helpers return null instead of failing on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A numeric string: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
NUMERIC_TEXT = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Digits only, as accepted for integer fields sent as text.
DIGIT_TEXT = "^[+-]?[0-9]+$"

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def evaluate_once(df, *cols: Column):
    """Select ``cols``, computing each once per row behind a generator.

    Filters on the result stay above the generator instead of being pushed into
    the column expressions, where the optimizer would copy (and so re-run) an
    expensive expression such as a JSON parse for every reference.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def json_object(text: Column) -> Column:
    """The VARIANT of ``text`` when it is exactly one JSON object, else null.

    ``try_parse_json`` ignores what follows a complete value.  So the text is parsed as the first element of an
    array whose second is the text's own hash: only when both are there, and nothing else, is it one whole value.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))

    def whole(v: Column) -> Column:
        alone = (F.try_variant_get(v, "$[1]", "bigint") == mark) & node(v, "$[2]").isNull()
        return F.when(alone & is_object(node(v, "$[0]")), node(v, "$[0]"))

    return F.transform(F.array(pair), whole)[0]


def parsed_frames(frames, *keep: str):
    """Columns ``keep`` and the VARIANT ``_v`` of each frame's text; frames that come with ``_v`` aren't parsed again."""
    if "_v" in frames.columns:
        return frames.select(*keep, "_v")
    return evaluate_once(frames, *[F.col(k) for k in keep], json_object(F.col("frame")).alias("_v"))


def json_value(text: Column) -> Column:
    """The VARIANT of any complete JSON text, else null."""
    return F.try_parse_json(text)


def node(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b[0]``), or null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(n: Column) -> Column:
    """JSON type name of a VARIANT node: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, OBJECT<..>, ARRAY<..>, or VOID for JSON null; null when absent."""
    return F.schema_of_variant(n)


def is_number_type(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def as_string(n: Column) -> Column:
    """The node's text when it is a JSON string, else null."""
    return F.when(json_type(n) == "STRING", F.try_variant_get(n, "$", "string"))


def as_nonempty_string(n: Column) -> Column:
    s = as_string(n)
    return F.when(s != "", s)


def as_number(n: Column) -> Column:
    """A JSON number or numeric string as DOUBLE; anything else is null."""
    t = json_type(n)
    s = F.try_variant_get(n, "$", "string")
    return (F.when(is_number_type(t), F.try_variant_get(n, "$", "double"))
            .when((t == "STRING") & s.rlike(NUMERIC_TEXT), s.try_cast("double")))


def as_integer(n: Column) -> Column:
    """A whole JSON number or a digit string as BIGINT; anything else is null."""
    t = json_type(n)
    d = F.try_variant_get(n, "$", "double")
    s = F.try_variant_get(n, "$", "string")
    whole = d == F.floor(d)
    return (F.when(t == "BIGINT", F.try_variant_get(n, "$", "bigint"))
            .when(is_number_type(t) & whole, d.try_cast("bigint"))
            .when((t == "STRING") & s.rlike(DIGIT_TEXT), s.try_cast("bigint")))


def as_boolean(n: Column) -> Column:
    """A JSON true/false; anything else is null."""
    return F.when(json_type(n) == "BOOLEAN", F.try_variant_get(n, "$", "boolean"))


def is_object(n: Column) -> Column:
    return F.coalesce(json_type(n).startswith("OBJECT"), F.lit(False))


def is_array(n: Column) -> Column:
    return F.coalesce(json_type(n).startswith("ARRAY"), F.lit(False))


def is_null_or_absent(n: Column) -> Column:
    return n.isNull() | F.coalesce(F.is_variant_null(n), F.lit(False))


def compact_json(n: Column) -> Column:
    """Compact JSON text of a node; null for an absent node or a JSON null."""
    return F.when(~is_null_or_absent(n), F.to_json(n))


def has_key(text_obj: Column, key: str) -> Column:
    """True when a parsed JSON object has the top-level ``key`` (even if null)."""
    return F.coalesce(F.array_contains(F.json_object_keys(F.to_json(text_obj)), key),
                      F.lit(False))


# --------------------------------------------------------------------------- SQL text forms
#
# The same readers as SQL text, for building wide projections with one call per
# column (each Column operation above is a round trip to the JVM).

def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_node(v: str, path: str) -> str:
    return f"try_variant_get({v}, {_lit(path)}, 'variant')"


def sql_string(n: str) -> str:
    return f"(CASE WHEN schema_of_variant({n}) = 'STRING' THEN try_variant_get({n}, '$', 'string') END)"


def sql_nonempty_string(n: str) -> str:
    return f"nullif({sql_string(n)}, '')"


def sql_number(n: str) -> str:
    t = f"schema_of_variant({n})"
    s = f"try_variant_get({n}, '$', 'string')"
    kinds = ", ".join(f"'{k}'" for k in _NUMBER_TYPES)
    return (f"(CASE WHEN {t} IN ({kinds}) OR {t} LIKE 'DECIMAL%' THEN try_variant_get({n}, '$', 'double') "
            f"WHEN {t} = 'STRING' AND {s} RLIKE {_lit(NUMERIC_TEXT)} THEN try_cast({s} AS DOUBLE) END)")


def sql_integer(n: str) -> str:
    t = f"schema_of_variant({n})"
    d = f"try_variant_get({n}, '$', 'double')"
    s = f"try_variant_get({n}, '$', 'string')"
    kinds = ", ".join(f"'{k}'" for k in _NUMBER_TYPES)
    return (f"(CASE WHEN {t} = 'BIGINT' THEN try_variant_get({n}, '$', 'bigint') "
            f"WHEN ({t} IN ({kinds}) OR {t} LIKE 'DECIMAL%') AND {d} = floor({d}) THEN try_cast({d} AS BIGINT) "
            f"WHEN {t} = 'STRING' AND {s} RLIKE {_lit(DIGIT_TEXT)} THEN try_cast({s} AS BIGINT) END)")


def sql_boolean(n: str) -> str:
    return f"(CASE WHEN schema_of_variant({n}) = 'BOOLEAN' THEN try_variant_get({n}, '$', 'boolean') END)"


def sql_is_object(n: str) -> str:
    return f"coalesce(schema_of_variant({n}) LIKE 'OBJECT%', false)"


def sql_is_array(n: str) -> str:
    return f"coalesce(schema_of_variant({n}) LIKE 'ARRAY%', false)"


def sql_is_null_or_absent(n: str) -> str:
    return f"({n} IS NULL OR coalesce(is_variant_null({n}), false))"


def sql_object(n: str) -> str:
    """A nested value kept as VARIANT; JSON null becomes SQL null."""
    return f"(CASE WHEN NOT {sql_is_null_or_absent(n)} THEN {n} END)"


def sql_array(n: str) -> str:
    """An array of VARIANT elements; anything else is null."""
    return f"(CASE WHEN {sql_is_array(n)} THEN try_variant_get({n}, '$', 'array<variant>') END)"
