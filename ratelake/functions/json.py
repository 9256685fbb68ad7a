"""JSON helpers as Spark SQL expressions over the ``variant`` type.

A line of a rate file is parsed once into a variant. Members are read by key,
object arrays are cast to ``array<variant>`` so that higher-order functions
and generators can walk them, and JSON types are checked with
``schema_of_variant``. Everything here builds SQL text for ``F.expr`` so that
nested lambdas stay readable; all of it runs inside the JVM.

Conventions used by the whole package:

* *absent*: the key is missing or holds JSON ``null``.
* *present*: the key exists, whatever its value (``null`` included); only the
  ``covered_services`` and ``location`` rules use this.
* Group ids and other JSON numbers used as keys are rendered as decimal text:
  integers without a fraction, other values with their digits and no
  trailing fraction zeros, so equal numbers always give equal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Appended after a line before parsing: a valid line then parses as a
# two-element array whose second element is this marker. Trailing junk, a
# second value or a truncated line all break that shape.
_END_MARK = "~ratelake-end-of-line~"

_INT_TYPES = "TINYINT|SMALLINT|INT|BIGINT"
_NUM_TYPES = "TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\\\\(\\\\d+,\\\\d+\\\\)"


def with_parsed_object(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the variant of ``text_col`` if it is exactly one JSON object.

    The text is parsed once, wrapped in an array with an end marker, so that
    trailing junk, a second value or a cut-off line give NULL.

    The parsed value leaves through a one-row generator (``inline`` of a
    one-element array). Catalyst pushes a filter below a projection by
    copying the projected expression into the predicate, so a later
    ``where`` on anything derived from the parse would parse each line once
    per condition, before the shuffle and again after it. Filters are never
    pushed below a generator, so with it every line is parsed exactly once,
    whatever the queries above filter on.
    """
    # A repeated key is legal JSON; the last value counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = f"`{out_col}__wrapped`"
    parsed = df.withColumn(
        f"{out_col}__wrapped",
        F.expr(f"try_parse_json(concat('[', `{text_col}`, '\\n,\"{_END_MARK}\"]'))"),
    ).withColumn(
        out_col,
        F.expr(
            f"case when regexp_like(`{text_col}`, '^\\\\s*\\\\{{') "
            f"and try_variant_get({wrapped}, '$[1]', 'string') = '{_END_MARK}' "
            f"and try_variant_get({wrapped}, '$[2]') is null "
            f"then variant_get({wrapped}, '$[0]') end"
        ),
    ).drop(f"{out_col}__wrapped")
    keep = [c for c in parsed.columns if c != out_col]
    return parsed.select(*keep, F.inline(F.array(F.struct(F.col(out_col).alias(out_col)))))


def get(v: str, key: str) -> str:
    """SQL: the member ``key`` of variant ``v`` as a variant (NULL when missing)."""
    return f"variant_get({v}, '$.{key}')"


def absent(x: str) -> str:
    """SQL: the variant ``x`` is missing or JSON null."""
    return f"({x} is null or is_variant_null({x}))"


def vtype(x: str) -> str:
    return f"schema_of_variant({x})"


def is_obj(x: str) -> str:
    """SQL: ``x`` is a JSON object (a cheap keyed cast, no walk of the value)."""
    return f"(try_variant_get({x}, '$', 'struct<__ratelake_probe:variant>') is not null)"


def arr(x: str) -> str:
    """SQL: ``x`` as ``array<variant>``; NULL unless it is a JSON array."""
    return f"try_variant_get({x}, '$', 'array<variant>')"


def str_ok(x: str) -> str:
    """SQL: ``x`` is missing, null or a string."""
    return f"({x} is null or {vtype(x)} in ('STRING', 'VOID'))"


def num_ok(x: str) -> str:
    """SQL: ``x`` is missing, null or a number."""
    return f"({x} is null or {vtype(x)} rlike '^(VOID|{_NUM_TYPES})$')"


def arr_ok(x: str) -> str:
    """SQL: ``x`` is missing, null or an array (elements not checked)."""
    return f"({absent(x)} or {arr(x)} is not null)"


def obj_ok(x: str) -> str:
    """SQL: ``x`` is missing, null or an object."""
    return f"({absent(x)} or {is_obj(x)})"


def scalar_array_ok(x: str, types: str) -> str:
    """SQL: ``x`` is missing, null or an array whose elements are null or of ``types``.

    One ``schema_of_variant`` call merges the element types of the whole
    array, so a single string among numbers turns the element type into
    VARIANT and fails the test.
    """
    return f"({x} is null or {vtype(x)} rlike '^(VOID|ARRAY<(VOID|{types})>)$')"


def str_array_ok(x: str) -> str:
    return scalar_array_ok(x, "STRING")


def int_array_ok(x: str) -> str:
    return scalar_array_ok(x, _INT_TYPES)


def num_array_ok(x: str) -> str:
    return scalar_array_ok(x, _NUM_TYPES)


def all_objects(array_sql: str, var: str, predicate: str) -> str:
    """SQL: ``predicate`` holds for every object element of an array (non-objects pass)."""
    return f"coalesce(forall({array_sql}, {var} -> not {is_obj(var)} or ({predicate})), true)"


def text(x: str) -> str:
    """SQL: a string member as text ('' when absent); numbers give their text."""
    return f"coalesce(try_variant_get({x}, '$', 'string'), '')"


def number_text(x: str) -> str:
    """SQL: a JSON number rendered as key text (see module notes); NULL otherwise.

    Integers print without a fraction. Decimals keep their digits with trailing
    fraction zeros dropped (the variant keeps them normalised). Doubles, which
    exponent forms such as ``1e3`` become, go through a wide decimal so that
    they print in plain notation too.
    """
    t = vtype(x)
    plain = (
        f"regexp_replace(regexp_replace(cast(try_variant_get({x}, '$', 'decimal(38,18)') as string), "
        f"'0+$', ''), '\\\\.$', '')"
    )
    return (
        f"(case when {t} rlike '^({_INT_TYPES})$' then cast(variant_get({x}, '$', 'bigint') as string) "
        f"when {t} rlike '^DECIMAL' then cast(variant_get({x}, '$', 'string') as string) "
        f"when {t} in ('DOUBLE', 'FLOAT') then coalesce({plain}, variant_get({x}, '$', 'string')) end)"
    )


def key_state(x: str) -> str:
    """SQL: 'absent', 'null' or 'present' for a member variant ``x``."""
    return f"(case when {x} is null then 'absent' when is_variant_null({x}) then 'null' else 'present' end)"
