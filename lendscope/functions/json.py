"""JSON expressions: tolerant parsing, typed field reads, record projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_strict(text: Column | str) -> Column:
    """Variant of ``text``, or NULL when it is not exactly one valid JSON value.

    The parser stops after the first value, so ``{"a":1} x`` would pass on its
    own; inside an array and inside an object, whatever follows it breaks one
    of the two.
    """
    text = _c(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))
    ).isNotNull()
    return F.when(whole, F.try_parse_json(text))


def keep_last_of_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, with its session set to accept objects that repeat a key, whose last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def strip_backslashes(text: Column | str) -> Column:
    return F.replace(_c(text), F.lit("\\"), F.lit(""))


def parse_with_repair(text: Column | str) -> Column:
    """Parse a response body; only if that fails, remove every backslash and
    parse again. The repair loses data (``\\n`` becomes ``n``), so it is never
    applied to a body that parses as it is."""
    return F.coalesce(parse_strict(text), parse_strict(strip_backslashes(text)))


def needed_repair(text: Column | str) -> Column:
    """True when the body parsed only after the repair; NULL when it never parses."""
    first = parse_strict(text)
    second = parse_strict(strip_backslashes(text))
    return F.when(first.isNotNull(), F.lit(False)).when(second.isNotNull(), F.lit(True))


def field(v: Column, path: str, type_name: str) -> Column:
    """Typed read of a JSON path; absent path, JSON null or a value that does
    not convert give NULL.

    Integer types are read as decimals and rounded half up, so ``425.0`` and
    ``425.25`` both load as 425 rather than being truncated. Timestamps are
    ISO text read without a zone (a trailing ``Z`` is dropped, not applied).
    """
    if type_name in ("int", "bigint"):
        dec = F.try_variant_get(v, path, "decimal(38,6)")
        return F.round(dec, 0).try_cast(type_name)
    return F.try_variant_get(v, path, type_name)


def project(v: Column, fields: Sequence[tuple[str, str]]) -> list[Column]:
    """Columns named after same-named top-level keys of record ``v``."""
    return [field(v, f"$.{name}", t).alias(name) for name, t in fields]


def has_path(v: Column, path: str) -> Column:
    """True when the path exists, even if its value is JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def as_map(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; NULL when ``v`` is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column, path: str = "$") -> Column:
    """A JSON array as ``array<variant>``; NULL when the path is not an array."""
    return F.try_variant_get(v, path, "array<variant>")
