"""Extract integer fields from score breakdown JSON, whose schema changes every season."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.functions import json_text


def with_int_fields(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add one integer column per entry of ``paths``, such as ``{"red_auto": "red.autoPoints"}``.

    All paths share a single parse. Only 32-bit integers, quoted or unquoted, are accepted.
    Any other value yields null, as does a null or malformed document.
    """
    text = F.col("score_breakdown")
    field_paths = [path.split(".") for path in paths.values()]
    # Nearly all documents parse with the integer schema. Only the rest are reparsed with a string schema.
    as_integers = json_text.parse_strict(text, _schema_for_paths(field_paths, "int"))
    as_text = F.when(
        F.col("_exact").isNull(),
        json_text.parse_lenient(text, _schema_for_paths(field_paths, "string")),
    )
    int_columns = (
        F.coalesce(f"_exact.{path}", json_text.lenient_int(f"_lenient.{path}")).alias(
            name
        )
        for name, path in paths.items()
    )
    return (
        df.withColumn("_parsed", _pushdown_barrier(as_integers))
        .withColumn("_exact", json_text.unwrap_strict(F.col("_parsed"), text))
        .withColumn("_lenient", _pushdown_barrier(as_text))
        .select(*df.columns, *int_columns)
    )


def with_totals(df: DataFrame) -> DataFrame:
    """Add ``red_total`` and ``blue_total``, the final scores recorded in the score breakdown."""
    return with_int_fields(
        df, {"red_total": "red.totalPoints", "blue_total": "blue.totalPoints"}
    )


def _pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a single-row generator so Catalyst does not inline it into every filter on its result."""
    return F.explode(F.array(value))


def _schema_for_paths(paths: Iterable[list[str]], leaf_type: str) -> str:
    """Build the minimal DDL schema that contains every path."""
    subpaths: dict[str, list[list[str]]] = {}
    for field, *rest in filter(None, paths):
        subpaths.setdefault(field, []).append(rest)
    fields_ddl = ", ".join(
        f"`{field}`: {_schema_for_paths(rest, leaf_type)}"
        for field, rest in subpaths.items()
    )
    return f"struct<{fields_ddl}>" if subpaths else leaf_type
