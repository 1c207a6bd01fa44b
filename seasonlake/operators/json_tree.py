"""Traverse JSON documents with an unknown schema using only built-in Spark functions.

A *node* is a row with a ``path`` such as ``red.lanes[2]``, a ``pattern`` such as ``red.lanes[]``, its position in
document order (``place``) and its ``json``. Each step expands every object and array into its children. String values
are prefixed with a marker before the first step, so a node's first character always identifies its type.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import checkpoint, estimate_num_partitions
from seasonlake.functions import json_text

# Maximum nesting depth supported by Spark's JSON parser.
MAX_DEPTH = 999

_NODE_FIELDS = ("path", "pattern", "place", "json")
_OBJECT_SCHEMA = "map<string, string>"
_STEPS_PER_PLAN = 8
_BYTES_PER_TASK = 16 << 20


class NestingDepthError(ValueError):
    """Raised when a document is nested too deeply for Spark to parse."""


def explode_top_level_members(
    df: DataFrame, key: str, column: str
) -> tuple[DataFrame, int]:
    """Return the top-level members of each valid object in ``column`` as nodes, and the maximum depth below them.

    Rows are deduplicated and partitioned by ``key``, so grouping the nodes by it needs no shuffle. For duplicate
    member names, the last is kept. Objects nested too deeply raise ``NestingDepthError`` rather than being skipped.
    """
    text = F.col(column)
    brackets = F.regexp_replace(
        text, rf'(?:{json_text.STRING_PATTERN}|[^"\[\]{{}}]++)++', ""
    ).alias("brackets")

    def track_depth(acc: Column, bracket: Column) -> Column:
        current_depth = acc[0] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.array(current_depth, F.greatest(current_depth, acc[1]))

    objects_df = df.filter(text.rlike(r"\A\s*\{"))
    brackets_df = objects_df.groupBy(brackets).agg(
        F.sum(F.octet_length(text)).alias("size")
    )
    nesting = F.aggregate(
        F.split("brackets", ""),
        F.lit([0, 0]),
        track_depth,
        lambda acc: F.when(acc[0] == 0, acc[1]),
    )
    depth, total_bytes = (
        metric or 1 for metric in brackets_df.agg(F.max(nesting), F.sum("size")).first()
    )
    if depth > MAX_DEPTH:
        raise NestingDepthError(
            f"A document in {column} is nested {depth} levels deep; at most {MAX_DEPTH} can be read."
        )
    # Documents are expensive to process relative to their size, so partitions must not be coalesced by size.
    num_partitions = estimate_num_partitions(
        df.sparkSession, total_bytes, _BYTES_PER_TASK
    )
    deduplicated_df = objects_df.repartition(num_partitions, key).dropDuplicates([key])
    # The strict parser validates and parses in one pass. Only the documents it rejects are validated separately.
    json = F.col("json")
    fallback = F.when(json_text.is_valid_json(text), F.from_json(json, _OBJECT_SCHEMA))
    roots_df = (
        deduplicated_df.withColumn("json", json_text.mark_string_values(text))
        .withColumn("_parsed", json_text.parse_strict(json, _OBJECT_SCHEMA))
        .withColumn(
            "_root",
            F.coalesce(json_text.unwrap_strict(F.col("_parsed"), json), fallback),
        )
    )
    members = F.expr(
        _member_nodes_sql("m.key AS path, m.key AS pattern, array(i) AS place", "_root")
    )
    return roots_df.select(*df.drop(column).columns, F.inline(members)), depth - 1


def leaves(nodes_df: DataFrame, max_depth: int) -> DataFrame:
    """Flatten nodes into one row per scalar value at or below them, with its ``json_type`` and ``text``."""
    members = _member_nodes_sql(
        "path || '.' || m.key AS path, pattern || '.' || m.key AS pattern, place || array(i) AS place"
    )
    elements = """transform(from_json(json, 'array<string>'), (e, i) -> struct(
        path || '[' || i || ']' AS path, pattern || '[]' AS pattern, place || array(i) AS place, e AS json))"""
    passthrough = f"array(struct({', '.join(_NODE_FIELDS)}))"
    children = F.expr(
        f"CASE left(json, 1) WHEN '{{' THEN {members} WHEN '[' THEN {elements} ELSE {passthrough} END"
    )
    is_container = F.expr("nvl(left(json, 1) IN ('{', '['), false)")

    other_columns = nodes_df.drop(*_NODE_FIELDS).columns
    leaf_dfs = []
    for depth in range(1, max_depth + 1):
        nodes_df = nodes_df.select(*other_columns, F.inline(children))
        if depth % _STEPS_PER_PLAN == 0:
            nodes_df = checkpoint(nodes_df)
            leaf_dfs.append(nodes_df.filter(~is_container))
            nodes_df = nodes_df.filter(is_container)
    leaf_columns = {
        "json_type": leaf_type(F.col("json")),
        "text": leaf_text(F.col("json")),
    }
    return (
        reduce(DataFrame.union, leaf_dfs, nodes_df)
        .withColumns(leaf_columns)
        .drop("json")
    )


def collect_leaves(nodes_df: DataFrame, max_depth: int) -> DataFrame:
    """Like ``leaves``, but return one row per node with a ``leaves`` array of relative ``path`` and ``json`` structs.

    For duplicate paths, the last is kept. The array is in document order, so deduplication needs no sort or shuffle.
    """
    members = _member_nodes_sql(
        "n.path || '.' || m.key AS path", f"from_json(n.json, '{_OBJECT_SCHEMA}')"
    )
    elements = """transform(from_json(n.json, 'array<string>'), (e, i) -> struct(
        n.path || '[' || i || ']' AS path, e AS json))"""
    is_object = "startswith(n.json, '{')"
    is_array = "startswith(n.json, '[')"
    children = f"n -> CASE WHEN {is_object} THEN {members} WHEN {is_array} THEN {elements} ELSE array(n) END"
    flattened = f"flatten(array_compact(transform(leaves, {children})))"
    next_level = F.expr(
        f"IF(exists(leaves, n -> {is_object} OR {is_array}), {flattened}, leaves)"
    )

    leaves_df = nodes_df.withColumn(
        "leaves", F.expr("array(struct('' AS path, json))")
    ).drop(*_NODE_FIELDS)
    for depth in range(1, max_depth + 1):
        leaves_df = leaves_df.withColumn("leaves", next_level)
        if depth % _STEPS_PER_PLAN == 0:
            leaves_df = checkpoint(leaves_df)
    return leaves_df.withColumn(
        "leaves", F.expr(_deduplicate_keep_last_sql("leaves", "path"))
    )


def leaf_type(json: Column) -> Column:
    return (
        F.when(json.isNull(), "null")
        .when(json.startswith(json_text.STRING_MARKER), "string")
        .when(json.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def leaf_text(json: Column) -> Column:
    return F.when(
        json.startswith(json_text.STRING_MARKER), F.substr(json, F.lit(2))
    ).otherwise(json)


def _member_nodes_sql(
    fields_sql: str, map_expr: str = f"from_json(json, '{_OBJECT_SCHEMA}')"
) -> str:
    """Build SQL for an object's child nodes. ``fields_sql`` defines path, pattern and place for member m at index i."""
    deduplicated = _deduplicate_keep_last_sql("entries", "key")
    # Bind the entries through a single-element array so the object is parsed only once.
    entries = f"transform(array(map_entries({map_expr})), entries -> {deduplicated})[0]"
    return f"transform({entries}, (m, i) -> struct({fields_sql}, m.value AS json))"


def _deduplicate_keep_last_sql(items: str, key: str) -> str:
    """Build SQL that deduplicates an array of structs by the field ``key``, keeping the last occurrence."""
    is_last = (
        f"(m, i) -> array_position(reverse({items}.{key}), m.{key}) = size({items}) - i"
    )
    return f"IF(size(array_distinct({items}.{key})) = size({items}), {items}, filter({items}, {is_last}))"
