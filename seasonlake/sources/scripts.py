"""Run user-supplied multi-statement SQL scripts."""

import re
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from seasonlake.cluster import new_scratch_path
from seasonlake.sources.catalog import MissingParameterError, run_sql

# Database in the cluster's scratch space for intermediate tables created by scripts.
SCRATCH_DATABASE = "scratch"

# Matches raw and regular strings, quoted identifiers, line comments, "/*", and any other word or character.
_TOKEN = re.compile(
    r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\r\n]*|/\*|\w+|\S""",
    re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/|\Z")


class ScriptError(ValueError):
    """Raised when a script is malformed or a statement fails. The remaining statements are not run."""


def run_script(
    spark: SparkSession, script: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run the statements in order and return the last one's result. Parameters are bound as in ``run_sql``.

    Objects created by the script remain available to later queries and charts. Intermediate tables can be
    created in the ``scratch`` database.
    """
    statements = list(split_statements(script))
    if not statements:
        raise ScriptError("The script has no statement.")
    if len(statements) > 1 and not spark.catalog.databaseExists(SCRATCH_DATABASE):
        ddl_parameters = {"location": new_scratch_path(spark, "database")}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {SCRATCH_DATABASE} LOCATION :location",
            ddl_parameters,
        )
    for statement_number, statement in enumerate(statements, 1):
        try:
            result = run_sql(spark, statement, parameters)
            if statement_number < len(statements) and result.columns:
                result.write.format("noop").mode("overwrite").save()
        except (PySparkException, MissingParameterError) as error:
            raise ScriptError(
                f"Statement {statement_number} of {len(statements)} failed: {error}"
            ) from error
    return result


def split_statements(script: str) -> Iterator[str]:
    """Split a script on semicolons outside quotes and comments, skipping empty and comment-only statements."""
    start = position = 0
    has_content = False
    while token := _TOKEN.search(script, position):
        position = token.end()
        if token[0] == ";":
            if has_content:
                yield script[start : token.start()].strip()
            start, has_content = position, False
        elif token[0] == "/*":
            position = _find_comment_end(script, position)
        elif not token[0].startswith("--"):
            has_content = True
    if has_content:
        yield script[start:].strip()


def _find_comment_end(script: str, position: int) -> int:
    """Return the offset just past the current block comment. Spark SQL allows block comments to be nested."""
    depth = 1
    while depth:
        delimiter = _COMMENT_DELIMITER.search(script, position)
        if not delimiter[0]:
            raise ScriptError("The script has a comment that is never closed.")
        depth = depth + (1 if delimiter[0] == "/*" else -1)
        position = delimiter.end()
    return position
