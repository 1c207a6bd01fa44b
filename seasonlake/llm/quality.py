"""Quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

German words are longer than English ones, and source code has more symbols than news. Instead of applying a fixed
cutoff, a document is rejected when one of its signals is an outlier relative to the median for its language and
source. Unlike a percentile cutoff, this rejects nothing from a group that contains only clean documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import checkpoint, materialize, save_with_metrics
from seasonlake.llm import quantile_sketch
from seasonlake.llm.inputs import text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """A quality rule whose signal is a SQL expression over the metric columns.

    ``least_spread`` is the smallest meaningful difference in the signal. It acts as a floor on a group's spread,
    for example when most documents contain no symbols.
    """

    name: str
    signal: str
    least_spread: float
    has_lower_bound: bool = False


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", 0.4, has_lower_bound=True),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.04),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.1),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    spreads: float = 4.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``lang``, ``source``, its metrics, ``failed_rules`` and ``kept``.

    ``base_failed`` flags documents with fewer than 50 words, or with over half of their words in repeated trigrams.
    These are always rejected and are excluded when computing thresholds. Null text has zero words, a null language
    or source forms its own group, thresholds are inclusive, and duplicate rows are counted separately. Other columns
    are ignored, and empty input returns no rows. See ``compute_thresholds`` for the options.
    """
    return _apply_rules(docs, rules, spreads, min_docs).drop("row_key")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    spreads: float = 4.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    rejected_keys = save_with_metrics(
        _apply_rules(docs, rules, spreads, min_docs)
        .filter("NOT kept")
        .select("row_key")
        .distinct()
    )
    keyed_df = docs.select(_row_key(), F.struct("*").alias("row"))
    return keyed_df.join(rejected_keys.for_join(), "row_key", "left_anti").select(
        "row.*"
    )


def measure(docs: DataFrame) -> DataFrame:
    """Return each document's group, metrics and ``base_failed`` flag, computed row by row without a shuffle."""
    key_columns = ("doc_id", "lang", "source", "row_key")
    text = text_or_empty()
    tokenized_df = docs.select(
        "doc_id",
        "lang",
        "source",
        _row_key(),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    )
    # Sort the word trigrams so that duplicates are adjacent. The hash only speeds up comparisons.
    trigram_sql = "concat_ws(' ', words[i], words[i + 1], words[i + 2])"
    counts_df = tokenized_df.selectExpr(
        *key_columns,
        "size(words) AS n_words",
        "length(concat_ws('', words)) AS word_chars",
        "n_symbols",
        "size(lines) AS n_lines",
        "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        f"""sort_array(transform(
            transform(slice(words, 3, size(words)), (_, i) -> {trigram_sql}),
            (words, place) -> struct(hash(words) AS hash, words, place))) AS windows""",
    )
    repeated_trigrams_sql = "filter(windows, (w, i) -> w.words = get(windows, i - 1).words OR w.words = get(windows, i + 1).words)"
    repeated_positions_sql = f"array_distinct(flatten(transform({repeated_trigrams_sql}, w -> array(w.place, w.place + 1, w.place + 2))))"
    return (
        counts_df.withColumn("n_repeat_words", F.size(F.expr(repeated_positions_sql)))
        .select(*key_columns, *(F.col(name).cast("long") for name in _METRIC_COLUMNS))
        .withColumn(
            "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
        )
    )


def sketch_signals(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``. Union the results to cover multiple corpora."""
    signals = (
        F.struct(F.lit(rule.name).alias("rule"), _signal_column(rule).alias("signal"))
        for rule in rules
    )
    unpivoted_df = metrics_df.filter("NOT base_failed").select(
        "lang", "source", F.inline(F.array(*signals))
    )
    return quantile_sketch.sketch(unpivoted_df, ["lang", "source", "rule"], "signal")


def compute_thresholds(
    sketches_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    spreads: float = 4.0,
    min_docs: int = 30,
) -> DataFrame:
    """Compute ``<rule>_low`` and ``<rule>_high`` per ``lang`` and ``source`` as median +/- ``spreads`` * spread.

    The spread is twice the distance from the median to the nearer quartile, so one-sided outliers do not inflate it
    even if they make up a third of the group. Groups with fewer than ``min_docs`` documents fall back to the merged
    sketch for their language, then to the corpus-wide sketch if that is also too small.
    """
    scopes = F.array(
        F.xxhash64(_group_key()), F.xxhash64(F.to_json(F.struct("lang"))), F.lit(0)
    )
    scoped_df = checkpoint(sketches_df).select(
        "*", F.posexplode(scopes).alias("breadth", "scope")
    )
    key_columns = ["scope", "rule"]
    quartiles_df = quantile_sketch.quantiles(
        quantile_sketch.merge(scoped_df, key_columns),
        key_columns,
        q1=0.25,
        median=0.5,
        q3=0.75,
    )

    median, bounds = F.col("median"), []
    for rule in rules:
        max_deviation = spreads * F.greatest(
            F.expr("2 * least(median - q1, q3 - median)"), F.lit(rule.least_spread)
        )
        lower_bound = median - max_deviation if rule.has_lower_bound else F.lit(0.0)
        for suffix, bound in (("low", lower_bound), ("high", median + max_deviation)):
            bounds.append(
                F.max(F.when(F.col("rule") == rule.name, bound)).alias(
                    f"{rule.name}_{suffix}"
                )
            )
    scope_bounds_df = quartiles_df.groupBy("scope").agg(
        F.max("count").alias("docs"), F.struct(*bounds).alias("bounds")
    )
    # Every group joins on the corpus scope. Spark can split this skewed key only if the aggregate is checkpointed.
    eligible_bounds_df = checkpoint(
        scope_bounds_df.filter((F.col("docs") >= min_docs) | (F.col("scope") == 0))
    )
    return (
        scoped_df.select("lang", "source", "breadth", "scope")
        .distinct()
        .join(eligible_bounds_df, "scope")
        .groupBy("lang", "source")
        .agg(F.min_by("bounds", "breadth").alias("bounds"))
        .select("lang", "source", "bounds.*")
    )


def _apply_rules(
    docs: DataFrame, rules: Sequence[Rule], spreads: float, min_docs: int
) -> DataFrame:
    metrics_df = materialize(measure(docs))
    thresholds_df = compute_thresholds(
        sketch_signals(metrics_df, rules), rules, spreads=spreads, min_docs=min_docs
    )
    group_thresholds = save_with_metrics(
        thresholds_df.withColumn("group", _group_key()).drop("lang", "source")
    )
    failed_rules = (
        F.when(
            ~_signal_column(rule).between(
                F.col(f"{rule.name}_low"), F.col(f"{rule.name}_high")
            ),
            rule.name,
        )
        for rule in rules
    )
    return (
        metrics_df.withColumn("group", _group_key())
        .join(group_thresholds.for_join(), "group", "left")
        .select(
            *metrics_df.columns,
            F.array_compact(F.array(*failed_rules)).alias("failed_rules"),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def _signal_column(rule: Rule) -> Column:
    return F.expr(rule.signal).cast("double")


def _group_key() -> Column:
    """Combine language and source into a single null-safe join key."""
    return F.to_json(F.struct("lang", "source"))


def _row_key() -> Column:
    """Build a key from all inputs to the quality check, distinguishing rows even if their IDs are equal or null."""
    return F.concat_ws(":", "doc_id", F.xxhash64(_group_key(), "text")).alias("row_key")
