"""Compute counts for histograms and linked bar charts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.functions.bins import bin_start
from seasonlake.functions.selections import Selection, all_of, any_of


@dataclass(frozen=True)
class Facet:
    """A chart that counts the rows matching ``condition``, grouped by ``value``."""

    name: str
    value: Column
    condition: Column


def crossfilter(
    values: Mapping[str, Column], selections: Mapping[str, Selection]
) -> list[Facet]:
    """Build facets filtered by every selection except their own, so each chart still shows its unselected values."""
    return [
        Facet(
            name,
            value,
            all_of(
                selection
                for facet_name, selection in selections.items()
                if facet_name != name
            ),
        )
        for name, value in values.items()
    ]


def facet_counts(
    df: DataFrame, facets: Sequence[Facet], weight: Column | None = None
) -> DataFrame:
    """Return the count ``n`` per ``facet`` and observed ``value`` (as a string), using one scan and one shuffle.

    Each row contributes ``weight`` to the count, which allows pre-aggregated input.
    """
    weight = F.lit(1) if weight is None else weight
    indices = range(len(facets))
    keys = [f"value_{i}" for i in indices]
    weighted_df = df.filter(any_of(facet.condition for facet in facets)).select(
        *(facet.value.alias(key) for key, facet in zip(keys, facets)),
        *(
            F.when(facet.condition, weight).alias(f"weight_{i}")
            for i, facet in enumerate(facets)
        ),
    )

    def select_by_facet(columns: list[Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.grouping(key) == 0, column)
                for key, column in zip(keys, columns)
            )
        )

    counts_df = weighted_df.groupingSets([[key] for key in keys], *keys).agg(
        select_by_facet([F.lit(facet.name) for facet in facets]).alias("facet"),
        select_by_facet([F.col(key).cast("string") for key in keys]).alias("value"),
        select_by_facet([F.sum(f"weight_{i}") for i in indices]).alias("n"),
    )
    return counts_df.filter("n > 0").select("facet", "value", "n")


def histogram(df: DataFrame, column: str, width: float, weight: int = 1) -> DataFrame:
    """Return ``bin_lo``, ``bin_hi`` (exclusive) and the count ``n`` for each non-empty bin. Nulls are dropped."""
    counts_df = (
        df.dropna(subset=[column])
        .groupBy(bin_start(F.col(column), width).alias("bin_lo"))
        .count()
    )
    return counts_df.select(
        "bin_lo",
        (F.col("bin_lo") + width).alias("bin_hi"),
        (F.col("count") * weight).alias("n"),
    )
