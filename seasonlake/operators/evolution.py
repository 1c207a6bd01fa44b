"""Schema evolution helpers for combining DataFrames with different columns and types."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())


def common_type(left: DataType, right: DataType) -> DataType:
    """Return the type that both inputs widen to. Unlike in a plain union, numeric and string resolve to string."""
    types = (left, right)
    if left == right or right == NullType():
        return left
    if left == NullType():
        return right
    if all(data_type in _INTEGERS_BY_WIDTH for data_type in types):
        return max(types, key=_INTEGERS_BY_WIDTH.index)
    if all(isinstance(data_type, NumericType) for data_type in types):
        return DoubleType()
    if all(isinstance(data_type, ArrayType) for data_type in types):
        return ArrayType(common_type(left.elementType, right.elementType))
    if StringType() in types and all(
        isinstance(data_type, AtomicType) for data_type in types
    ):
        return StringType()
    raise TypeError(
        f"No type holds both {left.simpleString()} and {right.simpleString()}."
    )


def common_schema(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, keeping columns in order of first appearance and widening each to its common type."""
    types: dict[str, DataType] = {}
    for schema in schemas:
        for field in schema:
            types[field.name] = common_type(
                types.get(field.name, NullType()), field.dataType
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a wider schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (df[f.name] if f.name in existing_columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )


def union_with_schema_evolution(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames under their merged schema, keeping duplicates."""
    schema = common_schema(df.schema for df in dfs)
    return reduce(DataFrame.union, (conform_to_schema(df, schema) for df in dfs))
