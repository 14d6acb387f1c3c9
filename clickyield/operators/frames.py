"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can prune joins with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that expands each input row into the given output rows."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that a later filter or explode does not re-evaluate it.

    Spark inlines a plain column's expression into each pushed-down filter, and may recompute it
    for every row of a later explode. It does not inline the output of a generator.
    """
    return F.explode(F.array(expr))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, without starting a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    fields = StructType.fromDDL(schema)
    return spark.range(1, numPartitions=1).select(
        explode_rows(
            {
                field.name: F.lit(value).cast(field.dataType)
                for field, value in zip(fields, row)
            }
            for row in rows
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns with `schema` by name, filling missing ones with null and dropping extras."""
    empty_df = create_empty_df(df.sparkSession, schema)
    return empty_df.unionByName(df, allowMissingColumns=True).select(
        *schema.fieldNames()
    )


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan only if it has too few splits to run expensive work on every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *partition_cols)
    )
