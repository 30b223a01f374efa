"""Profile the leaf fields of a nested table.

Each profile aggregates all leaf fields in wide format and then unpivots the small result, which avoids exploding
every input row into one row per leaf.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StringType

from millrace.functions.paths import Leaf, leaves, sql_string_literal
from millrace.functions.sketches import distinct_sketch

MERGE_GROUPS = 1024


def fill_profile(df: DataFrame, by: str = "eventtype") -> DataFrame:
    """Return the fill rate and maximum string length of each leaf field, grouped by ``by``."""

    def build_agg_sql(leaf: Leaf) -> str:
        max_length_sql = (
            f"max(length({leaf.sql}))"
            if isinstance(leaf.data_type, StringType)
            else "cast(null as int)"
        )
        return f"count({leaf.sql}) AS filled, {max_length_sql} AS max_chars"

    wide = df.groupBy(by).agg(
        count("*").alias("events"), _build_leaf_measures(df, build_agg_sql)
    )
    fill_rate = (col("filled") / col("events")).alias("fill_rate")
    return wide.select(by, "events", inline("leaves")).select(
        by, "leaf", "events", "filled", fill_rate, "max_chars"
    )


def field_cardinality(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each leaf field.

    Sketches from the scan tasks are merged in two stages, first into ``MERGE_GROUPS`` groups and then per leaf, so
    that no single task receives them all.
    """

    def build_agg_sql(leaf: Leaf) -> str:
        return f"count({leaf.sql}) AS filled, {distinct_sketch(leaf.sql)} AS sketch"

    grouped = df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
    sketches = grouped.agg(_build_leaf_measures(df, build_agg_sql)).select(
        inline("leaves")
    )
    leaf_names = explode(lit([leaf.dotted for leaf in leaves(df.schema)])).alias("leaf")
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        leaf_names, lit(0).alias("filled")
    )
    estimate = coalesce(hll_sketch_estimate(hll_union_agg("sketch")), lit(0)).alias(
        "distinct_values"
    )
    per_leaf = sketches.unionByName(zero_counts, allowMissingColumns=True).groupBy(
        "leaf"
    )
    return per_leaf.agg(F.sum("filled").alias("filled"), estimate)


def _build_leaf_measures(df: DataFrame, build_agg_sql: Callable[[Leaf], str]) -> Column:
    structs = (
        f"struct({sql_string_literal(leaf.dotted)} AS leaf, {build_agg_sql(leaf)})"
        for leaf in leaves(df.schema)
    )
    return expr(f"array({', '.join(structs)})").alias("leaves")
