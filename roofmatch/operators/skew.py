"""Skew-resistant joins and ranking for data where one key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from roofmatch.storage.scratch import stage


def skew_join(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate in a way that lets Spark split a hot key across tasks.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle,
    but an aggregate on the join key would reuse its existing partitioning. Passing the key through
    a generator makes the planner reshuffle the aggregate, unless it is small enough to broadcast.
    """
    value_cols = [name for name in agg_df.columns if name not in join_keys]
    rekeyed = agg_df.selectExpr(
        f"inline(array(struct({', '.join(join_keys)})))", *value_cols
    )
    return df.join(rekeyed, list(join_keys), how)


def with_group_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    A window function would sort a whole group in one task. Instead, rows are range partitioned, and
    each partition is numbered independently and offset by the sizes of the preceding ones. With no
    group columns, each output partition holds a sorted, contiguous range of ``place`` values.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    id_exprs = (
        "spark_partition_id() AS range_no",
        "monotonically_increasing_id() AS row_no",
    )
    partitioned = stage(partitioned.selectExpr("*", *id_exprs))

    range_keys = [*group_cols, "range_no"]
    group_window = Window.partitionBy(*group_cols)
    totals = {
        "last_place": F.sum("size").over(group_window.orderBy("range_no")),
        "group_size": F.sum("size").over(group_window),
    }
    agg_exprs = expr("count(*) AS size"), expr("max(row_no) AS last_row_no")
    offsets = partitioned.groupBy(*range_keys).agg(*agg_exprs).withColumns(totals)
    # With no group columns there is only one offset row per partition, so it is safe to broadcast.
    joined = partitioned.join(offsets if group_cols else broadcast(offsets), range_keys)
    rank_expr = "last_place - (last_row_no - row_no) AS place"
    return joined.selectExpr(*df.columns, rank_expr, "group_size")


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute ``group_size`` and the exact median of each value column per group."""
    unpivoted = df.unpivot(list(group_cols), list(value_cols), "measure", "value")
    middle_rows = with_group_rank(
        unpivoted, [*group_cols, "measure"], ["value"]
    ).filter("place IN ((group_size + 1) DIV 2, group_size DIV 2 + 1)")
    return middle_rows.groupBy(*group_cols, "group_size").agg(
        *(
            expr(f"avg(IF(measure = '{name}', value, NULL)) AS {name}")
            for name in value_cols
        )
    )
