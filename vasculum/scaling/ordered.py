"""Ranks, running aggregates and as-of joins within groups of any size.

A plain window sorts each group in one task. Here the rows are range-partitioned into slices of roughly
equal size, so a large group spans many slices. Windows run within a slice, and per-slice partial
aggregates carry the totals across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from vasculum.columns import quoted
from vasculum.sources.scratch import materialize

_SLICE = "_slice"

# Functions that merge two partial aggregates, where null means "no rows".
_COMBINE: dict[str, Callable[[Column, Column], Column]] = {
    "sum": lambda left, right: zeroifnull(left) + zeroifnull(right),
    "min": least,
    "max": greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """The ``sum``, ``min`` or ``max`` of a SQL expression over a group's rows before the current one.

    With ``following``, it covers the rows after the current one. Over an empty frame, ``sum`` is 0 and
    the others are null.
    """

    aggregate: str
    value: str
    following: bool = False

    def frame(self, partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        direction = desc if self.following else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def total(self) -> Column:
        return expr(f"{self.aggregate}({self.value})")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ascending order, nulls first, within their groups. Create one with ``partition_ordered_groups``."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    def with_running(self, **columns: RunningAggregate) -> "OrderedGroups":
        """Add running aggregates, which may reference columns added by an earlier call."""
        slice_keys = [*self.group, _SLICE]
        # The broadcast stays small: only the first and last group of a slice can span other slices, so at
        # most two rows per slice remain, and there are no more slices than shuffle partitions.
        carryover = (
            self.rows.groupBy(slice_keys)
            .agg(*(spec.total.alias(name) for name, spec in columns.items()))
            .select(
                struct(slice_keys).alias("_carried_into"),
                count("*").over(Window.partitionBy(*self.group)).alias("_slices"),
                *(
                    RunningAggregate(spec.aggregate, quoted(name))
                    .total.over(spec.frame(self.group, [_SLICE]))
                    .alias(f"_carried_{name}")
                    for name, spec in columns.items()
                ),
            )
            .filter("_slices > 1")
        )
        local_aggs = {
            name: spec.total.over(spec.frame(slice_keys, self.order))
            for name, spec in columns.items()
        }
        joined = self.rows.withColumns(local_aggs).join(
            broadcast(carryover), struct(slice_keys) == col("_carried_into"), "left"
        )
        combined_aggs = (
            _COMBINE[spec.aggregate](col(name), col(f"_carried_{name}")).alias(name)
            for name, spec in columns.items()
        )
        return OrderedGroups(
            joined.select(*self.rows.columns, *combined_aggs), self.group, self.order
        )

    def result(self) -> DataFrame:
        return self.rows.drop(_SLICE)


def partition_ordered_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Range-partition rows into slices. The ``order_by`` columns must uniquely identify a row within its group.

    The slices are materialized because their boundaries are sampled and would differ if recomputed.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    return OrderedGroups(materialize(partitioned), group_by, order_by)


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    ranked = (
        partition_ordered_groups(df, group_by, order_by)
        .with_running(position=RunningAggregate("sum", "1"))
        .result()
    )
    return ranked.withColumn("position", expr("position + 1"))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    For a small limit, each task discards its excess rows before the shuffle, so a plain window is safe.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_position(df, group_by, order_by).filter(col("position") <= limit)
    ranked = df.withColumn(
        "position", row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col("position") <= limit).withColumn(
        "position", expr("bigint(position)")
    )


def compute_lower_medians(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's count (``rows``) and the exact lower medians of non-null columns, keeping their names."""
    unpivoted = df.unpivot(list(group_by), list(columns), "_column", "_value")
    value_counts = unpivoted.groupBy(*group_by, "_column", "_value").agg(
        expr("count(*) AS _equal")
    )
    ranked = partition_ordered_groups(
        value_counts, [*group_by, "_column"], ["_value"]
    ).with_running(
        _lower=RunningAggregate("sum", "_equal"),
        _higher=RunningAggregate("sum", "_equal", following=True),
    )
    medians = (
        ranked.result()
        .selectExpr("*", "_lower + _equal + _higher AS rows")
        .filter("(rows + 1) DIV 2 BETWEEN _lower + 1 AND _lower + _equal")
    )
    return medians.groupBy(*group_by, "rows").agg(
        *(
            F.max(when(col("_column") == name, col("_value"))).alias(name)
            for name in columns
        )
    )


def with_nearest(
    df: DataFrame, lookup_df: DataFrame, group_col: str, order_col: str, id_col: str
) -> DataFrame:
    """Run a bidirectional as-of join, adding each row's nearest neighbours from the same group of ``lookup_df``.

    Both sides have ``group_col``, ``order_col`` (a non-null integer) and ``id_col``; ``lookup_df`` has at most
    one row per group and ``order_col`` value. The structs ``below`` (at or before the row's value), ``above`` and
    ``nearest`` hold the other columns of the matched lookup row, or are null. Ties go to the lower ``id_col``.
    """
    value_cols = [
        name for name in lookup_df.columns if name not in (group_col, order_col, id_col)
    ]
    candidates = lookup_df.select(
        group_col, order_col, struct(order_col, id_col, *value_cols).alias("_known")
    )
    merged = partition_ordered_groups(
        df.unionByName(candidates, allowMissingColumns=True),
        [group_col],
        [order_col, id_col],
    )
    neighbours = merged.with_running(
        below=RunningAggregate("max", "_known"),
        above=RunningAggregate("min", "_known", following=True),
    )

    def sort_key(side: str) -> str:
        return f"named_struct('gap', abs(CAST({order_col} AS DECIMAL(20)) - {side}.{order_col}), 'id', {side}.{id_col})"

    nearest = f"IF(below IS NULL OR (above IS NOT NULL AND {sort_key('above')} < {sort_key('below')}), above, below)"
    return (
        neighbours.result()
        .filter("_known IS NULL")
        .drop("_known")
        .withColumn("nearest", expr(nearest))
    )
