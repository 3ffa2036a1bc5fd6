"""Range joins between integer intervals and the values they contain."""

from pyspark.sql import DataFrame

from vasculum.scaling.joins import join_hot

_MAX_SCALE = 63


def range_join(
    intervals_df: DataFrame,
    values_df: DataFrame,
    low_col: str,
    high_col: str,
    value_col: str,
) -> DataFrame:
    """Join each interval to the rows of ``values_df`` where ``low_col <= value_col <= high_col``.

    A ``BETWEEN`` join would compare every pair of rows, and exploding intervals into their values fails
    on very wide ones. Instead, each interval is assigned to the one or two bins that cover it at the
    power-of-two scale of its length, and each value is equi-joined on its bin at every scale. Reversed
    intervals and null bounds match nothing.
    """
    binned_intervals = (
        intervals_df.filter(f"{low_col} <= {high_col}")
        .selectExpr(
            "*",
            f"coalesce(length(bin(try_subtract({high_col}, {low_col}))), {_MAX_SCALE}) AS _scale",
        )
        .selectExpr(
            "*",
            f"explode(sequence(shiftright({low_col}, _scale), shiftright({high_col}, _scale))) AS _block",
        )
    )
    binned_values = values_df.selectExpr(
        "*", f"explode(sequence(1, {_MAX_SCALE})) AS _scale"
    ).selectExpr("*", f"shiftright(bigint({value_col}), _scale) AS _block")
    candidates_df = join_hot(binned_intervals, binned_values, ["_scale", "_block"])
    return candidates_df.filter(f"{value_col} BETWEEN {low_col} AND {high_col}").drop(
        "_scale", "_block"
    )
