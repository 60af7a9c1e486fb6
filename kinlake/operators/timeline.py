"""Running aggregates, as-of joins and interval splitting for keyed time series.

A per-user window would process a hot key, such as a shared service account, in a single task, and a range
join would be quadratic in its rows. These operators split each key's rows into time slices that are processed
in parallel. Only one summary row per slice is combined across the slices of a key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from kinlake.functions.numbers import floor_div
from kinlake.functions.times import MICROS_PER_HOUR, elapsed_micros
from kinlake.operators.joins import skew_join
from kinlake.operators.rows import union_all

Aggregate = Callable[[str], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, tuple[Aggregate, Column]],
    *,
    wanted: Column | None = None,
    ahead: bool = False,
    inclusive: bool = True,
    slice_width: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add running aggregates per key in time order, or in reverse time order if ``ahead`` is set.

    ``aggregations`` maps each output column to a function (``F.sum``, ``F.min`` or ``F.max``) and its input. Rows
    with the same timestamp, including the current row, count only if ``inclusive``. An empty window yields null.
    All rows are aggregated, but only those matching ``wanted`` are returned. ``time_col`` must not contain nulls.

    Each time slice is pre-aggregated to one row. A window over those rows computes the carry-over from all
    preceding slices, which is then added to the slice as an extra first row.
    """
    position = _position(time_col, ahead)
    value_cols = {name: value for name, (_, value) in aggregations.items()}
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregations.items()}
    temp_cols = {"_position": position, "_slice": floor_div(position, slice_width)}
    sliced_df = df.withColumns(
        {**temp_cols, "_wanted": lit(True) if wanted is None else wanted, **value_cols}
    )

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            bool_or("_wanted").alias("_wanted"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .withColumns(
            {name: expr.over(prior_slices_window) for name, expr in agg_exprs.items()}
        )
        .filter("_wanted")
        .dropna(how="all", subset=list(aggregations))
        .withColumns(
            {"_position": col("_slice") * slice_width - 1, "_wanted": lit(False)}
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_position")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        union_all([sliced_df, carry_over_df])
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter("_wanted")
        .drop("_wanted", *temp_cols)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    ahead: bool = False,
    tolerance: int | None = None,
    reduced: bool = False,
) -> DataFrame:
    """Join each left row to its key's nearest right row at or before its time, or at or after it if ``ahead``.

    Matches more than ``tolerance`` microseconds away are discarded, and unmatched rows have null right
    columns. ``right`` must have at most one row per key and timestamp, and neither time column may be null.

    The lookup runs once per distinct key and timestamp, and the result is joined back to ``left``. Set
    ``reduced`` to skip those two shuffles when ``left`` already has only a few rows per key and timestamp.
    """
    probe_df = left if reduced else left.select(*keys, left_time).distinct()
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    candidates_df = right.select(
        *keys, col(right_time).alias("_time"), struct(*right_cols).alias("_match")
    )
    timeline = union_all([probe_df.withColumn("_time", col(left_time)), candidates_df])

    agg_fn = F.min if ahead else F.max
    match, is_probe = col("_match"), isnotnull(left_time)
    if tolerance is not None and tolerance <= MICROS_PER_HOUR:
        nearest_df = _match_adjacent_slices(timeline, keys, agg_fn, ahead).filter(
            is_probe
        )
    else:
        nearest_df = with_running_aggregates(
            timeline,
            keys,
            "_time",
            {"_match": (agg_fn, match)},
            wanted=is_probe,
            ahead=ahead,
        )

    if tolerance is not None:
        match = when(
            F.abs(elapsed_micros(left_time, match[right_time])) <= tolerance, match
        )
    result_df = nearest_df.select(
        *probe_df.columns, *(match[name].alias(name) for name in right_cols)
    )
    if reduced:
        return result_df
    matched_df = result_df.filter(isnotnull(right_time))
    return skew_join(left, matched_df, [*keys, left_time], "left").select(
        *left.columns, *right_cols
    )


def _match_adjacent_slices(
    timeline: DataFrame, keys: Sequence[str], agg_fn: Aggregate, ahead: bool
) -> DataFrame:
    """Find as-of matches by replicating right rows into the next slice, which covers tolerances up to one hour."""
    position = _position("_time", ahead)
    slice_id = floor_div(position, MICROS_PER_HOUR)
    slices = when(isnull("_match"), array(slice_id)).otherwise(
        array(slice_id, slice_id + 1)
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(position)
    return timeline.withColumn("_slice", explode(slices)).withColumn(
        "_match", agg_fn("_match").over(running_window)
    )


def _position(time_col: str, ahead: bool) -> Column:
    return -unix_micros(time_col) if ahead else unix_micros(time_col)


def explode_interval_deltas(up: Column, down: Column) -> Column:
    """Explode each row into two deltas with columns ``at`` and ``step``: +1 at time ``up`` and -1 at ``down``."""
    deltas = [
        struct(time.alias("at"), lit(step).alias("step"))
        for time, step in ((up, 1), (down, -1))
    ]
    return inline(array(*deltas))


def split_intervals(
    df: DataFrame, start_col: str, end_col: str, width: Column | int
) -> DataFrame:
    """Split each interval ``[start_col, end_col)`` at multiples of ``width`` microseconds, one row per segment.

    Intervals with zero or negative duration are dropped.
    """
    start_micros = unix_micros(start_col)
    end_micros = unix_micros(end_col)
    slices = sequence(floor_div(start_micros, width), floor_div(end_micros - 1, width))
    slice_start = col("_slice") * width
    bounds = {
        start_col: greatest(start_micros, slice_start),
        end_col: least(end_micros, slice_start + width),
    }
    return (
        df.filter(end_micros > start_micros)
        .withColumn("_slice", explode(slices))
        .withColumns(
            {name: timestamp_micros(micros) for name, micros in bounds.items()}
        )
        .drop("_slice")
    )
