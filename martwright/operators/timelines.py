"""Per-key time series operators that avoid processing a hot key's entire history in one task.

A window partitioned only by key would sort all rows of a hot key in a single task. These operators bucket each
timeline into fixed-length time slots, process the slots independently, and combine only per-slot summaries. A window
partition thus holds either one key's rows in one slot, or one row per slot. Keys and timestamps must not be null.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, time_slot
from martwright.operators.joins import split_off_hot_keys
from martwright.operators.sizing import materialize_for_join


def with_previous_row_id(
    rows: DataFrame,
    key: str,
    time: str,
    row_id: str,
    output: str,
    slot_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add the previous row's ``row_id`` per key, ordered by time and then ID, or null for a key's first row."""
    slot_window = Window.partitionBy(key, "_slot").orderBy(time, row_id)
    with_neighbors = rows.withColumn(
        "_slot", time_slot(F.col(time), slot_seconds)
    ).withColumns(
        {
            "_before": F.lag(row_id).over(slot_window),
            "_after": F.lead(row_id).over(slot_window),
        }
    )
    # The first and last rows of all slots share the null partition, so lag() can reach the previous slot's last row.
    interior_slot = F.when(
        F.isnotnull("_before") & F.isnotnull("_after"), F.col("_slot")
    )
    cross_slot_lag = F.lag(row_id).over(
        Window.partitionBy(key, interior_slot).orderBy(time, row_id)
    )
    return with_neighbors.select(
        *rows.columns, F.coalesce("_before", cross_slot_lag).alias(output)
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    state_time: str,
    slot_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Join each event to its key's latest state at or before it, with no lookback limit. Unmatched events get nulls.

    Timestamp ties go to the greatest state, comparing the remaining columns in order. Instead of a range join, events
    and states are unioned into one sorted timeline, and each slot is seeded with the last state of earlier slots.
    """
    state = F.struct(
        state_time, *(name for name in states.columns if name not in (key, state_time))
    )
    changes = materialize_for_join(
        states.groupBy(key, F.col(state_time).alias("_time")).agg(
            F.max(state).alias("_state")
        )
    )
    timeline = (
        materialize_for_join(events)
        .withColumn("_time", F.col(event_time))
        .unionByName(changes, allowMissingColumns=True)
        .withColumn("_slot", time_slot(F.col("_time"), slot_seconds))
    )
    prior_slots_window = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        timeline.groupBy(key, "_slot")
        .agg(F.max("_state").alias("_closing"))
        .select(
            key,
            "_slot",
            F.last("_closing", ignorenulls=True)
            .over(prior_slots_window)
            .alias("_state"),
        )
    )
    slot_window = Window.partitionBy(key, "_slot").orderBy(F.asc_nulls_first("_time"))
    return (
        timeline.unionByName(initial_states, allowMissingColumns=True)
        .withColumn("_state", F.last("_state", ignorenulls=True).over(slot_window))
        .where(F.isnotnull(event_time))
        .select(*events.columns, "_state.*")
    )


def build_validity_periods(
    points: DataFrame,
    key: str,
    time: str,
    value: str,
    slot_seconds: int = 7 * SECONDS_PER_DAY,
) -> DataFrame:
    """Build SCD Type 2 periods from each key's non-null values: ``version``, value, ``valid_from`` and ``valid_to``.

    Consecutive equal values form one period, which ends where the next begins. Timestamp ties go to the smallest
    value. Time slots cost several shuffles and do not reduce a short timeline, so they are used only for hot keys.
    """
    regular_rows, hot_rows = split_off_hot_keys(materialize_for_join(points), key)
    periods = _build_periods_by_key(regular_rows, key, time, value)
    return (
        periods
        if hot_rows is None
        else periods.unionByName(
            _periods_by_slot(hot_rows, key, time, value, slot_seconds)
        )
    )


def _filter_changed_rows(rows: DataFrame, name: str, window: WindowSpec) -> DataFrame:
    """Keep the rows where the named column differs from the previous row."""
    is_unchanged = F.col(name).eqNullSafe(F.lag(name).over(window))
    return (
        rows.withColumn("_repeats", is_unchanged)
        .where(~F.col("_repeats"))
        .drop("_repeats")
    )


def _build_periods_by_key(
    points: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Build validity periods with one shuffle and one sort, for keys whose entire history fits in a task."""
    window = Window.partitionBy(key).orderBy(time, value)
    deduplicated = _filter_changed_rows(points, time, window)
    return _filter_changed_rows(deduplicated, value, window).select(
        key,
        F.row_number().over(window).cast("bigint").alias("version"),
        value,
        F.col(time).alias("valid_from"),
        F.lead(time).over(window).alias("valid_to"),
    )


def _periods_by_slot(
    points: DataFrame, key: str, time: str, value: str, slot_seconds: int
) -> DataFrame:
    """Build validity periods within each time slot, then merge them across slots using per-slot summaries."""
    slot_window = Window.partitionBy(key, "_slot").orderBy(time)
    deduplicated = points.groupBy(key, time).agg(F.min(value).alias(value))
    runs = materialize_for_join(
        _filter_changed_rows(
            deduplicated.withColumn("_slot", time_slot(F.col(time), slot_seconds)),
            value,
            slot_window,
        )
        .select(
            key,
            "_slot",
            value,
            F.col(time).alias("valid_from"),
            F.lead(time).over(slot_window).alias("valid_to"),
            F.row_number().over(slot_window).alias("_run"),
        )
        .withColumn("_is_first", F.col("_run") == 1)
    )
    slots = runs.groupBy(key, "_slot").agg(
        F.count("*").alias("_runs"),
        F.max(
            F.when(F.col("_is_first"), F.struct("valid_from", "valid_to", value))
        ).alias("_first"),
        F.max(F.when(F.isnull("valid_to"), F.col(value))).alias("_last_value"),
    )

    # A slot's first run does not start a new period if it continues the previous slot's last value.
    key_window = Window.partitionBy(key).orderBy("_slot")
    is_continuation = F.col("_goes_on")
    first_start = F.when(is_continuation, F.col("_first.valid_to")).otherwise(
        F.col("_first.valid_from")
    )
    flagged = slots.withColumn(
        "_goes_on",
        F.col("_first")[value].eqNullSafe(F.lag("_last_value").over(key_window)),
    )
    slot_offsets = flagged.where(first_start.isNotNull()).select(
        key,
        "_slot",
        is_continuation,
        (
            F.sum(F.col("_runs") - is_continuation.cast("int")).over(key_window)
            - F.col("_runs")
        ).alias("_offset"),
        F.lead(first_start).over(key_window).alias("_next_start"),
    )
    return (
        runs.join(slot_offsets, [key, "_slot"])
        .where(~(is_continuation & F.col("_is_first")))
        .select(
            key,
            (F.col("_offset") + F.col("_run")).alias("version"),
            value,
            "valid_from",
            F.coalesce("valid_to", "_next_start").alias("valid_to"),
        )
    )


def build_event_spans(
    events: DataFrame, key: str, time: str, gap: timedelta
) -> DataFrame:
    """Aggregate events to ``first_at``, ``last_at`` and ``events`` in time slots too short to contain a session gap."""
    return (
        events.groupBy(
            key, time_slot(F.col(time), int(gap.total_seconds())).alias("_slot")
        )
        .agg(
            F.min(time).alias("first_at"),
            F.max(time).alias("last_at"),
            F.count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge a key's spans that overlap or are at most ``gap`` apart. The result can be merged again with new spans."""
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    session_cutoff = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    return (
        spans.withColumn("_after_gap", F.col("first_at") > session_cutoff)
        .withColumn("_burst", F.count_if("_after_gap").over(window))
        .groupBy(key, "_burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
        )
        .drop("_burst")
    )
