"""Debounced alerts: emit one notice when a threshold breach persists and one when it resolves.

A series' debounced state (``settled``) is set once ``patience`` consecutive readings fall on the
same side of its threshold. A notice is emitted at each reading where that state changes. Every
series starts in the non-firing state.

The output folder contains three live tables:

* ``values``: the maximum non-stale value per series and second;
* ``tails``: each series' last readings and alert state as of the end of each hour;
* ``notices``: the result. Notices invalidated by late data are kept and flagged as ``withdrawn``.

Each batch recomputes the series it contains from its earliest hour onward, resuming from the
preceding hour's tails. Only a batch that introduces a new hour recomputes all series, in order to
carry every tail forward into that hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.metrics import Thresholds
from rackpulse.operators.messages import delay_seconds, filter_valid_messages
from rackpulse.operators.readings import READING_KEY, SERIES_KEY, deduplicate_samples
from rackpulse.sources.schemas import RECORD_KEY
from rackpulse.sources.scratch import cached
from rackpulse.sources.tables import mark_withdrawn
from rackpulse.streaming.consumer import (
    StreamConfig,
    consume,
    replay,
    write_batch_folder,
)
from rackpulse.streaming.live_tables import LiveTable

_READING_SCHEMA = "metric string, server_id string, ts_sec bigint, value double"
_VALUES_SCHEMA = f"{_READING_SCHEMA}, hour_start bigint"
_TAILS_SCHEMA = f"{_READING_SCHEMA}, above boolean, firing boolean, hour_start bigint"
_NOTICES_SCHEMA = (
    f"{_READING_SCHEMA}, notice string, withdrawn boolean, hour_start bigint"
)


def find_transition_candidates(
    values: DataFrame, thresholds: Thresholds, patience: int
) -> DataFrame:
    """Filter each hour of a series to the readings that can affect a notice.

    Keeps the readings where the debounced state changes, plus those near the hour boundaries,
    which may form a consecutive run with readings in adjacent hours.
    """
    hour_window = Window.partitionBy(*SERIES_KEY, "hour_start").orderBy("ts_sec")
    flagged = values.withColumn(
        "above", F.col("value") > thresholds.by_metric()
    ).withColumns(
        {
            "settled": _debounced_state(hour_window, patience),
            "opens_hour": F.lag("ts_sec", patience - 1).over(hour_window).isNull(),
            "closes_hour": F.lead("ts_sec", patience).over(hour_window).isNull(),
        }
    )
    state = F.col("settled")
    is_transition = state.isNotNull() & ~state.eqNullSafe(
        _previous_debounced_state(hour_window)
    )
    return flagged.withColumn("turns", is_transition).filter(
        "turns OR opens_hour OR closes_hour"
    )


def compute_alert_states(
    candidates: DataFrame, tails: DataFrame, patience: int
) -> DataFrame:
    """Compute the alert state at each transition candidate, resuming each series from its tail.

    Adds the ``firing`` flag, the ``notice`` (if any) and ``outdated_in``, the hour in which the
    reading drops out of the series' tail.
    """
    initial_state = tails.withColumnRenamed("firing", "settled").withColumn(
        "resumed", F.lit(True)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ts_sec")
    state = F.when(
        F.col("opens_hour"), _debounced_state(series_window, patience)
    ).otherwise(F.col("settled"))
    combined = candidates.unionByName(
        initial_state, allowMissingColumns=True
    ).withColumn("settled", state)

    was_firing = F.coalesce(_previous_debounced_state(series_window), F.lit(False))
    is_transition = F.col("resumed").isNull() & (F.col("settled") != was_firing)
    return combined.select(
        *READING_KEY,
        "value",
        "above",
        "hour_start",
        F.coalesce("settled", was_firing).alias("firing"),
        F.when(
            is_transition, F.when(F.col("settled"), "fired").otherwise("resolved")
        ).alias("notice"),
        F.lead("hour_start", patience).over(series_window).alias("outdated_in"),
    )


def get_hourly_tails(states: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Return every series' last readings as of the end of each hour in ``hours``."""

    def is_in_tail(hour: Column) -> Column:
        return (hour >= F.col("hour_start")) & F.coalesce(
            hour < F.col("outdated_in"), F.lit(True)
        )

    all_hours = F.lit(list(hours)).cast("array<bigint>")
    return states.withColumn("hour_start", F.explode(F.filter(all_hours, is_in_tail)))


def open_notices(spark: SparkSession, output: str) -> LiveTable:
    """Open the notices table under ``output``, which includes withdrawn notices."""
    return LiveTable(
        spark, f"{output}/notices", _NOTICES_SCHEMA, [*READING_KEY, "notice"]
    )


def run_alert_notices(
    spark: SparkSession,
    subscription: StreamConfig,
    output: str,
    thresholds: Thresholds = Thresholds(),
    patience: int = 3,
    stale_after: int = 60,
) -> DataFrame:
    """Incrementally update ``output/notices`` and return the notices that are not withdrawn.

    Messages that reached the broker more than ``stale_after`` seconds late are too old to alert
    on and are written to ``output/stale`` instead.
    """
    values = LiveTable(spark, f"{output}/values", _VALUES_SCHEMA, READING_KEY)
    tails = LiveTable(spark, f"{output}/tails", _TAILS_SCHEMA, SERIES_KEY)
    notices = open_notices(spark, output)
    hour_start = F.col("hour_start")
    hour_start_expr = floor_to_multiple("ts_sec", HOUR).alias("hour_start")

    def update_tables(delta: DataFrame, batch_hours: set[int], batch_name: str) -> None:
        existing = values.begin(batch_name).filter(hour_start.isin(batch_hours))
        max_values = deduplicate_samples(
            delta.unionByName(existing.join(delta, values.key, "left_semi"))
        )
        values.write(max_values.select("*", hour_start_expr), batch_name)
        existing_hours = values.hours(before=batch_name)

        def filter_for_recompute(rows: DataFrame, hours: Sequence[int]) -> DataFrame:
            rows = rows.filter(hour_start.isin(hours))
            return (
                rows
                if batch_hours - existing_hours
                else rows.join(delta, list(SERIES_KEY), "left_semi")
            )

        affected_hours = sorted(
            hour for hour in existing_hours | batch_hours if hour >= min(batch_hours)
        )
        prev_hour = sorted(existing_hours.difference(affected_hours))[-1:]
        candidates = find_transition_candidates(
            filter_for_recompute(values.read(), affected_hours), thresholds, patience
        )
        states = compute_alert_states(
            candidates,
            filter_for_recompute(tails.begin(batch_name), prev_hour),
            patience,
        )
        with cached(states):
            recomputed_notices = states.dropna(subset="notice").select(
                *READING_KEY, "value", "notice", hour_start
            )
            existing_notices = filter_for_recompute(
                notices.begin(batch_name), affected_hours
            )
            merged = mark_withdrawn(
                existing_notices, recomputed_notices, notices.key
            ).select(*existing_notices.columns)
            notices.write(merged.subtract(existing_notices), batch_name)
            tails.write(get_hourly_tails(states, affected_hours), batch_name)

    def process_batch(records: DataFrame, batch_name: str) -> None:
        is_stale = (delay_seconds() > stale_after).alias("is_stale")
        messages = filter_valid_messages(records).select(
            *RECORD_KEY, *READING_KEY, "value", is_stale
        )
        with cached(messages):
            write_batch_folder(
                messages.filter("is_stale").drop("is_stale"),
                f"{output}/stale",
                batch_name,
            )
            delta = deduplicate_samples(messages.filter("NOT is_stale")).select(
                "*", hour_start_expr
            )
            if batch_hours := delta.agg(F.collect_set(hour_start)).first()[0]:
                update_tables(delta, set(batch_hours), batch_name)

    consume(spark, subscription, process_batch)
    return (
        notices.read()
        .filter(~F.col("withdrawn"))
        .select(*READING_KEY, "notice", "value")
    )


def _debounced_state(window: WindowSpec, patience: int) -> Column:
    is_stable = F.lit(True)
    for offset in range(1, patience):
        is_stable &= F.lag("above", offset).over(window) == F.col("above")
    return F.when(is_stable, F.col("above"))


def _previous_debounced_state(window: WindowSpec) -> Column:
    return F.last("settled", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


@named_query
def alert_notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notice when a series breaches its threshold, or recovers, for three readings in a row."""
    return run_alert_notices(spark, *replay(spark, data_dir))
