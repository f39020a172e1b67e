"""Stateful streaming of hour-over-hour AQI changes, for sinks that cannot tolerate the latency of a table read and merge.

State is keyed by city and UTC day, so each key holds at most 25 readings regardless of poll volume: the day's 24 hours
and the last hour of the previous day, whose polls are routed to both days.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hazecast.functions import clock
from hazecast.operators import live
from hazecast.operators.ordering import change_rate
from hazecast.operators.scoring import with_aqi
from hazecast.sources.tables import KeyedTable

_STATE_SCHEMA = "slots array<bigint>, poll_ids array<bigint>, aqi array<bigint>"
_UPDATE_COLUMN_TYPES = {
    "city_name": "string",
    "slot": "bigint",
    "poll_id": "bigint",
    "aqi": "bigint",
    "previous_aqi": "bigint",
}
_MILLIS_PER_DAY = clock.SECONDS_PER_DAY * 1000


def compute_change_updates(
    polls: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Return an update-mode stream that emits a changes table row whenever an hour's or its previous hour's reading changes.

    Args:
        watermark_delay: How far a poll may lag behind the latest observation, such as ``"7 days"``. State for older days
            is evicted, and their polls may be dropped. If omitted, late polls are never dropped and state grows unbounded.
    """

    def update_day_state(
        key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        city, day = key
        stored_by_slot = (
            {slot: (poll_id, aqi) for slot, poll_id, aqi in zip(*state.get)}
            if state.exists
            else {}
        )
        latest_by_slot = dict(stored_by_slot)
        for batch in batches:
            for slot, poll_id, aqi in zip(
                *(batch[name].tolist() for name in ("slot", "poll_id", "aqi"))
            ):
                latest_by_slot[slot] = max((poll_id, aqi), latest_by_slot.get(slot, ()))
        state.update((list(latest_by_slot), *map(list, zip(*latest_by_slot.values()))))
        if watermark_delay:
            state.setTimeoutTimestamp(
                max(int(day + 1) * _MILLIS_PER_DAY, state.getCurrentWatermarkMs() + 1)
            )

        changed_slots = {
            slot
            for slot, reading in latest_by_slot.items()
            if reading != stored_by_slot.get(slot)
        }
        affected_slots = [
            slot
            for slot in latest_by_slot
            if slot // 24 == day and changed_slots & {slot, slot - 1}
        ]
        if affected_slots:
            updates = [
                (
                    city,
                    slot,
                    *latest_by_slot[slot],
                    latest_by_slot.get(slot - 1, (None, None))[1],
                )
                for slot in affected_slots
            ]
            yield pd.DataFrame(
                updates, columns=list(_UPDATE_COLUMN_TYPES), dtype=object
            )

    readings = with_aqi(live.valid_polls(live.check_polls(polls)))
    readings = readings.select(
        "city_name",
        "timestamp",
        clock.to_time_bucket("timestamp").alias("slot"),
        "poll_id",
        "aqi",
    )
    if watermark_delay:
        readings = readings.withWatermark("timestamp", watermark_delay)
    keyed_df = readings.withColumn(
        "day", F.expr("explode(sequence(floor(slot / 24), floor((slot + 1) / 24)))")
    )
    timeout = (
        GroupStateTimeout.EventTimeTimeout
        if watermark_delay
        else GroupStateTimeout.NoTimeout
    )
    output_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _UPDATE_COLUMN_TYPES.items()
    )
    updates_df = keyed_df.groupBy("city_name", "day").applyInPandasWithState(
        update_day_state, output_schema, _STATE_SCHEMA, "update", timeout
    )
    timestamp_col = clock.hour_bucket_to_timestamp("slot").alias("timestamp")
    rate_col = change_rate(F.col("previous_aqi"))
    return updates_df.select(
        "city_name",
        timestamp_col,
        "poll_id",
        "aqi",
        "previous_aqi",
        rate_col.alias("aqi_change_rate"),
    )


def write_stateful_changes(
    polls: DataFrame, table: KeyedTable, watermark_delay: str | None = None
) -> DataStreamWriter:
    """Upsert the output of ``compute_change_updates`` into a changes table. Replaying a batch is idempotent."""
    table.create_if_absent()
    writer = compute_change_updates(polls, watermark_delay).writeStream.outputMode(
        "update"
    )
    return writer.foreachBatch(lambda batch_df, batch_id: table.upsert(batch_df))
