"""Jobs that write the feature table. Each is safe to interrupt and rerun."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.aqi import has_aqi_pollutant
from hazecast.operators import live, writes
from hazecast.operators.backfill import backfill_rows
from hazecast.operators.dedupe import keep_last
from hazecast.parallel import run_concurrently
from hazecast.schema import PRIMARY_KEY
from hazecast.sources import payloads
from hazecast.sources.feature_store import FeatureTable
from hazecast.sources.folder import Folder
from hazecast.sources.scratch import temporary_folder, write_through
from hazecast.sources.tables import Quarantine

log = logging.getLogger(__name__)


def validate_payloads(
    parsed_df: DataFrame, payload_type: str, quarantine: Quarantine, staging_dir: Folder
) -> DataFrame:
    """Materialize payloads in ``staging_dir`` to parse them once, quarantine rejected rows and return valid ones."""
    staged_df = write_through(parsed_df, staging_dir / payload_type)
    quarantine.add(payload_type, payloads.filter_rejected(staged_df))
    return payloads.filter_valid(staged_df)


def validate_polls(
    polls: DataFrame, quarantine: Quarantine | None, staging_dir: Folder
) -> DataFrame:
    """Validate polls like ``validate_payloads``. A poll is valid only if both of its responses are."""
    checked_polls = write_through(live.check_polls(polls), staging_dir / "polls")
    if quarantine:
        quarantine.add("polls", live.rejected_polls(checked_polls))
    return live.valid_polls(checked_polls)


def run_backfill(
    requests: DataFrame,
    pollution_archive: DataFrame,
    weather_archive: DataFrame,
    table: FeatureTable,
    quarantine: Quarantine,
) -> DataFrame:
    """Upsert the requested history from both archives into ``table`` and return the written rows as stored."""
    requested_pollution = pollution_archive.filter("request_id IS NOT NULL")
    with temporary_folder(requests.sparkSession, "backfill") as staging_dir:
        pollution, weather = run_concurrently(
            requests.sparkSession,
            lambda: validate_payloads(
                payloads.pollution_history(requested_pollution),
                "pollution_history",
                quarantine,
                staging_dir,
            ),
            lambda: validate_payloads(
                payloads.weather_history(weather_archive),
                "weather_history",
                quarantine,
                staging_dir,
            ),
        )
        quarantine.add("unscorable_readings", pollution.filter(~has_aqi_pollutant()))
        written_df = table.upsert(backfill_rows(requests, pollution, weather))
    utc_timestamp = F.convert_timezone(None, F.lit("UTC"), "timestamp")
    log.info(
        "Backfill wrote %d rows, %s to %s UTC",
        *written_df.agg(
            F.count("*"), F.min(utc_timestamp), F.max(utc_timestamp)
        ).first()
    )
    return written_df


def previous_hours(
    pollution_archive: DataFrame, polls: DataFrame | None = None
) -> DataFrame:
    """Build the previous-hour index from raw archived responses, optionally limited to the days of valid ``polls``."""
    return live.previous_hour_index(
        payloads.filter_valid(payloads.pollution_history(pollution_archive)), polls
    )


def validate_readings(
    pollution_archive: DataFrame, quarantine: Quarantine, staging_dir: Folder
) -> DataFrame:
    """Return the archive's valid readings for the hourly job.

    The collector's failed previous-hour lookups are quarantined because each one silently sets a
    change rate to 0. Other invalid responses in the archive are quarantined by the backfill job.
    """
    parsed_df = payloads.pollution_history(pollution_archive)
    valid_lookups = validate_payloads(
        parsed_df.filter("request_id IS NULL"),
        "pollution_lookups",
        quarantine,
        staging_dir,
    )
    return valid_lookups.unionByName(
        payloads.filter_valid(parsed_df.filter("request_id IS NOT NULL"))
    )


def run_hourly_ingest(
    polls: DataFrame,
    pollution_archive: DataFrame,
    table: FeatureTable,
    quarantine: Quarantine,
) -> DataFrame:
    """Score landed polls, upsert them into ``table`` (creating it if needed) and return the rows as stored.

    This parses the full input on every run. For incremental hourly runs, use ``hazecast.streaming.features``,
    which stores the previous-hour index in a table and parses only new files.
    """
    with temporary_folder(polls.sparkSession, "hourly") as staging_dir:
        valid_polls, readings = run_concurrently(
            polls.sparkSession,
            lambda: validate_polls(polls, quarantine, staging_dir),
            lambda: validate_readings(pollution_archive, quarantine, staging_dir),
        )
        return table.upsert_polled(
            live.hourly_rows(
                valid_polls, live.previous_hour_index(readings, valid_polls)
            )
        )


def validate_writes(
    pending_writes: DataFrame, quarantine: Quarantine, strict: bool = False
) -> DataFrame:
    """Return the writes that match the table schema. Invalid writes are quarantined and, if ``strict``, fail the job."""
    quarantine.add("writes", writes.find_rejected_writes(pending_writes))
    return writes.enforce_schema(pending_writes, strict)


def run_pending_writes(
    pending_writes: DataFrame,
    table: FeatureTable,
    quarantine: Quarantine,
    strict: bool = False,
) -> DataFrame:
    """Upsert the latest valid external write per key into ``table`` and return the rows as stored."""
    latest_writes = keep_last(
        validate_writes(pending_writes, quarantine, strict), PRIMARY_KEY, ["write_id"]
    )
    return table.upsert(latest_writes.drop("write_id"))


def run_upgrade(legacy_df: DataFrame, target: FeatureTable) -> DataFrame:
    """Migrate version 1 rows to the version 2 table ``target``, which must not exist yet, and return its contents."""
    target.create(writes.upgrade_rows(legacy_df))
    return target.read()


def run_repair(features: DataFrame, target: FeatureTable) -> DataFrame:
    """Repair ``features``, upsert them into ``target`` (a table with the repaired schema) and return the stored rows."""
    written_df = target.upsert(writes.repair_rows(features))
    n_realigned, n_dropped = written_df.selectExpr(
        "count_if(source_at != timestamp)", "zeroifnull(sum(n_merged - 1))"
    ).first()
    log.info(
        "Repair moved %d rows onto their hour and displaced %d others",
        n_realigned,
        n_dropped,
    )
    return written_df
