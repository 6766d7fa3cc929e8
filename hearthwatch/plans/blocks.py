"""Plans that track older people's cards in and around the housing blocks."""

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.config import HOUR, MINUTE, REGION_INTERVAL
from hearthwatch.jobs import backfills, repairs
from hearthwatch.operators import (
    card_edits,
    companions,
    events,
    graphs,
    movement,
    region,
    visitors,
)
from hearthwatch.operators import outings as leaves
from hearthwatch.operators.messages import parse_position_reports
from hearthwatch.sources.tables import Tables
from hearthwatch.storage import materialize, new_scratch_path

SWEEP_INTERVALS = (1, 10, MINUTE, 10 * MINUTE, HOUR)


def older_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Return archived readings of older people's cards, enriched with sensor locations."""
    archive = Tables(spark, folder).archive
    return region.build_older_sightings(
        archive.position_readings, archive.cards, archive.sensors
    )


def region_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting in processing order, with the last two accepted by the region job."""
    return region.build_state_history(Tables(spark, folder).archive.located_trace)


def region_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every crossing between a block's inside and outside, before compaction."""
    archive = Tables(spark, folder).archive
    return region.transitions(archive.crossings, archive.sensors)


def region_alarm_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the Enter and Leave alarms the region job would have emitted for the archive."""
    archive = Tables(spark, folder).archive
    return backfills.backfill_region_alarms(
        spark, archive.path, archive.lists, new_scratch_path(spark)
    )


def dead_letter_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """The region alarms that come or go once messages with a bad timestamp have been repaired."""
    archive = Tables(spark, folder).archive
    output_paths = (new_scratch_path(spark), new_scratch_path(spark))
    return repairs.redrive_dead_letters(
        spark, archive.path, archive.lists, *output_paths
    )


def region_alarm_changing_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The region alarms of the archive, with the card list as it stood when each message came."""
    tables = Tables(spark, folder)
    timeline = card_edits.build_flag_timeline(
        tables.archive.cards, tables.read("card_changes")
    )
    monitored_df = card_edits.filter_monitored_readings(
        tables.archive.position_readings, timeline
    )
    alarms = region.alarms(
        region.add_sensor_locations(monitored_df, tables.archive.sensors),
        REGION_INTERVAL,
    )
    return events.build_region_events(
        alarms, REGION_INTERVAL, events.REGION_FIELDS_WITH_BLOCK
    )


def batch_interval_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count skipped sightings, crossings and alarms for five different batch intervals."""
    return region.sweep_batch_intervals(
        Tables(spark, folder).archive.sightings, SWEEP_INTERVALS
    )


def outings(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each Leave with the next Enter and compute the outing duration."""
    return leaves.build_outings(Tables(spark, folder).archive.crossings)


def night_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize who left a block each night between 22:00 and 06:00 local time."""
    return leaves.summarize_night_leaves(Tables(spark, folder).archive.crossings)


def unescorted_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Find Leave events with no carer's or relative's card nearby."""
    archive = Tables(spark, folder).archive
    readings = materialize(archive.position_readings)
    sightings = region.build_weighted_sightings(
        readings, archive.cards, archive.sensors
    )
    trace_df = region.trace(region.nullify_locations(sightings))
    return leaves.find_unescorted_leaves(
        region.crossings(trace_df), readings, archive.cards
    )


def boundary_flapping(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of rapid crossings, which indicate overlapping sensor ranges."""
    return leaves.detect_flapping(Tables(spark, folder).archive.crossings)


def settled_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Debounce Enter and Leave events by reducing each burst of crossings to its net change."""
    return leaves.debounce_crossings(Tables(spark, folder).archive.crossings)


def block_occupancy_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count the older people last seen inside and outside each block, per hour."""
    archive = Tables(spark, folder).archive
    return movement.compute_hourly_occupancy(
        archive.sightings, archive.sensors, archive.span
    )


def unseen_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Find older people's cards that no sensor has detected for a day."""
    archive = Tables(spark, folder).archive
    return movement.find_silent_cards(
        archive.position_readings, archive.cards, archive.span
    )


def sensor_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each older person's path through a block as a sequence of stays at sensors."""
    return movement.stays(Tables(spark, folder).archive.trace)


def sensor_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count older people's direct moves from one sensor to another within a block."""
    return movement.moves(Tables(spark, folder).archive.trace)


def hops_to_exit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hops from each sensor to the outside of its block along frequently used edges."""
    archive = Tables(spark, folder).archive
    return graphs.compute_hops_to_exit(movement.moves(archive.trace), archive.sensors)


def exit_risk_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that someone seen at a sensor exits within ten moves."""
    archive = Tables(spark, folder).archive
    return graphs.compute_exit_risk(movement.moves(archive.trace), archive.sensors)


def companion_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of registered cards detected together on at least three days."""
    archive = Tables(spark, folder).archive
    return companions.find_companion_pairs(
        parse_position_reports(archive.to_parse), archive.cards
    )


def companion_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group registered cards with their regular companions, including cards that have none."""
    cards = Tables(spark, folder).lists.cards(spark)
    return companions.find_companion_groups(companion_pairs(spark, folder), cards)


def approx_block_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct cards in each block, per day and overall."""
    archive = Tables(spark, folder).archive
    output_path = new_scratch_path(spark)
    sketches = backfills.build_visitor_sketches(
        spark, archive.path, archive.lists, output_path
    )
    return visitors.estimate_distinct_cards(sketches)
