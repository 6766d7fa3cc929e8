"""Recorded messages, reference lists and the derived DataFrames shared by most batch jobs."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.operators import activity, messages, presence, region
from hearthwatch.operators.spans import TimeSpan, get_arrival_span
from hearthwatch.sources.lists import ListFiles
from hearthwatch.sources.topics import read_messages
from hearthwatch.storage import Location, repartition_small_scan


@dataclass(frozen=True)
class MessageHistory:
    """Messages at ``path``, optionally filtered to one UTC ``day``. All DataFrames are lazy."""

    spark: SparkSession
    path: str
    lists: ListFiles = ListFiles()
    day: date | None = None

    @cached_property
    def messages(self) -> DataFrame:
        df = read_messages(self.spark, self._folder.path)
        return df if self.day is None else df.filter(self.span.covers("arrival_ts"))

    @cached_property
    def _folder(self) -> Location:
        root = Location(self.spark, self.path)
        partition_dir = root / f"arrival_day={self.day}"
        return partition_dir if self.day and partition_dir.exists() else root

    @cached_property
    def span(self) -> TimeSpan:
        return (
            get_arrival_span(self.messages)
            if self.day is None
            else TimeSpan.of_day(self.day)
        )

    @cached_property
    def to_parse(self) -> DataFrame:
        """The messages, repartitioned if needed for parallel parsing.

        They compress so well that a single file can take minutes to parse.
        """
        return repartition_small_scan(self.messages, self._folder)

    @cached_property
    def devices(self) -> DataFrame:
        return self.lists.devices(self.spark)

    @cached_property
    def cards(self) -> DataFrame:
        return self.lists.cards(self.spark)

    @cached_property
    def sensors(self) -> DataFrame:
        return self.lists.sensors(self.spark)

    @property
    def presence_readings(self) -> DataFrame:
        return messages.presence_readings(self.to_parse)

    @property
    def home_readings(self) -> DataFrame:
        return presence.home_readings(self.presence_readings, self.devices)

    @property
    def heard_ticks(self) -> DataFrame:
        return presence.heard_ticks(self.presence_readings, self.devices)

    @property
    def tick_counts(self) -> DataFrame:
        return presence.tick_counts(self.presence_readings, self.devices)

    @property
    def daily_activity(self) -> DataFrame:
        return activity.daily_activity(self.presence_readings, self.devices, self.span)

    def absences(self, timeout: int) -> DataFrame:
        return presence.absences(
            self.presence_readings, self.devices, self.span, timeout
        )

    @property
    def position_readings(self) -> DataFrame:
        return messages.position_readings(self.to_parse)

    @property
    def sightings(self) -> DataFrame:
        return region.build_weighted_sightings(
            self.position_readings, self.cards, self.sensors
        )

    @property
    def trace(self) -> DataFrame:
        """The trace without sensor locations. Use ``located_trace`` to include them."""
        return region.trace(region.nullify_locations(self.sightings))

    @property
    def located_trace(self) -> DataFrame:
        return region.trace(self.sightings)

    @property
    def crossings(self) -> DataFrame:
        return region.crossings(self.trace)
