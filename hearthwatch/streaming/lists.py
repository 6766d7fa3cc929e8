"""Reference lists for streaming jobs: joined with the message stream and reloaded when edited."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, timestamp_seconds

from hearthwatch.config import INSIDE, OUTSIDE
from hearthwatch.functions.clock import epoch_seconds
from hearthwatch.operators import messages, region, registry
from hearthwatch.operators.joins import join_lookup
from hearthwatch.sinks.tables import write_once
from hearthwatch.sources.lists import ListFiles
from hearthwatch.storage import cached
from hearthwatch.streaming import presence
from hearthwatch.streaming.consumer import Consumer
from hearthwatch.streaming.lookups import Lookup
from hearthwatch.streaming.state import NEVER

_MESSAGE_SAMPLE_SIZE = 20_000


class WatchedLists:
    """Point-in-time joins of messages with the list revision in effect at their arrival.

    Edits are polled after every micro-batch. Each new edit evicts the revisions superseded as of
    the watermark. Late messages are joined with the oldest remaining revision.
    """

    def __init__(self, consumer: Consumer, lists: ListFiles) -> None:
        self._consumer = consumer
        self._spark = consumer.spark
        self._lists = lists
        self._actions: list[Callable[[], None]] = []
        self._revisions: dict[int, ListFiles] = {}
        self._edit_ticks: list[int] | None = None
        self._reload()
        consumer.between_batches(self._reload)

    def on_edit(self, callback: Callable[[], None]) -> None:
        """Run a callback now, and again between batches whenever a new edit is detected."""
        callback()
        self._actions.append(callback)

    def devices(self) -> DataFrame:
        """Return the union of the device registries of all revisions."""
        registries = (lists.devices(self._spark) for lists in self._revisions.values())
        return reduce(DataFrame.union, registries)

    def home_readings(
        self,
        stream: DataFrame,
        device_filter: Callable[[DataFrame], DataFrame] = lambda devices: devices,
    ) -> DataFrame:
        """Build ``presence.home_readings`` from a message stream, applying ``device_filter``."""

        def load_devices(lists: ListFiles) -> DataFrame:
            return registry.count_device_lines(
                device_filter(lists.devices(self._spark))
            )

        parse = messages.presence_readings
        return self._joined(parse(stream), "deveui", load_devices, parse)

    def sightings(self, readings: DataFrame) -> DataFrame:
        """Build sightings from streaming position readings, like ``region.build_weighted_sightings``.

        ``two_sided`` is true if all of the block's sensors are flagged either inside or outside.
        """

        def load_cards(lists: ListFiles) -> DataFrame:
            return region.count_older_card_lines(lists.cards(self._spark))

        def load_sensors(lists: ListFiles) -> DataFrame:
            line_counts = region.count_sensor_lines(lists.sensors(self._spark))
            two_sided = bool_and(col("flag").isin(INSIDE, OUTSIDE)).alias("two_sided")
            return join_lookup(
                line_counts, line_counts.groupBy("block").agg(two_sided), "block"
            )

        with_cards = self._joined(
            readings, "card_id", load_cards, messages.position_readings
        )
        with_sensors = self._joined(
            with_cards, "sensor_id", load_sensors, messages.position_readings
        )
        return region.multiply_copies_by_lines(with_sensors)

    def home_seeds(
        self, initializer: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Stream home additions and removals as ``presence.SEED_SCHEMA`` rows with an event time.

        ``initializer`` builds the seeds from the devices at first start; by default every home is
        treated as active at the start tick. Later changes are computed against the seed files
        already written, so an interrupted start is safe to retry.
        """
        consumer = self._consumer
        folder = self._consumer.folder("home_seeds")
        start_tick = consumer.start_tick
        is_first_start = not (folder / "first").is_complete()
        if is_first_start:
            devices = self._lists.devices(self._spark)
            initial_seeds = (
                initializer(devices)
                if initializer
                else presence.build_cold_state(devices, start_tick)
            )
            write_once(initial_seeds, folder / "first")

        def write_registry_updates() -> None:
            for valid_from, lists in self._revisions.items():
                if valid_from or not is_first_start:
                    existing_seeds = self._spark.read.schema(
                        presence.SEED_SCHEMA
                    ).parquet(folder.path, recursiveFileLookup=True)
                    tick = max(valid_from, start_tick)
                    changes = presence.build_registry_updates(
                        existing_seeds, lists.devices(self._spark), tick
                    )
                    with cached(changes) as count:
                        if count:
                            changes.write.parquet((folder / "changes").path, "append")

        self.on_edit(write_registry_updates)
        seeds = consumer.seeds(folder, presence.SEED_SCHEMA)
        return consumer.timed(seeds, timestamp_seconds("tick"))

    def _reload(self) -> None:
        edit_ticks = self._lists.edit_ticks(self._spark)
        if edit_ticks != self._edit_ticks:
            self._edit_ticks = edit_ticks
            self._revisions = self._lists.revisions(
                self._spark, self._consumer.open_tick
            )
            for callback in self._actions:
                callback()

    def _joined(
        self,
        readings: DataFrame,
        join_key: str,
        load_entries: Callable[[ListFiles], DataFrame],
        parse: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        def build_versioned_entries() -> DataFrame:
            _, *edit_ticks = self._revisions
            bounds = [lit(tick).cast("bigint") for tick in (-NEVER, *edit_ticks, NEVER)]
            revision_dfs = (
                load_entries(lists).withColumns(
                    {"since": bounds[i], "until": bounds[i + 1]}
                )
                for i, lists in enumerate(self._revisions.values())
            )
            return reduce(DataFrame.union, revision_dfs)

        def sample_readings() -> DataFrame:
            return parse(self._consumer.recorded().limit(_MESSAGE_SAMPLE_SIZE))

        lookup = Lookup(build_versioned_entries(), join_key, sample_readings)
        self._actions.append(lambda: lookup.replace(build_versioned_entries()))
        self._consumer.between_batches(lambda: lookup.learn(self._consumer.observed))
        is_in_effect = epoch_seconds("arrival_ts").between(
            col("since"), col("until") - 1
        )
        return lookup.join(readings).filter(is_in_effect).drop("since", "until")
