"""The four manually maintained reference lists of monitored devices, cards and sensors."""

import uuid
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.operators import registry
from hearthwatch.storage import Location

DEVICE_LISTS = ("door_list", "infrared_list")
REGION_LISTS = ("card_list", "sensor_list")
LIST_NAMES = DEVICE_LISTS + REGION_LISTS
LINE_SCHEMA = "raw_line string"

_READY = "ready"


@dataclass(frozen=True)
class ListFiles:
    """File or directory paths of the reference lists. A job needs only the lists that it reads.

    Lists are UTF-8 text with LF, CR or CRLF line endings, unless ``line_separator`` is set.
    Parquet tables with one row per line are also supported.

    ``edits`` is a directory of later versions, each effective from a given epoch second. Running
    streams pick them up; see :meth:`store_edit`. Batch jobs use only the base lists.
    """

    door_list: str | None = None
    infrared_list: str | None = None
    card_list: str | None = None
    sensor_list: str | None = None
    file_format: Literal["text", "parquet"] = "text"
    line_separator: str | None = None
    edits: str | None = None

    def lines(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the named list into a ``raw_line`` column, with one row per line."""
        path = getattr(self, name)
        if path is None:
            raise ValueError(f"this job needs the path of {name}")
        if self.file_format == "parquet":
            return spark.read.schema(LINE_SCHEMA).parquet(path)
        return spark.read.text(path, lineSep=self.line_separator).toDF("raw_line")

    def devices(self, spark: SparkSession) -> DataFrame:
        return registry.parse_device_registry(
            *(self.lines(spark, name) for name in DEVICE_LISTS)
        )

    def cards(self, spark: SparkSession) -> DataFrame:
        return registry.parse_card_registry(self.lines(spark, "card_list"))

    def sensors(self, spark: SparkSession) -> DataFrame:
        return registry.parse_sensor_registry(self.lines(spark, "sensor_list"))

    def store_edit(
        self, spark: SparkSession, tick: int, **updated_lists: DataFrame
    ) -> None:
        """Write new versions of the named lists, effective from epoch second ``tick``.

        Store an edit at least one micro-batch before its effective time. A job that detects it
        late applies it only from that point on.
        """
        if self.edits is None or not set(updated_lists) <= set(LIST_NAMES):
            raise ValueError(
                f"an edit needs a folder for edits, and lists out of {LIST_NAMES}"
            )
        if tick <= max(self.edit_ticks(spark), default=0):
            raise ValueError("an edit has to take effect after all earlier ones")
        root = Location(spark, self.edits)
        attempt_id = f"{tick}-{uuid.uuid4().hex}"
        edit_dir = (root / attempt_id).make_folder()
        for name, df in updated_lists.items():
            writer = df.write.option("lineSep", self.line_separator or "\n")
            writer.save((edit_dir / name).path, self.file_format)
        (root / _READY).write_text(str(tick), attempt_id)

    def edit_ticks(self, spark: SparkSession) -> list[int]:
        """Return the sorted effective times of committed edits, in epoch seconds."""
        names = (
            (Location(spark, self.edits) / _READY).child_names() if self.edits else []
        )
        return sorted(map(int, filter(str.isdigit, names)))

    def revisions(self, spark: SparkSession, from_tick: int = 0) -> dict[int, Self]:
        """Return the versions in effect from ``from_tick`` on, keyed and ordered by start time."""
        lists, revisions = self, {0: self}
        for tick in self.edit_ticks(spark):
            root = Location(spark, self.edits)
            edit_dir = root / (root / _READY / str(tick)).read_text()
            lists = replace(
                lists,
                **{name: (edit_dir / name).path for name in edit_dir.child_names()},
            )
            revisions = (revisions if tick > from_tick else {}) | {tick: lists}
        return revisions
