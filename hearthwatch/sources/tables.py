"""Parquet input tables: recorded messages, the four reference lists and the operator's records."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthwatch.sources.history import MessageHistory
from hearthwatch.sources.lists import LINE_SCHEMA, LIST_NAMES, ListFiles
from hearthwatch.sources.topics import MESSAGE_SCHEMA
from hearthwatch.storage import create_scratch_folder

SCHEMAS = {
    "live_messages": MESSAGE_SCHEMA,
    "archived_messages": MESSAGE_SCHEMA,
    **dict.fromkeys(LIST_NAMES, LINE_SCHEMA),
    "metric_records": (
        "record_id bigint, device_type_id string, device_id string, "
        "record_ts timestamp_ntz, data_json string"
    ),
    "card_changes": (
        "change_id bigint, card_id string, change_type string, flag int, changed_at timestamp_ntz"
    ),
    "home_residents": "home string, card_id string",
    "welfare_checks": "check_id bigint, home string, checked_at timestamp_ntz, needed_help int",
    "walk_messages": MESSAGE_SCHEMA,
    "walk_reviews": "review_id bigint, card_id string, observed_at timestamp_ntz, disoriented int",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``SCHEMAS``, each a file or folder ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def lists(self) -> ListFiles:
        return ListFiles(*map(self.path, LIST_NAMES), file_format="parquet")

    @cached_property
    def live(self) -> MessageHistory:
        return MessageHistory(self.spark, self.path("live_messages"), self.lists)

    @cached_property
    def archive(self) -> MessageHistory:
        return MessageHistory(self.spark, self.path("archived_messages"), self.lists)

    def text_lists(self, *names: str) -> ListFiles:
        """Export the named lists from Parquet to text files in a scratch directory."""
        output_dir = create_scratch_folder(self.spark, "lists") / "lines"
        list_dfs = [self.read(name).withColumn("list", lit(name)) for name in names]
        reduce(DataFrame.unionByName, list_dfs).write.partitionBy("list").text(
            output_dir.path
        )
        paths = {
            name: (output_dir / f"list={name}").make_folder().path for name in names
        }
        return ListFiles(**paths, line_separator="\n")
