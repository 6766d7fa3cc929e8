"""Upserts on plain Parquet."""

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from hearthwatch.sinks.tables import cluster_by
from hearthwatch.storage import COMPLETE_MARKER, Location, cached

_BUCKET_COLUMN = "bucket"
_STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static"}


class UpsertTable:
    """Merge-on-read table with one row per key. Each load adds a directory of changed rows.

    Keys are hashed into ``buckets``, which defaults to the session's shuffle partition count at
    table creation. ``merge`` reduces rows with the table's schema to one per key, and is applied to
    a bucket's loads on read. A load compacts any bucket it changes that already has
    ``loads_per_bucket`` loads. Unchanged buckets are neither read nor written.

    Each load is committed atomically by a marker file that lists the loads of every bucket.
    An instance sees a snapshot of the table from when it was opened, plus its own loads.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        loads_per_bucket: int = 16,
        buckets: int | None = None,
    ) -> None:
        self._root = Location(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._merge = merge
        self._loads_per_bucket = loads_per_bucket
        names = self._root.child_names()
        if not all(map(str.isdigit, names)):
            raise FileExistsError(
                f"{path} holds files that are no loads of an upserted table"
            )
        latest = next(
            (name for name in reversed(names) if (self._root / name).is_complete()),
            None,
        )
        if latest is None:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._next = 0
            self._label = None
            self._loads = [[] for _ in range(buckets)]
        else:
            commit = json.loads((self._root / latest / COMPLETE_MARKER).read_text())
            self._next = int(latest) + 1
            self._label = commit["label"]
            self._loads = commit["loads"]

    def exists(self) -> bool:
        return self._next > 0

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the full table, or look up ``keys`` by scanning only their buckets."""
        if keys is None:
            return self._merge(self._unmerged(range(len(self._loads))))
        df = self._unmerged(self._buckets_of(keys))
        return self._merge(
            df.join(keys.select(*self._keys).distinct(), self._keys, "left_semi")
        )

    def upsert(self, changes: DataFrame, label: str | None = None) -> None:
        """Upsert ``changes``, skipping the load as a retry if ``label`` matches the last label.

        Idempotent loads do not need a label.
        """
        if label is not None and label == self._label:
            return
        load_dir = self._folder(self._next)
        to_compact = {
            n
            for n, loads in enumerate(self._loads)
            if len(loads) >= self._loads_per_bucket
        }
        with ExitStack() as stack:
            if to_compact:
                changes = self._merge(changes)
                stack.enter_context(cached(changes))
                to_compact &= self._buckets_of(changes)
            merged_df = self._merge(changes.unionByName(self._unmerged(to_compact)))
            writer = cluster_by(
                merged_df.withColumn(_BUCKET_COLUMN, self._bucket()), _BUCKET_COLUMN
            ).write
            writer.save(
                load_dir.path,
                "parquet",
                "overwrite",
                _BUCKET_COLUMN,
                **_STATIC_OVERWRITE_OPTIONS,
            )

        loads = [
            [] if bucket in to_compact else [*ids]
            for bucket, ids in enumerate(self._loads)
        ]
        for name in load_dir.child_names():
            if name.startswith(f"{_BUCKET_COLUMN}="):
                loads[int(name.partition("=")[2])].append(self._next)
        label = self._label if label is None else label
        load_dir.mark_complete(json.dumps({"label": label, "loads": loads}))
        self._next, self._label, self._loads = self._next + 1, label, loads

    def superseded(self) -> list[str]:
        """List load directories that new readers no longer use. Retention is up to the owner."""
        active_ids = {self._next - 1}.union(*self._loads)
        load_ids = map(int, self._root.child_names())
        return [
            self._folder(n).path
            for n in load_ids
            if n < self._next and n not in active_ids
        ]

    def _folder(self, load_id: int) -> Location:
        return self._root / f"{load_id:012d}"

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), lit(len(self._loads)))

    def _buckets_of(self, df: DataFrame) -> set[int]:
        return {bucket for [bucket] in df.select(self._bucket()).distinct().collect()}

    def _unmerged(self, buckets: Iterable[int]) -> DataFrame:
        paths = [
            (self._folder(load_id) / f"{_BUCKET_COLUMN}={bucket}").path
            for bucket in buckets
            for load_id in self._loads[bucket]
        ]
        return self._root.spark.read.schema(self._schema).parquet(*paths)
