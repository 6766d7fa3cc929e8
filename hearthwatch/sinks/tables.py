"""Idempotent table writers: reruns do not create duplicates."""

from pyspark.sql import DataFrame

from hearthwatch.storage import COMPLETE_MARKER, Location


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table with :func:`write_table` and read it back."""
    write_table(df, path, *partition_by)
    return _read_table(df, path)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite partitions with :func:`write_partitions` and read back the full table."""
    write_partitions(df, path, *partition_by)
    return _read_table(df, path)


def write_table(
    df: DataFrame, path: str, *partition_by: str, file_format: str = "parquet"
) -> None:
    """Overwrite the table at ``path``. Raise if its existing contents are not Spark output."""
    target = Location(df.sparkSession, path)
    names = set(target.child_names())
    if names and names.isdisjoint([COMPLETE_MARKER, "_SUCCESS", "_temporary"]):
        raise FileExistsError(
            f"{path} holds files that are no table, so it is not replaced"
        )
    _overwrite(df, path, list(partition_by), file_format, "static")
    target.mark_complete()


def write_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Dynamically overwrite the partitions present in ``df``, without listing the others."""
    _overwrite(df, path, list(partition_by), "parquet", "dynamic")


def write_once(
    df: DataFrame, batch_dir: Location, file_format: str = "parquet"
) -> None:
    """Write a batch unless its directory is marked complete, overwriting any partial output."""
    if not batch_dir.is_complete():
        df.write.save(batch_dir.path, format=file_format, mode="overwrite")
        batch_dir.mark_complete()


def cluster_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` to avoid small files. Spark splits oversized partitions."""
    return df.hint("rebalance", *columns) if columns else df


def _overwrite(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    file_format: str,
    overwrite_mode: str,
) -> None:
    cluster_by(df, *partition_by).write.option(
        "partitionOverwriteMode", overwrite_mode
    ).save(path, format=file_format, mode="overwrite", partitionBy=partition_by)


def _read_table(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
