"""Skew-tolerant joins between a large DataFrame and a lookup table.

Registries and other lookups grow with the service, so none is broadcast without a size check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that spreads hot keys in ``df`` across tasks.

    Adaptive query execution broadcasts a small lookup, or else splits the skewed partitions. It
    cannot split a shuffle that is shared with an upstream or downstream aggregation on the same
    key, so a redundant join key is added to give the join its own shuffles. Streams use
    ``streaming.lookups`` instead.
    """
    key_hash = F.hash(*join_keys)
    df = df.withColumn("key_hash", key_hash)
    lookup = lookup.withColumn("key_hash", key_hash)
    return df.join(lookup, [*join_keys, "key_hash"], how).drop("key_hash")
