"""Catalog of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.plans import blocks, devices, feed, homes, learned, lists, replays

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (replays, homes, blocks, lists, feed, devices, learned)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
