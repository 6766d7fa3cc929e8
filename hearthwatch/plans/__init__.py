"""Predefined queries over a folder of tables, each a function ``(spark, folder) -> DataFrame``.

See ``sources.tables`` for the folder layout. Plans that write data or run a stream use shared
scratch space and return what was written; use ``hearthwatch.jobs`` for persistent output. The
accompanying SQL files define equivalent DuckDB queries; see ``plans.definitions``.
"""
