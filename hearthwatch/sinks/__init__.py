"""Data sinks: the alarm feed, date-partitioned tables, upsert tables and the message archive."""
