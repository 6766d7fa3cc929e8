"""Test loading the manually maintained registry lists and applying card changes."""

import pytest

from hearthwatch.jobs import records
from hearthwatch.operators import card_edits, registry
from hearthwatch.sources.lists import ListFiles
from hearthwatch.sources.tables import SCHEMAS
from tests.builders import (
    timestamp_at,
    make_df,
    lines,
    write_list_files,
    collect_sorted_rows,
)


def make_card_changes_df(spark, rows):
    return make_df(spark, rows, SCHEMAS["card_changes"])


def test_device_lines_are_parsed_verbatim(spark):
    door_lines_df = lines(
        spark, ["a,home,more", "a,home", "short,", "", ",x", "b,,x", ' C ,"h"', "d，e"]
    )
    assert collect_sorted_rows(
        registry.parse_device_registry(door_lines_df, lines(spark, ["a,甲"]))
    ) == [
        ("", "mc", "x"),
        (" C ", "mc", '"h"'),
        ("a", "hw", "甲"),
        ("a", "mc", "home"),
        ("a", "mc", "home"),
        ("b", "mc", ""),
    ]


def test_flag_must_be_plain_32_bit_integer(spark):
    flags = ["+1", "01", "-2147483648", " 0", "0 ", "0.0", "", "2147483648", "１"]
    cards_df = registry.parse_card_registry(
        lines(spark, [f"card,{flag}" for flag in flags])
    )
    assert collect_sorted_rows(cards_df, "flag") == [(-2147483648,), (1,), (1,)]


def test_sensor_requires_id_and_flag_in_fourth_field(spark):
    raw_lines = ["s,,,1,more", ",block,hall,0", 's,block,"a, b",0', "s,block,hall"]
    assert collect_sorted_rows(
        registry.parse_sensor_registry(lines(spark, raw_lines))
    ) == [("s", "", "", 1)]


def test_lint_reports_all_issues_per_line(spark):
    list_contents = [
        ["A,h", "ok,h"],
        ["A,h", "", ""],
        ["K,0", "k,0"],
        ["s,b,l,0", "s,b,l,0"],
    ]
    assert collect_sorted_rows(
        registry.lint(*(lines(spark, raw_lines) for raw_lines in list_contents))
    ) == [
        ("door_list", "A,h", "never_matches", 1),
        ("door_list", "A,h", "repeated_id", 1),
        ("infrared_list", "", "unreadable", 2),
        ("infrared_list", "A,h", "never_matches", 1),
        ("infrared_list", "A,h", "repeated_id", 1),
        ("sensor_list", "s,b,l,0", "repeated_id", 2),
    ]


def test_reloading_list_overwrites_table(spark, tmp_path):
    list_files = write_list_files(tmp_path, card_list=["old,0"])
    table_path = str(tmp_path / "cards")
    records.store_card_registry(spark, list_files, table_path)
    (tmp_path / "card_list").write_bytes("甲,0\r\nnew,1\r\n".encode())
    assert collect_sorted_rows(
        records.store_card_registry(spark, list_files, table_path)
    ) == [("new", 1), ("甲", 0)]


def test_missing_list_error_includes_list_name(spark):
    with pytest.raises(ValueError, match="card_list"):
        ListFiles().cards(spark)


def test_stale_and_replayed_card_changes_are_ignored(spark, tmp_path):
    list_files = write_list_files(tmp_path, card_list=["kept,1", "kept,0", "dropped,0"])
    table_path = str(tmp_path / "cards")
    first_batch = [
        (1, "dropped", "drop", None, timestamp_at(60)),
        (2, "new", "put", 1, timestamp_at(0)),
        (3, "new", "PUT", 0, timestamp_at(99)),
    ]
    late_batch = [
        (4, "dropped", "put", 0, timestamp_at(0)),
        (5, "new", "put", 0, timestamp_at(0)),
    ]
    quarantine_path = str(tmp_path / "quarantine")

    for batch in (first_batch, late_batch, first_batch):
        cards_df = records.apply_card_changes(
            spark,
            make_card_changes_df(spark, batch),
            list_files,
            table_path,
            quarantine_path,
        )

    assert collect_sorted_rows(cards_df) == [
        ("kept", 0, None),
        ("new", 0, timestamp_at(0)),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path), "change_id", "reason"
    ) == [(3, "unknown_type")]


def test_flag_history_ignores_no_op_updates(spark):
    changes = [("put", 0, 10), ("put", 1, 4000), ("drop", None, 8000), ("put", 1, 9000)]
    rows = [
        (time, "card", change_type, flag, timestamp_at(time))
        for change_type, flag, time in changes
    ]
    cards_df = registry.parse_card_registry(lines(spark, ["card,0"]))
    history_df = card_edits.build_flag_history(
        card_edits.build_flag_timeline(cards_df, make_card_changes_df(spark, rows))
    )
    assert collect_sorted_rows(history_df.drop("card_id")) == [
        (0, None, timestamp_at(4000)),
        (1, timestamp_at(4000), timestamp_at(8000)),
        (1, timestamp_at(9000), None),
    ]
