"""Tests for shuffling and batch sizing when merging into a stored table."""

import re

import pytest

from threadmill.sources import keyed_table
from threadmill.sources.table import FileFormat
from threadmill.streaming.runner import MIN_BATCHES, _get_files_per_batch


@pytest.mark.parametrize("max_keys", [100, 1])
def test_retained_rows_are_shuffled_only_above_broadcast_threshold(
    spark, warehouse, monkeypatch, capsys, max_keys
):
    def make_df(text_by_id):
        return spark.createDataFrame(list(text_by_id.items()), "id long, text string")

    table = warehouse.keyed_table("wide", ["id"])
    original_writer = FileFormat.writer
    table.replace(make_df(dict.fromkeys([None, *range(40)], "old")))

    def writer_with_explain(self, df, *args):
        df.explain()
        return original_writer(self, df, *args)

    monkeypatch.setattr(FileFormat, "writer", writer_with_explain)
    monkeypatch.setattr(keyed_table, "_MAX_BROADCAST_KEYS", max_keys)
    upserts = dict.fromkeys([None, 1, 40], "new")
    table.merge_wide(make_df(upserts), make_df({**upserts, 0: None}).select("id"))
    plan = capsys.readouterr().out
    is_shuffled = re.search(
        r"Exchange hashpartitioning\(bucket.*Union", plan, re.DOTALL
    )
    assert bool(is_shuffled) == (max_keys == 1)
    rows = table.read().collect()
    assert (
        len(rows) == 41 and dict(rows) == dict.fromkeys(range(1, 40), "old") | upserts
    )


def test_remainder_files_do_not_create_an_extra_batch():
    for n_files in (3, *range(5, 100)):
        assert len(range(0, n_files, _get_files_per_batch(n_files))) == MIN_BATCHES
    assert [_get_files_per_batch(n_files) for n_files in (0, 1, 2, 4)] == [1] * 4
