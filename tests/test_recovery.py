"""Tests that interrupted, replayed and rolled-back loads neither lose nor duplicate rows."""

from __future__ import annotations

import pytest

from carryover.model import BALANCE
from carryover.plans.audit import LOAD_LOG, quarantine_table
from carryover.plans.ledger import LOADED_FILES
from carryover.plans.recovery import (
    RollbackError,
    back_out_shard,
    load_revertibly,
    load_shard_by_shard,
    replay_balance_load,
)
from carryover.plans.repairs import correct_sub_balances
from carryover.sources.warehouse import Warehouse
from tests.support import to_multiset, make_file_rows, write_tables


def test_replay_changes_only_load_log(spark, awkward_dir, store_dir):
    replay_balance_load(spark, awkward_dir, store_dir)
    store = Warehouse(spark, awkward_dir, store_dir)
    changed_tables = [
        name for name, table in store.manifest.tables.items() if table.added_by(2).parts
    ]
    assert changed_tables == [LOAD_LOG]
    assert to_multiset(
        store.read_added(LOAD_LOG).select("file_path", "status", "loaded", "failed")
    ) == to_multiset(
        (row.file_path, "already_loaded", 0, 0) for row in store[LOADED_FILES].collect()
    )
    assert not store[quarantine_table(BALANCE)].isEmpty()


def test_shard_rollback_is_idempotent_and_allows_reload(spark, tmp_path, store_dir):
    lines = [
        *make_file_rows("balance", "sub_chunk", 1, "1|1|764|1||"),
        *make_file_rows("balance", "sub_chunk", 2, "1|1|764|2||", "2|1|764|2||"),
        *make_file_rows("balance", "sub_chunk", 3, "2|1|764|3||", "3|1|764|3||"),
    ]
    job_args = (spark, write_tables(tmp_path / "data", file_lines=lines), store_dir)
    with pytest.raises(RollbackError, match="no revertible load"):
        back_out_shard(*job_args, shard=2)

    loaded_rows = to_multiset(load_revertibly(*job_args))
    with pytest.raises(ValueError, match="name the shard"):
        back_out_shard(*job_args)
    for _ in range(2):
        remaining_df = back_out_shard(*job_args, shard=2).select(
            "obj_id0", "loaded_shard"
        )
        assert to_multiset(remaining_df) == to_multiset([(1, 1), (3, 3)])
    assert to_multiset(load_revertibly(*job_args)) == loaded_rows

    correct_sub_balances(*job_args)
    with pytest.raises(RollbackError, match="rewritten"):
        back_out_shard(*job_args, shard=1)
