"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from lodgeframe.operators import context, snapshots
from lodgeframe.plans import batch
from tests.oracle import assert_same_rows, run_sql


def test_history_intervals_match(spark, odd_dir):
    got = batch.listing_snapshot_history(spark, odd_dir).select("listing_id", "valid_from", "valid_to", "is_current")
    assert_same_rows(got, run_sql(odd_dir, snapshots.LISTING_SNAPSHOT_HISTORY_SQL))
