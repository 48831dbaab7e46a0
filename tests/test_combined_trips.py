"""Combined trips: clean and rejected rows together are the delivered rows."""

from __future__ import annotations

import json

from martwright.plans import combined_trips
from martwright.workspace import read_table


def test_clean_and_rejected_rows_are_the_input(spark, odd_dir, scratch):
    sources = {kind: read_table(spark, odd_dir, f"{kind}_trips") for kind in ("yellow", "green")}
    clean, rejected = combined_trips.combine_trip_sources(sources, f"{scratch}/trips")
    for kind, trips in sources.items():
        rows = rejected.where(rejected.source_type == kind).collect()
        assert clean.where(clean.source_type == kind).count() + sum(r.copies for r in rows) == trips.count()
        assert {r.reason for r in rows} <= {"invalid pickup", "outside month", "repeated row"}
        assert all(set(json.loads(r.source_row)) == {c.lower() for c in trips.columns} for r in rows)
    assert "repeated row" in {r.reason for r in rejected.collect()}
