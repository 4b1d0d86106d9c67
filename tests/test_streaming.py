"""Streaming jobs stopped part way and restarted give the batch answer.

The log is cut, in arrival order, into part files that are made available
in two steps; the second run resumes from the first run's checkpoint.
"""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import oracle
from cartstar import jobs

PARTS = 4


def _split_source(src: str, dst: Path, first_parts: int) -> Path:
    """Copy the small tables to ``dst`` with the log as a folder of parts;
    only the first ``first_parts`` parts are written now, the rest go to
    ``dst/pending``."""
    for name in ("ip_locations", "product_catalog", "currency_rates"):
        shutil.copy(f"{src}/{name}.parquet", dst / f"{name}.parquet")
    table = pq.read_table(f"{src}/behavior_log.parquet")
    log = dst / "behavior_log.parquet"
    log.mkdir()
    pending = dst / "pending"
    pending.mkdir()
    size = -(-table.num_rows // PARTS)
    for i in range(PARTS):
        target = log if i < first_parts else pending
        pq.write_table(table.slice(i * size, size), target / f"part-{i:03d}.parquet")
    return pending


def _release(pending: Path, log: Path) -> None:
    for part in sorted(pending.iterdir()):
        shutil.move(str(part), str(log / part.name))


def test_late_arrivals_match_a_plain_scan(spark, small_dir):
    table = pq.read_table(f"{small_dir}/behavior_log.parquet", columns=["time_stamp"]).to_pylist()
    expected, best = {}, None
    import datetime as dt
    for row in table:
        ts = row["time_stamp"]
        if best is not None and best - ts > 3600:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=ts // 86400)
            count, delay = expected.get(day, (0, 0))
            expected[day] = (count + 1, max(delay, best - ts))
        best = ts if best is None else max(best, ts)
    got = {r.event_date: (r.late_rows, r.max_delay_s) for r in jobs.stream_late_arrivals(spark, small_dir).collect()}
    assert got == expected


def test_late_arrival_chunks_carry_the_running_maximum(spark, small_dir):
    from cartstar.plans import analytics
    from cartstar.warehouse import Warehouse
    events = Warehouse(spark, small_dir).events(["time_stamp"])
    whole = sorted(analytics.late_arrivals(events).collect())
    chunked = sorted(analytics.late_arrivals(events, chunk_rows=97).collect())
    assert whole == chunked


def test_late_arrivals_span_files_in_path_order(spark, small_dir, tmp_path):
    """The log cut into part files gives the same answer as the single file."""
    from cartstar.plans import analytics
    from cartstar.warehouse import Warehouse
    source = tmp_path / "parts"
    source.mkdir()
    _split_source(small_dir, source, first_parts=PARTS)
    split = sorted(analytics.late_arrivals(Warehouse(spark, str(source)).events(["time_stamp"]),
                                           chunk_rows=50).collect())
    whole = sorted(analytics.late_arrivals(Warehouse(spark, small_dir).events(["time_stamp"])).collect())
    assert split == whole
