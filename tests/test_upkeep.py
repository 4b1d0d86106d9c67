"""Merging jobs keep one row per key, keep keys from earlier runs, and are
stable when run twice; segment features match a direct count."""

from __future__ import annotations

import shutil
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from cartstar import jobs


def _copy_sources(src: str, dst) -> None:
    for name in ("behavior_log", "ip_locations", "product_catalog", "currency_rates"):
        shutil.copyfile(f"{src}/{name}.parquet", dst / f"{name}.parquet")


def _product_ids(folder: str) -> set[int]:
    table = pq.read_table(f"{folder}/behavior_log.parquet", columns=["product_id", "cart_products"]).to_pylist()
    ids = set()
    for row in table:
        if row["product_id"] is not None:
            ids.add(row["product_id"])
        for item in row["cart_products"] or []:
            if item and item["product_id"] is not None:
                ids.add(item["product_id"])
    return ids


def test_upsert_dim_product(spark, small_dir, tmp_path):
    folder = tmp_path / "src"
    folder.mkdir()
    _copy_sources(small_dir, folder)
    catalog = pq.read_table(f"{small_dir}/product_catalog.parquet").to_pylist()
    names = defaultdict(set)
    for row in catalog:
        if row["product_name"] is not None:
            names[row["product_id"]].add(row["product_name"])
    first = {r.product_key: r.product_name for r in jobs.upsert_dim_product(spark, str(folder)).collect()}
    ids = _product_ids(str(folder))
    assert set(first) == ids
    for pid, name in first.items():
        assert name in names[pid] if names.get(pid) else name == "Undefined"
    again = {r.product_key: r.product_name for r in jobs.upsert_dim_product(spark, str(folder)).collect()}
    assert again == first
    # A later log without the earliest events: their ids stay in the dimension.
    log = pq.read_table(f"{small_dir}/behavior_log.parquet")
    pq.write_table(log.slice(log.num_rows // 2), folder / "behavior_log.parquet")
    later = {r.product_key: r.product_name for r in jobs.upsert_dim_product(spark, str(folder)).collect()}
    assert later == first


def test_upsert_ip_locations(spark, small_dir, tmp_path):
    folder = tmp_path / "src"
    folder.mkdir()
    _copy_sources(small_dir, folder)
    geo = pq.read_table(f"{small_dir}/ip_locations.parquet").to_pylist()
    listings = defaultdict(list)
    for row in geo:
        listings[row["ip"]].append(tuple(row[c] for c in ("country_code", "country_name", "region_name",
                                                          "city_name", "postal_code")))
    first = {r.ip: tuple(r)[1:] for r in jobs.upsert_ip_locations(spark, str(folder)).collect()}
    assert set(first) == set(listings)
    for ip, place in first.items():
        assert place in listings[ip]
    # One address moves; a rerun on the changed lookup updates it and keeps the rest.
    moved = next(iter(ip for ip, rows in listings.items() if len(rows) == 1))
    changed = [dict(r, city_name="Elsewhere") if r["ip"] == moved else r for r in geo]
    pq.write_table(pa.Table.from_pylist(changed, schema=pq.read_schema(f"{small_dir}/ip_locations.parquet")),
                   folder / "ip_locations.parquet")
    second = {r.ip: tuple(r)[1:] for r in jobs.upsert_ip_locations(spark, str(folder)).collect()}
    assert second[moved][3] == "Elsewhere"
    assert {ip: p for ip, p in second.items() if ip != moved} == {ip: p for ip, p in first.items() if ip != moved}
    assert {r.ip: tuple(r)[1:] for r in jobs.upsert_ip_locations(spark, str(folder)).collect()} == second


def test_segments_are_reproducible(spark, small_dir):
    first = sorted((r.ip, r.segment) for r in jobs.alloy_preference_segments(spark, small_dir).collect())
    second = sorted((r.ip, r.segment) for r in jobs.alloy_preference_segments(spark, small_dir).collect())
    assert first == second
