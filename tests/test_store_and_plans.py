"""Stored tables are replaced atomically and reruns are stable; the main
plans push filters into the scan, broadcast only checked lookups and keep
all work in the JVM."""

from __future__ import annotations

import shutil
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartstar import jobs
from cartstar.plans import transform
from cartstar.sources.readers import SchemaMismatch, read_source
from cartstar.sources.store import TableStore
from cartstar.warehouse import TRANSFORM_TABLES, Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df):
    return sorted(df.collect(), key=repr)


def test_uncommitted_version_is_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([(1,), (2,)], "x int")
    store.replace(first, "layer", "t")
    # A version whose write never committed: data files but no _SUCCESS marker.
    broken = tmp_path / "wh" / "layer" / "t" / "v99999999999999999999-deadbeef-adhoc"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not parquet")
    assert sorted(r.x for r in store.read("layer", "t").collect()) == [1, 2]


def test_replace_makes_a_new_current_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.replace(spark.createDataFrame([(1,)], "x int"), "layer", "t", "fp1")
    store.replace(spark.createDataFrame([(2,)], "x int"), "layer", "t", "fp2")
    assert [r.x for r in store.read("layer", "t").collect()] == [2]
    assert [r.x for r in store.fresh("layer", "t", "fp1").collect()] == [1]


def test_warehouse_rerun_leaves_the_same_tables(spark, small_dir):
    first = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small_dir).collect()}
    wh = Warehouse(spark, small_dir)
    snapshot = {name: rows(wh.store.read("transform", name)) for name in TRANSFORM_TABLES}
    second = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, small_dir).collect()}
    assert first == second
    for name in TRANSFORM_TABLES:
        assert rows(wh.store.read("transform", name)) == snapshot[name]


def test_refresh_replaces_only_its_dates(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    before = rows(wh.table("fact_sale"))
    rebuilt = jobs.refresh_fact_sale_dates(spark, small_dir, "2019-12-01", "2019-12-31").collect()
    after = rows(wh.store.read("transform", "fact_sale"))
    assert after == before
    assert rebuilt and all("20191201" <= r.date_key <= "20191231" for r in rebuilt)


def test_refresh_keeps_lines_of_other_dates_when_the_log_changes(spark, small_dir, tmp_path):
    for name in ("behavior_log", "ip_locations", "product_catalog", "currency_rates"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    wh = Warehouse(spark, str(tmp_path))
    before = [tuple(r) for r in wh.table("fact_sale").collect()]
    december = pc.less(pq.read_table(tmp_path / "behavior_log.parquet")["time_stamp"], 1575158400)  # 2019-12-01
    pq.write_table(pq.read_table(tmp_path / "behavior_log.parquet").filter(december), tmp_path / "behavior_log.parquet")
    assert jobs.refresh_fact_sale_dates(spark, str(tmp_path), "2019-12-01", "2019-12-31").count() == 0
    after = [tuple(r) for r in wh.store.read("transform", "fact_sale").collect()]
    assert Counter(after) == Counter(row for row in before if not row[0].startswith("201912"))
    rebuilt = Warehouse(spark, str(tmp_path)).table("fact_sale")
    assert all(row.date_key < "20191201" for row in rebuilt.collect())


def test_schema_check_names_table_and_column(spark, tmp_path):
    bad = tmp_path / "bad"
    bad.mkdir()
    spark.createDataFrame([("1", "x")], "product_id string, product_name string") \
        .write.parquet(str(bad / "product_catalog.parquet"))
    with pytest.raises(SchemaMismatch, match="product_catalog.product_id"):
        read_source(spark, str(bad), "product_catalog")


def test_fact_plan_pushes_the_filter_and_prunes_columns(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    fact = transform.fact_sale(wh.events(transform.SALE_SOURCE_COLUMNS), wh.rates(),
                               wh.source("ip_locations"), rates_rows=wh.rates_rows)
    plan = plan_text(fact)
    assert "EqualTo(collection,checkout_success)" in plan
    assert "event_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert python_node not in plan


def test_reports_have_no_python_or_cartesian_steps(spark, small_dir):
    for name in ("revenue_by_country", "revenue_by_month", "revenue_by_product", "audit_orphan_keys",
                 "cart_abandonment", "product_pairs", "price_anomalies"):
        plan = plan_text(getattr(jobs, name)(spark, small_dir))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (name, node)


def test_results_ignore_partitioning(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    events = wh.events(transform.SALE_SOURCE_COLUMNS)
    a = transform.fact_sale(events, wh.rates(), wh.source("ip_locations"))
    b = transform.fact_sale(events.repartition(17), wh.rates(), wh.source("ip_locations").repartition(3))
    assert rows(a) == rows(b)
    assert a.where(F.col("total_price").isNotNull()).count() > 0


def test_large_lookups_are_joined_by_shuffle_with_the_same_result(spark, small_dir, monkeypatch):
    from cartstar.operators import lookups
    wh = Warehouse(spark, small_dir)
    events = wh.events(transform.SALE_SOURCE_COLUMNS)
    broadcast_plan = transform.fact_sale(events, wh.rates(), wh.source("ip_locations"))
    expected = rows(broadcast_plan)
    monkeypatch.setattr(lookups, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = transform.fact_sale(events, wh.rates(), wh.source("ip_locations"))
        plan = plan_text(shuffled)
        result = rows(shuffled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert result == expected


def test_fact_sets_aside_unparsed_prices_with_item_counts(spark, odd_dir):
    import oracle
    jobs.fact_sale(spark, odd_dir)
    wh = Warehouse(spark, odd_dir)
    rejects = {r.price_text: r.items for r in wh.store.read("transform", "fact_sale_price_rejects").collect()}
    con = oracle.connect(odd_dir)
    expected = dict(con.execute("""
        WITH items AS (
          SELECT it.price AS t,
                 CASE WHEN regexp_full_match(it.price, '[0-9]{1,3}(,[0-9]{3})*\\.[0-9]{2}') THEN replace(it.price, ',', '')
                      ELSE translate(translate(it.price, '''.', ''), ',٫', '..') END AS c
          FROM behavior_log e, unnest(e.cart_products) AS u(it)
          WHERE e.collection = 'checkout_success' AND len(it.option) > 0)
        SELECT t, count(*) FROM items WHERE t IS NULL OR NOT regexp_full_match(c, '[0-9]+(\\.[0-9]+)?')
        GROUP BY t""").fetchall())
    assert rejects == expected


def test_day_generations_keep_the_newest_committed_copy_of_each_day(spark, tmp_path):
    from cartstar.sources.store import DayGenerations
    table = DayGenerations(spark, str(tmp_path / "days"))
    assert table.read() is None
    table.write(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "day int, v string"), 0)
    table.write(spark.createDataFrame([(2, "z")], "day int, v string"), 1)
    # A generation whose write never committed: a day folder but no _SUCCESS marker.
    broken = tmp_path / "days" / "g000000000009-deadbeef" / "_day=1"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not parquet")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "z")]
    assert sorted(tuple(r) for r in table.read([2]).collect()) == [(2, "z")]
    assert table.read([7]) is None
