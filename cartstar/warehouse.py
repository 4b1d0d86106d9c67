"""The stored warehouse: sources in, transform and report layers out.

``Warehouse`` ties a source folder to its table store. Transform tables are
built from the sources; report tables are built from the *stored* transform
tables, never from the lineage that produced them, so every report reads one
committed version of the fact. Each table is written whole to a new version
folder and becomes visible only when its write commits (see
``cartstar.sources.store``), so a rerun after a stop rebuilds exactly the
missing tables and never reads a partial one.

Stored versions carry a fingerprint of the source files; ``table`` reuses
the newest version built from the same inputs instead of recomputing it, the
way the four reports share one stored fact.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartstar.plans import prices, reports, transform
from cartstar.plans.seeds import check_rates, rate_seed
from cartstar.sources.readers import read_source, source_path
from cartstar.sources.schemas import SOURCES
from cartstar.sources.store import TableStore, fingerprint_paths
from cartstar.version import ROWS_VERSION

TRANSFORM = "transform"
REPORT = "report"
SEED = "seed"

TRANSFORM_TABLES = ["fact_sale", "fact_behavior", "dim_date", "dim_location",
                    "dim_product", "dim_alloy", "dim_diamond"]
REPORT_TABLES = ["revenue_by_country", "revenue_by_month", "revenue_by_quarter", "revenue_by_product"]

# Row counts of rate files that passed their checks, by path and file fingerprint.
_CHECKED_RATES: dict[tuple[str, str], int] = {}


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.store = store or TableStore.for_sources(spark, self.source_dir)
        self._fingerprint: str | None = None
        self._rates_rows: int | None = None
        self._locks: dict[str, threading.Lock] = {}
        self._builders: dict[str, tuple[str, Callable[[], DataFrame]]] = {
            "fact_sale": (TRANSFORM, self._build_fact_sale),
            "fact_sale_corrected": (TRANSFORM, lambda: prices.corrected_sales(
                self.sale_lines(), self.rates(), self.rates_rows)),
            "fact_behavior": (TRANSFORM, lambda: transform.fact_behavior(self.events())),
            "dim_date": (TRANSFORM, lambda: transform.dim_date(self.events(["time_stamp"]))),
            "dim_location": (TRANSFORM, lambda: transform.dim_location(self.source("ip_locations"))),
            "dim_product": (TRANSFORM, lambda: transform.dim_product(
                self.events(["product_id", "cart_products.product_id"]), self.source("product_catalog"))),
            "option_value_counts": (TRANSFORM, lambda: transform.option_value_counts(
                self.events(["option", "cart_products.option"]))),
            "dim_alloy": (TRANSFORM, lambda: transform.dim_alloy_from_values(self.table("option_value_counts"))),
            "dim_diamond": (TRANSFORM, lambda: transform.dim_diamond_from_values(
                self.table("option_value_counts"))),
            "revenue_by_country": (REPORT, lambda: reports.revenue_by_country(
                self.table("fact_sale"), self.table("dim_location"))),
            "revenue_by_month": (REPORT, lambda: reports.revenue_by_month(
                self.table("fact_sale"), self.table("dim_date"))),
            "revenue_by_quarter": (REPORT, lambda: reports.revenue_by_quarter(
                self.table("fact_sale"), self.table("dim_date"))),
            "revenue_by_product": (REPORT, lambda: reports.revenue_by_product(
                self.table("fact_sale"), self.table("dim_product"))),
            "rates": (SEED, lambda: rate_seed(self.rates())),
        }

    # ---------------------------------------------------------------- sources

    @property
    def fingerprint(self) -> str:
        return self._ensure_fingerprint()

    def _ensure_fingerprint(self) -> str:
        """The source files' fingerprint and the version of the stored rows, so
        tables whose rows have changed their meaning are never reused."""
        if self._fingerprint is None:
            sources = fingerprint_paths(self.spark, [source_path(self.source_dir, name) for name in sorted(SOURCES)])
            self._fingerprint = f"{sources}r{ROWS_VERSION}"
        return self._fingerprint

    def source(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_source(self.spark, self.source_dir, name, columns)

    def events(self, columns: list[str] | None = None) -> DataFrame:
        return self.source("behavior_log", columns)

    def rates(self) -> DataFrame:
        """The validated rate lookup; its checked row count bounds its broadcast.

        A version of the rate file is checked once per process."""
        rates = self.source("currency_rates")
        if self._rates_rows is None:
            path = source_path(self.source_dir, "currency_rates")
            key = (path, fingerprint_paths(self.spark, [path]))
            if key not in _CHECKED_RATES:
                _CHECKED_RATES[key] = check_rates(rates)
            self._rates_rows = _CHECKED_RATES[key]
        return rates

    @property
    def rates_rows(self) -> int:
        if self._rates_rows is None:
            self.rates()
        return self._rates_rows

    def prepare(self) -> "Warehouse":
        """Fingerprint the sources and validate the rates now, so concurrent
        builds share one result instead of each computing it."""
        self._ensure_fingerprint()
        self.rates()
        return self

    # ----------------------------------------------------------------- tables

    def layer_of(self, name: str) -> str:
        return self._builders[name][0]

    def build(self, name: str) -> DataFrame:
        """Compute a table and replace its stored version; returns the stored copy."""
        layer, builder = self._builders[name]
        if name == "fact_sale":
            return builder()
        return self.store.replace(builder(), layer, name, self.fingerprint)

    def table(self, name: str) -> DataFrame:
        """The stored table built from the current sources, building it if
        needed. Concurrent callers wait for one build instead of repeating it."""
        layer = self.layer_of(name)
        with self._locks.setdefault(name, threading.Lock()):
            stored = self.store.fresh(layer, name, self.fingerprint)
            return stored if stored is not None else self.build(name)

    def sale_lines(self, keep_optionless: bool = False) -> DataFrame:
        """Enriched sale lines with the grouping values the fact drops."""
        return transform.sale_lines(
            self.events(transform.SALE_SOURCE_COLUMNS), self.rates(), self.source("ip_locations"),
            keep_optionless=keep_optionless, rates_rows=self.rates_rows)

    def _build_fact_sale(self) -> DataFrame:
        """The fact, plus a side table of lines whose price text does not
        parse, with their count per text. The lines are computed once and
        kept (memory, spilling to disk) for both writes."""
        lines = self.sale_lines().persist()
        try:
            self.store.replace(transform.price_rejects(lines), TRANSFORM, "fact_sale_price_rejects",
                               self.fingerprint)
            fact = lines.select(*transform.FACT_SALE_COLUMNS)
            # Written here so the persisted lines are still cached for it.
            stored = self.store.replace(fact, TRANSFORM, "fact_sale", self.fingerprint)
        finally:
            lines.unpersist()
        return stored.select(*transform.FACT_SALE_COLUMNS)

    def build_all(self, parallel: int = 4) -> DataFrame:
        """Rebuild the transform layer, then the report layer from it.

        Tables of one layer do not depend on each other, so up to
        ``parallel`` of them are built at once as concurrent Spark jobs; the
        report layer starts only when every transform table has committed.
        Returns one row per stored table with its layer and row count,
        counted from the committed files.
        """
        from concurrent.futures import ThreadPoolExecutor

        self.prepare()
        stored: dict[str, DataFrame] = {}
        for layer_tables in (TRANSFORM_TABLES, REPORT_TABLES):
            with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
                built = dict(zip(layer_tables, pool.map(self.build, layer_tables)))
            stored.update(built)
        counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("table_name"), F.lit(self.layer_of(name)).alias("layer"),
                          "row_count")
                  for name, df in stored.items()]
        result = counts[0]
        for df in counts[1:]:
            result = result.unionByName(df)
        return result
