"""How many units of each product will sell in the coming weeks."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartstar.operators.dedup import one_row_per_event
from cartstar.plans.transform import CHECKOUT

WEEK = 7 * 86400
#: Weeks to forecast, and weeks whose mean counts as a product's recent and usual sales.
AHEAD, RECENT, USUAL = 4, 4, 26
#: The forecast is tried on this many earlier spans of ``AHEAD`` weeks.
TRIALS = 3


def product_demand_forecast(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Expected units of every product in each of the four weeks from ``cutoff`` (UTC midnight) on.

    The forecast is the average of two: the product's mean week over the last half year, and a fitted one. The fit
    is a weighted sum of that mean, the mean week over the last four weeks, and a constant. Its weights are those that would have
    served best in the three months before the cutoff, by least squares over all products. Averaging steadies
    it where few units sell. Later events are not read. Forecasts are never below 0.
    """
    end = int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp())
    orders = one_row_per_event(events.where((F.col("collection") == CHECKOUT) & (F.col("time_stamp") < end))
                               .select("event_id", "time_stamp", "cart_products"))
    items = orders.select(F.floor((end - 1 - F.col("time_stamp")) / WEEK).alias("age"),
                          F.explode("cart_products").alias("item")).select(
        "age", "item.product_id", F.col("item.amount").cast("double").alias("units")).where("product_id IS NOT NULL")

    def weekly(first: int, weeks: int) -> F.Column:
        """Mean units a week over ``weeks`` weeks, the latest of them ``first`` weeks before the cutoff."""
        inside = F.col("age").between(first, first + weeks - 1)
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0.0)) / weeks

    starts = range(0, (TRIALS + 1) * AHEAD, AHEAD)
    means = items.groupBy("product_id").agg(*[weekly(at, RECENT).alias(f"recent_{at}") for at in starts],
                                            *[weekly(at, USUAL).alias(f"usual_{at}") for at in starts])
    # Normal equations over all trials: twelve sums, whatever the number of products.
    trials = [[F.lit(1.0), F.col(f"usual_{at}"), F.col(f"recent_{at}"), F.col(f"recent_{at - AHEAD}")]
              for at in starts[1:]]
    products = [F.sum(sum((trial[i] * trial[j] for trial in trials), F.lit(0.0))) for i in range(3) for j in range(4)]
    sums = np.array([total or 0.0 for total in means.agg(*products).first()]).reshape(3, 4)
    weights = np.linalg.lstsq(sums[:, :3], sums[:, 3], rcond=1e-9)[0].round(6).tolist()
    fitted = weights[0] + weights[1] * F.col("usual_0") + weights[2] * F.col("recent_0")
    expected = (fitted + F.col("usual_0")) / 2
    weeks = F.array(*[F.lit(cutoff.date() + dt.timedelta(weeks=week)) for week in range(AHEAD)])
    return means.select("product_id", F.explode(weeks).alias("week_start"),
                        F.greatest(expected, F.lit(0.0)).alias("units_forecast"))
