"""How much of each product will be sold next month, learnt from all products' past months."""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoiceflow.functions.dates import month_start
from invoiceflow.session import ensure_checkpoint_dir

#: What a month's sales are predicted from: the month before, the mean of the three before,
#: the same month a year earlier (the mean before there is one), and the mean of all months before.
SIGNS = ["last_month", "last_quarter", "last_year", "mean"]
#: Pulls the weights towards forecasting the mean, which stands where nothing can be learnt yet.
PRIOR_WEIGHT = 1.0


def monthly_sales(sold: DataFrame) -> DataFrame:
    """Quantity of each product sold in each month; lines without a date or product are left out."""
    return (sold.filter(F.col("sold_at").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id", month_start(F.col("sold_at")).alias("month"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("quantity")))


def sales_history(monthly: DataFrame, month: dt.date) -> DataFrame:
    """Every month from a product's first sale to ``month``, with its quantity (NULL in ``month``) and the signs known before it."""
    past = monthly.filter(F.col("month") < F.lit(month))
    first = past.groupBy("product_id").agg(F.min("month").alias("first"))
    months = first.select("product_id", F.explode(F.sequence("first", F.lit(month), F.expr("interval 1 month"))).alias("month"))
    sold = months.join(past, ["product_id", "month"], "left").withColumn(
        "quantity", F.when(F.col("month") < F.lit(month), F.coalesce("quantity", F.lit(0.0))))
    # One row per month here, however many lines a product has.
    order = Window.partitionBy("product_id").orderBy("month")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return sold.select("product_id", "month", "quantity", F.lag("quantity").over(order).alias("last_month"),
                       F.avg("quantity").over(order.rowsBetween(-3, -1)).alias("last_quarter"),
                       F.coalesce(F.lag("quantity", 12).over(order), F.avg("quantity").over(before)).alias("last_year"),
                       F.avg("quantity").over(before).alias("mean")).filter(F.col("mean").isNotNull())


def fit_weights(history: DataFrame) -> np.ndarray:
    """Weights of the signs by least squares over all past months; misses count less for products that sell much."""
    share = 1 / (1 + F.abs("mean"))
    pairs = list(combinations_with_replacement([*SIGNS, "quantity"], 2))
    sums = history.filter(F.col("quantity").isNotNull()).agg(*[F.sum(F.col(a) * F.col(b) * share) for a, b in pairs]).first()
    found = {pair: value or 0.0 for pair, value in zip(pairs, sums, strict=True)}
    n = len(SIGNS)
    left, right = PRIOR_WEIGHT * np.eye(n), np.zeros(n)
    right[SIGNS.index("mean")] = PRIOR_WEIGHT
    for i, a in enumerate(SIGNS):
        right[i] += found[a, "quantity"]
        for j in range(i, n):
            left[i, j] += found[a, SIGNS[j]]
            left[j, i] = left[i, j]
    return np.linalg.solve(left, right)


def forecast_demand(monthly: DataFrame, products: DataFrame, month: dt.date | None = None) -> DataFrame:
    """Expected sales of every stocked product in ``month`` (default: the month after the last sale), never below 0.

    Expected is the mean that such months bring, so totals over products hold;
    most months of a product with rare large orders stay below it.
    Sales in ``month`` and later play no part. ``usual_miss`` is the mean
    distance between what the same weights give for the product's past months
    and what was sold then; it is NULL with less than two months of sales.
    Products never sold before are expected to sell nothing.
    """
    ensure_checkpoint_dir(monthly.sparkSession)
    monthly = monthly.checkpoint()  # a row per product and month, read for the weights and again for the forecast
    if month is None:
        last = monthly.agg(F.add_months(F.max("month"), 1)).first()[0]
        month = last or dt.date.today().replace(day=1)
    history = sales_history(monthly, month)
    weights = fit_weights(history)
    expected = F.greatest(sum((F.col(s) * float(w) for s, w in zip(SIGNS, weights, strict=True)), F.lit(0.0)), F.lit(0.0))
    now = F.col("month") == F.lit(month)
    found = history.withColumn("expected", expected).groupBy("product_id").agg(
        F.max(F.when(now, F.col("expected"))).alias("expected"), F.max(F.when(now, F.col("last_month"))).alias("last_month"),
        F.avg(F.abs(F.col("quantity") - F.col("expected"))).alias("usual_miss"))
    return (products.filter(F.col("is_stocked") & ~F.col("is_blocked")).select("product_id", "name", "unit").join(found, "product_id", "left")
            .select("product_id", "name", "unit", F.lit(month).alias("month"), F.round(F.coalesce("expected", F.lit(0.0)), 2).alias("expected"),
                    F.coalesce("last_month", F.lit(0.0)).alias("last_month"), F.round("usual_miss", 2).alias("usual_miss")))
