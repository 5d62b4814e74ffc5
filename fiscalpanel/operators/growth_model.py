"""Predicting published growth from panel growth.

A linear model of the panel's two growth measures is fitted on quarters whose
results were known at a cut, and judged on those published after it, next to
the guess that a company grows as it last did. The same fit on all known
results then predicts the quarters that aren't published yet, the one in
progress included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.operators.backtest import panel_growth, published_results, quarter_pairs

FEATURES = ["cs_growth", "index_growth"]
#: Fewer known quarters than this give no model.
LEAST_QUARTERS = 20


def fit_growth(known: DataFrame) -> Column:
    """The predicted growth as an expression of the features, fitted to ``reported_growth``; null without a model."""
    rows = known.select(*FEATURES, "reported_growth").dropna()
    if rows.count() < LEAST_QUARTERS:
        return F.lit(None).cast("double")
    # The normal equations need one pass of sums; the light penalty keeps them solvable if the measures agree.
    model = LinearRegression(featuresCol="features", labelCol="reported_growth", solver="normal", regParam=1e-4).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    )
    predicted = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        predicted += F.lit(float(weight)) * F.col(name)
    return predicted


def panel_sales_model(
    sales: DataFrame,
    options: DataFrame,
    daily_panel: DataFrame,
    calendar: DataFrame,
    results: DataFrame,
    covered: DataFrame,
    as_of: dt.date,
    held_out_days: int = 365,
) -> DataFrame:
    """Predictions for covered companies' quarters: ``held out`` ones with their results, and ``forecast`` ones.

    A forecast is for a quarter later than all that the company has published; a company without results gets one for
    its newest quarters alone. ``last_growth`` is the company's growth in its last published quarter before this one.
    ``beats_last_growth`` tells on every row whether the model was nearer than that guess, on average over all held-out
    quarters; it is null without any.
    """
    cut = as_of - dt.timedelta(days=held_out_days)
    companies = covered.select("parent_merchant").distinct()
    keys = ["parent_merchant", "label"]
    published = published_results(results, as_of)
    at_cut = published_results(results, cut).select(*keys, F.col("reported_growth").alias("growth_at_cut"))
    quarters = (
        quarter_pairs(calendar, with_prelim=True)
        .join(published, keys, "left")
        .join(at_cut, keys, "left")
        .join(companies.withColumn("covered", F.lit(True)), "parent_merchant", "left")
        .withColumn("known_before", F.coalesce("first_published", F.lit(as_of)))
        .checkpoint(eager=True)
    )
    growth = panel_growth(sales, options, daily_panel, quarters)
    rows = quarters.join(growth, keys).checkpoint(eager=True)

    by_time = Window.partitionBy("parent_merchant").orderBy("begin_date").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("last_growth", F.last("reported_growth", ignorenulls=True).over(by_time))
    held_out = (F.col("first_published") > F.lit(cut)) & F.col("reported_growth").isNotNull()
    learnt = fit_growth(rows.select(*FEATURES, F.col("growth_at_cut").alias("reported_growth")))
    final = fit_growth(rows)
    company = Window.partitionBy("parent_merchant")
    newest = F.max(F.when(F.col("first_published").isNotNull(), F.col("begin_date"))).over(company)
    coming = F.col("first_published").isNull() & (F.col("begin_date") > F.coalesce(newest, F.lit(cut)))
    rows = rows.withColumn("coming", coming)
    role = F.when(held_out, "held out").when(F.col("coming"), "forecast")
    predicted = F.when(held_out, learnt).otherwise(final)
    found = rows.filter("covered").select(
        *keys,
        role.alias("role"),
        *FEATURES,
        predicted.alias("predicted_growth"),
        "last_growth",
        F.when(held_out, F.col("reported_growth")).alias("reported_growth"),
    )
    found = found.filter("role IS NOT NULL").checkpoint(eager=True)
    error, guess = (F.abs(F.col(c) - F.col("reported_growth")) for c in ("predicted_growth", "last_growth"))
    both = found.filter(error.isNotNull() & guess.isNotNull())
    better = both.agg(F.avg(error) < F.avg(guess)).first()[0]
    return found.withColumn("beats_last_growth", F.lit(better).cast("boolean"))
