"""Panel growth against the results that companies publish.

A quarter's estimate is what the panel said on the day before the company first
published that quarter: deliveries loaded later, however small the correction,
don't count. It is compared with the company's newest figure by the run date,
so restatements do. ``cs`` is the growth of the company's total line, ``index``
that of its index sales per panel transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalpanel.functions.dates import days_between
from fiscalpanel.functions.labels import is_quarter_label, is_valid_label, shift_label
from fiscalpanel.functions.money import safe_ratio
from fiscalpanel.operators.joins import broadcast_if_small, within_span
from fiscalpanel.operators.sales import tab_keys


def published_results(results: DataFrame, as_of: dt.date) -> DataFrame:
    """One row for each company and quarter published by ``as_of``: when it first was, and its newest growth.

    Of several figures of one day the highest counts. Rows without a growth don't replace an earlier figure.
    """
    known = results.filter((F.col("reported_date") <= F.lit(as_of)) & is_quarter_label("quarter"))
    figure = F.when(F.col("reported_growth").isNotNull(), F.struct("reported_date", "reported_growth"))
    return known.groupBy("parent_merchant", F.col("quarter").alias("label")).agg(
        F.min("reported_date").alias("first_published"), F.max(figure)["reported_growth"].cast("double").alias("reported_growth")
    )


def quarter_pairs(calendar: DataFrame, with_prelim: bool = False) -> DataFrame:
    """Every quarter of a calendar, maybe also those to date, with the dates of the same quarter a year earlier."""
    wanted = is_valid_label("label") if with_prelim else is_quarter_label("label")
    quarters = calendar.filter(wanted).select("parent_merchant", "label", "begin_date", "end_date").distinct()
    earlier = quarters.select(
        "parent_merchant",
        shift_label("label", 1).alias("label"),
        F.col("begin_date").alias("earlier_begin"),
        F.col("end_date").alias("earlier_end"),
    )
    return quarters.join(earlier, ["parent_merchant", "label"])


def panel_growth(sales: DataFrame, options: DataFrame, daily_panel: DataFrame, quarters: DataFrame) -> DataFrame:
    """``cs_growth`` and ``index_growth`` of ``quarters``, as the panel had them before ``known_before`` of each.

    ``quarters`` are rows of :func:`quarter_pairs` with that date. Both years must have sales on at least nine in ten
    days; growth is null otherwise, or where the earlier year's sales aren't positive.
    """
    later_days = F.transform(days_between(F.col("begin_date"), F.col("end_date")), lambda d: F.struct(d.alias("date"), F.lit(True).alias("later")))
    earlier_days = F.transform(
        days_between(F.col("earlier_begin"), F.col("earlier_end")), lambda d: F.struct(d.alias("date"), F.lit(False).alias("later"))
    )
    days = quarters.select("parent_merchant", "label", "known_before", F.explode(F.concat(later_days, earlier_days)).alias("day"))
    days = days.select("parent_merchant", "label", "known_before", "day.*")
    lines = tab_keys(options).filter("merchant = 'all'").join(quarters.select("parent_merchant").distinct(), "parent_merchant", "left_semi")
    # Deliveries of one day that were loaded on one day stand or fall together.
    delivered = (
        within_span(sales, quarters, "begin_date", "end_date", "earlier_begin", "earlier_end")
        .join(broadcast_if_small(lines), "tab")
        .groupBy("parent_merchant", "date", F.to_date("loaded_at").alias("loaded"))
        .agg(F.sum("cs_amount_all").alias("cs"), F.sum("index_blended_amount_all").alias("index"))
    )

    def of_year(later: bool, value: Column) -> Column:
        return F.when(F.col("later") == F.lit(later), value)

    keys = ["parent_merchant", "label"]
    sums = (
        delivered.join(broadcast_if_small(days), ["parent_merchant", "date"])
        .filter(F.col("loaded") < F.col("known_before"))
        .groupBy(*keys)
        .agg(*(
            f.alias(name)
            for later, year in ((True, "later"), (False, "earlier"))
            for name, f in (
                (f"{year}_cs", F.sum(of_year(later, F.col("cs")))),
                (f"{year}_index", F.sum(of_year(later, F.col("index")))),
                (f"{year}_days", F.count_distinct(of_year(later, F.col("date")))),
            )
        ))
    )
    panel = daily_panel.select(F.col("optimized_date").alias("date"), "transactions")
    transactions = days.join(broadcast_if_small(panel), "date").groupBy(*keys).agg(
        F.sum(of_year(True, F.col("transactions"))).alias("later_panel"), F.sum(of_year(False, F.col("transactions"))).alias("earlier_panel")
    )
    covered = (10 * F.col("later_days") >= 9 * (F.datediff("end_date", "begin_date") + 1)) & (
        10 * F.col("earlier_days") >= 9 * (F.datediff("earlier_end", "earlier_begin") + 1)
    )
    cs = F.when(covered & (F.col("earlier_cs") > 0), safe_ratio(F.col("later_cs"), F.col("earlier_cs")) - 1)
    per_transaction = [safe_ratio(F.col(f"{year}_index"), F.col(f"{year}_panel")) for year in ("later", "earlier")]
    index = F.when(covered & (per_transaction[1] > 0), per_transaction[0] / per_transaction[1] - 1)
    return (
        quarters.join(sums, keys, "left")
        .join(transactions, keys, "left")
        .select(*keys, cs.alias("cs_growth"), index.alias("index_growth"))
    )


def backtest_quarters(
    sales: DataFrame,
    options: DataFrame,
    daily_panel: DataFrame,
    calendar: DataFrame,
    results: DataFrame,
    covered: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Estimate, published growth and ``error`` of each covered company's published quarters, by measure."""
    companies = covered.select("parent_merchant").distinct()
    published = published_results(results, as_of).join(companies, "parent_merchant", "left_semi")
    quarters = quarter_pairs(calendar).join(published, ["parent_merchant", "label"])
    quarters = quarters.withColumnRenamed("first_published", "known_before").checkpoint(eager=True)
    growth = panel_growth(sales, options, daily_panel, quarters)
    measures = F.explode(F.create_map(F.lit("cs"), F.col("cs_growth"), F.lit("index"), F.col("index_growth")))
    estimates = growth.select("parent_merchant", "label", measures.alias("measure", "estimated_growth"))
    figures = quarters.select("parent_merchant", "label", F.col("known_before").alias("first_published"), "reported_growth")
    return estimates.join(figures, ["parent_merchant", "label"]).withColumn(
        "error", F.col("estimated_growth") - F.col("reported_growth")
    )


def kpi_backtest_metrics(quarters: DataFrame) -> DataFrame:
    """How well each company's measures matched its results, over the ``quarters`` with both figures.

    ``bias`` is the mean error, ``direction_hits`` the share of quarters where the panel had growth on the right side
    of the company's growth in the quarter before; it is null without two quarters in a row.
    """
    usable = quarters.filter("error IS NOT NULL")
    before = usable.select(
        "parent_merchant",
        "measure",
        F.when(F.col("label").startswith("4"), F.concat(F.lit("1Q"), (F.right("label", F.lit(4)).cast("int") + 1).cast("string")))
        .otherwise(F.concat((F.left("label", F.lit(1)).cast("int") + 1).cast("string"), F.substring("label", 2, 5)))
        .alias("label"),
        F.col("reported_growth").alias("growth_before"),
    )
    hit = F.signum(F.col("estimated_growth") - F.col("growth_before")) == F.signum(F.col("reported_growth") - F.col("growth_before"))
    return (
        usable.join(before, ["parent_merchant", "measure", "label"], "left")
        .groupBy("parent_merchant", "measure")
        .agg(
            F.count("*").alias("quarters"),
            F.avg(F.abs("error")).alias("mean_absolute_error"),
            F.avg("error").alias("bias"),
            F.avg(hit.cast("double")).alias("direction_hits"),
        )
    )
