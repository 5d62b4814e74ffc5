"""Declared schemas of the inputs; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(20, 10)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


SCHEDULE = _schema(
    ("parent_merchant", StringType()),
    ("label", StringType()),
    ("begin_date", DateType()),
    ("end_date", DateType()),
    ("series", StringType()),
    ("days", IntegerType()),
    ("report_start_date", DateType()),
    ("report_end_date", DateType()),
    ("report_days", IntegerType()),
)

EXCEL_OPTIONS = _schema(
    ("tab", StringType()),
    ("parent_merchant", StringType()),
    ("merchant", StringType()),
    ("order_id", IntegerType()),
    ("format_name", StringType()),
    ("format", StringType()),
)

MACHINE_DATA_DAILY = _schema(
    ("tab", StringType()),
    ("date", DateType()),
    ("cs_amount_all", AMOUNT),
    ("index_blended_amount_all", AMOUNT),
    ("loaded_at", TimestampType()),
)

DAILY_DENOM = _schema(
    ("optimized_date", DateType()),
    ("transactions", AMOUNT),
    ("blended_denom_filter", StringType()),
    ("source", StringType()),
    ("cobrand_id", LongType()),
)

BACKTEST_OPTIONS = _schema(("parent_merchant", StringType()))

QUARTER_REPORTED = _schema(("parent_merchant", StringType()), ("quarter", StringType()))

REPORTED_RESULTS = _schema(
    ("parent_merchant", StringType()),
    ("quarter", StringType()),
    ("reported_date", DateType()),
    ("reported_sales", AMOUNT),
    ("reported_growth", AMOUNT),
)

COVERAGE_LISTS = _schema(
    ("list_date", DateType()),
    ("product", StringType()),
    ("parent_merchant", StringType()),
    ("active", BooleanType()),
)

SQL_SCRIPTS = _schema(("script_name", StringType()), ("sql_text", StringType()))

SCHEMAS: dict[str, StructType] = {
    "schedule_time_period": SCHEDULE,
    "excel_options": EXCEL_OPTIONS,
    "machine_data_daily": MACHINE_DATA_DAILY,
    "daily_denom": DAILY_DENOM,
    "backtest_options": BACKTEST_OPTIONS,
    "quarter_reported": QUARTER_REPORTED,
    "reported_results": REPORTED_RESULTS,
    "coverage_lists": COVERAGE_LISTS,
    "sql_scripts": SQL_SCRIPTS,
}

CALENDAR_COLUMNS = [f.name for f in SCHEDULE.fields]
