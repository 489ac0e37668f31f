"""Explicit schemas and readers for the raw feed tables.

Every raw measure and date is spreadsheet text; nothing is inferred at read
time. Tables live as ``<data_dir>/<name>.parquet`` (a file or a folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sellscope.functions.numbers import AMOUNT_TYPE


def _strings(names: list[str]) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


_LINE_KEYS = [
    StructField("line_id", LongType(), True),
    StructField("extract_id", LongType(), True),
    StructField("loaded_at", TimestampType(), True),
]

SELLIN_LINES_SCHEMA = StructType(
    _LINE_KEYS
    + _strings(
        [
            "month_text", "operation", "business_line", "country", "region", "customer", "state",
            "production_line", "pack_weight", "pack_format", "product_name", "product_group",
            "product_type", "city", "channel", "regional_manager", "salesperson", "sku",
            "amount", "net_weight", "quantity",
        ]
    )
)

SELLOUT_LINES_SCHEMA = StructType(
    _LINE_KEYS
    + _strings(
        [
            "month_text", "distributor", "outlet_state", "outlet_city", "segment", "sku",
            "product_name", "amount", "units", "boxes",
        ]
    )
)

EXTRACT_FILES_SCHEMA = StructType(
    [
        StructField("extract_id", LongType(), True),
        StructField("feed", StringType(), True),
        StructField("file_name", StringType(), True),
        StructField("delivered_at", TimestampType(), True),
        StructField("period_month", StringType(), True),
        StructField("declared_rows", LongType(), True),
        StructField("supersedes_id", LongType(), True),
    ]
)

RATE_PLANS_SCHEMA = StructType(
    [
        StructField("plan_id", LongType(), True),
        StructField("plan_name", StringType(), True),
        StructField("step", IntegerType(), True),
        StructField("rate_pct", IntegerType(), True),
        StructField("saved_at", TimestampType(), True),
    ]
)

# Clean sell-in: the typed table every sell-in metric reads.
CLEAN_SELL_IN_SCHEMA = StructType(
    _LINE_KEYS
    + [
        StructField("month_text", StringType(), True),
        StructField("sale_date", DateType(), True),
        StructField("month", DateType(), True),
        StructField("month_key", StringType(), True),
    ]
    + _strings(
        [
            "operation", "business_line", "country", "region", "customer", "state",
            "production_line", "pack_weight", "pack_format", "product_name", "product_group",
            "city", "channel", "regional_manager", "salesperson", "sku", "product_type",
        ]
    )
    + [
        StructField("amount", AMOUNT_TYPE, True),
        StructField("net_weight", AMOUNT_TYPE, True),
        StructField("quantity", LongType(), True),
    ]
)

# Clean sell-out: positive-value distributor sales.
CLEAN_SELL_OUT_SCHEMA = StructType(
    _LINE_KEYS
    + [
        StructField("month_text", StringType(), True),
        StructField("sale_date", DateType(), True),
        StructField("month", DateType(), True),
        StructField("month_key", StringType(), True),
    ]
    + _strings(["distributor", "outlet_state", "outlet_city", "segment", "sku", "product_name"])
    + [
        StructField("amount", AMOUNT_TYPE, True),
        StructField("units", LongType(), True),
        StructField("boxes", AMOUNT_TYPE, True),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("extract_id", LongType(), True),
        StructField("reason", StringType(), True),
        StructField("raw_value", StringType(), True),
    ]
)

SCHEMAS = {
    "sellin_lines": SELLIN_LINES_SCHEMA,
    "sellout_lines": SELLOUT_LINES_SCHEMA,
    "extract_files": EXTRACT_FILES_SCHEMA,
    "rate_plans": RATE_PLANS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sellin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sellin_lines")


def read_sellout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sellout_lines")


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_files")


def read_rate_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_plans")
