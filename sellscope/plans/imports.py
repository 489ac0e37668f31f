"""Import of delivered workbooks: from spreadsheet files of both feeds to the clean tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.numbers import dot_decimal, stripped_decimal
from sellscope.functions.text import normalize_header
from sellscope.operators.cleaning import SELL_IN_HEADER_MAP, SELL_OUT_HEADER_MAP, conform_columns
from sellscope.plans import etl
from sellscope.session import output_dir
from sellscope.sources.tables import table_path
from sellscope.sources.workbooks import columns_of, workbook_headers, workbook_rows

RAW_QUANTITY = "[SumP_NF_Quantidade]"


def _workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "workbooks"))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every workbook's first sheet, its cells as text by header."""
    return workbook_rows(_workbooks(spark, data_dir)).withColumnRenamed("workbook", "workbook_id")


def header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of all workbooks, as delivered and normalized."""
    found = workbook_headers(_workbooks(spark, data_dir)).withColumnRenamed("workbook", "workbook_id")
    return found.withColumn("normalized", normalize_header(F.col("header")))


def conformed_sell_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-in workbook lines under the working column names, without the raw quantity."""
    rows = workbook_rows(_workbooks(spark, data_dir).where("feed = 'sell_in'")).where("error is null")
    headers = [h for h in SELL_IN_HEADER_MAP if h != "FATO[P.NF.OperacaoFini]"]
    raw = rows.select(F.col("workbook").alias("workbook_id"), "row_number", *columns_of(F.col("cells"), headers))
    return conform_columns(raw, SELL_IN_HEADER_MAP, drop=[RAW_QUANTITY])


def feed_lines(rows: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Workbook rows as raw lines of a feed: the workbook is the extract, the sheet row the line."""
    named: dict[str, list] = {}
    for header, column in zip(headers, columns_of(F.col("cells"), list(headers))):
        named.setdefault(headers[header], []).append(column)
    return rows.select(
        F.col("row_number").alias("line_id"),
        F.col("workbook").alias("extract_id"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
        *[F.coalesce(*columns).alias(name) for name, columns in named.items()],
    )


def import_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the lines of all workbooks by their feed's rules; return one slim row for each clean line.

    Writes, per feed, the clean table and the quarantined lines with their reason, and the
    list of unreadable workbooks. Nothing is superseded, and equal lines each count.
    """
    folder = lambda name: output_dir(spark, data_dir, "workbook_import", name, base=out_dir)
    slim, unreadable = [], []
    feeds = [
        ("sell_in", SELL_IN_HEADER_MAP, etl.kept_sell_in, etl.check_sell_in, etl.CLEAN_SELL_IN_SCHEMA, "quantity"),
        ("sell_out", SELL_OUT_HEADER_MAP, etl.kept_sell_out, etl.check_sell_out, etl.CLEAN_SELL_OUT_SCHEMA, "units"),
    ]
    for feed, headers, kept, check, schema, count in feeds:
        decoded = workbook_rows(_workbooks(spark, data_dir).where(F.col("feed") == feed))
        decoded.write.mode("overwrite").parquet(folder(f"{feed}_rows"))
        rows = spark.read.schema(decoded.schema).parquet(folder(f"{feed}_rows"))
        unreadable.append(rows.where("error is not null").select("workbook", "error"))
        lines = feed_lines(rows.where("error is null"), headers)
        etl.write_clean_table(kept(lines), folder(feed))
        bad = check(lines).where(F.col("reason").isNotNull())
        etl.write_quarantine(bad.select("line_id", "extract_id", "reason", "raw_value"), folder(f"{feed}_quarantine"))
        clean = etl.read_clean_table(spark, folder(feed), schema)
        columns = [F.col("extract_id").alias("workbook_id"), F.col("line_id").alias("row_number"), F.lit(feed).alias("feed")]
        slim.append(clean.select(*columns, "sale_date", "sku", "product_name", "amount", F.col(count).alias("quantity")))
    unreadable[0].unionByName(unreadable[1]).write.mode("overwrite").parquet(folder("unreadable"))
    return slim[0].unionByName(slim[1])


def import_counts(deliveries: DataFrame, feed: str) -> DataFrame:
    """What the import makes of each delivery of a feed: lines read, clean, quarantined and with an unreadable amount.

    ``deliveries`` has delivery_id and content. ``readable`` tells damaged files, which have no lines, from empty sheets.
    """
    headers, check, stage, number = {
        "sell_in": (SELL_IN_HEADER_MAP, etl.check_sell_in, etl.sell_in_stage, dot_decimal),
        "sell_out": (SELL_OUT_HEADER_MAP, etl.check_sell_out, etl.sell_out_stage, stripped_decimal),
    }[feed]
    checked = check(feed_lines(workbook_rows(deliveries, "delivery_id"), headers))
    amount, line = F.col("amount"), F.col("line_id").isNotNull()
    return checked.groupBy(F.col("extract_id").alias("delivery_id")).agg(
        F.bool_and(line).alias("readable"),
        F.count("line_id").alias("lines_read"),
        F.count_if(line & stage().isNull()).alias("lines_clean"),
        F.count_if(line & F.col("reason").isNotNull()).alias("lines_quarantined"),
        F.count_if(line & ~amount.isin("", "-") & number(amount).isNull()).alias("amounts_unreadable"),
    )


def workbook_import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each file in the inbox: whether it can be read, and what became of its lines.

    Senders whose files are damaged, or lose many lines, can then be asked for better ones.
    """
    inbox = spark.read.parquet(table_path(data_dir, "workbook_inbox"))
    counts = import_counts(inbox.where("feed = 'sell_in'"), "sell_in").union(import_counts(inbox.where("feed = 'sell_out'"), "sell_out"))
    joined = inbox.select("delivery_id", "sender", "feed", "file_name", "received_at").join(counts, "delivery_id", "left")
    numbers = ["lines_read", "lines_clean", "lines_quarantined", "amounts_unreadable"]
    return joined.withColumns({"readable": F.coalesce("readable", F.lit(True)), **{n: F.coalesce(n, F.lit(0).cast("long")) for n in numbers}})
