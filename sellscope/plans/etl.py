"""The two feed ETLs: raw extract lines to typed clean tables.

Sell-in: parse the month label, type the measures, keep true non-promotional
sales with a value, fill the marshmallow product type. Sell-out: parse the
sale date, clean value text, keep positive sales. Unreadable lines go to a
quarantine table with the reason instead of aborting the load.

Plan shape: every check is row-local, so the scan, checks, filters and
projection run in one codegen stage; superseded extracts leave by a
(broadcastable) anti join, and the deduplication of line copies shuffles just the
surviving rows. Where whole clean tables are written, only lines with copies are
shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions.months import is_missing_text, is_sell_in_month, year_text
from sellscope.functions.numbers import dot_decimal, is_blank_measure, is_dot_decimal, stripped_decimal
from sellscope.operators import cleaning
from sellscope.operators.aggregates import table_shape as counted
from sellscope.operators.lineage import LINE_KEY, dedupe_lines, drop_superseded, live_lines, split_copies
from sellscope.session import output_dir
from sellscope.sources import tables
from sellscope.sources.tables import CLEAN_SELL_IN_SCHEMA, CLEAN_SELL_OUT_SCHEMA, QUARANTINE_SCHEMA

SELL_IN_COLUMNS = [f.name for f in CLEAN_SELL_IN_SCHEMA]
SELL_OUT_COLUMNS = [f.name for f in CLEAN_SELL_OUT_SCHEMA]

SALE_OPERATION = "Venda"
PROMOTIONAL_TEXT = "promocionais"


# --------------------------------------------------------------------------
# Row-local checks
# --------------------------------------------------------------------------


def _unreadable_measure(c: Column) -> Column:
    return ~is_blank_measure(c) & ~F.coalesce(is_dot_decimal(c), F.lit(False))


def check_sell_in(lines: DataFrame) -> DataFrame:
    """Add the first failing check of each sell-in line.

    ``reason`` is 'month' when the label does not parse (null included),
    'amount' or 'net_weight' when the measure is neither blank ('-', '' or
    null) nor dot-decimal text; ``raw_value`` is the failing text. The month
    check is one regular expression of the label grammar; the month itself
    is parsed only for kept rows (:func:`kept_sell_in`), so a filter on
    ``reason`` does not pull the full parse in.
    """
    reason = (
        F.when(~is_sell_in_month(F.col("month_text")), F.lit("month"))
        .when(_unreadable_measure(F.col("amount")), F.lit("amount"))
        .when(_unreadable_measure(F.col("net_weight")), F.lit("net_weight"))
    )
    raw_value = (
        F.when(F.col("reason") == "month", F.col("month_text"))
        .when(F.col("reason") == "amount", F.col("amount"))
        .when(F.col("reason") == "net_weight", F.col("net_weight"))
    )
    return lines.withColumn("reason", reason).withColumn("raw_value", raw_value)


def check_sell_out(lines: DataFrame) -> DataFrame:
    """Add ``sale_date`` and ``reason`` 'date' for non-missing text no format reads."""
    reason = F.when(F.col("sale_date").isNull() & ~is_missing_text(F.col("month_text")), F.lit("date"))
    return (
        cleaning.parse_dates_lenient(lines)
        .withColumn("reason", reason)
        .withColumn("raw_value", F.when(F.col("reason").isNotNull(), F.col("month_text")))
    )


def sell_in_stage() -> Column:
    """First cleaning stage that removes a checked sell-in line, or null when kept."""
    return (
        F.when(F.col("reason").isNotNull(), F.lit("quarantined"))
        .when(~F.coalesce(F.col("operation") == F.lit(SALE_OPERATION), F.lit(False)), F.lit("operation"))
        .when(cleaning.is_matching(F.col("production_line"), PROMOTIONAL_TEXT), F.lit("promotional"))
        .when(dot_decimal(F.col("amount")).isNull(), F.lit("null_amount"))
    )


def sell_out_stage() -> Column:
    """First cleaning stage that removes a checked sell-out line, or null when kept."""
    return F.when(F.col("reason").isNotNull(), F.lit("quarantined")).when(
        ~F.coalesce(stripped_decimal(F.col("amount")) > F.lit(0), F.lit(False)), F.lit("not_positive")
    )


# --------------------------------------------------------------------------
# Operators over DataFrames
# --------------------------------------------------------------------------


def kept_sell_in(lines: DataFrame) -> DataFrame:
    """Row-local part of the sell-in ETL: typed rows that pass every check and filter.

    The exact match on the operation comes first, so that the scan can skip row groups by it.
    Copies and superseded extracts are still present; see :func:`clean_sell_in`.
    """
    sales = cleaning.exclude_matching(cleaning.keep_operation(lines, value=SALE_OPERATION), text=PROMOTIONAL_TEXT)
    readable = check_sell_in(sales).where(F.col("reason").isNull())
    typed = cleaning.require_value(readable.withColumns({c: dot_decimal(F.col(c)) for c in ["amount", "net_weight"]}))
    dated = cleaning.add_month_key(cleaning.parse_month_labels(typed, out="sale_date"))
    return cleaning.impute_category(cleaning.coerce_counts(dated, ["quantity"])).select(*SELL_IN_COLUMNS)


def kept_sell_out(lines: DataFrame) -> DataFrame:
    """Row-local part of the sell-out ETL: typed rows with a readable date and positive value."""
    readable = check_sell_out(lines).where(F.col("reason").isNull())
    typed = cleaning.keep_positive(cleaning.clean_amounts(readable, ["amount", "boxes"]))
    return cleaning.coerce_counts(cleaning.add_month_key(typed), ["units"]).select(*SELL_OUT_COLUMNS)


def clean_sell_in(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Whole sell-in ETL over raw lines: one typed row per kept live line."""
    return live_lines(kept_sell_in(lines), extract_files).select(*SELL_IN_COLUMNS)


def clean_sell_out(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Whole sell-out ETL over raw lines: one typed row per positive live line."""
    return live_lines(kept_sell_out(lines), extract_files).select(*SELL_OUT_COLUMNS)


def clean_stored_sell_in(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """:func:`clean_sell_in` of a stored table, which is cheaper to read again than to shuffle whole."""
    once, repeated = split_copies(lines)
    return drop_superseded(kept_sell_in(once), extract_files).unionByName(clean_sell_in(repeated, extract_files))


def clean_stored_sell_out(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """:func:`clean_sell_out` of a stored table, which is cheaper to read again than to shuffle whole."""
    once, repeated = split_copies(lines)
    return drop_superseded(kept_sell_out(once), extract_files).unionByName(clean_sell_out(repeated, extract_files))


def quarantine_sell_in(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Live sell-in lines that cannot be read, whatever their operation."""
    bad = check_sell_in(lines).where(F.col("reason").isNotNull()).select("line_id", "extract_id", "reason", "raw_value")
    return live_lines(bad, extract_files)


def quarantine_sell_out(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Live sell-out lines whose date text cannot be read."""
    bad = check_sell_out(lines).where(F.col("reason").isNotNull()).select("line_id", "extract_id", "reason", "raw_value")
    return live_lines(bad, extract_files)


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------


def live_rows(kept: DataFrame, extract_files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Kept rows of live extracts, each line once, optionally narrowed to ``columns``.

    Copies of a line are identical rows, so de-duplicating the narrowed rows
    (line key plus the needed columns) gives exactly the clean rows' values
    while the shuffle carries only those columns, in a hash aggregate.
    """
    live = drop_superseded(kept, extract_files)
    if columns is not None:
        live = live.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY])
    return dedupe_lines(live)


def sell_in_values(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Columns of live clean sell-in rows, copies included: for results that copies cannot change."""
    kept = kept_sell_in(tables.read_sellin_lines(spark, data_dir))
    return drop_superseded(kept, tables.read_extract_files(spark, data_dir)).select(*columns)


def sell_out_values(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Columns of live clean sell-out rows, copies included: for results that copies cannot change."""
    kept = kept_sell_out(tables.read_sellout_lines(spark, data_dir))
    return drop_superseded(kept, tables.read_extract_files(spark, data_dir)).select(*columns)


def sell_in_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, from_year: int | None = None) -> DataFrame:
    """Clean sell-in rows of a data folder, computed lazily (nothing written).

    With ``columns``, only the line key and those columns are produced.
    ``from_year`` drops earlier years by the year's digits, before dates are parsed.
    """
    lines = tables.read_sellin_lines(spark, data_dir)
    if from_year is not None:
        lines = lines.where(year_text(F.col("month_text")) >= str(from_year))
    kept = kept_sell_in(lines)
    return live_rows(kept, tables.read_extract_files(spark, data_dir), columns)


def sell_out_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, from_year: int | None = None) -> DataFrame:
    """Clean sell-out rows of a data folder, computed lazily (nothing written).

    With ``columns``, only the line key and those columns are produced.
    ``from_year`` drops earlier years by the year's digits, before dates are parsed.
    """
    lines = tables.read_sellout_lines(spark, data_dir)
    if from_year is not None:
        lines = lines.where(year_text(F.col("month_text")) >= str(from_year))
    kept = kept_sell_out(lines)
    return live_rows(kept, tables.read_extract_files(spark, data_dir), columns)


def write_clean_table(df: DataFrame, path: str, keep_other_months: bool = False) -> None:
    """Write a clean table partitioned by month, replacing any previous output or only the months in ``df``.

    Rows are dealt by month first, and large months split, so the number of files
    follows the data and not tasks times months.
    """
    mode = "dynamic" if keep_other_months else "static"
    df.hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("month").parquet(path)


def read_clean_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a clean table back in its declared column order and types."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema])


def write_quarantine(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run_clean_sell_in(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean sell-in table and its quarantine; return the written table."""
    lines = tables.read_sellin_lines(spark, data_dir)
    files = tables.read_extract_files(spark, data_dir)
    clean_path = output_dir(spark, data_dir, "sell_in", base=out_dir)
    write_clean_table(clean_stored_sell_in(lines, files), clean_path)
    write_quarantine(quarantine_sell_in(lines, files), output_dir(spark, data_dir, "sell_in_quarantine", base=out_dir))
    return read_clean_table(spark, clean_path, CLEAN_SELL_IN_SCHEMA)


def run_clean_sell_out(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean sell-out table and its quarantine; return the written table."""
    lines = tables.read_sellout_lines(spark, data_dir)
    files = tables.read_extract_files(spark, data_dir)
    clean_path = output_dir(spark, data_dir, "sell_out", base=out_dir)
    write_clean_table(clean_stored_sell_out(lines, files), clean_path)
    write_quarantine(quarantine_sell_out(lines, files), output_dir(spark, data_dir, "sell_out_quarantine", base=out_dir))
    return read_clean_table(spark, clean_path, CLEAN_SELL_OUT_SCHEMA)


def sell_in_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sell-in lines of a data folder, with the reason."""
    return quarantine_sell_in(tables.read_sellin_lines(spark, data_dir), tables.read_extract_files(spark, data_dir))


def sell_out_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sell-out lines of a data folder, with the reason."""
    return quarantine_sell_out(tables.read_sellout_lines(spark, data_dir), tables.read_extract_files(spark, data_dir))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def run_quarantine_sell_in(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sell-in quarantine beside the clean sell-in table; return the written rows."""
    path = output_dir(spark, data_dir, "sell_in_quarantine", base=out_dir)
    write_quarantine(sell_in_quarantine(spark, data_dir), path)
    return read_quarantine(spark, path)


def run_quarantine_sell_out(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sell-out quarantine beside the clean sell-out table; return the written rows."""
    path = output_dir(spark, data_dir, "sell_out_quarantine", base=out_dir)
    write_quarantine(sell_out_quarantine(spark, data_dir), path)
    return read_quarantine(spark, path)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of both clean tables, the ETL's sanity check."""
    sell_in = counted(sell_in_rows(spark, data_dir, []), "sell_in", len(SELL_IN_COLUMNS))
    return sell_in.unionByName(counted(sell_out_rows(spark, data_dir, []), "sell_out", len(SELL_OUT_COLUMNS)))


def shape_of(sell_in: DataFrame, sell_out: DataFrame) -> DataFrame:
    """One row per clean table: name, row count and column count."""
    return counted(sell_in, "sell_in").unionByName(counted(sell_out, "sell_out"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each cleaning stage removes, per feed, in stage order.

    One scan per feed: each row gets its superseded flag and the first stage
    that removes it; copies collapse in a keyed aggregate; a global aggregate
    counts the stages.
    """
    files = tables.read_extract_files(spark, data_dir)
    sell_in = _funnel(
        check_sell_in(tables.read_sellin_lines(spark, data_dir)),
        sell_in_stage,
        files,
        "sell_in",
        ["quarantined", "operation", "promotional", "null_amount"],
    )
    sell_out = _funnel(
        check_sell_out(tables.read_sellout_lines(spark, data_dir)),
        sell_out_stage,
        files,
        "sell_out",
        ["quarantined", "not_positive"],
    )
    return sell_in.unionByName(sell_out)


def _funnel(checked: DataFrame, stage_fn, files: DataFrame, feed: str, stages: list[str]) -> DataFrame:
    from sellscope.operators.lineage import flag_superseded

    code = F.array_position(F.array(*[F.lit(s) for s in stages]), stage_fn())
    flagged = flag_superseded(checked.select(*LINE_KEY, code.alias("stage")), files)
    per_line = flagged.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("superseded").alias("superseded"),
        F.max("stage").alias("stage"),
    )
    counts = [
        F.sum("copies").alias("raw"),
        F.sum(F.when(F.col("superseded"), F.col("copies")).otherwise(0)).alias("superseded"),
        F.sum(F.when(~F.col("superseded"), F.col("copies") - 1).otherwise(0)).alias("repeated"),
    ] + [F.count(F.when(~F.col("superseded") & (F.col("stage") == i), 1)).alias(s) for i, s in enumerate(stages, start=1)]
    totals = per_line.agg(*counts)
    rows, removed_so_far = [], F.lit(0).cast("bigint")
    for order, name in enumerate(["raw", "superseded", "repeated", *stages], start=1):
        removed = F.lit(0).cast("bigint") if name == "raw" else F.coalesce(F.col(name), F.lit(0)).cast("bigint")
        rows_in = F.coalesce(F.col("raw"), F.lit(0)).cast("bigint") - removed_so_far
        rows.append(
            F.struct(
                F.lit(feed).alias("feed"),
                F.lit(name).alias("stage"),
                F.lit(order).cast("int").alias("stage_order"),
                rows_in.alias("rows_in"),
                removed.alias("rows_removed"),
                (rows_in - removed).alias("rows_out"),
            )
        )
        removed_so_far = removed_so_far + removed
    return totals.select(F.inline(F.array(*rows)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the clean tables, used by the tests
# --------------------------------------------------------------------------

_WS = r"[\t-\r\x{85}\p{Z}]"
_MONTHS = "['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez']"

# Live, de-duplicated raw lines of a feed ({table} is the line table).
LIVE_LINES_SQL = """
SELECT DISTINCT * FROM {table}
WHERE extract_id NOT IN (SELECT supersedes_id FROM extract_files WHERE supersedes_id IS NOT NULL)
"""



def _checked_sell_in_sql(source: str) -> str:
    return rf"""
WITH live AS ({source}),
norm AS (SELECT *, lower(regexp_replace(month_text, '^{_WS}+|{_WS}+$', '', 'g')) AS m_s FROM live),
tok AS (SELECT *, regexp_split_to_array(m_s, '{_WS}+') AS m_t FROM norm),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(m_s, '(0?[1-9]|1[0-2])/[0-9]{{4}}')
           THEN make_date(CAST(split_part(m_s, '/', 2) AS INT), CAST(split_part(m_s, '/', 1) AS INT), 1)
         WHEN len(m_t) = 2 AND coalesce(list_position({_MONTHS}, substr(m_t[1], 1, 3)), 0) > 0
              AND regexp_full_match(m_t[2], '[0-9]{{4}}')
           THEN make_date(CAST(m_t[2] AS INT), CAST(list_position({_MONTHS}, substr(m_t[1], 1, 3)) AS INT), 1)
    END AS month
  FROM tok)
SELECT * EXCLUDE (m_s, m_t),
  CASE WHEN month IS NULL THEN 'month'
       WHEN amount IS NOT NULL AND amount NOT IN ('-', '') AND NOT regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN 'amount'
       WHEN net_weight IS NOT NULL AND net_weight NOT IN ('-', '') AND NOT regexp_full_match(net_weight, '-?[0-9]+(\.[0-9]+)?') THEN 'net_weight'
  END AS reason
FROM parsed
"""


# Sell-in lines with the parsed month and the first failing check.
CHECKED_SELL_IN_SQL = _checked_sell_in_sql(LIVE_LINES_SQL.format(table="sellin_lines"))
# The same checks over every raw sell-in row, repeats and superseded extracts included.
RAW_CHECKED_SELL_IN_SQL = _checked_sell_in_sql("SELECT * FROM sellin_lines")

SQL_DOT_DECIMAL = r"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({c} AS DECIMAL(24,6)) END"
SQL_COUNT = (
    r"coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match({c}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"
    r" THEN TRY_CAST(trim({c}) AS DOUBLE) END) AS BIGINT), 0)"
)
SQL_STRIPPED = (
    r"CASE WHEN regexp_full_match(replace(regexp_replace({c}, '[^0-9,.\-]', '', 'g'), ',', '.'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)')"
    r" THEN TRY_CAST(replace(regexp_replace({c}, '[^0-9,.\-]', '', 'g'), ',', '.') AS DECIMAL(24,6)) END"
)

# The clean sell-in table.
CLEAN_SELL_IN_SQL = f"""
SELECT line_id, extract_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, month_text, month AS sale_date, month,
  strftime(month, '%Y-%m') AS month_key, operation, business_line, country, region, customer, state,
  production_line, pack_weight, pack_format, product_name, product_group, city, channel, regional_manager,
  salesperson, sku,
  CASE WHEN production_line = 'MARSHMALLOW' AND coalesce(product_type, '') = '' THEN 'MARSH' ELSE product_type END AS product_type,
  {SQL_DOT_DECIMAL.format(c="amount")} AS amount,
  {SQL_DOT_DECIMAL.format(c="net_weight")} AS net_weight,
  {SQL_COUNT.format(c="quantity")} AS quantity
FROM ({CHECKED_SELL_IN_SQL}) c
WHERE reason IS NULL AND operation = 'Venda'
  AND NOT coalesce(lower(production_line) LIKE '%promocionais%', false)
  AND {SQL_DOT_DECIMAL.format(c="amount")} IS NOT NULL
"""

SQL_MISSING = (
    "('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', "
    "'-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)



def _checked_sell_out_sql(source: str) -> str:
    return rf"""
WITH live AS ({source}),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(month_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(month_text, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(month_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN CAST(try_strptime(month_text, '%Y-%m-%d %H:%M:%S') AS DATE)
         WHEN regexp_full_match(month_text, '[0-9]{{4}}-[0-9]{{2}}') THEN CAST(try_strptime(month_text || '-01', '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(month_text, '[0-9]{{4}}/[0-9]{{2}}') THEN CAST(try_strptime(replace(month_text, '/', '-') || '-01', '%Y-%m-%d') AS DATE)
    END AS sale_date
  FROM live)
SELECT *, CASE WHEN sale_date IS NULL AND month_text IS NOT NULL AND month_text NOT IN {SQL_MISSING} THEN 'date' END AS reason
FROM parsed
"""


# Sell-out lines with the parsed sale date and the date check.
CHECKED_SELL_OUT_SQL = _checked_sell_out_sql(LIVE_LINES_SQL.format(table="sellout_lines"))
# The same checks over every raw sell-out row.
RAW_CHECKED_SELL_OUT_SQL = _checked_sell_out_sql("SELECT * FROM sellout_lines")

# The clean sell-out table.
CLEAN_SELL_OUT_SQL = f"""
SELECT line_id, extract_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, month_text, sale_date,
  CAST(date_trunc('month', sale_date) AS DATE) AS month, strftime(sale_date, '%Y-%m') AS month_key,
  distributor, outlet_state, outlet_city, segment, sku, product_name,
  {SQL_STRIPPED.format(c="amount")} AS amount,
  {SQL_COUNT.format(c="units")} AS units,
  {SQL_STRIPPED.format(c="boxes")} AS boxes
FROM ({CHECKED_SELL_OUT_SQL}) c
WHERE reason IS NULL AND {SQL_STRIPPED.format(c="amount")} > 0
"""

# Quarantined sell-in lines with the reason and the failing text.
QUARANTINE_SELL_IN_SQL = f"""
SELECT line_id, extract_id, reason,
  CASE reason WHEN 'month' THEN month_text WHEN 'amount' THEN amount ELSE net_weight END AS raw_value
FROM ({CHECKED_SELL_IN_SQL}) c WHERE reason IS NOT NULL
"""

# Quarantined sell-out lines (unreadable dates).
QUARANTINE_SELL_OUT_SQL = f"""
SELECT line_id, extract_id, reason, month_text AS raw_value
FROM ({CHECKED_SELL_OUT_SQL}) c WHERE reason IS NOT NULL
"""

# Shapes of both clean tables.
TABLE_SHAPE_SQL = f"""
SELECT 'sell_in' AS name, count(*) AS row_count, 27 AS column_count FROM ({CLEAN_SELL_IN_SQL}) a
UNION ALL
SELECT 'sell_out' AS name, count(*) AS row_count, 16 AS column_count FROM ({CLEAN_SELL_OUT_SQL}) b
"""


def _funnel_sql(feed: str, checked: str, stage_case: str, stages: list[str]) -> str:
    removed = "\n".join(
        f"  UNION ALL SELECT '{s}', {i}, (SELECT count(*) FROM st WHERE stage = '{s}')" for i, s in enumerate(stages, start=4)
    )
    return f"""SELECT * FROM (
WITH ci AS ({checked}),
s AS (SELECT DISTINCT supersedes_id AS extract_id FROM extract_files WHERE supersedes_id IS NOT NULL),
f AS (SELECT ci.*, s.extract_id IS NOT NULL AS sup FROM ci LEFT JOIN s ON s.extract_id = ci.extract_id),
live AS (SELECT DISTINCT * EXCLUDE (sup) FROM f WHERE NOT sup),
st AS (SELECT {stage_case} AS stage FROM live),
c AS (
  SELECT 'raw' AS stage, 1 AS stage_order, 0 AS removed
  UNION ALL SELECT 'superseded', 2, (SELECT count(*) FROM f WHERE sup)
  UNION ALL SELECT 'repeated', 3, (SELECT count(*) FROM f WHERE NOT sup) - (SELECT count(*) FROM live)
{removed}),
t AS (SELECT count(*) AS n FROM ci)
SELECT '{feed}' AS feed, stage, CAST(stage_order AS INT) AS stage_order,
  CAST(t.n - coalesce(sum(removed) OVER (ORDER BY stage_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rows_in,
  CAST(removed AS BIGINT) AS rows_removed,
  CAST(t.n - sum(removed) OVER (ORDER BY stage_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_out
FROM c, t)"""


_SELL_IN_STAGE_SQL = f"""CASE WHEN reason IS NOT NULL THEN 'quarantined'
  WHEN operation IS DISTINCT FROM 'Venda' THEN 'operation'
  WHEN coalesce(lower(production_line) LIKE '%promocionais%', false) THEN 'promotional'
  WHEN {SQL_DOT_DECIMAL.format(c="amount")} IS NULL THEN 'null_amount' END"""

_SELL_OUT_STAGE_SQL = f"""CASE WHEN reason IS NOT NULL THEN 'quarantined'
  WHEN NOT coalesce({SQL_STRIPPED.format(c="amount")} > 0, false) THEN 'not_positive' END"""

# Rows each cleaning stage removes, per feed.
CLEANING_FUNNEL_SQL = (
    _funnel_sql("sell_in", RAW_CHECKED_SELL_IN_SQL, _SELL_IN_STAGE_SQL, ["quarantined", "operation", "promotional", "null_amount"])
    + "\nUNION ALL\n"
    + _funnel_sql("sell_out", RAW_CHECKED_SELL_OUT_SQL, _SELL_OUT_STAGE_SQL, ["quarantined", "not_positive"])
)
