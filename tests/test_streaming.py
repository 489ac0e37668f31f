"""Streaming and incremental loaders: final results equal the batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from sellscope.plans import etl, extracts, monthly
from sellscope.sources import tables
from sellscope.streaming import arrivals, ingest
from sellscope.streaming import monthly_totals as smt
from tests.conftest import assert_matches_sql


def test_stream_monthly_totals_matches_batch(spark, small_dir, tmp_path):
    out = str(tmp_path)
    assert_matches_sql(smt.stream_monthly_totals(spark, small_dir, out), small_dir, monthly.MONTHLY_TOTALS_SQL)
    # A second run finds nothing new and must not count anything twice.
    assert_matches_sql(smt.stream_monthly_totals(spark, small_dir, out), small_dir, monthly.MONTHLY_TOTALS_SQL)


def _split_by_arrival(spark, src_dir, table, dest, parts):
    """Write a table as several files ordered by arrival time; return the files in order."""
    staged = os.path.join(dest, f"staged_{table}")
    spark.read.parquet(f"{src_dir}/{table}.parquet").repartitionByRange(parts, "loaded_at").write.parquet(staged)
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def _land(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_stream_resumes_across_restarts(spark, odd_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{odd_dir}/extract_files.parquet", landing)
    ins = _split_by_arrival(spark, odd_dir, "sellin_lines", str(tmp_path), 4)
    outs = _split_by_arrival(spark, odd_dir, "sellout_lines", str(tmp_path), 4)
    _land(ins[:2], str(landing / "sellin_lines.parquet"))
    _land(outs[:1], str(landing / "sellout_lines.parquet"))
    state = str(tmp_path / "state")
    smt.stream_monthly_totals(spark, str(landing), state, max_files_per_trigger=1).collect()
    _land(ins[2:], str(landing / "sellin_lines.parquet"))
    _land(outs[1:], str(landing / "sellout_lines.parquet"))
    final = smt.stream_monthly_totals(spark, str(landing), state, max_files_per_trigger=1)
    assert_matches_sql(final, odd_dir, monthly.MONTHLY_TOTALS_SQL)


def test_daily_arrivals_stream_matches_batch(spark, odd_dir, tmp_path):
    assert_matches_sql(arrivals.daily_arrivals(spark, odd_dir, str(tmp_path)), odd_dir, extracts.DAILY_ARRIVALS_SQL)


def test_ingest_matches_batch_etl(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    assert_matches_sql(ingest.ingest_extracts_incremental(spark, odd_dir, out), odd_dir, ingest.INGEST_EXTRACTS_INCREMENTAL_SQL)
    tables_ = ingest.ingested_clean_tables(spark, odd_dir, out)
    assert_matches_sql(tables_["sell_in"], odd_dir, etl.CLEAN_SELL_IN_SQL)
    assert_matches_sql(tables_["sell_out"], odd_dir, etl.CLEAN_SELL_OUT_SQL)


def test_ingest_resumes_file_by_file(spark, odd_dir, tmp_path):
    catalog = tmp_path / "catalog"
    files = spark.read.parquet(f"{odd_dir}/extract_files.parquet")
    ordered = [r.extract_id for r in files.orderBy("delivered_at", "extract_id").select("extract_id").collect()]
    manifest = str(catalog / "extract_files.parquet")
    staged = str(tmp_path / "staged")
    for i, chunk in enumerate([ordered[:20], ordered[20:50], ordered[50:]]):
        files.where(F.col("extract_id").isin(chunk)).coalesce(1).write.parquet(f"{staged}/{i}")
    out = str(tmp_path / "out")

    def land(i):
        os.makedirs(manifest, exist_ok=True)
        for f in glob.glob(f"{staged}/{i}/part-*.parquet"):
            shutil.copy(f, os.path.join(manifest, f"{i}_" + os.path.basename(f)))

    land(0)
    ingest.ingest_extracts_incremental(spark, odd_dir, out, catalog_dir=str(catalog), max_files_per_trigger=1).collect()
    land(1)
    land(2)
    log = ingest.ingest_extracts_incremental(spark, odd_dir, out, catalog_dir=str(catalog), max_files_per_trigger=1)
    assert_matches_sql(log, odd_dir, ingest.INGEST_EXTRACTS_INCREMENTAL_SQL)
    tables_ = ingest.ingested_clean_tables(spark, odd_dir, out, catalog_dir=str(catalog))
    assert_matches_sql(tables_["sell_in"], odd_dir, etl.CLEAN_SELL_IN_SQL)
    assert_matches_sql(tables_["sell_out"], odd_dir, etl.CLEAN_SELL_OUT_SQL)


def test_daily_arrivals_resume_across_restarts(spark, odd_dir, tmp_path):
    landing = tmp_path / "landing"
    ins = _split_by_arrival(spark, odd_dir, "sellin_lines", str(tmp_path), 4)
    outs = _split_by_arrival(spark, odd_dir, "sellout_lines", str(tmp_path), 4)
    _land(ins[:2], str(landing / "sellin_lines.parquet"))
    _land(outs[:2], str(landing / "sellout_lines.parquet"))
    state = str(tmp_path / "state")
    arrivals.daily_arrivals(spark, str(landing), state, max_files_per_trigger=1).collect()
    _land(ins[2:], str(landing / "sellin_lines.parquet"))
    _land(outs[2:], str(landing / "sellout_lines.parquet"))
    final = arrivals.daily_arrivals(spark, str(landing), state, max_files_per_trigger=1)
    assert_matches_sql(final, odd_dir, extracts.DAILY_ARRIVALS_SQL)


def test_daily_arrivals_count_a_feed_that_comes_later(spark, small_dir, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    landing.mkdir()
    shutil.copy(f"{small_dir}/sellin_lines.parquet", landing)
    (landing / "sellout_lines.parquet").mkdir()
    arrivals.daily_arrivals(spark, str(landing), state).collect()
    shutil.copy(f"{small_dir}/sellout_lines.parquet", landing / "sellout_lines.parquet" / "later.parquet")
    assert_matches_sql(arrivals.daily_arrivals(spark, str(landing), state), small_dir, extracts.DAILY_ARRIVALS_SQL)


def test_daily_arrivals_follow_the_session_time_zone(spark, small_dir, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        found = {tuple(r) for r in arrivals.daily_arrivals(spark, small_dir, str(tmp_path)).collect()}
        assert found == {tuple(r) for r in extracts.daily_arrivals(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ingest_loads_lines_of_uncatalogued_extracts(spark, small_dir, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for table in ("sellin_lines", "sellout_lines"):
        shutil.copy(f"{small_dir}/{table}.parquet", source)
    files = spark.read.parquet(f"{small_dir}/extract_files.parquet")
    files.where("extract_id % 5 <> 2").coalesce(1).write.parquet(str(source / "extract_files.parquet"))
    for _ in range(2):
        ingest.ingest_extracts_incremental(spark, str(source), str(tmp_path / "out")).collect()
    loaded = ingest.ingested_clean_tables(spark, str(source), str(tmp_path / "out"))
    for feed, whole in (("sell_in", etl.sell_in_rows(spark, str(source))), ("sell_out", etl.sell_out_rows(spark, str(source)))):
        assert loaded[feed].exceptAll(whole.select(loaded[feed].columns)).count() == 0 and loaded[feed].count() == whole.count()


def test_files_follow_the_data_and_not_the_number_of_extracts(spark, tmp_path):
    source = tmp_path / "source"
    stamp = F.lit("2024-02-01 00:00:00").cast("timestamp")
    files = spark.range(300).select(F.col("id").alias("extract_id"), F.lit("sell_out").alias("feed"), stamp.alias("delivered_at"))
    sold = [F.lit(v).alias(c) for c, v in {"month_text": "2024-01", "amount": "2", "units": "1"}.items()]
    lines = spark.range(600).select(F.col("id").alias("line_id"), (F.col("id") % 300).alias("extract_id"), stamp.alias("loaded_at"), *sold)
    for name, table in {"extract_files": files, "sellout_lines": lines, "sellin_lines": lines.limit(0)}.items():
        table.coalesce(1).write.parquet(str(source / f"{name}.parquet"))
    assert {r.clean_rows for r in ingest.ingest_extracts_incremental(spark, str(source), str(tmp_path / "ingest")).collect()} == {2}
    assert [r.units for r in smt.stream_monthly_totals(spark, str(source), str(tmp_path / "totals")).collect()] == [600]
    for job in ("ingest", "totals"):
        assert len(glob.glob(f"{tmp_path / job}/**/part-*.parquet", recursive=True)) < 100


def test_lines_of_known_extracts_are_not_read_again(spark, tmp_path):
    path = str(tmp_path / "sellin_lines.parquet")
    spark.createDataFrame([(1, 1), (2, 2), (3, 3), (3, 3), (4, 5), (5, None)], "line_id long, extract_id long").write.parquet(path)
    lines = tables.read_sellin_lines(spark, str(tmp_path))
    for known, stray, ranged in (([1, 2, 3, 5], [5], False), ([1, 5], [2, 3, 3, 5], True), ([], [1, 2, 3, 3, 4, 5], True)):
        found = ingest.uncatalogued_lines(lines, spark.createDataFrame([(i,) for i in known], "extract_id long"))
        assert sorted(r.line_id for r in found.collect()) == stray
        pushed = found._jdf.queryExecution().executedPlan().toString().split("PushedFilters: [")[1].split("]")[0]
        assert "IsNull(extract_id)" in pushed and ("GreaterThanOrEqual" in pushed) == ranged


def test_only_lines_with_copies_are_compared_whole(spark, tmp_path):
    # Line, extract and SKU: copies within an extract, a line that comes with two SKUs, and keys that are null.
    rows = [(1, 1, "a"), (2, 1, "b"), (2, 1, "b"), (3, 1, "c"), (3, 1, None), (2, 2, "b"), (None, 2, "d"), (None, 2, "d"), (4, 3, "e"), (4, None, "f")]
    sold = [F.lit(v).alias(c) for c, v in {"month_text": "2024-01", "amount": "2", "units": "1"}.items()]
    spark.createDataFrame(rows, "line_id long, extract_id long, sku string").select("*", *sold).write.parquet(str(tmp_path / "sellout_lines.parquet"))
    lines = tables.read_sellout_lines(spark, str(tmp_path))
    clean = ingest.clean_delivered(etl.kept_sell_out, lines, spark.createDataFrame([(1,), (2,)], "extract_id long"))
    found = sorted(((r.line_id, r.extract_id, r.sku) for r in clean.collect()), key=str)
    assert found == sorted({r for r in rows if r[1] in (1, 2)}, key=str)
    union = clean._jdf.queryExecution().optimizedPlan()
    once, repeated = (union.children().apply(i).toString().splitlines() for i in range(2))
    compared = [[line for line in branch if "Aggregate [" in line and "sku" in line] for branch in (once, repeated)]
    assert (len(compared[0]), len(compared[1])) == (0, 1)


def test_publishing_writes_only_changed_months(spark, tmp_path):
    path = str(tmp_path / "clean")
    schema = etl.CLEAN_SELL_OUT_SCHEMA

    def table(lines):
        rows = [{"line_id": i, "extract_id": e, "month": m and dt.date(2024, m, 1), "sku": f"s{i}"} for i, e, m in lines]
        return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)

    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/month=*/part-*.parquet")}

    def held():
        return sorted((r.line_id, r.extract_id, r.month and r.month.month, r.sku) for r in spark.read.schema(schema).parquet(path).collect())

    states = [
        [(1, 1, 1), (2, 1, 1), (3, 2, 2), (4, 3, 3), (5, 3, None)],
        [(1, 1, 1), (2, 1, 1), (6, 4, 3), (7, 4, 4)],  # months 2 and null lose all lines, 3 is replaced, 4 is new
        [(1, 1, 1), (8, 1, 1), (6, 4, 3), (7, 4, 4)],  # as many lines in month 1, but not the same
        [],
    ]
    emptied = {"2024-02-01", "__HIVE_DEFAULT_PARTITION__"}
    kept = [set(), {"2024-01-01"}, {"2024-03-01", "2024-04-01", *emptied}, emptied]
    for state, months in zip(states, kept):
        before = files()
        ingest.publish_months(table(state), path, schema)
        assert held() == sorted((i, e, m, f"s{i}") for i, e, m in state)
        assert {f.split("month=")[1].split("/")[0] for f, time in files().items() if before.get(f) == time} == months
        assert not ingest.changed_months(table(state), spark.read.schema(schema).parquet(path))
    before = files()
    ingest.publish_months(table([]), path, schema)
    assert files() == before
