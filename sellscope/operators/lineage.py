"""Extract lineage: which delivered lines are live.

A re-delivered extract names the file it replaces in ``supersedes_id``; the
replaced file's lines are dead. Copies of a line (same ``line_id`` and
``extract_id``) are identical rows and count once.

Both steps commute with any row-local filter, so callers filter and project
first: the deduplication shuffle then carries only surviving rows and the
columns the query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["line_id", "extract_id"]
SLOTS = 1 << 26


def superseded_ids(extract_files: DataFrame) -> DataFrame:
    """Extract ids that a later delivery replaces (one column ``extract_id``, possibly repeated).

    Repeats do not change an anti join, so no de-duplication (and no shuffle)
    is spent on them; :func:`flag_superseded` de-duplicates for its outer join.
    """
    return extract_files.select(F.col("supersedes_id").alias("extract_id")).where(F.col("extract_id").isNotNull())


def drop_superseded(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Leave out lines of superseded extracts; extracts missing from the catalogue stay.

    The catalogue has one row per delivered file, so the anti join's build side
    is small; the planner broadcasts it when its size estimate allows and
    falls back to a sort-merge anti join otherwise.
    """
    return lines.join(superseded_ids(extract_files), on="extract_id", how="left_anti").select(*lines.columns)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per line: copies of a line are identical rows, so distinct rows are distinct lines.

    Planned as a hash aggregate keyed by the rows themselves, with a map-side
    partial step, so a line repeated many times collapses inside each task
    before the shuffle. Narrow the rows to the columns a query needs (keeping
    the line key) before calling it, so only those columns are shuffled.
    """
    return lines.distinct()


def split_copies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that are there once, and the others, so that only these need de-duplication.

    Whole lines are wide and few have copies: of all lines only the keys are shuffled. Hashes of
    repeated keys set bits of at most ``SLOTS`` / 64 words, which every task gets. A line that shares
    a bit with a repeated one counts as repeated too. ``lines`` are read three times.
    """
    slot = F.pmod(F.xxhash64(*LINE_KEY), F.lit(SLOTS))
    repeated = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(slot.alias("slot"))
    bits = F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))")
    words = F.broadcast(repeated.groupBy(F.shiftright("slot", 6).alias("_word")).agg(bits.alias("_bits")))
    marked = lines.join(words, F.shiftright(slot, 6) == F.col("_word"), "left")
    is_set = F.coalesce(F.getbit("_bits", (slot % 64).cast("int")) == 1, F.lit(False))
    return marked.where(~is_set).select(*lines.columns), marked.where(is_set).select(*lines.columns)


def live_lines(lines: DataFrame, extract_files: DataFrame) -> DataFrame:
    """Lines of live extracts, each (line_id, extract_id) once."""
    return dedupe_lines(drop_superseded(lines, extract_files))


def flag_superseded(lines: DataFrame, extract_files: DataFrame, out: str = "superseded") -> DataFrame:
    """Add a boolean column telling whether the line's extract was replaced."""
    ids = superseded_ids(extract_files).distinct().withColumn(out, F.lit(True))
    flagged = lines.join(ids, on="extract_id", how="left").select(*lines.columns, out)
    return flagged.withColumn(out, F.coalesce(F.col(out), F.lit(False)))
