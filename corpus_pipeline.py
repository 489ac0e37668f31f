"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, data folder) that returns a table:
documents without a language go, one document of each near-duplicate group stays,
repeated passages are cut out, sources are mixed to their weights, and the texts are
packed into sequences. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.llm import language, mixture, packing, passages, simhash
from sellscope.llm.common import Scratch, read_documents

LEAST_SCORE = 0.5
# A passage counts from 50 words on. Their bytes differ: 50 of the shortest words measured take a little over 200.
PASSAGE_BYTES = 200
PASSAGE_WORDS = 50


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, so that no column name can clash, and a ``key`` that tells documents apart.

    Ids may be null or shared, so the key is the id and a checksum of the text.
    """
    key = F.struct("doc_id", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("check"))
    return docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language, and fill in missing languages."""
    found = language.identify(docs, F.lit(True)).where((F.col("language") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    filled = {c: F.coalesce("doc.lang", "language").alias("lang") if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns}
    return found.select(*filled.values())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep of each near-duplicate group the document with the smallest id; of equal rows one stays."""
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows.select("key", "doc.text"), key="key").where("key = component").groupBy("key").count()
    kept = Scratch(spark).keep(groups, "kept")
    single, repeated = (rows.join(kept.where(which), "key", "left_semi").select("doc.*") for which in ("count = 1", "count > 1"))
    return single.union(repeated.distinct())


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 50 words or more that occur more than once.

    What a cut leaves of a split character goes too; a text without cuts stays as it is, and a null one is empty.
    """
    whole = F.col("kept").cast("string")
    text = F.when(F.col("spans") == 0, whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("�"), F.lit("")))
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    found = passages.remove_repeats(docs, length=PASSAGE_BYTES, least_words=PASSAGE_WORDS)
    return found.select(*[new[c] if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their weights. Rows equal in id and text are taken equally often."""
    rows = _keyed(docs)
    chosen = mixture.mix(rows.select("key", "doc.text", "doc.source"), key="key").groupBy("key").agg(F.max("copies").cast("int").alias("copies"))
    chosen = Scratch(spark).keep(chosen.where("copies > 0"), "copies")
    return rows.join(chosen, "key").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table is written before the next one reads it."""
    scratch, docs = Scratch(spark), read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
