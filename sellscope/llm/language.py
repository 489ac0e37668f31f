"""Language of a text by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by a forward
pass; a text's is the product over its words. Probabilities are learned by
expectation maximisation from labelled texts.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellscope.llm.common import Scratch, read_documents
from sellscope.llm.words import distinct_words, parts, sums_by_text

UNKNOWN = "und"
TRAINING_TEXTS = 1000
ROUNDS = 3
RARE = 1e-9
RESCALE = 16
STRETCH = 256
TABLE_BITS = 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def letters(texts: pa.Array) -> pa.Array:
    """Lower-case letters of each text, with one space for everything between them."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " "), " ")


def vocabulary(path: str) -> list[str]:
    """Lower-case letter pieces of a sentencepiece vocabulary file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha())


class Segmenter:
    """Finds the vocabulary's pieces in many words at once."""

    def __init__(self, pieces: list[str]):
        self.size, self.longest = len(pieces), max(map(len, pieces))
        keys = np.array([self._key([np.array([ord(c)], np.uint64) for c in p])[0] for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], order
        self.slots = np.searchsorted(self.keys, np.arange(1 << TABLE_BITS, dtype=np.uint64) << np.uint64(64 - TABLE_BITS))
        self.most = int(np.diff(np.append(self.slots, len(keys))).max())

    @staticmethod
    def _key(letters: list[np.ndarray]) -> np.ndarray:
        key = np.full(letters[0].shape, len(letters), np.uint64)
        for code in letters:
            key = (key ^ code) * _FACTOR
            key ^= key >> np.uint64(29)
        return key * _FACTOR

    def find(self, letters: list[np.ndarray]) -> np.ndarray:
        """Number of the piece spelled by each place's first, second and further letters; the vocabulary's size if none is."""
        key = self._key(letters)
        at = self.slots[(key >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        found = np.full(key.shape, self.size, np.int32)
        for _ in range(self.most):
            inside = np.minimum(at, self.size - 1)
            found = np.where(self.keys[inside] == key, self.ids[inside], found)
            at = at + 1
        return found

    def stretches(self, codes: np.ndarray) -> Iterator[Stretch]:
        """Pieces in words of one length, given as a row for each letter, some letters at a time."""
        for start in range(0, len(codes), STRETCH):
            stop, found = min(len(codes), start + STRETCH), []
            for size in range(1, min(self.longest, stop) + 1):
                first = max(start + 1, size)
                pieces = self.find([codes[first - size + k : stop - size + k + 1] for k in range(size)])
                if size > 1:
                    pieces[pieces == self.size] = self.size + 1
                found.append((size, first, pieces, (pieces <= self.size).any(axis=1)))
            yield Stretch(start, stop, found)

    def by_length(self, words: pa.Array) -> Iterator[tuple[np.ndarray, Iterator[Stretch]]]:
        """For words of one length at a time: their places and their pieces."""
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        for n in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == n)
            codes = np.frombuffer("".join(words.take(pa.array(rows)).to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, n)
            yield rows, self.stretches(np.ascontiguousarray(codes.T, np.uint64))


@dataclass
class Stretch:
    """Pieces that end after the letters ``start`` + 1 to ``stop`` of some words, by piece length."""

    start: int
    stop: int
    found: list[tuple[int, int, np.ndarray, np.ndarray]]

    def ending(self, end: int) -> list[tuple[int, np.ndarray]]:
        """Lengths of the pieces that end here in any word, and each word's piece of that length."""
        return [(size, pieces[end - first]) for size, first, pieces, used in self.found if end >= first and used[end - first]]


def forward(stretches: Iterable[Stretch], chances: np.ndarray, longest: int, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Probability of each word's first letters in each language, summed over all segmentations, letter by letter.

    ``chances`` has a row for each piece, one for letters outside the vocabulary and a last one of
    zeros for longer strings outside it. A probability is a value times the exponential of its
    scale. The scale moves on every ``RESCALE`` letters, so words of any length stay in range.
    """
    shape = (words, chances.shape[1])
    near = deque([(np.ones(shape), np.zeros(shape))], maxlen=longest)
    yield near[-1]
    for stretch in stretches:
        for end in range(stretch.start + 1, stretch.stop + 1):
            scale, total = near[-1][1], np.zeros(shape)
            for size, piece in stretch.ending(end):
                value, own = near[-size]
                total += (value if own is scale else value * np.exp(own - scale)) * chances[piece]
            near.append((np.ones(shape), scale + np.log(total)) if end % RESCALE == 0 else (total, scale))
            yield near[-1]


def fit(segmenter: Segmenter, words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Piece probabilities of one language from its words and how often they occur.

    Each pass shares a word's count among its segmentations: from the last letter back, what
    reaches a place is split over the pieces that end there by what each adds to its probability.
    """
    tables = [(rows, list(stretches)) for rows, stretches in segmenter.by_length(words)]
    chances = np.append(np.full(segmenter.size, 1 / segmenter.size), [RARE, 0])
    for _ in range(ROUNDS):
        expected = np.zeros(segmenter.size + 2)
        for rows, stretches in tables:
            ahead = [(value[:, 0], scale[:, :1]) for value, scale in forward(stretches, chances[:, None], segmenter.longest, len(rows))]
            held = np.zeros((len(ahead), len(rows)))
            held[-1] = counts[rows]
            for stretch in reversed(stretches):
                for end in range(stretch.stop, stretch.start, -1):
                    value, scale = ahead[end]
                    for size, piece in stretch.ending(end):
                        before, own = ahead[end - size]
                        share = held[end] * np.exp(own - scale)[:, 0] * before * chances[piece] / value
                        held[end - size] += share
                        np.add.at(expected, piece, share)
        smooth = expected[:-2] + 0.01
        chances = np.append(smooth / smooth.sum(), [RARE, 0])
    return chances[:-2]


def learn(docs: DataFrame, text: str, label: str, key: str, pieces: list[str], texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Piece probabilities of every language in ``label``, from about ``texts`` whole texts of each.

    Texts are chosen by a hash of ``key``. Null labels and null texts teach nothing.
    What reaches the Spark driver is a number for each language and piece.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not sizes:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts / n))]), F.col(label))
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                words, places, starts = distinct_words(letters(part.column("text")))
                languages = pc.dictionary_encode(part.column("label"))
                codes = np.repeat(languages.indices.to_numpy(zero_copy_only=False), np.diff(starts)).astype(np.int64)
                pairs, counts = np.unique(codes * len(words) + places, return_counts=True)
                columns = [languages.dictionary.take(pa.array(pairs // len(words))), words.take(pa.array(pairs % len(words))), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["label", "word", "count"])

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows[rows["word"] != ""]
        chances = fit(Segmenter(pieces), pa.array(known["word"], pa.string()), known["count"].to_numpy(float))
        return pd.DataFrame({"label": rows["label"].iloc[:1], "chances": [chances]})

    counted = chosen.select(F.col(text).alias("text"), F.col(label).alias("label")).mapInArrow(count, "label string, word string, count long")
    words = counted.groupBy("label", "word").agg(F.sum("count").alias("count"))
    return {r["label"]: np.array(r["chances"]) for r in words.groupBy("label").applyInPandas(train, "label string, chances array<double>").collect()}


def _predict(pieces: list[str], model: dict[str, np.ndarray]) -> Callable:
    languages = sorted(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(pieces)
        chances = np.vstack([np.stack([model[k] for k in languages], axis=1), np.full(len(languages), RARE), np.zeros(len(languages))]) if languages else None
        for batch in batches:
            for part in parts(batch, "text"):
                texts = letters(pc.fill_null(part.column("text"), ""))
                best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                some = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) & bool(languages)
                if some.any():
                    words, places, starts = distinct_words(texts)
                    value = np.zeros((len(words), len(languages)))
                    for rows, stretches in segmenter.by_length(words):
                        last, scale = deque(forward(stretches, chances, segmenter.longest, len(rows)), maxlen=1)[0]
                        value[rows] = np.log(last) + scale
                    total = sums_by_text(value, places, starts)
                    best = total.argmax(axis=1)
                    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                names = np.array([*languages, UNKNOWN], object)[np.where(some, best, len(languages))]
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(names, pa.string()), pa.array(np.where(some, score, 0.0))], names=["doc", "language", "score"])

    return run


def identify(docs: DataFrame, learn_from: Column, text: str = "text", label: str = "lang", key: str = "doc_id", keep: list[str] | None = None, vocabulary_file: str | None = None, texts: int = TRAINING_TEXTS) -> DataFrame:
    """Predict the language of every whole text.

    Labels are read only from rows where ``learn_from`` holds. Returns, for each row,
    ``doc``, a struct of the columns ``keep`` (all by default); ``language``, a
    learned label or ``und`` where the text is null or has no letter; and ``score``,
    the probability of that language among the learned ones (0 for ``und``). Ties go
    to the first label by code point. Without any labelled text all are ``und``.
    """
    Scratch(docs.sparkSession)
    pieces = vocabulary(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = learn(docs.where(learn_from), text, label, key, pieces, texts)
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("doc"), F.col(text).alias("text"))
    shape = T.StructType([rows.schema["doc"], T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_predict(pieces, model), shape)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the last quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    found = identify(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])
    return found.select("doc.doc_id", "doc.held_out", F.col("language").alias("lang_pred"), "score")
