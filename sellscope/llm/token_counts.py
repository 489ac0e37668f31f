"""Token counts of a unigram tokenizer, without building the tokens.

A unigram tokenizer cuts a text into the pieces whose scores sum highest. Pieces
never span a space, so a text's count is the sum over its words, and each distinct
word is counted once for a batch of texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellscope.llm.common import Scratch, read_documents
from sellscope.llm.words import distinct_words, parts, sums_by_text

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MOST_REMEMBERED = 300_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Text pieces and scores of a sentencepiece file; control, unknown and byte pieces match no text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """Number of pieces in the best segmentation of a word.

    An Aho-Corasick automaton names all pieces that end at each letter. For every
    end, the best score so far and its number of pieces are kept. The tie rules are
    the tokenizer's: of equal scores the longest last piece wins; a letter that is no
    piece itself may stand alone at the lowest score less a penalty; neighbouring
    letters of that kind are one unknown token.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(s for _, s in pieces) - UNKNOWN_PENALTY

    def __call__(self, word: str) -> int:
        size = len(word)
        score, count, strange = [0.0] + [None] * size, [0] * (size + 1), [False] * (size + 1)
        done = 0
        for end, (length, own) in self.automaton.iter(word):
            end += 1
            while done < end - 1:
                done += 1
                self._alone(word, done, score, count, strange)
            total = score[end - length] + own
            if score[end] is None or total > score[end]:
                score[end], count[end] = total, count[end - length] + 1
            if length == 1:
                done = end
        while done < size:
            done += 1
            self._alone(word, done, score, count, strange)
        return count[size]

    def _alone(self, word: str, end: int, score: list, count: list, strange: list) -> None:
        """Let the letter before ``end`` be an unknown token, if it is no piece and nothing better ends there."""
        if word[end - 1] not in self.single:
            total = score[end - 1] + self.unknown
            if score[end] is None or total > score[end]:
                score[end], strange[end] = total, True
                count[end] = count[end - 1] + (not strange[end - 1])


def _count(pieces: list[tuple[str, float]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = PieceCounter(pieces), {}
        for batch in batches:
            for part in parts(batch, "text"):
                texts = pc.replace_substring(pc.fill_null(part.column("text"), ""), SPACE, " ")
                words, places, starts = distinct_words(texts)
                if len(known) > MOST_REMEMBERED:
                    known.clear()
                counts = np.empty(len(words), np.int64)
                for i, word in enumerate(words.to_pylist()):
                    n = known.get(word)
                    if n is None:
                        n = known[word] = counter(SPACE + word)
                    counts[i] = n
                total = sums_by_text(counts, places, starts)[:, 0].astype(np.int64)
                begun = pc.starts_with(texts, " ").to_numpy(zero_copy_only=False) | (pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0)
                total -= begun * counter(SPACE)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(total)], names=["key", "tokens"])

    return run


def count_tokens(docs: DataFrame, text: str = "text", key: str = "doc_id", vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every whole text: columns ``key`` and ``tokens``, a row for each row of ``docs``.

    The text is read with a space mark before it and one for each space, as unigram
    tokenizers do. Null and empty texts have no tokens.
    """
    Scratch(docs.sparkSession)
    pieces = read_pieces(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_count(pieces), T.StructType([rows.schema["key"], T.StructField("tokens", T.LongType())]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(read_documents(spark, data_dir)).withColumnRenamed("key", "doc_id")
