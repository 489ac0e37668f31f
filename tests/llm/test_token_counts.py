"""Token counts against the unigram model of a tokenizer library."""

import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from sellscope.llm import token_counts
from sellscope.llm.common import read_documents


def tokenizer(pieces):
    found = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    found.pre_tokenizer = pre_tokenizers.Metaspace()
    return found


def test_counts_follow_scores_and_ties():
    rng = random.Random(8)
    for _ in range(300):
        pieces = {"".join(rng.choice("▁abc") for _ in range(rng.randint(1, 4))): float(-rng.randint(0, 4)) for _ in range(12)}
        pieces = [(p, s) for p, s in pieces.items() if "▁" not in p[1:]]
        library, counter = tokenizer([("zzz", 0.0), *pieces]), token_counts.PieceCounter([("zzz", 0.0), *pieces])
        for _ in range(20):
            word = "".join(rng.choice("abcd") for _ in range(rng.randint(0, 9)))
            assert counter("▁" + word) == len(library.encode(" " + word).ids), (pieces, word)


def test_whole_texts_equal_the_library(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = tokenizer(token_counts.read_pieces(path))
    texts = [None, "", " ", "  two  spaces ", "a", " lead", "é漢字\U0001f600\U0001f600 x\n\ny", "▁odd ▁", "a▁b▁▁c", "word " * 9000] + [r.text for r in read_documents(spark, small_dir).select("text").collect()]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "a", 5)], "doc_id long, text string, tokens int")
    found = {r[0]: r[1] for r in token_counts.count_tokens(docs).collect()}
    assert found.pop(None) == found[4]
    assert found == {i: len(library.encode(t or "").ids) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0)).count() == 0
