"""Token alignment against plain Python with both libraries."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from sellscope.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def byte_letters():
    """The letters that byte-level BPE writes for bytes: printable ones stand for themselves, others follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def plain_groups(text, first, second, letters):
    """Groups of (A ids, B ids) of a text, by comparing all ends."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    pieces = [second.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(b_bytes) != (" " + text).encode() or b"".join(a_bytes) != (" " + text).encode():
        return []
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


def test_documents_equal_plain_python(spark, tmp_path):
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, letters = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model")), byte_letters()
    rng = random.Random(2)
    texts = [None, "", " ", "a▁b", "<s> a</s> <unk> <0x0A>", "<|endoftext|> so", "\x00 tab\t\n\r\n  two  spaces ", "naïve façade 東京都に住む 🙂‍", "word " * 3000]
    texts += ["".join(rng.choice(["the ", "tion", " in", "é", "\n", "東", "x", "9", " ", "'s", "🙂", "ing "]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    groups = [plain_groups(t, first, second, letters) for t in texts]
    links = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = {}
    for (_, b), n in links.items():
        most[b] = max(n, most.get(b, 0))
    expected = {}
    for i, g in enumerate(groups):
        pairs = [(a[-1], b[-1]) for a, b in g]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        best = sum(links[p] == most[p[1]] for p in pairs)
        sizes = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g))
        expected[i] = (*sizes, best, sum(links[p] for p in pairs), hashlib.sha256(shown.encode()).hexdigest() if g else "")
    assert {r[0]: tuple(r)[1:] for r in alignment.aligned_documents(spark, str(tmp_path)).collect()} == expected
    assert [len(g) > 0 for g in groups[:9]] == [False, False, True, False, True, True, True, True, True]


def test_common_ends_of_random_cuts():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 9, 300):
        for chance in (0.05, 0.5, 1.0):
            a, b = (np.append(np.flatnonzero(rng.random(n) < chance), n) for _ in range(2))
            assert (alignment.common_ends(a, b) == np.isin(a, b)).all()
    assert len(alignment.common_ends(np.zeros(0, int), np.zeros(0, int))) == 0


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    found = sorted((str(r.key), r.a, r.b, r.groups, r.best, r.weight, r.alignment.count(";")) for r in alignment.align_tokens(docs).collect())
    assert found == [("1", 2, 2, 2, 2, 6, 1), ("1", 2, 2, 2, 2, 6, 1), ("None", 0, 0, 0, 0, 0, 0), ("None", 2, 2, 2, 2, 6, 1)]
    assert alignment.align_tokens(docs.limit(0)).count() == 0
