"""Packing: the plan, the tokens and the places of all pieces."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sellscope.llm import packing


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that best fit opens when it places one length at a time, longest first."""
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= n), default=None)
        if room is None:
            rooms.append(capacity - n)
        else:
            rooms[rooms.index(room)] -= n
    return len(rooms)


def test_plan_equals_best_fit_of_single_documents():
    rng = random.Random(4)
    for capacity in (10, 64, 64, 64, 2048, 2048):
        counts = {n: rng.choice([0, 1, 2, 9, 40]) for n in rng.sample(range(1, capacity + 1), min(capacity, 150))}
        found = defaultdict(int)
        sequences = packing.plan(counts, capacity)
        for number, lengths in sequences:
            assert number > 0 and sum(lengths) <= capacity
            for n in lengths:
                found[n] += number
        assert found == {n: c for n, c in counts.items() if c}
        assert sum(c for c, _ in sequences) == best_fit([n for n, c in counts.items() for _ in range(c)], capacity)


def test_pieces_tile_their_texts_and_sequences(spark):
    rng = random.Random(9)
    texts = [None, "", "a", "don't stop  <|endoftext|>\n\n 42!", "é漢字 \t x", "z" * 30_000, " " * 5000] + ["".join(rng.choice("ab cd,e\n") for _ in range(rng.choice([5, 90, 900]))) for _ in range(80)]
    texts += texts[10:20]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string").repartition(3)
    rows = [r.asDict() for r in packing.pack(docs, capacity=64).collect()]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["key"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(math.ceil(len(ids) / 64)))
        assert all(r["length"] == 64 for r in own[1:]) and sum(r["length"] for r in own) == len(ids)
        at = 0
        for r in own:
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(np.array(ids[at : at + r["length"]], "<u4").tobytes())
            at += r["length"]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.03 * math.ceil(sum(r["length"] for r in rows) / 64) + 1


def test_null_keys_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id long, text string")
    rows = packing.pack(docs).collect()
    assert sorted((str(r["key"]), r["length"]) for r in rows) == [("3", 1), ("None", 3), ("None", 3)]
    assert sorted(r["offset"] for r in rows)[0] == 0 and len({(r["sequence_id"], r["offset"]) for r in rows}) == 3
    assert packing.pack(docs.limit(0)).count() == 0
