"""Word-wise token ids against whole-text encoding, and the rules of packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewscope.llm.packing import Capacity, pack, pack_documents, place_lengths
from reviewscope.llm.tokens import encoder, vocabulary_path

# Made-up texts with odd characters and special-token strings.
ODD = ["", " ", "Hello, World. it's <|endoftext|> x<|endoftext|>y", "a\x1cb", "a\xa0b c", "ÉÈ ß İ Σας ΣΑΣ", "é e ́", "n1 a.b, c!. ,",
       "日本語 😀 a​b", "don't 'S 're", "ŒUVRE œ ÿ Ÿ", "word " * 50]


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_ids_equal_whole_text_encoding():
    path = vocabulary_path()
    tokenizer, encode = Tokenizer.from_file(path), encoder(path).encode
    rng = random.Random(4)
    letters = "abcdefgéüßÀñ.,!' \n-12́"
    for text in ODD + ["".join(rng.choice(letters) for _ in range(80)) for _ in range(500)]:
        assert encode(text) == ids_of(tokenizer, text), repr(text)


def check_packing(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity.tokens and len(pieces) <= capacity.documents
        assert sum(n * n for _, n in pieces) <= capacity.attention
    return len(sequences)


def test_whole_documents(spark):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    rows = [(i, t) for i, t in enumerate([*ODD, None, ODD[2], "go " * 700])] + [(3, "again"), (3, "again"), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "2 as row_id")
    capacity = Capacity(tokens=64)
    out = pack_documents(df, capacity=capacity).collect()
    check_packing(out, capacity)
    expected = []
    for i, text in rows:
        ids = ids_of(tokenizer, text) + b"\1\0\0\0"
        expected += [(i, k // 256, k // 4, len(ids[k:k + 256]) // 4, zlib.crc32(ids[k:k + 256])) for k in range(0, len(ids), 256)]
    assert sorted((tuple(r)[:5] for r in out), key=str) == sorted(expected, key=str)
    assert pack_documents(df.limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [Capacity(100), Capacity(100, documents=3), Capacity(100, attention=3000, choose_by="dot"), Capacity(100, 4, 4000)])
def test_every_capacity_holds(spark, capacity):
    rng = random.Random(6)
    lengths = [min(rng.randint(1, 60), 50) for _ in range(3000)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    used = check_packing(pack(df, capacity).collect(), capacity)
    least = max(sum(lengths) / capacity.tokens, len(lengths) / capacity.documents, sum(n * n for n in lengths) / capacity.attention)
    assert used <= least * 1.15 + 1


def placed_one_by_one(lengths, capacity):
    full = np.array([capacity.tokens, capacity.documents, capacity.attention])
    scale, left = np.array(capacity.weights) / full, np.zeros((0, 3), dtype=np.int64)
    for n in sorted(lengths, reverse=True):
        need = np.array([n, 1, n * n])
        fits = np.flatnonzero((left >= need).all(axis=1))
        if len(fits):
            score = -((left[fits] * scale) @ (need * scale)) if capacity.choose_by == "dot" else (((left[fits] - need) * scale) ** 2).sum(axis=1)
            left[fits[np.argmin(score)]] -= need
        else:
            left = np.vstack([left, full - need])
    return len(left)


@pytest.mark.parametrize("capacity", [Capacity(1000), Capacity(1000, choose_by="dot"), Capacity(1000, documents=6), Capacity(1000, attention=200_000)])
def test_a_third_of_all_pieces_has_one_length(spark, capacity):
    rng = random.Random(8)
    lengths = [rng.randint(1, 400) for _ in range(2000)] + [70] * 1000
    df = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    used = check_packing(pack(df, capacity).collect(), capacity)
    assert used == placed_one_by_one(lengths, capacity)
    if (capacity.documents, capacity.attention) == (Capacity.documents, Capacity.attention):  # only tokens are scarce
        assert used <= sum(lengths) / capacity.tokens * 1.01 + 1


def test_equal_pieces_share_new_sequences():
    places = place_lengths({100: 85}, Capacity())
    ends = np.append(places.rank[1:], 85)
    assert (places.sequence + ends - places.rank).max() == 3


def test_a_piece_beyond_every_capacity_is_an_error():
    with pytest.raises(ValueError):
        place_lengths({60: 1}, Capacity(100, attention=100))
