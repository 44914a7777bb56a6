"""Token files give back every id, as whole blocks and document by document."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from reviewscope.llm import token_files
from reviewscope.llm.token_files import compress, expand, expansion_lengths, read_document, read_token_files, read_token_range, write_token_files
from reviewscope.llm.tokens import vocabulary_path


def test_grammar_round_trip():
    rng = np.random.default_rng(1)
    for ids, starts in [(rng.integers(0, 5, 5000), np.array([0, 7, 8, 4000])), (np.full(999, 3), np.array([0])), (np.arange(50), np.array([0, 1]))]:
        symbols, rules, first, at = compress(ids.astype("<u4"), starts)
        assert (expand(symbols, rules, first) == ids).all()
        lengths = expansion_lengths(rules, first)
        whole = np.where(symbols < first, 1, lengths[np.maximum(symbols.astype(np.int64) - first, 0)] if len(lengths) else 1)
        assert ((np.cumsum(whole) - whole)[at] == starts).all()
    assert len(compress(np.full(999, 3, dtype="<u4"), np.array([0]))[0]) < 100


def test_copies_of_a_long_text_become_one_symbol_each():
    text = np.random.default_rng(2).permutation(1024).astype("<u4")
    symbols, rules, first, at = compress(np.tile(text, 40), np.arange(40) * 1024)
    assert len(symbols) == 40 and (expand(symbols, rules, first) == np.tile(text, 40)).all()


def test_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 300)
    rng = random.Random(9)
    words = ["the", "of", "ingtion", "Éwh", "a,", "x9"]
    rows = [(rng.randint(-5, 10**9), " ".join(rng.choice(words) for _ in range(rng.randint(0, 90)))) for _ in range(200)]
    rows += [(7, None), (7, None), (None, "no id"), (8, "")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as part"), str(tmp_path / "out"))
    tokenizer, start, expected = Tokenizer.from_file(vocabulary_path()), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, read_token_files(spark, str(tmp_path / "out")).collect()), key=lambda r: r[1])
    assert got == expected
    for block in spark.read.parquet(str(tmp_path / "out")).collect():
        at = next(i for i, e in enumerate(expected) if e[0] == block.doc_ids[0] and e[2] == block.doc_tokens[0])
        last = len(block.doc_ids) - 1
        assert zlib.crc32(read_document(block.asDict(), last).tobytes()) == expected[at + last][3]
        for index in range(last + 1):
            whole = read_document(block.asDict(), index)
            for a, b in [(0, len(whole)), (0, 1), (5, 5), (3, 10**6), *(sorted(rng.choices(range(len(whole) + 1), k=2)) for _ in range(5))]:
                assert read_token_range(block.asDict(), index, a, b).tolist() == whole[a:b].tolist()


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "out"))
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0
