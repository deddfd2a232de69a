"""Packed sequences hold every token exactly once."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse.llm.packing import cut_documents, non_negative_least_squares, pack, plan_sequences
from sitepulse.llm.tokens import tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")


def test_round_trip(make_docs, prose):
    texts = [prose(i, 1 + (i * 37) % 900) for i in range(150)]
    texts += [None, "", prose(7, 6000), "<|endoftext|> and ١٢ 漢字 \x1c", "  \n\n  "]
    library = Tokenizer.from_file(PATH)
    rows = pack(cut_documents(make_docs(texts), PATH)).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert 1 <= r.length <= 2048 and len(r.ids) == 4 * r.length
        docs[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        parts = sorted(docs[i])
        assert np.frombuffer(b"".join(p[1] for p in parts), "<u4").tolist() == ids
        assert {p[2] for p in parts} == {len(ids)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r.length for r in rows)
    assert total / (2048 * len(sequences)) > 0.9


def test_repeated_ids_and_clashing_columns(make_docs):
    docs = make_docs(["a b c", "a b c", None], [1, 1, None])
    clashing = {"rank": "doc_tokens", "pack_class": "start", "piece": "length", "position": "start", "sequence_id": "start"}
    rows = pack(cut_documents(docs, PATH).withColumns({name: F.col(c) for name, c in clashing.items()})).collect()
    assert sorted((r.length, r["rank"], r.pack_class, r.piece) for r in rows) == [(1, 1, 0, 1), (4, 4, 0, 4), (4, 4, 0, 4)]
    assert {(r.sequence_id, r.offset) for r in rows} == {(0, 0), (0, 4), (0, 8)} and "position" not in rows[0]
    assert pack(cut_documents(make_docs([]), PATH)).collect() == []


@pytest.mark.parametrize("length", [1025, 1100, 1200, 1999])
def test_equal_lengths_fill_the_sequences(spark, length):
    ids = np.arange(length, dtype="<u4")
    pieces = spark.createDataFrame([(i, 0, length, (ids + i).tobytes()) for i in range(700)],
                                   "doc_id long, start long, length long, ids binary")
    parts, filled = defaultdict(list), defaultdict(list)
    for r in pack(pieces).collect():
        parts[r.doc_id].append((r.start, r.ids))
        filled[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for i in range(700):
        assert b"".join(p for _, p in sorted(parts[i])) == (ids + i).tobytes()
    for places in filled.values():
        places = sorted(places)
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert 700 * length / (2048 * len(filled)) > 0.97


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_piece_once_with_little_padding(seed):
    rng = np.random.default_rng(seed)
    histogram = np.bincount(rng.integers(1, 65, 20_000) if seed % 2 else np.minimum(
        rng.lognormal(2.5, 1, 20_000).astype(int) + 1, 64), minlength=65)
    used = np.zeros(65, int)
    plan = plan_sequences(histogram)
    for way, cut, n in plan:
        assert sum(way) <= 64 and n > 0
        for k in way:
            used[k] += n
        if cut:  # its head fills the sequence, its tail is another piece
            used[cut] += n
            used[cut - (64 - sum(way))] -= n
    assert (used == histogram).all()
    filled = (np.arange(65) * histogram).sum() / (64 * sum(n for *_, n in plan))
    assert filled > 0.97


def test_least_squares_meets_its_optimality_conditions():
    rng = np.random.default_rng(3)
    a, b = rng.random((20, 50)), rng.random(20)
    x = non_negative_least_squares(a, b)
    gradient = a.T @ (b - a @ x)
    assert (x >= 0).all() and (gradient < 1e-6).all() and abs(gradient[x > 0]).max() < 1e-6
