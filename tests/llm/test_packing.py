"""Packing against the tokenizers library: every id once, full sequences, a steady mixture."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from omnicohort.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Invented texts with odd spaces, scripts, a special token and one very long word.
TEXTS = [None, "", " ", "a", "two  spaces\n and lines ", " Ünïcödé  x", "<|endoftext|> in <|endoftext|>", "x" * 5000, "日本語 テキスト 𝔘 ͸ z", "don't\t stop\r\n\r\n"]


def rows(n: int) -> list[tuple]:
    """Texts of three sources, of which one has most and one next to nothing."""
    draw = np.random.default_rng(5)
    words = ["alpha", "beta,", "of", "The", "gamma9", "delta-epsilon"]
    texts = [" ".join(draw.choice(words, int(draw.integers(1, 400)))) for _ in range(n)]
    return [(i, text, "big" if i % 3 else "small", i) for i, text in enumerate(texts)] + [(n + i, t, "tiny" if i else None, 0) for i, t in enumerate(TEXTS)]


def expected_ids(data: list[tuple]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(PATH)
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [packing.END_ID] for r in data}


def unpack(pieces) -> tuple[dict[int, list[int]], dict[int, Counter]]:
    """The ids of each document, and how many tokens of each a sequence holds."""
    ids, sequences, ends = defaultdict(list), defaultdict(Counter), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) and len(p.ids) == 4 * p.length > 0
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id][p.doc_id] += p.length
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    return dict(ids), dict(sequences)


@pytest.mark.parametrize("mixture", [None, {"small": 3, "big": 1}])
def test_every_id_once_in_full_sequences(spark, mixture):
    data = rows(300)
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, lane long").repartition(5)
    ids, sequences = unpack(packing.pack_documents(docs, PATH, mixture).collect())
    assert ids == expected_ids(data)
    sizes = [sum(s.values()) for _, s in sorted(sequences.items())]
    assert set(sizes[:-1]) == {packing.SEQUENCE_TOKENS} and sorted(sequences) == list(range(len(sizes)))
    source = {r[0]: r[2] for r in data}
    of = lambda name, s: sum(n for d, n in s.items() if source[d] == name)
    total = sum(map(len, ids.values()))
    share = 0.75 if mixture else sum(len(x) for d, x in ids.items() if source[d] == "small") / total
    # With given weights, the few tokens of other sources end soon, and the small source before the big one.
    steady = [s for _, s in sorted(sequences.items())][8:12] if mixture else [s for _, s in sorted(sequences.items())][:-1]
    assert steady
    for sequence in steady:
        assert abs(of("small", sequence) - share * packing.SEQUENCE_TOKENS) <= 6


def test_a_queue_of_less_than_a_token_a_round():
    (robin,) = packing.schedule([5, 40_000_000])
    queue, at = np.array([0, 1]), np.array([1, 39_990_000])
    doc, start, length, sequence, offset = robin.pieces(queue, at, np.array([4, 10_000]))
    assert start[doc == 0].tolist() == [0, 1, 2, 3] and length[doc == 0].tolist() == [1] * 4
    assert np.diff(sequence[doc == 0]).tolist() == pytest.approx([3906] * 3, abs=2)
    assert length[doc == 1].sum() == 10_000 and (offset + length <= 2048).all()


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "x")] * 2 + [(None, "c", "x")], "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, PATH).collect()
    assert sum(p.length for p in pieces) == 8 and {p.sequence_id for p in pieces} == {0}
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
