"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from omnicohort.llm import collocations as c


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    found = {}
    for text, lang in rows:
        of = found.setdefault(lang or "und", Counter())
        lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            of[()] += len(words)
            of.update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) >= 2 and a >= least}
        kept = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, f[()], -score))
    return sorted(out)


def invented_texts() -> list[tuple]:
    """Made-up texts in which some word pairs and passages occur often, some only late."""
    draw = random.Random(2)
    words = ["the", "The", "of", "a", "é", "É", "日本", "x1", "--", "re-do"]
    passage = "one two three four five six"
    rows = []
    for i in range(400):
        parts = [draw.choice([passage, "new york", "of the", *words]) for _ in range(draw.randint(0, 40))]
        rows.append((draw.choice([" ", "  ", "\t"]).join(parts) + draw.choice([".", "!\n", ""]), draw.choice(["en", "en", "de", None])))
    return rows + [("late pair " * 300, "en"), (None, "en"), ("", None), (" \n.", "xx"), ("new. york, new\nyork", "de")] + [("copy of a copy", "fr")] * 40


@pytest.mark.parametrize("least,top", [(30, 2000), (9, 7)])
def test_equals_a_plain_count(spark, monkeypatch, least, top):
    # A small bitmap, in which many phrases share a bit.
    monkeypatch.setattr(c, "MOST_BITS", c.BLOCK_BITS // 2)
    rows = invented_texts()
    docs = spark.createDataFrame(rows, "text string, lang string").withColumnRenamed("text", "body").selectExpr("body", "lang", "1 as key", "2 as n").repartition(3)
    phrases = c.frequent_phrases(docs, text_col="body", least=least)
    assert sorted(map(tuple, c.collocations(phrases, top).collect())) == plain_collocations(rows, least, top)


def test_rare_phrases_and_an_empty_table(spark):
    docs = spark.createDataFrame([("a b", "en")] * 29, "text string, lang string")
    for table in (docs, docs.limit(0)):
        assert c.collocations(c.frequent_phrases(table)).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    big = 9_000_000_000_000_000_000
    rows = [("en", "", 0, big), ("en", "a", 1, big), ("en", "b", 1, big - 3), ("en", "a b", 2, big - 7)]
    (row,) = c.collocations(spark.createDataFrame(rows, "lang string, phrase string, length int, n long")).collect()
    assert row.score == 2_000_000 * (big - 7) // (2 * big - 3) and (row.a, row.l, row.r, row.n) == (big - 7, big, big - 3, big)
