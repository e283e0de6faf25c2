"""Groups of near-duplicates against all pairs of small tables with crowded regions."""

import random

import numpy as np
import pytest

from omnicohort.llm import near_duplicates


def expected_groups(texts: dict[int, str]) -> dict[int, int]:
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    number = {s: k for k, s in enumerate(set().union(*sets.values()))}
    table = np.zeros((len(sets), len(number)), np.float32)
    for row, s in zip(table, sets.values()):
        row[[number[x] for x in s]] = 1
    common, size = table @ table.T, table.sum(1)
    linked = 100 * common >= 75 * (size[:, None] + size - common)
    group = np.arange(len(sets))
    while (new := np.where(linked, group, len(sets)).min(1)).tolist() != group.tolist():
        group = new
    ids = list(texts)
    return {i: ids[g] for i, g in zip(ids, group)}


def fresh(rng, n):
    return [f"w{rng.randrange(10**9)}" for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"e{rng.randrange(10**9)}"
    return words


def sharing_a_passage(rng):
    """Texts that have most in common, yet too little for a link, and a few real pairs among them."""
    passage = fresh(rng, 160)
    texts = [passage + fresh(rng, 40) for _ in range(500)]
    return texts + [edited(rng, t, 4) for t in texts[::20]]


def edited_copies(rng):
    """Copies of one text, each with its own edits: some near to most others, some near to few or none."""
    text = fresh(rng, 150)
    return [edited(rng, text, rng.randint(1, 7)) for _ in range(700)]


@pytest.mark.parametrize("crowd", [sharing_a_passage, edited_copies])
def test_crowded_regions_lose_no_link(spark, crowd):
    texts = {i: " ".join(t) for i, t in enumerate(crowd(random.Random(4)))}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.component_id for r in found.collect()} == expected_groups(texts)


def test_rows_of_one_id_are_judged_by_their_own_text(spark):
    rng = random.Random(5)
    one, other = fresh(rng, 100), fresh(rng, 100)
    rows = [(7, one), (7, one), (7, other), (9, edited(rng, one, 1)), (3, edited(rng, other, 1)), (None, one), (None, None), (8, [])]
    rows = [(i, t and " ".join(t)) for i, t in rows]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found.collect()) == [
        (0, 0, True), (0, 0, True), (3, 3, True), (7, 3, False), (7, 7, True), (7, 7, True), (8, 8, True), (9, 7, False),
    ]
