"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct five-word shingles (words lower-cased in ASCII; a text
of fewer words is one shingle). Two documents are linked when the Jaccard similarity of their
sets is at least 0.75, and the groups are the connected components of the links.

1. Documents with equal sets are one class, so copies cost nothing further.
2. Each class has a MinHash signature. The forest holds it in several sorted orders, each over
   other positions of the signature. Classes that stand next to each other and share a prefix
   are candidates: in thin regions a short prefix is enough, in crowded ones the sort puts the
   longest common prefixes side by side, which is the adaptive depth.
3. Candidates are confirmed on the full sets, and their links merged into components.
4. In crowded regions a class has more similar neighbours than it met. A join on rare shingles
   finishes these regions exactly: two linked sets share one of the few rarest shingles of each,
   so only classes of different components that do so are confirmed as well.

The orders are range-partitioned with the class as last key, so a region of any size spreads
over tasks. Most of a large group is one component by the time of the join, and classes of one
component aren't compared again, so a group costs its stragglers times its size and not all pairs.
What remains to be missed is a link whose ends share no prefix in any order (5 in a million).

Null, empty and blank texts have an empty set and are linked with nothing. Repeated ids
are allowed: each row is judged by its own text. Rows without an id are linked with nothing.
An empty table gives no rows.
Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnicohort.llm import flat_text as ft
from omnicohort.llm.components import connected_components
from omnicohort.llm.tables import materialise, read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
#: Sorted orders in a forest, the signature values each sorts by, and the values in common
#: that make neighbours candidates: the first ones, and so many of all. At similarity 0.75 a
#: pair has them in at least one of 16 orders with a probability of 1 - 5e-6.
ORDERS = 16
DEPTH = 6
LEAST_PREFIX = 2
LEAST_COMMON = 4
#: How many following classes of an order each class is compared with.
NEIGHBOURS = 4
#: Rows of a shingle that meet in one group of the join; a shingle with more is dealt to several.
SHINGLE_ROWS = 1000


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle's hash, text after text, and where each text's shingles begin."""
    data, offsets = ft.flatten(column)
    words, first = ft.words(ft.LOWER[data] if len(data) else data, offsets)
    hashes, at = ft.windows(words, first, SHINGLE_WORDS)
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        whole = count[short].astype(np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            more = count[short] > k
            whole[more] = ft.mix(whole[more] * np.uint64(37) + words[first[:-1][short][more] + k])
        order = np.argsort(np.concatenate((at, first[:-1][short])), kind="stable")
        hashes = np.concatenate((hashes, whole))[order]
        at = np.concatenate((at, first[:-1][short]))[order]
    return hashes, np.searchsorted(at, first)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = shingles(column)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of each text that has shingles, a row per text."""
    factors = np.random.default_rng(1).integers(1, 1 << 63, ORDERS * DEPTH, dtype=np.uint64) | np.uint64(1)
    filled = first[:-1][np.diff(first) > 0]
    out = np.empty((len(filled), len(factors)), np.uint32)
    if len(filled):
        for k, factor in enumerate(factors):
            # The high half of a product depends on all lower bits of the hash.
            out[:, k] = np.minimum.reduceat(((hashes * factor) >> np.uint64(32)).astype(np.uint32), filled)
    return out


def _set_name(hashes: np.ndarray) -> bytes:
    """128 bits that name a set: two independent sums over its members."""
    sums = (ft.mix(hashes).sum(dtype=np.uint64), ft.mix(hashes ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
    return b"".join(x.tobytes() for x in sums)


def _binary_rows(rows: np.ndarray) -> list[bytes]:
    return [x.tobytes() for x in rows]


def _describe(batches):
    for batch in ft.chunks(batches):
        hashes, first = shingles(batch.column(1))
        sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        signature = iter(_binary_rows(_signatures(hashes, first)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_name(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(signature) if len(s) else None for s in sets], pa.binary()),
            ],
            names=["id", "n_shingles", "set_name", "signature"],
        )


def _values(column: pa.Array, kind=np.uint32) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _orders(batches):
    """A row per class and sorted order, with the signature values that the order sorts by.

    The values are written high byte first, so that Spark's order of binaries is theirs.
    """
    dealt = np.random.default_rng(0).permutation(ORDERS * DEPTH)
    trees = np.arange(ORDERS, dtype=np.int32)
    for batch in batches:
        if batch.num_rows:
            keys = _values(batch.column(1))[:, dealt].astype(">u4").reshape(-1, DEPTH)
            again = pa.array(np.repeat(np.arange(batch.num_rows), ORDERS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(trees, batch.num_rows)), pa.array(_binary_rows(keys), pa.binary()), batch.column(0).take(again)],
                names=["tree", "key", "class"],
            )


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    found = np.unique(np.sort(np.stack((a, b)), axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])


def _neighbours(batches):
    """Candidate pairs among rows sorted by order and key, and each class that may have more as a pair with itself.

    Left out is a pair if both have a partner right beside them, on the side of the other: a
    chain joins a group of copies as well as all pairs do. Such classes have a candidate. More
    than its candidates may have a class whose prefix goes on beyond the rows it is compared
    with, or that stands at an end of the task's rows.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(0).to_numpy(), _values(batch.column(1)), batch.column(2).to_numpy()]
        if last is None:
            yield _pairs(rows[2][: NEIGHBOURS + 1], rows[2][: NEIGHBOURS + 1])
        else:
            rows = [np.concatenate(x) for x in zip(last, rows)]
        last = [x[-NEIGHBOURS - 1 :] for x in rows]
        tree, keys, classes = rows
        n, ends, beside = len(tree), [], None
        for k in range(1, min(NEIGHBOURS + 1, n - 1) + 1):
            common = keys[:-k] == keys[k:]
            region = common[:, :LEAST_PREFIX].all(1) & (tree[:-k] == tree[k:])
            if k > NEIGHBOURS:
                at = np.unique(np.flatnonzero(region)[:, None] + np.arange(k + 1))
                ends.append((classes[at], classes[at]))
                continue
            near = region & (common.sum(1) >= LEAST_COMMON)
            if beside is None:
                beside = near
            else:
                near = near & ~(beside[: n - k] & beside[k - 1 :])
            ends.append((classes[:-k][near], classes[k:][near]))
        if ends:
            yield _pairs(*(np.concatenate(x) for x in zip(*ends)))
    if last is not None:
        yield _pairs(last[2], last[2])


def _confirmed(batches):
    for batch in ft.chunks(batches, text_index=2):
        linked = []
        for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
            both = np.sort(np.concatenate((x, y)))
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= MIN_SIMILARITY_PERCENT * (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(linked, pa.bool_())) for k in (0, 1)], names=["a", "b"])


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` of classes whose sets are similar enough."""
    of = lambda side: texts.select(F.col("class").alias(side), F.col("text").alias(f"text_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b")
    return materialise(both.mapInArrow(_confirmed, "a long, b long"), "near-duplicates")


def _set_rows(batches):
    """A row per class and distinct shingle, with the size of the class's set."""
    for batch in ft.chunks(batches):
        sets = shingle_sets(batch.column(1))
        sizes = np.array([len(s) for s in sets])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(sets)), sizes))),
                pa.array(np.repeat(sizes, sizes)),
                pa.array(np.concatenate(sets).view(np.int64)),
            ],
            names=["class", "size", "shingle"],
        )


def _named_as_expected(batches):
    for batch in ft.chunks(batches):
        names = [_set_name(s) if len(s) else None for s in shingle_sets(batch.column(1))]
        yield batch.filter(pa.array([x == y for x, y in zip(names, batch.column(2).to_pylist())], pa.bool_()))


def _texts_of(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """``class`` and one ``text`` for each of ``classes``, found by its least id."""
    found = materialise(texts.join(classes, "id").select("class", "text", "set_name"), "near-duplicates")
    if found.count() > classes.count():  # repeated ids, perhaps with other texts
        own = found.mapInArrow(_named_as_expected, found.schema)
        found = materialise(own.dropDuplicates(["class"]), "near-duplicates")
    return found.select("class", "text")


def _sharing_rare_shingles(texts: DataFrame, component: DataFrame) -> DataFrame:
    """All pairs of classes of different components that can be similar enough, and few others.

    Shingles are ordered from rare to frequent, the same way for all sets. Take the rarest one
    that two sets share: they share no more than what each has from there on (``rest``), and at a
    similarity of 3/4 they share 3/7 of their summed sizes at least. So it is among the rarest
    quarter of either set.
    """
    share = f"{MIN_SIMILARITY_PERCENT} * (size + other_size) <= {100 + MIN_SIMILARITY_PERCENT}"
    rows = texts.mapInArrow(_set_rows, "class long, size long, shingle long")
    times = rows.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    frequent_first = Window.partitionBy("class").orderBy(F.desc("times"), F.desc("shingle"))
    rare = (
        rows.join(times, "shingle")
        .withColumn("rest", F.row_number().over(frequent_first))
        .where(f"100 * rest >= {MIN_SIMILARITY_PERCENT} * size")
        .select("class", "size", "shingle", "rest")
    )
    members = component.groupBy("component").agg(F.count("*").alias("members"))
    rare = materialise(rare.join(component.join(members, "component"), "class"), "near-duplicates")
    mixed = (
        rare.groupBy("shingle")
        .agg(
            F.max(F.struct("members", "component")).component.alias("main"),
            F.min("component").alias("least"),
            F.max("component").alias("greatest"),
            F.ceil(F.count("*") / SHINGLE_ROWS).cast("int").alias("parts"),
        )
        .where("least < greatest")
        .select("shingle", "main", "parts")
    )
    rare = rare.drop("members").join(mixed, "shingle")
    # One of two components isn't the main one of the shingle, so only its classes look for partners.
    seeking = rare.where("component <> main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    others = rare.select(
        "shingle",
        F.pmod(F.xxhash64("class"), "parts").cast("int").alias("part"),
        *(F.col(c).alias(f"other_{c}") for c in ("class", "size", "rest", "component")),
    )
    return (
        seeking.join(others, ["shingle", "part"])
        .where("component <> other_component and (other_component = main or class < other_class)")
        .where(f"{share} * rest and {share} * other_rest")
        .select(F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (whether it is that id)."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = materialise(
        texts.mapInArrow(_describe, "id long, n_shingles long, set_name binary, signature binary").withColumn(
            "set_name", F.when(F.col("id").isNotNull(), F.col("set_name"))
        ),
        "near-duplicates",
    )
    classes = materialise(
        described.where("set_name is not null")
        .groupBy("set_name")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
        .withColumn("class", F.monotonically_increasing_id()),
        "near-duplicates",
    )
    met = materialise(
        classes.select("class", "signature")
        .mapInArrow(_orders, "tree int, key binary, class long")
        .repartitionByRange("tree", "key", "class")
        .sortWithinPartitions("tree", "key", "class")
        .mapInArrow(_neighbours, "a long, b long")
        .distinct(),
        "near-duplicates",
    )
    # A class that met no other shares no prefix with a similar one: from here on, texts move only for the rest.
    rest = materialise(met.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "near-duplicates")
    texts = _texts_of(classes.select("class", "id", "set_name").join(rest, "class"), texts)
    joined = connected_components(_links(met.where("a < b"), texts).toDF("src", "dst"))
    component = materialise(
        rest.join(joined.toDF("class", "component"), "class", "left").select("class", F.coalesce("component", "class").alias("component")),
        "near-duplicates",
    )
    late = _links(_sharing_rare_shingles(texts, component), texts)
    joined = connected_components(joined.union(late).toDF("src", "dst")).toDF("class", "component")
    classes = classes.join(joined, "class", "left").select("set_name", "id", F.coalesce("component", "class").alias("component"))
    least = classes.groupBy("component").agg(F.min("id").alias("least"))
    reached = F.coalesce("least", "id")
    return described.join(classes.join(least, "component").select("set_name", "least"), "set_name", "left").select(
        F.col("id").alias(id_col), "n_shingles", reached.alias("component_id"), F.coalesce(reached == F.col("id"), F.lit(True)).alias("kept")
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))
