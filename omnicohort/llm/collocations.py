"""Frequent word combinations of each language, by dynamic itemset counting.

The corpus is written once as shards of hashed words, which are scanned in turn, around and around. The first
round counts words. A longer phrase is counted from the scan on before which both phrases inside
it, without its last and without its first word, have reached the threshold; it may so begin in
the middle of a round, while words are still being counted. It is complete once every shard has
been scanned for it, one full cycle later. The search ends when no scan has anything new to count.

A task knows the phrases at the threshold from a bitmap of bounded size. Bits are only added, so a
scan counts what its bitmap admits and the one of the shard's last scan didn't: each phrase is
counted in each shard exactly once. A phrase let in by chance costs a row and changes no result.
Counts are added up by 64-bit keys, in each task first; complete phrases under the threshold are
dropped on the way. Texts of the remaining phrases are read in a last scan.

Words are lower-cased in ASCII and lie between spaces and tabs; phrases never reach over
punctuation or line ends. Null texts are empty, and a null language counts as ``und``. Repeated
rows count each time. An empty table gives no phrases. Columns other than text and language are
ignored.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnicohort.llm import flat_text as ft
from omnicohort.llm.tables import discard, materialise, read_table

MOST_WORDS = 4
LEAST_COUNT = 30
TOP = 2000
#: A phrase is dropped if a longer one holds it in this part of its occurrences, in percent.
MOSTLY_INSIDE = 80
SCORE_SCALE = 2_000_000
SHARDS = 3
#: Bits of the bitmap for each frequent phrase, and in all: 16 MB at most, whatever the corpus.
BITS_PER_PHRASE = 32
MOST_BITS = 1 << 27
BLOCK_BITS = 1 << 15
#: Phrases that a task gathers before it adds up equal ones.
GATHERED = 4_000_000

IS_BREAK = ft.byte_class(".,;:!?\n\x0b\f\r")
IS_SEPARATOR = IS_BREAK | ft.byte_class(" \t")


class Bitmap:
    """Phrases that have reached the threshold, by their keys."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(BLOCK_BITS // 8, np.uint8) if bits is None else bits

    def grown(self, size: int) -> np.ndarray:
        """The bits over ``size`` bytes. Repeating them keeps the answer for every key."""
        return np.tile(self.bits, size // len(self.bits))

    def with_keys(self, keys: DataFrame) -> Bitmap:
        """This bitmap and the given keys; Spark sets the bits, block by block."""
        wanted = min(BITS_PER_PHRASE * keys.count(), MOST_BITS)
        bits = self.grown(max(len(self.bits), (1 << (wanted - 1).bit_length()) // 8))
        place = F.col("key").bitwiseAND(8 * len(bits) - 1)
        blocks = keys.groupBy(F.floor(place / BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(place % BLOCK_BITS).alias("bits"))
        size = BLOCK_BITS // 8
        for block, found in blocks.collect():
            bits[block * size : (block + 1) * size] |= np.frombuffer(found, np.uint8)
        return Bitmap(bits)

    def since(self, before: Bitmap) -> Bitmap:
        """What was added to ``before``."""
        return Bitmap(self.bits & ~before.grown(len(self.bits)))

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of a batch of texts in order, each with the number of the text it stands in."""

    def __init__(self, column: pa.Array):
        data, offsets = ft.flatten(column)
        self.data = ft.LOWER[data]
        self.starts, self.ends = ft.runs(self.data, offsets, IS_SEPARATOR)
        self.first = np.searchsorted(self.starts, offsets)
        self.doc = np.repeat(np.arange(len(column)), np.diff(self.first))
        # Changes with every text and every piece of it.
        breaks = np.cumsum(IS_BREAK[self.data])
        piece = (breaks[self.starts] if len(breaks) else self.starts) + self.doc
        #: Whether a word is the last of its piece.
        self.ends_piece = np.append(piece[1:] != piece[:-1], True)[: len(piece)]

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words with a 0 after each piece, and where each text's begin."""
        hashes = ft.run_hashes(self.data, self.starts, self.ends) | np.uint64(1)
        last = np.flatnonzero(self.ends_piece)
        begins = self.first + np.searchsorted(last, self.first)
        return np.insert(hashes, last + 1, np.uint64(0)), begins

    def text(self, at: int, length: int) -> str:
        return b" ".join(self.data[self.starts[k] : self.ends[k]].tobytes() for k in range(at, at + length)).decode()


def _language_keys(column: pa.Array) -> np.ndarray:
    names = column.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[names.indices.to_numpy(zero_copy_only=False)]


def _hash_words(batches):
    """Texts as hashes of their words, so that later scans needn't read letters."""
    for batch in ft.chunks(batches):
        hashes, begins = Words(batch.column(1)).hashed()
        hashes = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(begins * 8), pa.py_buffer(hashes)])
        keys = _language_keys(batch.column(0)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), hashes.cast(pa.binary()), batch.column(2)], names=["language", "words", "shard"])


def _known_phrases(words: np.ndarray, keys: np.ndarray, now: Bitmap):
    """For each length: where phrases begin whose inner phrases are all in ``now``, their keys, and
    which of them ``now`` has. ``keys`` are those of the languages at each word."""
    at = np.flatnonzero(words)
    keys = keys.copy()
    for length in range(1, MOST_WORDS + 1):
        keys[at] = ft.mix(keys[at] * np.uint64(31) + words[at + length - 1])
        known = now.has(keys[at])
        yield length, at, keys[at], known
        # The next longer phrase begins where two of these begin side by side.
        at = at[known]
        at = at[:-1][at[1:] == at[:-1] + 1]


def _count(batches, now: Broadcast, before: Broadcast | None):
    """Keys and counts of phrases that ``now`` admits and ``before`` did not."""
    gathered, size = [], 0
    added = before and now.value.since(before.value)

    def rows():
        keys, counts = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    for batch in ft.chunks(batches):
        languages = batch.column(0).to_numpy().view(np.uint64)
        parts = [np.frombuffer(x, np.uint64) for x in batch.column(1).to_pylist()]
        words, language = np.concatenate(parts), np.repeat(languages, [len(x) for x in parts])
        if before is None:
            names, of = np.unique(languages, return_inverse=True)
            n = np.bincount(of, [np.count_nonzero(x) for x in parts]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], names=["key", "n"])
        is_new = np.zeros(len(words) + 1, bool)
        for length, at, keys, known in _known_phrases(words, language, now.value):
            if before is None:
                fresh = np.ones(len(keys), bool)
            else:
                # Counted before, unless one of the two inner phrases is new. A phrase is also new
                # if its bit was set before by another one, while its own inner phrases were unknown.
                fresh = is_new[at] | is_new[at + 1]
                is_new[:] = False
                is_new[at[known]] = fresh[known] | added.has(keys[known])
            gathered.append(keys[fresh])
            size += int(fresh.sum())
        if size > GATHERED:
            yield rows()
            gathered, size = [], 0
    if size:
        yield rows()


def _read_texts(batches, frequent: Broadcast):
    """The text of each frequent phrase that a task meets, once."""
    seen = np.zeros(0, np.uint64)
    for batch in ft.chunks(batches):
        words, languages, names = Words(batch.column(1)), _language_keys(batch.column(0)), batch.column(0)
        hashes, begins = words.hashed()
        # The number of each word among all, as pieces have a 0 after them.
        number = np.cumsum(hashes != 0) - 1
        found = [(0, languages, np.arange(len(languages)))]
        for length, at, keys, known in _known_phrases(hashes, np.repeat(languages, np.diff(begins)), frequent.value):
            found.append((length, keys[known], number[at[known]]))
        rows = []
        for length, keys, at in found:
            keys, first = np.unique(keys, return_index=True)
            new = ~np.isin(keys, seen, assume_unique=True)
            for key, k in zip(keys[new].tolist(), at[first[new]].tolist()):
                rows.append((key, names[int(words.doc[k]) if length else k].as_py(), words.text(k, length), length))
        keys = np.array([r[0] for r in rows], np.uint64)
        seen = np.concatenate((seen, keys))
        columns = [pa.array(keys.view(np.int64)), *(pa.array([r[k] for r in rows], kind) for k, kind in ((1, pa.string()), (2, pa.string()), (3, pa.int32())))]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "lang", "phrase", "length"])


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, length, n`` of every phrase of up to four words found ``least`` times or more.

    The phrase of no words stands for all word occurrences of a language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    numbered = texts.withColumn("shard", F.monotonically_increasing_id() % SHARDS)
    words = materialise(numbered.mapInArrow(_hash_words, "language long, words binary, shard long"), "collocations", "shard")
    share = spark.sparkContext.broadcast
    current, last, counts, step = share(Bitmap()), [None] * SHARDS, None, 0
    while any(seen is not current for seen in last):
        shard, before = step % SHARDS, last[step % SHARDS]
        if before is not current:
            scan = words.where(F.col("shard") == shard).select("language", "words")
            found = scan.mapInArrow(functools.partial(_count, now=current, before=before), "key long, n long").withColumn("first", F.lit(step))
            if counts is not None:
                # A phrase first seen within the last cycle may be incomplete; of others, only frequent ones stay.
                found = found.unionByName(counts.where(f"n >= {least} or first > {step - SHARDS}"))
            old, counts = counts, materialise(found.groupBy("key").agg(F.sum("n").alias("n"), F.min("first").alias("first")), "collocations")
            last[shard] = current
            if old is not None:
                discard(old)
            if before is not None and before not in last:
                before.destroy()
            grown = current.value.with_keys(counts.where(F.col("n") >= least))
            if grown.since(current.value).bits.any():
                current = share(grown)
        step += 1
    discard(words)
    named = texts.mapInArrow(functools.partial(_read_texts, frequent=current), "key long, lang string, phrase string, length int")
    named = named.groupBy("key").agg(F.min(F.struct("lang", "phrase", "length")).alias("of"))
    return counts.where(F.col("n") >= least).join(named, "key").select("of.*", "n")


def collocations(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how often their parts occur together.

    Takes what ``frequent_phrases`` returns. A phrase is cut where its parts keep together least;
    ``l`` and ``r`` are the counts of the parts. Phrases found mostly inside a longer one are left
    out. Products are decimals, as they may exceed 64 bits.
    """
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    words = phrases.withColumn("words", F.split("phrase", " "))
    candidates = words.where("length >= 2").withColumnRenamed("n", "a")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    counted = lambda name, count: phrases.where("length > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    cuts = cuts.join(counted("left", "l"), ["lang", "left"]).join(counted("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("scaled", exact("a") * SCORE_SCALE).withColumn("both", exact("l") + exact("r")).withColumn("score", F.expr("scaled div both"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = candidates.where("length >= 3").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inside = inside.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    inside = inside.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    mostly = F.coalesce(100 * exact("longer") >= MOSTLY_INSIDE * exact("a"), F.lit(False))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~mostly).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = phrases.where("length = 0").select("lang", "n")
    ranked = kept.withColumn("rank", best).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(materialise(frequent_phrases(read_table(spark, source_dir, "documents")), "collocations"))
