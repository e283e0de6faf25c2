"""Quality rules for documents: word and repetition rules, then language-model perplexity.

The language model is a modified Kneser-Ney model of UTF-8 byte 5-grams per language. Spark
counts the 5-grams of every text and derives discounts, continuation counts and back-off
weights from the counts. The texts are scored with every 5-gram found in them: the table of
their probabilities is broadcast in parts of at most about ``PART_GRAMS`` n-grams, so a richer
corpus takes more passes over the texts, never more memory.

A document is judged by the median log perplexity of its passages, so that a quotation in another
language doesn't count against it. Each language has a band around the median document, as wide
on either side as the scores of its documents spread there, and documents outside it are
rejected. Very low values are boilerplate and repetition, very high ones garbled text or a wrong
language label.

Null and empty texts have no words and fail the length rule. A null language is a language of
its own. Texts under 5 bytes have no perplexity. Repeated rows are judged one by one, and
columns other than id, text and language are ignored.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicohort.llm import flat_text as ft
from omnicohort.llm.tables import materialise, read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = ft.byte_class("#*$%&|<>")
ORDER = 5
#: How many n-grams are broadcast at a time.
PART_GRAMS = 1 << 22
PASSAGE_BYTES = 256
#: How many times the spread of its language's scores a document may lie below and above their
#: median. The spread on a side is the distance to the quantile one standard deviation away.
BAND = (5, 4)
QUANTILES = (0.1587, 0.5, 0.8413)
#: The least spread, for languages with few or very similar documents.
LEAST_SPREAD = 0.02

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of those aren't the first."""
    key = ft.mix(values ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    any_, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    any_[order], later[order] = same[1:] | same[:-1], same[:-1]
    return any_, later


def _text_of(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def rule_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text."""
    data, offsets = ft.flatten(column)
    words, first = ft.words(data, offsets)
    hashes, at = ft.windows(words, first, REPEAT_WINDOW)
    repeated, _ = _repeated(hashes, _text_of(first)[at])
    covered = np.zeros(len(words), bool)
    for k in range(REPEAT_WINDOW):
        covered[at[repeated] + k] = True

    starts, ends = ft.runs(data, offsets, ft.IS_NEWLINE)
    inked = np.concatenate(([0], np.cumsum(~ft.IS_SPACE[data])))
    written = inked[ends] > inked[starts]
    starts, ends = starts[written], ends[written]
    lines = np.searchsorted(starts, offsets)
    _, later = _repeated(ft.run_hashes(data, starts, ends), _text_of(lines))
    return {
        "n_words": np.diff(first),
        "word_chars": ft.per_text(ft.IS_CHAR_START[data] & ~ft.IS_SPACE[data], offsets),
        "n_symbols": ft.per_text(SYMBOLS[data], offsets),
        "n_dup_lines": ft.per_text(later, lines),
        "n_repeat_words": ft.per_text(covered, first),
    }


def _packed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every 5-gram within a text as one number, last byte lowest, and the text it is in."""
    if len(data) < ORDER:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = np.zeros(len(data) - ORDER + 1, np.int64)
    for k in range(ORDER):
        grams = (grams << 8) | data[k : len(data) - ORDER + 1 + k]
    text = _text_of(offsets)
    inside = text[: len(grams)] == text[ORDER - 1 :]
    return grams[inside], text[: len(grams)][inside]


def _by_language(batches):
    """Each language's rows of each batch, with their text, as (language, batch)."""
    for batch in ft.chunks(batches):
        languages = batch.column(2)
        for language in pc.unique(languages).to_pylist():
            own = pc.is_null(languages) if language is None else pc.equal(languages, language)
            yield language, batch.filter(pc.fill_null(own, False))


def _count_grams(batches):
    for language, batch in _by_language(batches):
        grams, _ = _packed(*ft.flatten(batch.column(1)))
        found, count = np.unique(grams, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(count)], names=["lang", "gram", "n"]
        )


def _discounts(grams: DataFrame) -> DataFrame:
    """Modified Kneser-Ney discounts of each language, from how many n-grams occur 1 to 4 times."""
    once, twice, thrice, four = (F.sum((F.col("n") == k).cast("double")) for k in (1, 2, 3, 4))
    seen = grams.groupBy("lang").agg(once.alias("n1"), twice.alias("n2"), thrice.alias("n3"), four.alias("n4"))
    share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    usable = (F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("n3") > 0)
    # Small or artificial counts can give no estimate, or one outside its range.
    discount = lambda k, more, fewer: F.when(
        usable, F.greatest(F.lit(0.1 * k), F.least(F.lit(k - 0.1), k - (k + 1) * share * F.col(more) / F.col(fewer)))
    ).otherwise(F.lit(0.5 * k))
    return seen.select("lang", discount(1, "n2", "n1").alias("d1"), discount(2, "n3", "n2").alias("d2"), discount(3, "n4", "n3").alias("d3"))


def kneser_ney(grams: DataFrame) -> DataFrame:
    """Interpolated probabilities from counted 5-grams (``lang``, ``gram``, ``n``).

    Returns ``lang``, ``size``, ``gram`` and ``p`` for each n-gram of 1 to 5 bytes, with
    ``backoff``, the weight of shorter contexts after the n-gram's own context (its bytes but
    the last).
    """
    orders = {ORDER: grams}
    for size in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts the different bytes that come before it.
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))
        orders[size] = orders[size + 1].groupBy("lang", suffix.alias("gram")).agg(F.count("*").alias("n"))
    below, result = None, None
    for size in range(1, ORDER + 1):
        now = _null_safe(orders[size], _discounts(orders[size]), ["lang"])
        cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        now = now.select("lang", "gram", "n", cut.alias("cut"), F.shiftright("gram", 8).alias("context"))
        around = now.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("free"))
        now = _null_safe(now, around, ["lang", "context"]).withColumn("backoff", F.col("free") / F.col("total"))
        if below is None:
            now = now.withColumn("lower", F.lit(1 / 256))
        else:
            shorter = below.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("lower"))
            suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))
            now = _null_safe(now.withColumn("suffix", suffix), shorter, ["lang", "suffix"])
        p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("backoff") * F.col("lower")
        below = materialise(now.select("lang", F.lit(size).alias("size"), "gram", p.alias("p"), "backoff"), "perplexity")
        result = below if result is None else result.unionByName(below)
    return result


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """An inner join on ``keys`` where null equals null, with the keys once."""
    named = right.withColumnsRenamed({k: f"{k}_right" for k in keys})
    condition = functools.reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"{k}_right")) for k in keys))
    return left.join(named, condition).drop(*(f"{k}_right" for k in keys))


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each 5-gram occurs in the texts of each language of ``docs`` (id, text, lang)."""
    counted = docs.select("id", "text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long")
    return materialise(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "perplexity")


def _lookup(table: pa.Table) -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    """Each language's sorted 5-grams and their log probabilities."""
    table = table.sort_by("gram")
    found = {}
    for language in pc.unique(table["lang"]).to_pylist():
        own = table.filter(pc.is_null(table["lang"]) if language is None else pc.equal(table["lang"], language))
        found[language] = own["gram"].to_numpy(), own["p"].to_numpy()
    return found


def _score(batches, shared):
    """What the 5-grams of one part of the table add to the log perplexity of each text and of
    each of its passages, which are equally long."""
    for language, batch in _by_language(batches):
        grams, text = _packed(*ft.flatten(batch.column(1)))
        # Common 5-grams fill most of a text: each different one is looked up once.
        different, back = np.unique(grams, return_inverse=True)
        known, p = shared.value.get(language, (different[:0], np.zeros(0)))
        cost = np.zeros(len(different))
        if len(known):
            at = np.minimum(np.searchsorted(known, different), len(known) - 1)
            cost = np.where(known[at] == different, -p[at], 0)
        size = np.bincount(text, minlength=batch.num_rows)
        mean = np.bincount(text, cost[back], minlength=batch.num_rows) / np.maximum(size, 1)
        passages = -(-size // PASSAGE_BYTES)
        first = np.concatenate(([0], np.cumsum(passages)))
        within = np.arange(len(text)) - (np.cumsum(size) - size)[text]
        passage = first[text] + within * passages[text] // np.maximum(size[text], 1)
        parts = np.bincount(passage, cost[back], minlength=first[-1]) / np.bincount(passage, minlength=first[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(mean, mask=size == 0), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(parts))],
            names=["key", "mean", "passages"],
        )


def _perplexities(texts: DataFrame) -> DataFrame:
    """``log_perplexity`` of each different ``key`` of ``texts`` (key, text, lang), and ``typical``,
    the median of its passages."""
    spark = texts.sparkSession
    table = kneser_ney(gram_counts(texts.withColumnRenamed("key", "id"))).where(F.col("size") == ORDER)
    parts = max(1, -(-table.count() // PART_GRAMS))
    found = None
    for part in range(parts):
        own = table.where(F.pmod(F.xxhash64("lang", "gram"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast(_lookup(own.select("lang", "gram", F.log("p").alias("p")).toArrow()))
        here = texts.mapInArrow(functools.partial(_score, shared=shared), "key binary, mean double, passages array<double>")
        here = materialise(here.withColumn("part", F.lit(part)), "perplexity")
        shared.destroy()
        found = here if found is None else found.union(here)
    # Equal texts have equal scores, so one of each part is enough.
    of_part = lambda c: [F.first(F.when(F.col("part") == k, F.col(c)), ignorenulls=True) for k in range(parts)]
    mean = functools.reduce(lambda a, b: a + b, of_part("mean"))
    passages = functools.reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), of_part("passages"))
    scores = found.groupBy("key").agg(mean.alias("log_perplexity"), F.sort_array(passages).alias("passages"))
    at = lambda shift: F.get("passages", F.floor((F.size("passages") - shift) / 2).cast("int"))
    return scores.select("key", "log_perplexity", ((at(0) + at(1)) / 2).alias("typical"))


def _count(batches):
    for batch in ft.chunks(batches):
        counts = rule_counts(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), batch.column(3), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
            names=["id", "lang", "key", *COUNTS],
        )


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its id, the counts of the rules, ``base_failed`` (too short or
    repetitive), ``log_perplexity`` (natural log, per byte) and ``kept``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    # The language's length keeps a null one apart from an empty one.
    named = F.concat_ws("|", F.coalesce(F.length("lang"), F.lit(-1)).cast("string"), "lang", "text")
    texts = texts.withColumn("key", F.unhex(F.sha2(named, 256)))
    kind = texts.schema["id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in COUNTS)
    counted = texts.mapInArrow(_count, f"id {kind}, lang string, key binary, {columns}")
    scored = materialise(counted.join(_perplexities(texts.select("key", "text", "lang")), "key", "left").drop("key"), "perplexity")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = scored.withColumn("base_failed", failed)
    spread = F.percentile_approx("typical", list(QUANTILES), 10_000)
    bands = judged.where("not base_failed").groupBy(F.col("lang").alias("band_lang")).agg(spread.alias("q"))
    judged = judged.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    low, middle, high = (F.col("q")[k] for k in range(3))
    below, above = (F.greatest(x, F.lit(LEAST_SPREAD)) for x in (middle - low, high - middle))
    inside = F.col("typical").between(middle - BAND[0] * below, middle + BAND[1] * above)
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return judged.select(F.col("id").alias(id_col), *COUNTS, "base_failed", kept.alias("kept"), "log_perplexity")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return quality_verdicts(read_table(spark, source_dir, "documents"))
