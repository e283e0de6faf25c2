"""Shards of near-equal size from a k-d tree over document metadata.

The tree starts with all documents and a number of shards. Each node with more than one shard
is split along its widest metadata dimension, at the weighted median of bytes (or the weighted
quantile that fits, for an odd number of shards), until each leaf is one shard. Documents of one
source, language and length so end up together, and a reader can skip shards.

A split is found without sorting or gathering rows: Spark sums bytes over equal slices of the
dimension, and the slice that holds the median is sliced again, for all nodes of a level at
once. Rows of one value go on by the text's checksum and then by a hash of the id, so equal
values never keep a split from its place. Equal texts share the metadata of their first source
and language, so they stay in one shard unless a cut has to run through them.

Sizes are UTF-8 bytes plus a fixed cost per row. Null texts are empty. Null metadata comes
first in its dimension. Rows that repeat an id with the same text share a shard.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnicohort.llm.tables import materialise, read_table

ROW_COST = 16
SHARDS = 40
#: A slice is cut into so many at once; the driver reads that many sums per node at most.
SLICES = 4096
#: A slice with less than this part of a shard's bytes is not cut further.
SLACK = 0.002
#: Rows of a shard are numbered in so many parts at once.
SLOT_PARTS = 256
DIMENSIONS = ("source_code", "lang_code", "size")
TIES = ("text_crc32", "spread")
HASH_RANGE = (0, (1 << 32) - 1)


def _before(cut: list[tuple[str, int]]) -> Column:
    """Whether a row's key comes before the cut, compared column by column."""
    (column, value), *rest = cut
    earlier = F.col(column) < value
    return earlier | ((F.col(column) == value) & _before(rest)) if rest else earlier


@dataclasses.dataclass
class Search:
    """The slice of a node that holds its cut: rows with ``fixed`` values and a column in a range."""

    columns: list[str]
    low: int
    high: int
    target: float
    fixed: list[tuple[str, int]] = dataclasses.field(default_factory=list)
    cut: list[tuple[str, int]] | None = None

    @property
    def width(self) -> int:
        return -(-(self.high - self.low + 1) // SLICES)

    def slice_of(self) -> Column:
        column = F.col(self.columns[0])
        inside = column.between(self.low, self.high)
        for name, value in self.fixed:
            inside = inside & (F.col(name) == value)
        return F.when(inside, F.floor((column - self.low) / self.width).cast("int"))

    def narrow(self, sums: list[tuple[int, int]], enough: float) -> None:
        """Takes the bytes of each slice: goes into the one with the target, or cuts beside it."""
        for number, size in sorted(sums):
            if size >= self.target:
                break
            self.target -= size
        low = self.low + number * self.width
        high = min(self.high, low + self.width - 1)
        if size > enough and low < high:
            self.low, self.high = low, high
        elif size > enough and len(self.columns) > 1:
            self.fixed.append((self.columns.pop(0), low))
            self.low, self.high = HASH_RANGE
        else:
            edge = high + 1 if 2 * self.target >= size else low
            self.cut = [*self.fixed, (self.columns[0], edge)]


def _code(column: Column) -> Column:
    """A number in the order of the texts' first six bytes; 0 for null."""
    start = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(start, 16, 10).cast("long"), F.lit(0))


def _cuts(rows: DataFrame, open_: dict[int, int], whole: dict[str, int], enough: float) -> dict[int, list[tuple[str, int]]]:
    """The cut of each node that still has several shards, by the node's first shard."""
    rows = rows.where(F.col("node").isin(list(open_)))
    ends = [f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)]
    searches = {}
    for row in rows.groupBy("node").agg(F.sum("size").alias("total"), *ends).collect():
        width = {d: row[f"max_{d}"] - row[f"min_{d}"] for d in DIMENSIONS}
        widest = max(DIMENSIONS, key=lambda d: width[d] / whole[d])
        shards = open_[row["node"]]
        searches[row["node"]] = Search(
            [widest, *TIES], row[f"min_{widest}"], row[f"max_{widest}"], row["total"] * (shards // 2) / shards
        )
    while looking := {first: s for first, s in searches.items() if s.cut is None}:
        number = F.coalesce(*(F.when(F.col("node") == first, s.slice_of()) for first, s in looking.items()))
        sliced = rows.select("node", number.alias("number"), "size").where("number is not null")
        sums: dict[int, list[tuple[int, int]]] = {first: [] for first in looking}
        for node, slice_, size in sliced.groupBy("node", "number").agg(F.sum("size")).collect():
            sums[node].append((slice_, size))
        for first, search in looking.items():
            search.narrow(sums[first], enough)
    return {first: s.cut for first, s in searches.items()}


def grow_tree(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (the dimensions, ``text_crc32`` and ``spread``) with the ``shard`` of each, found level by level."""
    ends = rows.agg(F.sum("size").alias("total"), *((F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS)).first()
    whole = {d: max(ends[d] or 0, 1) for d in DIMENSIONS}
    nodes, rows = {0: shards}, rows.withColumn("node", F.lit(0))
    while open_ := {first: n for first, n in nodes.items() if n > 1}:
        cuts = _cuts(rows, open_, whole, SLACK * (ends["total"] or 0) / shards)
        node = F.col("node")
        right = F.coalesce(*(F.when((node == first) & ~_before(cut), first + open_[first] // 2) for first, cut in cuts.items()), node)
        rows = materialise(rows.withColumn("node", right), "sharding")
        for first, n in open_.items():
            nodes |= {first: n // 2, first + n // 2: n - n // 2}
    return rows.withColumnRenamed("node", "shard")


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang"
) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` and ``slot``, the
    row's number in its shard."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    measured = materialise(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + ROW_COST).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            _code(F.col(source_col).cast("string")).alias("source_code"),
            _code(F.col(lang_col).cast("string")).alias("lang_code"),
            F.xxhash64(id_col).bitwiseAND(HASH_RANGE[1]).alias("spread"),
        ),
        "sharding",
    )
    # Written first, so that the join can split the rows of a text that is copied very often.
    same_text = materialise(
        measured.groupBy("text_crc32", "size").agg(*(F.min(c).alias(c) for c in ("source_code", "lang_code"))), "sharding"
    )
    rows = materialise(measured.drop("source_code", "lang_code").join(same_text, ["text_crc32", "size"]), "sharding")
    placed = grow_tree(rows, shards).withColumn("part", (F.col("spread") % SLOT_PARTS).cast("int"))
    counts = placed.groupBy(F.col("shard").alias("in_shard"), F.col("part").alias("in_part")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("in_shard").orderBy("in_part")
    base = counts.select("in_shard", "in_part", (F.sum("n").over(earlier) - F.col("n")).alias("base"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32"))
    numbered = placed.withColumn("within", within)
    joined = numbered.join(base, (F.col("shard") == F.col("in_shard")) & (F.col("part") == F.col("in_part")))
    return joined.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("base") + F.col("within") - 1).alias("slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shards of all documents, equal in bytes; ``grown_shard`` is for rules that keep rows in
    place when a shard is added, which size-balanced shards don't."""
    return assign_shards(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
