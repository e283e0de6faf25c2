"""Secrets in documents, with weak findings confirmed by the parts that belong to them.

Assigned passwords and tokens, cloud access keys and long hexadecimal strings are secrets by
their form. Other parts of a credential mean little alone: a user name, an opaque string, an
address. Those are reported only next to what complements them: within ``REACH`` characters, an
opaque string needs an identifier, a user name needs a secret, and an address needs both.

All of it is DataFrame expressions. Matches of a pattern are read off the text together with the
gaps between them, the running sum of both gives positions, and the interval join is a range
frame over each document's matches, so a document with many of them costs no pairs.

Positions count code points from 0, the end excluded. Null and empty texts have no findings.
Rows that are equal get equal results, each its own. Columns other than id and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnicohort.llm.tables import materialise, read_table

#: Kind, pattern, the group whose length counts, and its least length.
CERTAIN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
WEAK = (
    ("user", r"""\b([Uu]ser(?:name)?|USER(?:NAME)?|[Ll]ogin|[Cc]lient_?[Ii]d|CLIENT_?ID)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+_.-]+)""", 2, 3),
    ("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+", 0, 32),
    ("address", r"""\b(?:https?|wss?|s?ftp|s3|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""", 0, 8),
)
KINDS = tuple(kind for kind, *_ in CERTAIN + WEAK)
IDENTIFIERS = ("access", "user")
SECRETS = ("assign", "hex", "opaque")
REACH = 300
REDACTED = "[secret]"

EMPTY = "cast(array() as array<struct<kind:int,gap:int,gap_bytes:int,size:int,bytes:int,good:boolean>>)"


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Every match of a pattern: lengths of the text before it and of its own, and if it counts."""
    # Runs of hexadecimal digits are everywhere in prose; only long ones can match in full.
    exact = f"[0-9a-f]{{{least},}}" if kind == "hex" else pattern
    whole, value = (F.regexp_extract_all(text, F.lit(exact), F.lit(g)) for g in (0, group))
    pairs = F.arrays_zip(F.split(text, exact, -1).alias("gap"), whole.alias("match"), value.alias("value"))

    def part(x: Column) -> Column:
        good = F.length(x["value"]) >= least
        if kind == "opaque":
            good = good & x["value"].rlike("[a-z]") & x["value"].rlike("[A-Z]") & x["value"].rlike("[0-9]")
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.length(x["gap"]).alias("gap"),
            F.octet_length(x["gap"]).alias("gap_bytes"),
            F.length(x["match"]).alias("size"),
            F.octet_length(x["match"]).alias("bytes"),
            good.alias("good"),
        )

    found = F.filter(F.transform(pairs, part), lambda x: x["size"].isNotNull())
    return F.when(text.rlike(exact), found).otherwise(F.expr(EMPTY))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The findings of each document that has any: ``id``, ``text_hash`` (ids may repeat) and
    ``spans``, sorted by start and kind, with ``kind``, ``start``, ``end`` and byte positions."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("text_hash"), "text")
    arrays = [_matches(F.col("text"), *kind) for kind in CERTAIN + WEAK]
    found = materialise(texts.select("id", "text_hash", F.posexplode(F.concat(*arrays))).select("id", "text_hash", "pos", "col.*").distinct(), "secrets")

    before = Window.partitionBy("id", "text_hash", "kind").orderBy("pos")
    end, byte_end = F.sum(F.col("gap") + F.col("size")).over(before), F.sum(F.col("gap_bytes") + F.col("bytes")).over(before)
    placed = found.select(
        "id", "text_hash", "kind", "good", (end - F.col("size")).alias("start"), end.alias("end"),
        (byte_end - F.col("bytes")).alias("byte_start"), byte_end.alias("byte_end"),
    ).where("good")
    around = Window.partitionBy("id", "text_hash").orderBy("start").rangeBetween(-REACH, REACH)
    near = lambda kinds: F.max(F.col("kind").isin([KINDS.index(k) for k in kinds])).over(around)
    linked = placed.withColumns({"identifier": near(IDENTIFIERS), "secret": near(SECRETS)})
    kind = lambda name: F.col("kind") == KINDS.index(name)
    reported = (
        (F.col("kind") < len(CERTAIN))
        | (kind("opaque") & F.col("identifier"))
        | (kind("user") & F.col("secret"))
        | (kind("address") & F.col("identifier") & F.col("secret"))
    )
    spans = F.array_sort(F.collect_list(F.struct("start", "kind", "end", "byte_start", "byte_end")))
    return linked.where(reported).groupBy("id", "text_hash").agg(spans.alias("spans"))


def _listed(spans: Column) -> Column:
    name = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the number of certain findings of each kind, a digest
    of them and all findings as ``kind:start:end``."""
    rows = docs.select(F.col(id_col), F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("row_hash"))
    spans = secret_spans(docs, id_col, text_col)
    joined = rows.join(spans, (rows[id_col].eqNullSafe(spans["id"])) & (F.col("row_hash") == F.col("text_hash")), "left")
    found = F.coalesce("spans", F.expr("cast(array() as array<struct<start:bigint,kind:int,end:bigint,byte_start:bigint,byte_end:bigint>>)"))
    kinds = F.transform(found, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(len(CERTAIN))]
    certain = _listed(F.filter(found, lambda x: x["kind"] < len(CERTAIN)))
    return joined.select(id_col, *counts, F.sha2(certain, 256).alias("base_sha256"), _listed(found).alias("spans"))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every finding replaced by ``REDACTED``; all rows and columns stay."""
    spans = secret_spans(docs, id_col, text_col).select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")
    )
    text = F.col(text_col)
    joined = docs.join(spans, docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left")
    piece = lambda start, size: F.decode(F.substring(F.encode(text, "UTF-8"), start.cast("int") + 1, size.cast("int")), "UTF-8")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<string>)").alias("pieces"))

    def cut(state: Column, span: Column) -> Column:
        fresh = F.when(
            span["byte_start"] >= state["at"],
            F.concat(state["pieces"], F.array(piece(state["at"], span["byte_start"] - state["at"]), F.lit(REDACTED))),
        ).otherwise(state["pieces"])
        return F.struct(F.greatest(state["at"], span["byte_end"]).alias("at"), fresh.alias("pieces"))

    rest = lambda state: F.concat(F.array_join(state["pieces"], ""), piece(state["at"], F.octet_length(text) - state["at"]))
    redacted = F.when(F.col("_spans").isNull(), text).otherwise(F.aggregate("_spans", start, cut, rest))
    return joined.select(*(redacted.alias(c) if c == text_col else docs[c] for c in docs.columns))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings in all documents."""
    return secret_report(read_table(spark, source_dir, "documents"))
