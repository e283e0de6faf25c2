"""Shows how document filters interact: what each removes, in every order of applying them.

A document is judged by all filters at once, and the failed ones are all that an order's effect
depends on. So documents are counted by what they fail, in a few cells for each part of the
corpus, and the orders are played through on the cells. For one cell, a higher-order function
transforms the array of all orders; for one order, another folds over its filters and notes what
happens to the cell at each step, weighted with its documents. Adding up these structs over the
cells of a part, place by place, gives the report. The work on orders doesn't grow with the corpus.

Copies are found without bringing them together: every text is reduced to its smallest id, and
what remains of its documents are the copies. A text of any number of copies costs one row.

Null texts are empty, and null parts are the empty string. Documents without an id are no copies
and have no labels. Rows that share a text and its smallest id are all first. Of repeated labels,
one that says so is enough. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnicohort.llm.tables import materialise, read_table

WHITE_SPACE = " \t\n\x0b\f\r"
#: The filter that rejects copies; it looks at the whole table, the others at one text.
COPIES = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that needs no other text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * n_words,
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def judged_documents(docs: DataFrame, labels: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as ``id, text_key, part, failed`` (letters of the failed filters), ``good, toxic, n``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    failed = F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in failures(text).items()))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        failed.alias("failed"),
    )
    marked = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    marks = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("n")).join(marked, "id", "left").select(*rows.columns, *marks, "n")


def count_cells(judged: DataFrame) -> DataFrame:
    """Documents counted by ``part, failed, good, toxic``, with copies failing their filter too."""
    cell = ["part", "failed", "good", "toxic"]
    numbered = judged.where("id is not null")
    # All rows of a text under one id, then the smallest id of each text.
    of_id = numbered.groupBy("text_key", "id").agg(F.collect_list(F.struct(*cell, "n")).alias("rows"))
    first = of_id.groupBy("text_key").agg(F.min(F.struct("id", "rows")).alias("least")).selectExpr("inline(least.rows)")
    first = first.unionByName(judged.where("id is null").select(*cell, "n"))
    with_copies = F.concat("failed", F.lit(COPIES)).alias("failed")
    copies = judged.select("part", with_copies, "good", "toxic", "n").unionByName(
        first.select("part", with_copies, "good", "toxic", (-F.col("n")).alias("n"))
    )
    return first.unionByName(copies).groupBy(*cell).agg(F.sum("n").alias("n")).where("n > 0")


def played_orders(orders: Column, failed: Column, good: Column, toxic: Column, n: Column) -> Column:
    """What happens to a cell at every step of every order, as one array of structs."""
    steps = "array<struct<filter_order:string,step:int,filter:string," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
    weight = lambda happens: F.when(happens, n).otherwise(F.lit(0)).cast("long")

    def play(order: Column) -> Column:
        def step(state: Column, letter: Column) -> Column:
            fails, present = F.contains(failed, letter), state["present"]
            removed = present & fails
            seen = F.struct(
                order.alias("filter_order"),
                (F.size(state["steps"]) + 1).alias("step"),
                letter.alias("filter"),
                weight(present & ~fails).alias("kept"),
                weight(removed).alias("removed"),
                weight(~present & fails).alias("redundant"),
                weight(failed == letter).alias("unique_fails"),
                weight(removed & good).alias("good_lost"),
                weight(removed & toxic).alias("toxic_lost"),
            )
            return F.struct((present & ~fails).alias("present"), F.concat(state["steps"], F.array(seen)).cast(steps).alias("steps"))

        start = F.struct(F.lit(True).alias("present"), F.array().cast(steps).alias("steps"))
        return F.aggregate(F.split(order, ""), start, step, lambda state: state["steps"])

    return F.flatten(F.transform(orders, play))


def audit_filters(cells: DataFrame, letters: str) -> DataFrame:
    """Per part, order of ``letters`` and step: the documents kept, removed, failing though
    removed before (``redundant``), failing nothing else, good or toxic and removed; and the
    filter's removals over all orders (``shapley``)."""
    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))
    played = cells.select("part", F.explode(played_orders(orders, *(F.col(c) for c in ("failed", "good", "toxic", "n")))).alias("seen")).select("part", "seen.*")
    report = played.groupBy("part", "filter_order", "step", "filter").agg(*(F.sum(c).alias(c) for c in COUNTS))
    over_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return report.select("part", "filter_order", "step", *COUNTS, over_orders.alias("shapley"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audits five filters over all documents, a part for each language."""
    judged = judged_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), "lang")
    cells = materialise(count_cells(materialise(judged, "filter-audit")), "filter-audit")
    return audit_filters(cells, "ABCD" + COPIES)


# Reference SQL (DuckDB): each document is played through each order on its own.
FILTER_INTERACTIONS_SQL = """WITH texts AS (
  SELECT d.doc_id, coalesce(d.lang, '') AS part, coalesce(d.text, '') AS text, coalesce(l.good, false) AS good, coalesce(l.toxic, false) AS toxic,
    list_filter(regexp_split_to_array(coalesce(d.text, ''), '[ \\t-\\r]+'), lambda w: w <> '') AS words
  FROM documents d LEFT JOIN (SELECT doc_id, bool_or(coalesce(quality = 1, false)) AS good, bool_or(coalesce(toxic = 1, false)) AS toxic
                              FROM labels GROUP BY 1) l ON d.doc_id = l.doc_id),
judged AS (
  SELECT part, good, toxic, {'A': len(words) < 100, 'B': 100 * len(list_distinct(words)) < 80 * len(words),
    'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * len(text), 'D': regexp_matches(text, '[#$%&*|]'),
    'E': coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)} AS f FROM texts),
failed AS (
  SELECT part, good, toxic, CASE WHEN f.A THEN 'A' ELSE '' END || CASE WHEN f.B THEN 'B' ELSE '' END || CASE WHEN f.C THEN 'C' ELSE '' END
    || CASE WHEN f.D THEN 'D' ELSE '' END || CASE WHEN f.E THEN 'E' ELSE '' END AS failed FROM judged),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS o FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (
  SELECT part, o, s, o[s] AS x, good, toxic, failed, contains(failed, o[s]) AS fails,
    len(translate(o[1:s - 1], failed, '')) = s - 1 AS present
  FROM failed, orders, range(1, 6) r(s)),
report AS (
  SELECT part, o AS filter_order, CAST(s AS INTEGER) AS step, x, count(*) FILTER (WHERE present AND NOT fails) AS kept,
    count(*) FILTER (WHERE present AND fails) AS removed, count(*) FILTER (WHERE NOT present AND fails) AS redundant,
    count(*) FILTER (WHERE failed = x) AS unique_fails, count(*) FILTER (WHERE present AND fails AND good) AS good_lost,
    count(*) FILTER (WHERE present AND fails AND toxic) AS toxic_lost
  FROM steps GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  CAST(sum(removed) OVER (PARTITION BY part, x) AS BIGINT) AS shapley FROM report"""
