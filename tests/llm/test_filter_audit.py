"""The audit of filter orders against reference SQL that plays every document through every order."""

import duckdb

from omnicohort.llm import filter_audit
from tests.helpers import assert_same_rows

WORDS = " ".join(f"w{i}" for i in range(120))
# Invented texts that fail each filter alone and several together, with copies among them.
DOCS = [
    (5, WORDS, "en"), (3, WORDS, "de"), (9, WORDS, None), (None, WORDS, "en"), (3, WORDS, "en"),
    (1, None, "en"), (2, "", "en"), (4, "short one", "en"), (6, "a " * 200, "en"), (7, WORDS.upper(), "en"),
    (8, WORDS + " 5%", "en"), (10, "\t\n " + WORDS + "\x0b", "en"), (11, "A# " * 150, "es"), (12, "A# " * 150, "es"), (12, "A# " * 150, "es"),
]
LABELS = [(5, 1, 0), (9, 1, 1), (9, None, None), (8, 0, 1), (12, 1, 0), (None, 1, 1), (77, 1, 1)]


def test_matches_reference_sql(spark, scratch_dir):
    for name, rows, schema in (("documents", DOCS, "doc_id long, text string, lang string"), ("labels", LABELS, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{scratch_dir}/{name}.parquet/*.parquet'")
    report = filter_audit.filter_interactions(spark, scratch_dir).collect()
    assert len(report) == 4 * 600
    assert_same_rows(report, con.execute(filter_audit.FILTER_INTERACTIONS_SQL).fetchall())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, failed string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = filter_audit.count_cells(filter_audit.judged_documents(docs, labels, "lang"))
    assert filter_audit.audit_filters(cells, "ABCDE").count() == 0
