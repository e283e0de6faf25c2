"""Command line: create a dataset, load landing tables into it, ask the nine questions.

    python -m omnicohort create DATASET
    python -m omnicohort load LANDING DATASET [--overwrite] [--resume] [--strict]
    python -m omnicohort query N DATASET [--out FOLDER]

``query`` runs question N (1 to 9) with its default parameters over the written dataset and
prints its rows as tab-separated lines (NULL as ``None``), or writes them as text files under
``--out``, which is the way for results too large to print.
"""

from __future__ import annotations

import argparse
import sys

from omnicohort.plans import dataset, questions
from omnicohort.session import build_session
from omnicohort.sources.dataset import Dataset

QUESTIONS = {
    1: questions.older_subjects_in,
    2: questions.bmi_range_in,
    3: questions.subject_visits_in,
    4: questions.subjects_with_layer_in,
    5: questions.peak_kegg_ids_in,
    6: questions.age_summary_in,
    7: questions.pathway_counts_in,
    8: questions.max_abundance_in,
    9: questions.age_bmi_in,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="omnicohort", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("create", help="create an empty dataset")
    c.add_argument("dataset")
    ld = sub.add_parser("load", help="load landing tables into a dataset")
    ld.add_argument("landing")
    ld.add_argument("dataset")
    ld.add_argument("--overwrite", action="store_true")
    ld.add_argument("--resume", action="store_true")
    ld.add_argument("--strict", action="store_true")
    q = sub.add_parser("query", help="ask question N (1-9) of a dataset")
    q.add_argument("n", type=int, choices=sorted(QUESTIONS))
    q.add_argument("dataset")
    q.add_argument("--out", help="write the rows as text under this folder instead of printing")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session()
    try:
        if args.command == "create":
            rows = dataset.create_dataset_at(spark, args.dataset).collect()
        elif args.command == "load":
            rows = dataset.load_dataset_to(
                spark, args.landing, args.dataset, args.overwrite, args.resume, args.strict
            ).collect()
        else:
            result = QUESTIONS[args.n](Dataset(spark, args.dataset))
            if args.out:
                dataset.write_tsv(result, args.out)
                return 0
            for row in dataset.tsv_line(result).toLocalIterator():
                print(row.value)
            return 0
        for r in rows:
            print(f"{r.table_name}\t{r.n_rows}")
        return 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
