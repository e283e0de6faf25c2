"""Writing small landing tables for tests from file texts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

TABLE_OF = {
    "subjects": "subject_lines",
    "transcriptome": "transcriptome_lines",
    "proteome": "proteome_lines",
    "metabolome": "metabolome_lines",
    "annotation": "annotation_lines",
    "visit_log": "visit_log_lines",
}


def write_landing(folder: str, files: dict[str, tuple[str, str, dt.datetime]]) -> str:
    """``files`` maps a file name to (source, text, received_at); one row per line.

    Every landing table is written, empty when no file of its source is given.
    """
    rows = {t: [] for t in TABLE_OF.values()}
    for name, (source, text, at) in files.items():
        for i, line in enumerate(text.split("\n")):
            rows[TABLE_OF[source]].append((name, i, line, at))
    os.makedirs(folder, exist_ok=True)
    for table, data in rows.items():
        df = pd.DataFrame(data, columns=["file", "line_no", "line", "received_at"])
        df["line_no"] = df["line_no"].astype("int64")
        # Microseconds, the precision of Spark's timestamp type.
        df["received_at"] = pd.to_datetime(df["received_at"], utc=True).astype("datetime64[us, UTC]")
        df.to_parquet(os.path.join(folder, f"{table}.parquet"), index=False)
    return folder
