"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, *, max_rows: int, keep: Column | None = None,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` and ``label`` of about ``max_rows`` labelled documents at most.

    Rows are chosen by a hash of their id, so that reruns agree; with fewer
    labels all are taken.  ``keep`` is a condition on the labels' rows.  Null
    labels are left out.
    """
    rows = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
    rows = rows if keep is None else rows.where(keep)
    share = min(1.0, max_rows / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64(id_column), F.lit(SLOTS)) < int(share * SLOTS)).select(
        F.col(id_column).alias("labelled_id"), F.col(label).cast("int").alias("label"))
    # The sample's size is bounded, so it can be sent to every task.
    return docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "labelled_id").select("text", "label")
