"""A bounded sample of labelled documents for fitting a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanpulse.llm.common import fold

HELD_OUT_FOLDS = 5


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_bytes: int) -> tuple[list[str], list[int]]:
    """Whole texts and their labels, at most `per_class` of each class.

    Taken by a hash of the id from the labelled rows outside the held-out fold.
    Texts longer than `most_bytes` are left out of the sample, so its size is
    bounded by 2 * per_class * most_bytes; null texts count as empty.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (fold(F.col("doc_id"), HELD_OUT_FOLDS) != 0)).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = [usable.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").filter(F.octet_length("text") <= most_bytes)
    sample = sorted((row["doc_id"], row["label"], row["text"]) for row in rows.select("doc_id", "label", "text").toLocalIterator())
    return [text for _, _, text in sample], [value for _, value, _ in sample]
