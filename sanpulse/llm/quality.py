"""Quality classifier by compression.

Two zstandard dictionaries are trained on whole labelled texts, one on good and
one on bad documents. A text is compressed with each; the difference of the two
sizes, divided by their sum, says which kind of text it resembles. How well the
text compresses at all tells repeated text from prose. A logistic curve fitted
on labelled texts that the dictionaries have not seen turns both into a chance.

Defined results for odd input: null texts count as empty, and empty texts get
the score of the constant term; without labels of both classes every score is
the share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.common import fold, python_ready, read_table, spare
from sanpulse.llm.labelled import HELD_OUT_FOLDS, training_sample
from sanpulse.llm.logistic import fit_logistic, probability

TRAIN_PER_CLASS = 2000
TRAIN_MOST_BYTES = 32_768
DICTIONARY_BYTES = 65_536
PASSAGE_BYTES = 200
ACCEPT = 0.3


@dataclass
class QualityModel:
    """Dictionary contents and the curve's coefficients; small enough to travel with the tasks."""

    good: bytes
    bad: bytes
    weight: np.ndarray
    _compressors: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "weight": self.weight, "_compressors": []}

    def measures(self, text: str) -> tuple[float, float]:
        if not self._compressors:
            for content in (self.good, self.bad):
                dictionary = zstandard.ZstdCompressionDict(content)
                self._compressors.append(zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False, write_dict_id=False))
        data = text.encode("utf-8", "replace")
        if not data:
            return 0.0, 0.0
        good, bad = (len(c.compress(data)) for c in self._compressors)
        return 10 * (bad - good) / (bad + good), float(np.log(min(good, bad) / len(data)))

    def scores(self, texts: pd.Series) -> pd.Series:
        found = np.array([self.measures(text or "") for text in texts]).reshape(-1, 2)
        return pd.Series(probability(found, self.weight), index=texts.index)


def dictionary_of(texts: list[str], size: int) -> bytes:
    """The passages that most help to compress the texts, found in their whole length; the texts themselves where they are too few to choose from."""
    samples = [text.encode("utf-8", "replace") for text in texts]
    try:
        return zstandard.train_dictionary(size, samples, k=PASSAGE_BYTES, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)


def fit_quality(texts: list[str], labels: list[int], dictionary_bytes: int = DICTIONARY_BYTES) -> QualityModel:
    """Every second text of a class builds its dictionary, the others fit the curve."""
    kinds = [[text for text, label in zip(texts, labels, strict=True) if label == value and text] for value in (1, 0)]
    if min(map(len, kinds)) < 2:
        share = (sum(labels) + 1) / (len(labels) + 2)
        return QualityModel(b"", b"", np.array([0, 0, np.log(share / (1 - share))]))
    model = QualityModel(*(dictionary_of(kind[::2], dictionary_bytes) for kind in kinds), np.zeros(3))
    rest = [(text, value) for kind, value in zip(kinds, (1, 0), strict=True) for text in kind[1::2]]
    model.weight = fit_logistic(np.array([model.measures(text) for text, _ in rest]), np.array([value for _, value in rest]), ridge=0.1)
    return model


def with_quality(docs: DataFrame, labels: DataFrame, score: str = "score", per_class: int = TRAIN_PER_CLASS) -> DataFrame:
    """The documents with the chance that they are of good quality; its column name is lengthened if the documents have it already."""
    python_ready(docs.sparkSession)
    model = fit_quality(*training_sample(docs, labels, "quality", per_class, TRAIN_MOST_BYTES))

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield model.scores(texts)

    return docs.withColumn(spare(docs.columns, score), chance("text"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their own columns."""
    score = spare(docs.columns, "quality_score")
    return with_quality(docs, labels, score).filter(F.col(score) >= ACCEPT).select(*docs.columns)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", (fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
