"""Bounded samples of texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def agreed_labels(labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """One row of ``key`` and ``label`` for each key whose labels agree; nulls and conflicts go."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    return (known.groupBy(key).agg(F.min(label).alias(label), F.max(label).alias("__other"))
            .where(F.col(label) == F.col("__other")).select(key, label))


def sample_texts(docs: DataFrame, chosen: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of at most ``size`` keys of ``chosen``, picked evenly by a hash of the key.

    Returns the columns of ``chosen`` and ``text``; a repeated key gives one text.
    """
    some = chosen.orderBy(F.xxhash64(key), key).limit(size)
    return docs.select(key, text).join(F.broadcast(some), key).dropDuplicates([key])
