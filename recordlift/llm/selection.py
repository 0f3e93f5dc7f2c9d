"""Helpers for applying selections computed on narrow projections back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.operators.keyed import deduplicate_rows


def document_key(*extra_columns: str) -> Column:
    """Build a compact key that distinguishes documents even when ``doc_id`` is null or duplicated.

    Rows with the same ``doc_id``, ``text`` and ``extra_columns`` share a key. Keys sort by ``doc_id``, nulls last.
    """
    content_hash = F.xxhash64("text", *extra_columns)
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", content_hash.alias("content")
    )


def deduplicate_documents(
    documents: DataFrame, key: Column, key_counts: DataFrame
) -> DataFrame:
    """Return one representative row per ``key``, with all its columns nested in the ``document`` struct.

    ``key_counts`` is a materialized table with a ``rows`` count for at least every duplicated key. If there are no
    duplicates, the texts are not shuffled. Otherwise they are deduplicated within each task before the shuffle.
    """
    keyed = documents.select(key.alias("key"), F.struct("*").alias("document"))
    return (
        keyed
        if key_counts.where("rows > 1").isEmpty()
        else deduplicate_rows(keyed, "key")
    )
