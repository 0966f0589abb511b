"""Label or drop duplicates in a corpus, independent of how they were detected.

A duplicate groups table has one row per document that has a duplicate: its ``document`` key, the key of the
group's canonical document (``keeper``), and the group's ``size`` in rows. The canonical document has the
largest ``doc_id``; null ids sort lowest, and ties are broken by the text hash.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
)

from footfall.llm.corpus import document_key, get_unused_column_names
from footfall.operators.hot_keys import join_skewed
from footfall.sinks.files import column_named


def build_duplicate_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Build duplicate groups by ``group_col`` from one row per ``document`` with its row count in ``rows``."""
    groups = members.groupBy(group_col).agg(
        F.max("document").alias("keeper"), F.sum("rows").alias("size")
    )
    return join_skewed(members, groups.filter(col("size") > 1), group_col).select(
        "document", "keeper", "size"
    )


def label_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row. All rows of a canonical document are marked kept."""
    key_col, canonical_col, size_col = get_unused_column_names(
        docs, "document", "keeper", "size"
    )
    canonical = coalesce(canonical_col, key_col)
    labels = {
        "keep_id": canonical.doc_id,
        "group_size": coalesce(size_col, lit(1)),
        "kept": canonical == col(key_col),
    }
    joined = docs.withColumn(key_col, document_key()).join(
        groups.toDF(key_col, canonical_col, size_col), key_col, "left"
    )
    return joined.withColumns(labels).drop(key_col, canonical_col, size_col)


def drop_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one unmodified row per duplicate group, plus all rows that belong to no group.

    Ties between rows of the same document are broken by the remaining columns. The text is shuffled once.
    """
    key_col, rank_col = get_unused_column_names(docs, "document", "rank")
    tiebreak_cols = map(column_named, docs.drop("text").columns)
    window = Window.partitionBy(key_col).orderBy(
        to_json(struct(*tiebreak_cols)), isnull("text")
    )
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        rank_col, row_number().over(window)
    )
    duplicate_keys = groups.filter(col("document") != col("keeper")).select(
        col("document").alias(key_col)
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col, rank_col)
    )
