"""The document table schema that operators expect, and helpers for joining results back to it.

A document table has an integer ``doc_id`` and a ``text``. Both are nullable and rows may be
duplicated, so the two form a composite key: rows with the same id and text are one *document*
and get the same result, and rows that share only an id are different documents. Documents are
ordered by id, nulls last.

Additional columns may have any name. Operators that return metrics ignore them, and operators that
return documents pass them through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.workspace import materialize

_NULL_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a compact key that identifies a document and sorts in document order."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(_NULL_ID))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_document_key(
    docs: DataFrame, results: DataFrame, struct_col: str, how: str = "left"
) -> DataFrame:
    """Join ``results``, keyed by ``doc``, to ``docs`` as a struct column named ``struct_col``.

    Pass a materialized table so that Spark knows its actual size. A small one is broadcast, which
    avoids shuffling the texts. With a large one, partitions skewed by duplicate rows are split.
    """
    key_col = unique_column_name(docs, f"{struct_col}_key")
    result_structs = results.select(F.struct("*").alias(struct_col))
    keyed_docs = docs.withColumn(key_col, document_key())
    return keyed_docs.join(
        result_structs, F.col(key_col) == F.col(struct_col)["doc"], how
    ).drop(key_col)


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc`` in ``keys``, whose ``copies`` gives its row count."""
    keys = materialize(keys.select("doc", "copies"), "chosen-documents")
    struct_col = unique_column_name(docs, "chosen")
    rows = join_on_document_key(
        docs, keys.filter(F.col("copies") == 1), struct_col, "inner"
    )
    duplicate_keys = keys.filter(F.col("copies") > 1)
    if not duplicate_keys.isEmpty():
        rows = rows.union(
            join_on_document_key(
                docs, duplicate_keys, struct_col, "inner"
            ).dropDuplicates([struct_col])
        )
    return rows.drop(struct_col)
