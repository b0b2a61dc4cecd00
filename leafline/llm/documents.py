"""Adapt an input table of documents, with any extra columns, to the schema the operators use.

A document is identified by its id and text. Rows that match on both are duplicates of one document
and get the same result unless an operator states otherwise. Rows that share only an id are
different documents. Wherever the smallest id is selected, null ids sort last. Other columns pass
through unless a result column has the same name. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nvl2,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

# Non-null composite key of a document; sorting by it puts the smallest id first.
DOC_KEY_COLUMNS = ["doc_order", "doc_key"]
# Shared by null ids and the maximum id. doc_key tells them apart: negative for the maximum id, non-negative for null.
MAX_DOC_ORDER = 2**63 - 1

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def doc_id_from_key(key_struct: Column) -> Column:
    """Recover the document id from a struct containing ``DOC_KEY_COLUMNS``."""
    order, key = (key_struct[name] for name in DOC_KEY_COLUMNS)
    return when((order != MAX_DOC_ORDER) | (key < 0), order)


def join_doc_metadata(
    texts_df: DataFrame, metadata_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts to narrow metadata with one row per document, using a shuffle hash join to avoid sorting the texts."""
    return texts_df.join(metadata_df.hint("shuffle_hash"), DOC_KEY_COLUMNS, how)


class DocumentTable:
    """Renames input columns to avoid collisions with an operator's columns, and restores the names afterwards.

    ``rows`` contains ``DOC_KEY_COLUMNS``, ``doc_id`` and ``text``, plus the pass-through columns under
    internal names. ``texts`` contains only ``DOC_KEY_COLUMNS`` and ``text``.
    """

    def __init__(
        self, table: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> None:
        self.spark = table.sparkSession
        self._names = {
            "text" if name == text_col else f"carried_{i}": name
            for i, name in enumerate(table.columns)
        }
        doc_id = self.carried(id_col).cast("long")
        text = self.carried(text_col).cast("string")
        order = coalesce(doc_id, lit(MAX_DOC_ORDER))
        key = xxhash64(order, text)
        max_order_key = nvl2(
            doc_id, key.bitwiseOR(-MAX_DOC_ORDER - 1), key.bitwiseAND(MAX_DOC_ORDER)
        )
        key_cols = {
            "doc_order": order,
            "doc_key": when(order != MAX_DOC_ORDER, key).otherwise(max_order_key),
        }
        self.rows = table.toDF(*self._names).withColumns(
            {**key_cols, "doc_id": doc_id, "text": text}
        )
        self.texts = self.rows.select(*DOC_KEY_COLUMNS, "text")

    def carried(self, name: str) -> Column:
        """Return the column of ``rows`` that corresponds to the input column ``name``."""
        for internal, original in self._names.items():
            if original == name:
                return col(internal)
        raise ValueError(f"No column {name!r} among {list(self._names.values())}")

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the input columns, then ``result_cols``, which replace same-named inputs (case-insensitive)."""
        replaced = {name.lower() for name in result_cols}
        input_cols = [
            col(internal).alias(original)
            for internal, original in self._names.items()
            if original.lower() not in replaced
        ]
        return df.select(*input_cols, *result_cols)

    def text_bytes(self) -> int:
        return self.rows.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
