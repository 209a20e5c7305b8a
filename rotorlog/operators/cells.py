"""Rows to wide-column cells and back.

A cell is (row_key, family, qualifier, value bytes, load_id): the shape in
which a wide-column store keeps each field of a row. Exploding a row into
cells is an ``unpivot``; gathering cells back is a ``pivot`` over the known
qualifiers, where a qualifier present more than once takes the value of the
greatest load_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorlog.schemas import FAMILY


def to_cells(df: DataFrame, qualifiers: list[tuple[str, str]], family: str = FAMILY) -> DataFrame:
    """One cell per row and qualifier; ``qualifiers`` maps qualifier to column.

    Text columns are stored as their UTF-8 bytes (empty text gives empty bytes);
    binary columns as they are.
    """
    wide = df.select("row_key", "load_id", *[F.col(c).cast("binary").alias(q) for q, c in qualifiers])
    cells = wide.unpivot(["row_key", "load_id"], [q for q, _ in qualifiers], "qualifier", "value")
    return cells.select("row_key", F.lit(family).alias("family"), "qualifier", "value", "load_id")


def from_cells(cells: DataFrame, qualifiers: list[tuple[str, str]], text_columns: set[str]) -> DataFrame:
    """One record per row key, with one column per qualifier (null when missing).

    Columns named in ``text_columns`` are decoded from UTF-8; others stay bytes.
    """
    names = [q for q, _ in qualifiers]
    pivoted = (cells.filter(F.col("qualifier").isin(names))
               .groupBy("row_key").pivot("qualifier", names)
               .agg(F.max_by("value", "load_id")))
    out = [F.col("row_key")]
    for q, c in qualifiers:
        v = F.col(f"`{q}`")
        out.append((v.cast("string") if c in text_columns else v).alias(c))
    return pivoted.select(*out)
