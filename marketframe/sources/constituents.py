"""Index constituent pages: a named column of the n-th HTML table.

Pages are plain strings in a table, one page per row, so extraction runs on
the executors with regular expressions: split the page into ``<table>``
elements, the table into ``<tr>`` rows and the row into cells, strip tags, and
pick the cell under the header with the wanted text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"


def _text(c: F.Column) -> F.Column:
    """Cell text: tags removed, white space trimmed."""
    return F.regexp_replace(F.regexp_replace(c, r"(?s)<[^>]*>", ""), r"^\s+|\s+$", "")


def extract_constituents(pages: DataFrame, wanted: Sequence[tuple[int, str]]) -> DataFrame:
    """One row per data row of each page's wanted table: ``page_id, position, ticker``.

    ``wanted`` lists ``(table index, header text)`` pairs, counted from 0 in
    document order. The header is the first row holding the text as a cell.
    """
    tables = pages.select("page_id", F.regexp_extract_all("html", F.lit(_TABLE), 1).alias("_tables"))
    picks = []
    for index, header in wanted:
        picks.append(
            tables.select(
                "page_id",
                F.lit(header).alias("_header"),
                F.regexp_extract_all(F.get(F.col("_tables"), index), F.lit(_ROW), 1).alias("_rows"),
            )
        )
    chosen = picks[0]
    for other in picks[1:]:
        chosen = chosen.unionByName(other)
    cells = chosen.select(
        "page_id",
        "_header",
        F.transform("_rows", lambda r: F.transform(F.regexp_extract_all(r, F.lit(_CELL), 1), _text)).alias("_cells"),
    )
    located = cells.select(
        "page_id",
        "_cells",
        F.filter(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size("_cells"), F.lit(1))),
                lambda i: F.struct(i.alias("row"), F.array_position(F.get("_cells", i - 1), F.col("_header")).alias("col")),
            ),
            lambda s: s["col"] > 0,
        ).alias("_hits"),
    ).where(F.size("_hits") > 0)
    header = located.select("page_id", "_cells", F.col("_hits")[0].alias("_h"))
    rows = header.select(
        "page_id",
        F.col("_h.col").alias("_col"),
        F.posexplode(F.slice("_cells", F.col("_h.row") + 1, F.greatest(F.size("_cells"), F.lit(1)))).alias("_pos", "_row"),
    )
    return rows.select(
        "page_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.get(F.col("_row"), F.col("_col") - 1).alias("ticker"),
    )
