"""Tables of stored pages as grids, in which merged cells count for every row and column they cover.

`scan_html_tables` lists the cells as they are written. Here each cell takes the
first free column of its row and covers as many columns and rows as it says. The
grid is filled row by row and only the cells that still reach down are kept, so a
table of any length needs little memory.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtables.config import DEFAULT, Params
from webtables.functions import text as tx
from webtables.operators.extract import is_data_table
from webtables.sources import html_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A cell never covers more columns than this.
MOST_COLUMNS = 1000

GRID_SCHEMA = (
    "page_id bigint, table_idx int, row_idx int, classes array<string>, headers array<string>, entity string, "
    "covered array<struct<col_idx:int,attribute:string,text:string,text_br:string>>"
)
_COVERED = pa.struct([("col_idx", pa.int32()), ("attribute", pa.string()), ("text", pa.string()), ("text_br", pa.string())])
_ARROW_GRID = pa.schema(
    [
        ("page_id", pa.int64()),
        ("table_idx", pa.int32()),
        ("row_idx", pa.int32()),
        ("classes", pa.list_(pa.string())),
        ("headers", pa.list_(pa.string())),
        ("entity", pa.string()),
        ("covered", pa.list_(_COVERED)),
    ]
)


def _span(value: str | None) -> int | None:
    """The whole number that a span attribute starts with."""
    digits = re.match("[0-9]+", value or "")
    # More digits than any table has rows, which int() would refuse at some length.
    return int(digits[0][:18]) if digits else None


def grid_rows(rows: list[list]) -> Iterator[dict[int, tuple]]:
    """For each row of cells, its columns with the cell that covers them: (cell, its first row, its first column)."""
    reaching: dict[int, list[tuple[int, tuple]]] = {}
    for number, cells in enumerate(rows):
        # Of several cells that reach a position, the one placed first keeps it.
        reaching = {c: left for c, spans in reaching.items() if (left := [s for s in spans if s[0] >= number])}
        column = 0
        for cell in cells:
            while column in reaching:
                column += 1
            width = min(_span(cell.colspan) or 1, MOST_COLUMNS)
            down = _span(cell.rowspan)
            last = len(rows) - 1 if down == 0 else number + (down or 1) - 1
            for c in range(column, column + width):
                reaching.setdefault(c, []).append((last, (cell, number, column)))
        yield {c: spans[0][1] for c, spans in sorted(reaching.items())}


def table_grid(page_id: int, table, separator: str = "") -> Iterator[dict]:
    """One record per data row whose first column names something: what its other cells say.

    Cells that reach into the header row or the first column say nothing about a single entity.
    """
    header: dict[int, tuple] = {}
    for number, row in enumerate(grid_rows(table.rows)):
        if number == 0:
            header = row
            continue
        name = row.get(0)
        if name is None or name[1] == 0:
            continue
        covered = [
            {
                "col_idx": column,
                "attribute": separator.join(header[column][0].text) if column in header else "",
                "text": separator.join(cell.text),
                "text_br": separator.join(cell.br),
            }
            for column, (cell, first_row, first_column) in row.items()
            if first_row > 0 and first_column > 0
        ]
        yield {
            "page_id": page_id,
            "table_idx": table.idx,
            "row_idx": number,
            "classes": table.classes,
            "headers": [separator.join(c.text) for c in table.rows[0]],
            "entity": separator.join(name[0].text),
            "covered": covered,
        }


def scan_table_grids(pages: DataFrame, node_separator: str = "") -> DataFrame:
    """`table_grid` of every table of every page (page_id, html)."""

    def records(page_id: int, tables: list, separator: str) -> Iterator[dict]:
        for table in tables:
            yield from table_grid(page_id, table, separator)

    return html_tables.scan(pages, records, GRID_SCHEMA, _ARROW_GRID, node_separator)


def entity_facts(pages: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """All that the kept tables say about each entity: one row per covered position with a usable value.

    The attribute is the text of the column's header cell, '' where it has none.
    """
    rows = scan_table_grids(pages, params.node_separator).where(is_data_table(params))
    keys = ["page_id", "table_idx", "row_idx"]
    facts = rows.select(*keys, tx.normalize("entity").alias("entity"), F.explode("covered").alias("c"))
    plain = tx.normalize("c.text")
    usable = (F.length("entity") >= params.min_length) & (plain != "") & ~tx.is_placeholder(plain, params.placeholders)
    return facts.where(usable).select(
        *keys,
        F.col("c.col_idx").alias("col_idx"),
        "entity",
        tx.normalize("c.attribute").alias("attribute"),
        tx.normalize("c.text_br").alias("value"),
    )
