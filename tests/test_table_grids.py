"""Grids of merged cells against a table filled position by position."""

import random

import pytest

from tests.conftest import pages_df
from webtables.sources.html_tables import parse_tables
from webtables.sources.table_grids import entity_facts, grid_rows


def filled(rows):
    """The text at every (row, column), by writing each cell into all positions it covers."""
    grid = {}
    for r, cells in enumerate(rows):
        for text, colspan, rowspan in cells:
            column = next(c for c in range(10_000) if (r, c) not in grid)
            last = len(rows) - 1 if rowspan == 0 else min(r + rowspan, len(rows)) - 1
            for i in range(r, last + 1):
                for j in range(column, column + min(max(colspan, 1), 1000)):
                    grid.setdefault((i, j), text)
    return grid


@pytest.mark.parametrize("seed", range(20))
def test_grid_equals_filling_every_position(seed):
    rng = random.Random(seed)
    rows = [
        [(f"r{r}c{c}", rng.choice([1, 1, 1, 2, 3, 0, 1001]), rng.choice([1, 1, 1, 2, 4, 0, 99])) for c in range(rng.randint(0, 5))]
        for r in range(rng.randint(1, 9))
    ]
    html = "".join("<tr>" + "".join(f'<td colspan="{w}" rowspan="{h}">{t}</td>' for t, w, h in row) + "</tr>" for row in rows)
    table = parse_tables(f"<table>{html}</table>")[0]
    got = {(r, c): cell.text[0] for r, row in enumerate(grid_rows(table.rows)) for c, (cell, _, _) in row.items()}
    assert got == filled(rows)


def test_facts_of_merged_cells(spark):
    table = """<table class="wikitable">
      <tr><th>Name</th><th colspan="2">Collateral adjective</th><th>Home</th><th rowspan="3">note</th></tr>
      <tr><td rowspan="2">Ox [1]</td><td>bovine</td><td>taurine</td><td rowspan="2x">farm<br>field</td></tr>
      <tr><td colspan="2">bovid</td></tr>
      <tr><td colspan="3">Birds</td><td>sky</td></tr>
      <tr><td>Owl</td><td colspan="-2">N/A</td><td> </td><td colspan="">wood</td><td>y</td><td>extra</td></tr>
      <tr><td>X</td><td>short name</td></tr>
    </table>"""
    pages = pages_df(spark, [table, table.replace("wikitable", "other"), "<p>none</p>", "<table class='wikitable'></table>"])
    got = {(r.row_idx, r.col_idx, r.entity, r.attribute, r.value) for r in entity_facts(pages).collect()}
    assert got == {
        (1, 1, "Ox", "Collateral adjective", "bovine"),
        (1, 2, "Ox", "Collateral adjective", "taurine"),
        (1, 3, "Ox", "Home", "farm,field"),
        (2, 1, "Ox", "Collateral adjective", "bovid"),
        (2, 2, "Ox", "Collateral adjective", "bovid"),
        (2, 3, "Ox", "Home", "farm,field"),
        (3, 3, "Birds", "Home", "sky"),
        (4, 3, "Owl", "Home", "wood"),
        (4, 4, "Owl", "note", "y"),
        (4, 5, "Owl", "", "extra"),
    }
