"""Scan stored HTML pages into table rows.

Parsing is the one step Spark cannot express with its own functions: the pages
are messy (unclosed cells, nested tables, scripts holding `<table>` text), and
Spark's `xpath` needs well-formed XML. Each executor therefore runs the
standard library's `html.parser` tokenizer over its own pages inside
`mapInArrow`, and everything after the scan is a Spark expression.

Tree rules: tag names ignore case; an end tag closes back to the latest open
element of that name and is ignored when none is open; a new cell does not
close an open one; void elements never open. A `<tr>` belongs to every open
`<table>`, and a cell to every open `<tr>`, so a nested table's rows and cells
also count for the outer table.

Cell text decodes character references, strips each text node and joins the
nodes with no separator; comments, scripts, styles and templates add nothing.
`text_br` is the same with each `<br>` read as a comma that merges with the
text around it. `href` is the first `<a>` in the cell that has one.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the parser with the task itself, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

SCAN_SCHEMA = (
    "page_id bigint, table_idx int, row_idx int, classes array<string>, headers array<string>, "
    "cells array<struct<text:string,text_br:string,href:string>>"
)

_CELL_TYPE = pa.struct([("text", pa.string()), ("text_br", pa.string()), ("href", pa.string())])
_ARROW_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("table_idx", pa.int32()),
        ("row_idx", pa.int32()),
        ("classes", pa.list_(pa.string())),
        ("headers", pa.list_(pa.string())),
        ("cells", pa.list_(_CELL_TYPE)),
    ]
)

# Elements that never hold content, as the HTML tree builder knows them.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose strings are not page text.
HIDDEN_TEXT = frozenset(("script", "style", "template"))
_ASCII_SPACE = str.maketrans("", "", " \n\t\f\r")
# Elements whose content the tokenizer reads by rules of its own.
_OWN_RULES = frozenset("script style textarea title xmp iframe noembed noframes noscript plaintext".split())
# Elements that do more than add text to the cells around them.
_NOT_TEXT = VOID_ELEMENTS | HIDDEN_TEXT | {"table", "tr"}
# Tags after which a table cell may begin.
_AROUND_CELLS = frozenset(("tr", "td", "th"))
_ATTRIBUTE = r'[a-zA-Z][a-zA-Z0-9-]*="[^"]*"'
# A tag whose attributes, if any, are all in double quotes, the text up to the next markup and, where
# that is the end tag of the same name, the end tag with the text after it.
_PLAIN_TAG = re.compile(rf"<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[ \n]+{_ATTRIBUTE})*)>(?:([^<]+)(?=<))?(?:(</\2>)(?:([^<]+)(?=<))?)?")
_PLAIN_ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z0-9-]*)="([^"]*)"')
# A cell without attributes that holds only text or one link, with the text after it; and a run of them.
_CELL = rf"<(t[dh])>(?:<a((?:[ \n]+{_ATTRIBUTE})*)>([^<]*)</a>|([^<]*))</%s>[^<]*"
_PLAIN_CELL = re.compile(_CELL % r"\1")
_PLAIN_CELLS = re.compile(f"(?:{_CELL % '\\1'})+")


class _Cell:
    __slots__ = ("text", "br", "br_buf", "href", "colspan", "rowspan")

    def __init__(self, colspan: str | None = None, rowspan: str | None = None):
        self.colspan = colspan
        self.rowspan = rowspan
        self.text: list[str] = []
        self.br: list[str] = []
        self.br_buf: list[str] = []
        self.href: str | None = None

    def flush(self):
        if self.br_buf:
            s = "".join(self.br_buf).strip()
            if s:
                self.br.append(s)
            self.br_buf = []


class _Table:
    __slots__ = ("idx", "classes", "rows")

    def __init__(self, idx: int, classes: list[str]):
        self.idx = idx
        self.classes = classes
        self.rows: list[list[_Cell]] = []


def last_attr(attrs, name: str) -> str | None:
    """The value of attribute `name` (the last one when repeated); '' for a bare attribute."""
    found = None
    for k, v in attrs:
        if k == name:
            found = "" if v is None else v
    return found


class PageParser(HTMLParser):
    """The tokenizer, made to read on past unknown markup and to read runs of plain tags at once."""

    def handle_element(self, tag: str, attrs, text: str) -> None:
        """Handle an element that holds only text."""
        self.handle_starttag(tag, attrs)
        if text:
            self.handle_data(text)
        self.handle_endtag(tag)

    def read_cells(self, i: int) -> int:
        """Read cells that follow each other from `i` on, if that can be done at once; returns where they end."""
        return i

    def _plain_tags(self, i: int) -> int:
        """Handle the plain tags that follow each other from `i` on; returns where they end."""
        html, match = self.rawdata, _PLAIN_TAG.match
        while found := match(html, i):
            closing, tag, attributes, text, end_tag, tail = found.groups("")
            tag = tag.lower()
            if tag in _OWN_RULES or closing and attributes:
                break
            if "&" in text:
                text = unescape(text)
            if closing:
                self.handle_endtag(tag)
            else:
                attrs = [(k.lower(), unescape(v)) for k, v in _PLAIN_ATTRIBUTE.findall(attributes)] if attributes else ()
                if end_tag:
                    self.handle_element(tag, attrs, text)
                else:
                    self.handle_starttag(tag, attrs)
            if text and (closing or not end_tag):
                self.handle_data(text)
            if closing and end_tag:
                self.handle_endtag(tag)
            if tail:
                self.handle_data(unescape(tail))
            i = found.end()
            if tag in _AROUND_CELLS:
                i = self.read_cells(i)
        return i

    def parse_starttag(self, i):
        end = self._plain_tags(i)
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i):
        end = i if self.cdata_elem else self._plain_tags(i)
        return end if end > i else super().parse_endtag(i)

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def parse_marked_section(self, i, report=1):
        """Read an unknown `<![...]>` as a comment, as browsers do, where the tokenizer would stop."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


class TableScanner(PageParser):
    """Collects every table of one page with its rows and cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self._stack: list[tuple[str, object]] = []
        self._counts: dict[str, int] = {}
        self._open_cells: list[_Cell] = []
        self._open_rows: list[list[_Cell]] = []
        self._open_tables: list[_Table] = []
        self._hidden = 0
        self._data: list[str] = []

    # -- text nodes -------------------------------------------------------
    def _end_data(self):
        if not self._data:
            return
        s = "".join(self._data)
        self._data = []
        if self._hidden or not self._open_cells:
            return
        if s.translate(_ASCII_SPACE) == "":
            s = "\n" if "\n" in s else " "
        stripped = s.strip()
        for cell in self._open_cells:
            if stripped:
                cell.text.append(stripped)
            cell.br_buf.append(s)

    def _boundary(self):
        if self._data:
            self._end_data()
        for cell in self._open_cells:
            if cell.br_buf:
                cell.flush()

    def handle_data(self, data):
        if self._open_cells:
            self._data.append(data)

    def handle_comment(self, data):
        self._boundary()

    def handle_decl(self, decl):
        self._boundary()

    def handle_pi(self, data):
        self._boundary()

    def unknown_decl(self, data):
        self._boundary()
        if data.startswith("CDATA[") and not self._hidden:
            self._data.append(data[len("CDATA["):])
            self._boundary()

    # -- tags -------------------------------------------------------------
    def read_cells(self, i):
        if self._open_cells or self._hidden or not self._open_rows:
            return i
        run = _PLAIN_CELLS.match(self.rawdata, i)
        if run is None:
            return i
        cells = []
        for _, attributes, linked, text in _PLAIN_CELL.findall(self.rawdata, i, run.end()):
            cell = _Cell()
            if attributes:
                for name, value in _PLAIN_ATTRIBUTE.findall(attributes):
                    if name.lower() == "href":
                        cell.href = unescape(value)
            text = linked or text
            stripped = (unescape(text) if "&" in text else text).strip()
            if stripped:
                cell.text = cell.br = [stripped]
            cells.append(cell)
        for row in self._open_rows:
            row.extend(cells)
        return run.end()

    def handle_element(self, tag, attrs, text):
        if self._hidden or tag in _NOT_TEXT:
            super().handle_element(tag, attrs, text)
            return
        self._boundary()
        cells = self._open_cells
        if tag in ("td", "th"):
            cell = _Cell(last_attr(attrs, "colspan"), last_attr(attrs, "rowspan"))
            for row in self._open_rows:
                row.append(cell)
            cells = [*cells, cell]
        elif tag == "a" and cells:
            self._link(attrs)
        stripped = text.strip()
        if stripped:
            for cell in cells:
                cell.text.append(stripped)
                cell.br.append(stripped)

    def _link(self, attrs):
        href = last_attr(attrs, "href")
        if href is not None:
            for cell in self._open_cells:
                if cell.href is None:
                    cell.href = href

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._end_data()
            for cell in self._open_cells:
                cell.br_buf.append(",")
            return
        self._boundary()
        if tag in VOID_ELEMENTS:
            return
        obj: object = None
        if tag == "table":
            obj = _Table(len(self.tables), (last_attr(attrs, "class") or "").split())
            self.tables.append(obj)
            self._open_tables.append(obj)
        elif tag == "tr":
            obj = []
            for t in self._open_tables:
                t.rows.append(obj)
            self._open_rows.append(obj)
        elif tag in ("td", "th"):
            obj = _Cell(last_attr(attrs, "colspan"), last_attr(attrs, "rowspan"))
            for row in self._open_rows:
                row.append(obj)
            self._open_cells.append(obj)
        elif tag == "a" and self._open_cells:
            self._link(attrs)
        elif tag in HIDDEN_TEXT:
            self._hidden += 1
        self._stack.append((tag, obj))
        self._counts[tag] = self._counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._boundary()
        if not self._counts.get(tag):
            return
        while self._stack:
            name, _ = self._pop()
            if name == tag:
                break

    def _pop(self):
        name, obj = self._stack.pop()
        self._counts[name] -= 1
        if name == "table":
            self._open_tables.remove(obj)
        elif name == "tr":
            self._open_rows.remove(obj)
        elif name in ("td", "th"):
            obj.flush()
            self._open_cells.remove(obj)
        elif name in HIDDEN_TEXT:
            self._hidden -= 1
        return name, obj

    def finish(self):
        self.close()
        self._boundary()
        while self._stack:
            self._pop()


def parse_tables(html: str) -> list[_Table]:
    """All tables of one page. Raises what the tokenizer raises; see `unparsed_pages`."""
    scanner = TableScanner()
    scanner.feed(html)
    scanner.finish()
    return scanner.tables


def _cell_record(cell: _Cell, sep: str) -> dict:
    return {"text": sep.join(cell.text), "text_br": sep.join(cell.br), "href": cell.href}


def page_rows(page_id: int, html: str, node_separator: str = ""):
    """Yield one output record per `<tr>` of each table of the page.

    The stripped text nodes of a cell are joined with `node_separator`: by
    default nothing, so `Red <b>fox</b>` reads `Redfox`; a space gives `Red fox`.
    """
    yield from table_rows(page_id, parse_tables(html), node_separator)


def table_rows(page_id: int, tables: list[_Table], node_separator: str = ""):
    """The records of `page_rows` from tables already parsed."""
    for table in tables:
        header = table.rows[0] if table.rows else []
        headers = [node_separator.join(c.text) for c in header]
        for row_idx, row in enumerate(table.rows):
            yield {
                "page_id": page_id,
                "table_idx": table.idx,
                "row_idx": row_idx,
                "classes": table.classes,
                "headers": headers,
                "cells": [_cell_record(c, node_separator) for c in row],
            }


def map_pages(pages: DataFrame, read: Callable, schema: str) -> DataFrame:
    """`mapInArrow` over batches of at most 4 MB or one page.

    A Python worker holds two batches at once. The limit is a setting of the
    session, for all its Arrow batches; one that the session already has stays.
    """
    conf = pages.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, "4m")
    return pages.mapInArrow(read, schema)


def each_page(batches) -> Iterator[tuple[int, str]]:
    """The pages (page_id, html) of Arrow batches; only one text at a time is held besides its batch."""
    for batch in batches:
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            yield page_id.as_py(), html.as_py()


def scan(
    pages: DataFrame, records: Callable, schema: str, arrow_schema: pa.Schema, node_separator: str, rows_per_batch: int = 2048
) -> DataFrame:
    """The records that `records(page_id, tables, node_separator)` gives for the tables of each page.

    A page that cannot be parsed gives none; `unparsed_pages` lists it.
    """

    def run(batches):
        out: list[dict] = []
        for page_id, html in each_page(batches):
            try:
                tables = parse_tables(html)
            except Exception:
                continue
            for record in records(page_id, tables, node_separator):
                out.append(record)
                if len(out) >= rows_per_batch:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return map_pages(_with_tables(pages), run, schema)


def scan_html_tables(pages: DataFrame, node_separator: str = "") -> DataFrame:
    """One row per `<tr>` of every table of every page, selected or not.

    `pages` needs `page_id` and `html`. Pages without the text `<table` in any
    case are dropped before the Python step, as they cannot hold a table.
    """
    return scan(pages, table_rows, SCAN_SCHEMA, _ARROW_SCHEMA, node_separator)


def _with_tables(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "html").filter(F.col("html").isNotNull() & F.col("html").rlike("(?i)<table"))


def check_pages(batches):
    """The pages of Arrow batches (page_id, html) that cannot be parsed, with the reason."""
    for page_id, html in each_page(batches):
        try:
            parse_tables(html)
        except Exception as e:
            yield pa.record_batch({"page_id": pa.array([page_id], pa.int64()), "reason": pa.array([f"{type(e).__name__}: {e}"])})


def unparsed_pages(pages: DataFrame) -> DataFrame:
    """The pages whose tables `scan_html_tables` cannot read: page_id, reason."""
    return map_pages(_with_tables(pages), check_pages, "page_id bigint, reason string")
