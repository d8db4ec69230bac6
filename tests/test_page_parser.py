"""How pages are read: one text at a time, and plain tags in runs. No Spark is needed."""

import random
import tracemalloc
from html.parser import HTMLParser

import pyarrow as pa

from webtables.sources import html_tables, page_links


def test_texts_of_a_batch_are_not_held_at_once():
    page = "<table><tr><td>x</td></tr></table>" + "y" * 100_000
    batch = pa.record_batch({"page_id": list(range(200)), "html": [page] * 200})
    tracemalloc.start()
    try:
        assert list(html_tables.check_pages([batch])) == []
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 10 * len(page)


class TagByTag:
    """Leaves every tag to the standard tokenizer."""

    def _plain_tags(self, i):
        return i


class SlowTables(TagByTag, html_tables.TableScanner):
    pass


class SlowLinks(TagByTag, page_links.LinkScanner):
    pass


# Made up for the test: markup that is whole, broken or cut off, dealt at random.
PIECES = [
    *"<table> </table> <tr> </tr> <td> </td> <TD> </TD> <th> </th> <td></td> <td>fen</td> <a> </a> <br> </br> <b> </b>".split(),
    *"<sup>1</sup> <script> </script> <style> </style> <template> </template> <title> </title> <!-- --> <![CDATA[ ]]>".split(),
    *"<!x> <?x> < > </ </> & &amp; &lt &#65; \" ' = / gull <td/> <a.b> </td\n> <plaintext>".split(" "),
    *['<td colspan="2">', '<a href="/a">b</a>', '<a href="x>y">', '<a href = "q>r">', '<A HREF="/c&amp;d">', "<a href='e'>"],
    *['<a href="1"href="2">', '</td x="1">', '<img src="x">', " ", "\n", "\xa0", "\x00"],
]


def read_tables(kind, html):
    scanner = kind()
    try:
        scanner.feed(html)
        scanner.finish()
    except ValueError as e:
        return str(e)  # a page that cannot be read must not be read by either
    cells = [(c.colspan, c.rowspan, c.text, c.br) for t in scanner.tables for row in t.rows for c in row]
    return list(html_tables.table_rows(1, scanner.tables)), cells


def read_links(kind, html):
    scanner = kind()
    scanner.feed(html)
    scanner.close()
    return scanner.hrefs


def test_runs_of_tags_read_like_single_tags():
    dice = random.Random(7)
    for _ in range(20_000):
        html = "<table><tr>" + "".join(dice.choices(PIECES, k=dice.randint(1, 20)))
        assert read_tables(html_tables.TableScanner, html) == read_tables(SlowTables, html), html
        assert read_links(page_links.LinkScanner, html) == read_links(SlowLinks, html), html


def test_plain_rows_do_not_go_through_the_tokenizer_tag_by_tag(monkeypatch):
    calls = []
    one_tag = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: calls.append(i) or one_tag(self, i))
    row = '<tr><td><a href="/wiki/Oskel">Oskel</a></td><td>oskeline<br>fenny</td></tr>\n'
    (table,) = html_tables.parse_tables('<table class="wikitable">' + row * 500 + "</table>")
    assert len(table.rows) == 500
    assert len(calls) < 5


def test_plain_cells_of_a_row_are_read_at_once(monkeypatch):
    elements = []
    one_element = html_tables.TableScanner.handle_element
    monkeypatch.setattr(
        html_tables.TableScanner, "handle_element", lambda self, *element: elements.append(element) or one_element(self, *element)
    )
    row = '<tr><td><a HREF="/wiki/A&amp;B">Oskel</a></td>' + "<td> fen &lt; gull </td>\n" * 50 + "</tr>"
    (table,) = html_tables.parse_tables("<table>" + row * 10 + "</table>")
    assert [len(cells) for cells in table.rows] == [51] * 10
    assert [(c.text, c.br, c.href) for c in table.rows[9][:2]] == [
        (["Oskel"], ["Oskel"], "/wiki/A&B"),
        (["fen < gull"], ["fen < gull"], None),
    ]
    assert elements == []
