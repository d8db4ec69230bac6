"""Round trip of the table scanner: tables rendered from generated cells parse back to them.

A cell is a list of words, each bare or wrapped in a tag, joined by a comma
text or a line break. Its expected `text` strips every text node and joins the
nodes; its expected `text_br` does the same after each `<br>` has become a
comma inside the surrounding text. No Spark is needed.
"""

import html

from hypothesis import given, settings
from hypothesis import strategies as st

from webtables.sources.html_tables import parse_tables

WORDS = ["fox", "Vulpine", "a&b", "x<y", "Ünïcode", "日本", "\"q\"", "it's", "n/a", "—"]
WRAPS = ["", "b", "i", "span", "A"]
SEPS = [", ", "<br>", " <br/> ", "<BR>", "<!-- note -->"]

TEXT, TAG, BR = "text", "tag", "br"

cells = st.lists(
    st.tuples(st.sampled_from(WORDS), st.sampled_from(WRAPS), st.sampled_from(SEPS)), min_size=1, max_size=4
)
tables = st.lists(st.lists(cells, min_size=1, max_size=4), min_size=1, max_size=5)


def render_cell(parts, tag="td"):
    """HTML of one cell and its segments: text, tag boundaries and line breaks."""
    out, segs = [], []
    for i, (word, wrap, sep) in enumerate(parts):
        if i:
            out.append(sep)
            if sep == ", ":
                segs.append((TEXT, ", "))
            elif "<!--" in sep:
                segs.append((TAG, None))
            else:
                segs += [(TEXT, " ")] if sep.startswith(" ") else []
                segs.append((BR, None))
                segs += [(TEXT, " ")] if sep.endswith(" ") else []
        escaped = html.escape(word)
        if wrap == "A":
            out.append(f'<A HREF="/wiki/{i}">{escaped}</A>')
        elif wrap:
            out.append(f"<{wrap}>{escaped}</{wrap}>")
        else:
            out.append(escaped)
        segs += [(TAG, None), (TEXT, word), (TAG, None)] if wrap else [(TEXT, word)]
    first_link = next((f"/wiki/{i}" for i, (_, w, _) in enumerate(parts) if w == "A"), None)
    return f"<{tag}>{''.join(out)}</{tag}>", segs, first_link


def joined(segs, br_as_comma):
    pieces, cur = [], []
    for kind, value in segs:
        if kind == TEXT or (kind == BR and br_as_comma):
            cur.append(value if kind == TEXT else ",")
        else:
            pieces.append("".join(cur))
            cur = []
    pieces.append("".join(cur))
    return "".join(p.strip() for p in pieces)


@settings(max_examples=200, deadline=None)
@given(tables)
def test_cells_parse_back(rows):
    body, expected = [], []
    for r, row in enumerate(rows):
        rendered = [render_cell(c, "th" if r == 0 else ("TD" if r % 2 else "td")) for c in row]
        body.append("<tr>" + "".join(h for h, _, _ in rendered) + "</tr>")
        expected.append([(joined(s, False), joined(s, True), link) for _, s, link in rendered])
    page = (
        "<html><body><p>intro &lt;table&gt; in text</p><script>var t = '<table><tr><td>x</td></tr></table>';</script>"
        f"<table class='sortable wikitable'>{''.join(body)}</table><div>after</div></body></html>"
    )
    parsed = parse_tables(page)
    assert len(parsed) == 1 and parsed[0].classes == ["sortable", "wikitable"]
    got = [[("".join(c.text), "".join(c.br), c.href) for c in row] for row in parsed[0].rows]
    assert got == expected
