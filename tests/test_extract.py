import pyarrow as pa
from pyspark.sql import functions as F

from tests.conftest import pages_df
from webtables.operators import extract
from webtables.plans import pipelines
from webtables.sources import html_tables
from webtables.sources.html_tables import page_rows


def link(page, name=None):
    return f'<a href="/wiki/{page}">{name or page}</a>'


def table(headers, *rows):
    """A `wikitable` of the given cells, which may hold markup."""
    lines = ["".join(f"<th>{h}</th>" for h in headers), *("".join(f"<td>{c}</td>" for c in row) for row in rows)]
    return '<table class="wikitable">' + "".join(f"<tr>{line}</tr>" for line in lines) + "</table>"


MARSH = table(
    ["Creature", "Found in", "Relating adjective"],
    [link("Tarn_gull", "Tarn gull"), "coast", "gullish; tarnine"],
    [link("Oskel"), "fen", "oskeline<br/>fenny"],
    ["Brindle hare", "hill", "leverine"],
)
SIZES = table(["Creature", "Length"], ["Oskel", "2 ells"], ["Tarn gull", "1 ell"])
HILLS = table(["Name", "ADJECTIVAL FORM"], [link("Oskel"), "oskeline"], [link("Mire_newt", "Mire newt"), "newtish/miry"])


def test_only_data_tables_are_kept(spark):
    pages = pages_df(spark, [SIZES + MARSH])
    pairs = pipelines.extract_pairs(pages).collect()
    assert sorted((p["entity"], p["value"], p["link"] or "") for p in pairs) == [
        ("Brindle hare", "leverine", ""),
        ("Oskel", "fenny", "Oskel"),
        ("Oskel", "oskeline", "Oskel"),
        ("Tarn gull", "gullish", "Tarn_gull"),
        ("Tarn gull", "tarnine", "Tarn_gull"),
    ]
    kept = extract.select_tables(pipelines.scan_pages(pages)).collect()
    assert [(r["table_idx"], r["n_rows"]) for r in kept] == [(1, 4)]


def test_unknown_marked_section_hides_no_table(spark):
    pages = pages_df(spark, [MARSH + "<![foo bar]>" + HILLS])
    assert {r["table_idx"] for r in pipelines.scan_pages(pages).collect()} == {0, 1}
    assert html_tables.unparsed_pages(pages).count() == 0


def test_pages_that_cannot_be_parsed_are_listed(spark, monkeypatch):
    def fail(html):
        raise ValueError("made up for the test")

    monkeypatch.setattr(html_tables, "parse_tables", fail)
    ids, reasons = [], []
    for batch in html_tables.check_pages([pa.record_batch({"page_id": [4], "html": [MARSH]})]):
        ids += batch["page_id"].to_pylist()
        reasons += batch["reason"].to_pylist()
    assert (ids, reasons) == ([4], ["ValueError: made up for the test"])


def test_value_column(spark):
    headers = [["Creature", "Size", "Relating adjective"], ["ADJECTIVAL FORM", "Note"], ["Creature", "Length"]]
    df = spark.createDataFrame([(h,) for h in headers], "headers array<string>")
    assert [r[0] for r in df.select(extract.value_index()).collect()] == [2, 0, -1]


def test_cell_text_rules():
    html = (
        '<table class="wikitable sortable"><tr><td>Name</td><td>ADJECTIVAL FORM</td></tr>'
        '<tr><td>Red <b>fox</b></td><td>boggy<br>damp</td></tr>'
        '<tr><td><a href="#cite_note-1">[1]</a><a href="/wiki/Cat">Cat</a></td><td>a<!-- c -->b &amp; c</td></tr>'
        '<tr><TD>Open<td>inner</td><td>x</td></tr>'
        '<tr><td>Nest<table><tr><td>in</td><td>ner</td></tr></table></td><td>v</td></tr>'
        "</table><script>var t = '<table>';</script>"
    )
    rows = list(page_rows(7, html))
    outer = [r for r in rows if r["table_idx"] == 0]
    assert outer[0]["classes"] == ["wikitable", "sortable"]
    assert outer[0]["headers"] == ["Name", "ADJECTIVAL FORM"]
    assert [outer[1]["cells"][i]["text"] for i in range(2)] == ["Redfox", "boggydamp"]
    assert outer[1]["cells"][1]["text_br"] == "boggy,damp"
    assert outer[2]["cells"][0]["href"] == "#cite_note-1"
    assert outer[2]["cells"][1]["text"] == "ab & c"
    assert [c["text"] for c in outer[3]["cells"]] == ["Openinnerx", "inner", "x"]
    assert [c["text"] for c in outer[4]["cells"]] == ["Nestinner", "in", "ner", "v"]
    assert len(outer) == 6 and outer[5]["cells"][0]["text"] == "in"
    assert {r["table_idx"] for r in rows} == {0, 1}


def test_entity_links_and_row_filter(spark):
    html = (
        '<table class="wikitable"><tr><th>Creature</th><th>Relating adjective</th></tr>'
        f"<tr><td>{link('Oskel')}</td><td>oskeline</td></tr>"
        "<tr><td>Fenrat</td><td>N/A</td></tr>"
        '<tr><td><a href="#cite_note-2">[2]</a><a href="/wiki/Cat">Cat</a></td><td>Feline</td></tr>'
        '<tr><td colspan="2"><b>Section</b></td></tr>'
        "<tr><td>X</td><td>single</td></tr>"
        "<tr><td>Ape</td><td>—</td></tr>"
        "<tr><td>Bat</td><td>–</td></tr></table>"
    )
    rows = pipelines.scan_pages(pages_df(spark, [html]))
    links = {r["entity"]: r["link"] for r in extract.extract_entity_links(rows).collect()}
    assert links["Oskel"] == "Oskel" and links["Fenrat"] is None and links["Cat"] is None
    kept = {r["entity"]: r["value_text"] for r in extract.filter_table_rows(rows).collect()}
    assert kept == {"Oskel": "oskeline", "Cat": "Feline", "Bat": "–"}


def test_split_rules(spark):
    cases = {
        "tarnine, gullish": ["tarnine", "gullish"],
        "fenny,boggy": ["fenny", "boggy"],
        "miry; newtish or damp": ["miry", "newtish", "damp"],
        "leverine": ["leverine"],
        "aa; bb/cc & dd or ee": ["aa", "bb", "cc", "dd", "ee"],
        "aa, and bb": ["aa", "bb"],
        "aa and or bb": ["aa and", "bb"],
        "feline, n/a": ["feline"],
        "aa, aa": ["aa", "aa"],
        "none, -": ["none, -"],
        "a/b": ["a/b"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "value_text string")
    got = {r["value_text"]: r["v"] for r in df.select("value_text", extract.split_value_text(F.col("value_text")).alias("v")).collect()}
    assert got == cases


def test_pairs_by_position(spark):
    html = (
        "<table><tr><th>a</th><th>b</th></tr>"
        "<tr><td>Cat</td><td>—</td><td>none</td><td>feline</td></tr>"
        "<tr><td>Dog</td><td>-</td><td>-</td><td>-</td><td>canine</td></tr>"
        "<tr><td>Cow</td></tr>"
        "<tr><td>Grouper</td><td>x</td></tr></table>"
    )
    out = extract.extract_pairs_by_position(pipelines.scan_pages(pages_df(spark, [html]))).collect()
    assert [(r["entity"], r["value"]) for r in out] == [("Cat", "feline")]


def test_pages_without_tables_and_failed_fetches(spark):
    df = spark.createDataFrame(
        [(1, "u1", 200, "<p>no tables</p>"), (2, "u2", None, None), (3, "u3", 404, HILLS), (4, "u4", 200, HILLS)],
        "page_id bigint, url string, status int, html string",
    )
    pairs = pipelines.extract_pairs(df).collect()
    assert {p["page_id"] for p in pairs} == {4}
    assert len(pairs) == 3
    prof = {r["entity"]: r["value_list"] for r in pipelines.catalog_from_pages(df).collect()}
    assert prof == {"Oskel": ["oskeline"], "Mire newt": ["miry", "newtish"]}


def test_catalog_ignores_page_order(spark):
    pages = [MARSH, HILLS, MARSH + SIZES]
    a = pipelines.catalog_from_pages(pages_df(spark, pages)).collect()
    b = pipelines.catalog_from_pages(pages_df(spark, pages).repartition(3).orderBy(F.rand(3))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_node_separator_option(spark):
    from webtables.config import Params
    from webtables.sources.html_tables import page_rows

    page = "<table><tr><td>Red <b>fox</b></td><td>a<br><i>b</i></td></tr></table>"
    plain = list(page_rows(1, page))[0]["cells"]
    spaced = list(page_rows(1, page, " "))[0]["cells"]
    assert [c["text"] for c in plain] == ["Redfox", "ab"]
    assert [c["text"] for c in spaced] == ["Red fox", "a b"]
    assert spaced[1]["text_br"] == "a, b"
    assert Params(node_separator=" ").node_separator == " "


def test_texts_are_searched_and_split_once(spark):
    # Made-up cell texts: separators next to each other, and white space that is no separator.
    texts = ["fen, moor or hill", "a or b and cd/ef", "red\tor\nblue;", "fen or or hill", ",", "tarn\tgull & newt"]
    rows = spark.createDataFrame([(t,) for t in texts], "value_text string")
    values = rows.select(
        extract.split_value_text(F.col("value_text")).alias("v"), extract.header_matches(F.col("value_text")).alias("h")
    )
    assert [r.v for r in values.collect()] == [
        ["fen", "moor", "hill"], ["cd", "ef"], ["red or blue"], ["fen", "or hill"], [","], ["tarn gull", "newt"],
    ]
    plan = values._jdf.queryExecution().optimizedPlan().toString()
    # Once for each of the two mentions of the pieces, and once more for the header text.
    assert plan.count("split(") == 2
    assert plan.count("lower(") == 3


def test_texts_of_a_row_are_worked_out_once(spark):
    pages = pages_df(spark, ["<table class=wikitable><tr><th>Animal<th>Adjective</table>"])
    pairs = extract.extract_pairs_from_rows(html_tables.scan_html_tables(pages))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    # The name, the value with and without its line breaks, and each piece of the value.
    assert plan.count(r"\p{Nd}") == 4
    assert plan.count("split(") == 1
    assert plan.count("transform(headers") == 1


def test_pages_reach_python_in_small_batches(spark):
    pages = spark.range(0, 40, 1, 1).selectExpr("id AS page_id", "repeat('x', 1000000) AS html")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n": pa.array([batch.num_rows], pa.int64())})

    rows = [r.n for r in html_tables.map_pages(pages, sizes, "n bigint").collect()]
    assert sum(rows) == 40
    assert max(rows) <= 5
