"""Property tests: the Spark expressions agree with small Python models of the text rules.

Each example is a batch of generated strings checked in one Spark job. The
models follow the rules as Python states them: `str.isspace()` white space,
`\\d` as any decimal digit, `str.strip()`, `str.split()` per separator in turn,
and `urllib.parse.quote(s, safe='')`.
"""

import urllib.parse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.text_model import normalized, values
from webtables.functions import text as tx
from webtables.operators.extract import split_value_text

# Pieces that exercise every rule: Python-only white space, non-ASCII digits,
# footnotes, edit markers, separators, placeholders and mixed case.
TOKENS = [
    "a", "B", "fox", "Édit", "edit", "EDIT", "kelvor", "ß", "Σ", " ", "  ", "\t", "\n", "\x1c", "\x85",
    "\xa0", " ", "　", "​", "[1]", "[12]", "[٣]", "[a]", "[", "]", "(", ")", "(edit)",
    "(see edit here)", ",", ", ", ";", " or ", " and ", "/", " & ", "&", "-", "—", "–", "n/a",
    "N/A", "none", "~", "*", "+", "%", "'", "é", "日本",
]
texts = st.lists(st.sampled_from(TOKENS), max_size=12).map("".join)
batches = st.lists(texts, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[1] for r in sorted(df.select("i", expr(df["s"])).collect())]


@SETTINGS
@given(batch=batches)
def test_normalize_matches_model(spark, batch):
    assert _eval(spark, batch, tx.normalize) == [normalized(s) for s in batch]


@SETTINGS
@given(batch=batches)
def test_strip_matches_python_strip(spark, batch):
    assert _eval(spark, batch, tx.strip_ws) == [s.strip() for s in batch]


@SETTINGS
@given(batch=batches)
def test_split_matches_model(spark, batch):
    texts = [normalized(s) for s in batch]
    got = _eval(spark, texts, lambda c: split_value_text(c))
    assert got == [values(t) or [t] for t in texts]


@SETTINGS
@given(batch=batches)
def test_url_quote_matches_python_quote(spark, batch):
    assert _eval(spark, batch, tx.url_quote) == [urllib.parse.quote(s, safe="") for s in batch]


@SETTINGS
@given(batch=batches)
def test_word_count_matches_python_split(spark, batch):
    assert _eval(spark, batch, tx.word_count) == [len(s.split()) for s in batch]
