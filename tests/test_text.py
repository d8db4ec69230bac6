from pyspark.sql import functions as F

from webtables.functions import text as tx
from webtables.operators import assets


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x")).alias("y")).first()["y"]


def test_normalize(spark):
    n = tx.normalize
    assert one(spark, n, None) == ""
    assert one(spark, n, "  Red \n fox ") == "Red fox"
    assert one(spark, n, "Lion[12]") == "Lion"
    assert one(spark, n, "Lion[a]") == "Lion[a]"
    assert one(spark, n, "Lion[note 1]") == "Lion[note 1]"
    assert one(spark, n, "x[[1]2]") == "x[2]"
    assert one(spark, n, "Red [1] fox") == "Red  fox"
    assert one(spark, n, "Cat (EDIT)") == "Cat"
    assert one(spark, n, "Seal (Mediterranean)") == "Seal"
    assert one(spark, n, "a　 b c") == "a b c"
    assert one(spark, n, "Lion[١٢]") == "Lion"


def test_strip_and_counts(spark):
    assert one(spark, tx.strip_ws, "　 a b\t\n") == "a b"
    assert one(spark, tx.word_count, " a  b c ") == 3
    assert one(spark, tx.word_count, None) == 0
    assert one(spark, tx.char_count, "ß漢") == 2
    assert one(spark, tx.is_compound, "a-b") is True
    assert one(spark, tx.is_compound, None) is False


def test_url_quote(spark):
    assert one(spark, tx.url_quote, "a b*~+") == "a%20b%2A~%2B"
    assert one(spark, tx.url_quote, "Gr%C3%A9vy") == "Gr%25C3%25A9vy"
    assert one(spark, tx.url_quote, "Cattle#Terms") == "Cattle%23Terms"
    assert one(spark, tx.url_quote, "é/") == "%C3%A9%2F"


def test_slug(spark):
    s = assets.slug
    assert one(spark, s, "Red Fox") == "red_fox"
    assert one(spark, s, "Ass / Donkey") == "ass___donkey"
    assert one(spark, s, "???") == "unknown_animal"
    assert one(spark, s, "../x") == ".._x"
    assert one(spark, s, "a" * 49 + " b") == "a" * 49 + "_"


def test_extension(spark):
    e = assets.extension
    for url in ["http://h/a.PNG?x=1#f", "http://h/a.svg/250px-a.svg.png", "http://h/a.png/", "http://h/a.png;v=1"]:
        assert one(spark, e, url) == ".png", url
    assert one(spark, e, "http://h/a b.gif") == ".gif"
    for url in ["http://h/a.tiff", "http://h/.png", "http://h.png", "http://h/noext"]:
        assert one(spark, e, url) == ".jpg", url


def test_html_escape(spark):
    assert one(spark, tx.html_escape, "<a href=\"x\">&'") == "&lt;a href=&quot;x&quot;&gt;&amp;&#x27;"
