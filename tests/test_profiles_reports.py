from tests.conftest import pairs_df
from webtables.operators import clean, profiles
from webtables.plans import reports


def test_profiles_first_non_empty_and_case(spark):
    df = pairs_df(spark, [
        ("Lion", "leonine", None, ""), ("lion", "Royal", "", None), ("Lion ", "regal", "x", "http://i/1.jpg"),
        ("Lion", "Leonine", "y", None), ("  ", "blank"),
    ])
    prof = {r["entity"]: r for r in profiles.entity_profiles(df).collect()}
    assert set(prof) == {"Lion", "lion"}
    assert prof["Lion"]["value_list"] == ["Leonine", "leonine", "regal"]
    assert prof["Lion"]["link"] == "x" and prof["Lion"]["image_url"] == "http://i/1.jpg"
    assert prof["Lion"]["has_image"] is False and prof["Lion"]["first_ord"] == 0
    stats = profiles.report_stats(profiles.entity_profiles(df)).first().asDict()
    assert stats == {"n_entities": 2, "n_with_image": 0, "n_values": 4, "n_multi_valued": 1, "n_distinct_values": 4}
    empty = profiles.report_stats(profiles.entity_profiles(pairs_df(spark, []))).first().asDict()
    assert set(empty.values()) == {0}


def test_search(spark):
    prof = profiles.entity_profiles(clean.process_pairs(pairs_df(spark, [("Kelvor", "aa"), ("Cat", "kelpish"), ("Dog", "ke, lb")])))
    got = {r["entity"]: r["n_matches"] for r in profiles.search_profiles(prof, "KEL").collect()}
    assert got == {"Kelvor": 2, "Cat": 2}
    assert profiles.search_profiles(prof, "").count() == 3
    assert profiles.search_profiles(prof, " kel").count() == 0


def test_cards_escape_and_order(spark):
    df = pairs_df(spark, [("Zebra", "striped"), ("ant", "<formic>"), ("Ant & co", "x'y", None, "http://i/a.jpg")])
    cards = profiles.profile_cards(profiles.entity_profiles(df)).orderBy("pos").collect()
    assert [c["name"] for c in cards] == ["ant", "Ant &amp; co", "Zebra"]
    assert cards[0]["tags"] == ["&lt;formic&gt;"] and cards[0]["label"] == "placeholder"
    assert cards[1]["tags"] == ["x&#x27;y"] and cards[1]["label"] == "remote" and cards[1]["image"] == "http://i/a.jpg"


def test_text_report(spark):
    df = pairs_df(spark, [("Lion", "Leonine"), ("Lion", "Royal"), ("Eagle", "Aquiline"), ("Dog", "Canine"), ("ant", "x"), ("Zebra", "y"), ("Lion", "Royal"), (None, "z")])
    lines = [r["line"] for r in reports.text_report_lines(df).orderBy("line_no").collect()]
    assert lines == [
        "Animal Adjectives Report", "=" * 50, "", "Dog: Canine", "Eagle: Aquiline", "Lion: Leonine, Royal",
        "Zebra: y", "ant: x", "", "Total unique animals: 5", "Total animal-adjective pairs: 7",
    ]


def test_empty_input_gives_empty_results_not_errors(spark):
    from webtables.operators import analyze, clean
    from webtables.plans import pipelines, reports

    empty = pairs_df(spark, [])
    assert clean.process_pairs(empty).count() == 0
    assert analyze.pair_funnel_counts(empty).first().asDict() == {
        "n_raw_pairs": 0, "n_valid": 0, "n_duplicates": 0, "n_profiles": 0
    }
    lines = [r["line"] for r in reports.text_report_lines(empty).orderBy("line_no").collect()]
    assert lines[-2:] == ["Total unique animals: 0", "Total animal-adjective pairs: 0"]
    no_pages = spark.createDataFrame([], "page_id bigint, url string, status int, html string")
    assert pipelines.catalog_from_pages(no_pages).count() == 0
    assert profiles.profile_cards(profiles.entity_profiles(empty)).count() == 0


def test_the_search_index_answers_any_term(spark, tmp_path):
    from webtables.operators.search import build_index

    rows = [("Red Fox", ["vulpine", "a[b"]), ("Ox", ["bovine"]), ("Équidé", ["foxy%", "é"])]
    found = spark.createDataFrame(rows, "entity string, value_list array<string>")
    terms = ["fox", "ox", "x", "ovin", "%", "[b", "d f", "équi", "foxes", "zzz", "vulpines", "", None, "ox"]
    for _ in range(2):
        index = build_index(found, str(tmp_path / "index"))
    got = index.find(spark.createDataFrame([(t,) for t in terms], "term string")).collect()
    want = {(t, e) for t in terms if t for e, values in rows if any(t in x.lower() for x in [e, *values])}
    assert sorted(map(tuple, got)) == sorted(want)
