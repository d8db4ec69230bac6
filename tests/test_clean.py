from pyspark.sql import functions as F

from tests.conftest import pairs_df
from webtables.operators import analyze, clean


def reasons(spark, rows):
    df = pairs_df(spark, rows)
    out = df.select("ord", clean.reject_reason(F.col("entity"), F.col("value")).alias("r")).orderBy("ord")
    return [r["r"] for r in out.collect()]


def test_validation_reasons(spark):
    cases = [
        (("Tarn gull", "gullish", "Tarn_gull", "https://img.test/gull.png"), None),
        (("Oskel", "none, -"), None),
        (("Ox", "bovine"), None),
        ((None, "fenny"), "missing_field"),
        (("Oskel", None), "missing_field"),
        ((None, None), "missing_field"),
        (("\t ", "blank name"), "missing_field"),
        (("Oskel", ""), "missing_field"),
        (("Mire newt", "N/A"), "bad_value"),
        (("Mire newt", "mire NEWT"), "same_text"),
        (("Q", "single letter"), "bad_entity"),
        (("Grouperfin", "x1"), "bad_entity"),
        (("Maleopsis", "aa"), "bad_entity"),
    ]
    assert reasons(spark, [row for row, _ in cases]) == [reason for _, reason in cases]


def test_valid_and_rejected_partition_the_input(spark):
    df = pairs_df(spark, [("Oskel", "fenny"), ("", "x"), ("Mire newt", "-"), ("Tarn gull", "gullish")])
    v = {r["ord"] for r in clean.validate_pairs(df).collect()}
    r = {r["ord"] for r in clean.rejected_pairs(df).collect()}
    assert v | r == {0, 1, 2, 3} and not (v & r)


def test_dedupe_keeps_first_row_unchanged(spark):
    df = pairs_df(spark, [("OSKEL[1]", "Fenny"), ("oskel", "fenny"), ("Red [1] fox", "x1"), ("Red fox", "x1")])
    out = sorted((r["ord"], r["entity"]) for r in clean.dedupe_pairs(df).collect())
    assert out == [(0, "OSKEL[1]"), (2, "Red [1] fox"), (3, "Red fox")]


def test_dedupe_ignores_partitioning(spark):
    rows = [("Oskel", "fenny")] * 50 + [("oskel ", " FENNY")] * 50
    df = pairs_df(spark, rows).repartition(7)
    out = clean.dedupe_pairs(df).collect()
    assert [r["ord"] for r in out] == [0]


def test_processing_counters(spark):
    df = pairs_df(spark, [("Oskel", "fenny"), ("", "x1"), ("Mire newt", "miry"), ("OSKEL", "Fenny"), ("Tarn gull", "gullish")])
    s = analyze.processing_stats(df).first().asDict()
    assert s == {
        "original_entries": 5, "valid_entries": 4, "duplicate_entries": 1, "unique_entities": 3,
        "unique_values": 3, "entities_with_images": 0, "multi_valued_entities": 0,
    }
    empty = pairs_df(spark, [])
    assert set(analyze.processing_stats(empty).first().asDict().values()) == {0}


def test_enrich(spark):
    df = pairs_df(spark, [("Red fox", "sly-ish", None, None), (None, None)])
    rows = clean.enrich_pairs(df).orderBy("ord").collect()
    assert rows[0]["entity_word_count"] == 2 and rows[0]["is_compound_value"] is True
    assert rows[1]["entity_normalized"] == "" and rows[1]["entity_char_count"] == 0
    assert rows[1]["is_compound_entity"] is False and rows[1]["has_image"] is False


def test_sorts_and_preview(spark):
    df = clean.process_pairs(pairs_df(spark, [("Lion", "Leonine"), ("Eagle", "Aquiline"), ("Dog", "Canine")]))
    by_entity = [r["entity"] for r in analyze.sort_pairs(df, "entity").orderBy("pos").collect()]
    by_value = [r["value"] for r in analyze.sort_pairs(df, "value").orderBy("pos").collect()]
    unknown = [r["entity"] for r in analyze.sort_pairs(df, "nonsense").orderBy("pos").collect()]
    assert by_entity == ["Dog", "Eagle", "Lion"] == unknown
    assert by_value == ["Aquiline", "Canine", "Leonine"]
    prev = analyze.preview_pairs(df, 2).orderBy("pos").collect()
    assert [(r["pos"], r["entity"]) for r in prev] == [(1, "Dog"), (2, "Eagle")]


def test_positions_are_dense_over_many_partitions(spark):
    rows = [(f"e{i % 37:02d}x", f"v{i}x") for i in range(500)]
    df = clean.process_pairs(pairs_df(spark, rows)).repartition(11)
    out = analyze.sort_pairs(df, "entity").collect()
    pos = sorted(r["pos"] for r in out)
    assert pos == list(range(1, 501))
    ordered = [r["ord"] for r in sorted(out, key=lambda r: r["pos"])]
    expected = [i for _, i in sorted((f"e{i % 37:02d}x", i) for i in range(500))]
    assert ordered == expected


def test_suffixes_and_longest(spark):
    df = clean.process_pairs(pairs_df(spark, [("Cat", "Feline"), ("Ape", "ape-like"), ("Ox", "ox"), ("Yak", "ape")]))
    got = {(r["suffix_length"], r["suffix"]): r["n"] for r in analyze.suffix_frequencies(df).collect()}
    assert got[(2, "ne")] == 1 and got[(3, "ine")] == 1 and got[(4, "line")] == 1
    assert got[(2, "pe")] == 1 and got[(3, "ape")] == 1 and (4, "ape") not in got
    longest = analyze.longest_terms(df).filter("side = 'value'").orderBy("rank").collect()
    assert [r["term"] for r in longest][:2] == ["ape-like", "Feline"]


def test_histograms_and_multi(spark):
    df = clean.process_pairs(pairs_df(spark, [("Lion", "Leonine"), ("Lion", "Royal"), ("LION", "royal"), ("Cat", "Royal")]))
    h = {r["n_values"]: r["n_entities"] for r in analyze.values_per_entity_histogram(df).collect()}
    assert h == {2: 1, 1: 1}
    m = analyze.multi_valued_entities(df).collect()
    assert [(r["entity_normalized"], r["values"]) for r in m] == [("Lion", ["Leonine", "Royal"])]
    c = analyze.compound_terms(pairs_df(spark, [("Red fox", "a-b"), ("Cat", "x")])).collect()
    assert sorted((r["ord"], r["side"]) for r in c) == [(0, "entity"), (0, "value")]


def test_graph_degrees(spark):
    rows = [("Oskel", "fenny"), ("Oskel", "boggy"), ("Mire newt", "fenny"), ("Oskel", "fenny"), ("fenny", "damp")]
    links = analyze.entity_value_links(clean.process_pairs(pairs_df(spark, rows)))
    got = {(r.side, r.term): (r.degree, r.n_shared) for r in analyze.graph_degrees(links).collect()}
    assert got == {
        ("entity", "Oskel"): (2, 1),
        ("entity", "Mire newt"): (1, 1),
        ("entity", "fenny"): (1, 0),
        ("value", "fenny"): (2, 1),
        ("value", "boggy"): (1, 1),
        ("value", "damp"): (1, 0),
    }


def test_counters_and_longest_terms_read_their_input_once(spark, tmp_path, capsys):
    pairs_df(spark, [("Red fox", "vulpine"), ("Owl", "strigine")]).write.parquet(f"{tmp_path}/pairs")
    pairs = spark.read.parquet(f"{tmp_path}/pairs")
    for result in (analyze.processing_stats(pairs), analyze.longest_terms(pairs)):
        result.explain()
        assert capsys.readouterr().out.count("FileScan") == 1
