"""Language and toxicity models: held-out accuracy on the stored sample, and odd rows."""

import pytest
from pyspark.sql import functions as F

from webtables.llm.inputs import read
from webtables.llm.language_id import document_languages, drop_unknown_languages, identify, learn_languages
from webtables.llm.toxicity import document_toxicity, learn_lexicon, score_toxicity


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.1"


def test_languages_of_held_out_documents(spark, sample):
    found = document_languages(spark, sample).where("held_out")
    rows = found.join(read(spark, sample, "documents").select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    share = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert share > 0.97


def test_language_of_odd_texts(spark, sample):
    model = learn_languages(read(spark, sample, "documents"))
    texts = [None, "", "123 !?", "Ωκεανός και ουρανός μαζί στη θάλασσα", "the thing and the other thing", "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.row.doc_id: r for r in identify(docs, model).collect()}
    assert [got[i].lang_pred for i in range(3)] == ["und"] * 3
    assert [got[i].rejected for i in range(5)] == [True, True, True, True, False]
    assert got[4].lang_pred == "en"
    assert got[0].row.score == 0.5


def test_a_language_of_few_texts_with_many_copies_is_learned(spark):
    texts = [("aa", f"kala mota {i} suri") for i in range(5)] + [("bb", f"the wind {i} blows") for i in range(5)]
    rows = spark.createDataFrame(texts, "lang string, text string")
    copied = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("lang") == "aa", 4000).otherwise(1))))
    model = learn_languages(copied, sample=10, k=5)
    assert model.languages == ["aa"] * 5 + ["bb"] * 5
    docs = rows.select("text", F.col("lang").alias("want"))
    assert all(r.lang_pred == r.row.want and not r.rejected for r in identify(docs, model).collect())


def test_stage_keeps_documents_of_known_languages(spark, sample):
    docs = read(spark, sample, "documents").where("text RLIKE '[a-z]'")
    assert docs.count() - drop_unknown_languages(docs).count() <= docs.count() // 1000


def test_without_training_rows_nothing_is_identified(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert identify(docs, learn_languages(none)).first().lang_pred == "und"
    assert identify(none, learn_languages(none)).count() == 0


def test_toxicity_of_held_out_documents(spark, sample):
    scores = document_toxicity(spark, sample)
    assert scores.count() == read(spark, sample, "documents").count()
    rows = scores.where("held_out").join(read(spark, sample, "labels"), "doc_id").where("toxic IS NOT NULL")
    toxic, clean = (rows.where(f"toxic = {i}").agg(F.avg("predicted")).first()[0] for i in (1, 0))
    assert toxic > 0.85
    assert clean < 0.01


def test_toxicity_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "you fool"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, labels).collect()] == [0.0, 0.0, 0.0]


def test_lexicon_keeps_every_word_that_marks_toxic_texts(spark):
    # Made-up words stand for a source of long abusive texts.
    words = [f"slur{i}" for i in range(6000)]
    texts = [(i, " ".join([f"toxic{i}", *words]), 1.0) for i in range(4)] + [(i, f"plain text {i}", 0.0) for i in range(4, 30)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic double")
    assert learn_lexicon(rows.select("doc_id", "text"), rows.select("doc_id", "toxic")) >= set(words)


def test_calibration_takes_a_thousand_steps(spark):
    from webtables.llm.toxicity import _calibrated

    # More toxic documents the higher the score, so that every thousandth is a step of its own.
    scored = spark.range(1001).selectExpr("id / 1000 AS raw", "id / 1000 AS toxic")
    rows = scored.select("raw", _calibrated(scored, F.col("raw")).alias("score")).collect()
    assert len({r.score for r in rows}) == 1001 and all(abs(r.raw - r.score) < 1e-9 for r in rows)
