import pytest
from pyspark.sql import functions as F

from reviewtide.llm.inputs import read_table
from reviewtide.llm.language import TrigramLanguageModel, identify_languages
from reviewtide.operators import scaling
from tests.llm.corpora import make_df, with_conflicting_columns

# All URLs and pages in this module are synthetic.
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SENTENCES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft nicht weg ",
    "en": "the quick brown fox jumps over the lazy dog and then walks away with it ",
    "fr": "le renard brun rapide saute par-dessus le chien paresseux et ne part pas ",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, lang) for lang, text in SENTENCES.items()] + [
        (None, "EN-us"),
        ("no language", None),
        ("", ""),
    ]
    return TrigramLanguageModel.fit(make_df(spark, rows, "text STRING, lang STRING"))


def test_identifies_language_of_held_out_documents(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    held_out = docs.where("doc_id % 3 = 0").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    pages = held_out.withColumn("url", F.lit(None).cast("string"))
    predictions = (
        identify_languages(
            pages, TrigramLanguageModel.fit(docs.where("doc_id % 3 > 0"))
        )
        .join(held_out, "page_id")
        .toPandas()
    )
    assert (predictions.language == predictions.lang).mean() > 0.97


@pytest.mark.parametrize("broadcast_bytes", [scaling.BROADCAST_BYTES, 0])
def test_each_signal_determines_language_when_others_are_missing(
    spark, model, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", broadcast_bytes)
    german, english, french = (text * 3 for text in SENTENCES.values())
    cases = [
        *[("http://www.big.com/", f"<html lang=en><p>{english}", "en")] * 60,
        *[("http://fr.big.com/", french, "fr")] * 15,
        *[("http://www.klein.org/", german, "de")] * 15,
        ("http://user@FR.big.com:8080/empty", "", "fr"),
        ("http://new.klein.org/", None, "de"),
        ("http://unseen.org/", None, "de"),
        ("http://unseen.fr/", None, "fr"),
        ("http://unseen.example/", '<HTML xml:lang="DE-at"><body></body>', "de"),
        ("http://unseen.com/", "<html lang=xx>", "en"),
        ("http://www.big.com/mislabelled", f"<html lang=en><p>{french * 2000}", "fr"),
        (
            "http://a.test/",
            f"<div>{english * 9}</div><article>{german}</article><script>{english * 9}",
            "de",
        ),
        (None, None, "en"),
    ]
    pages = with_conflicting_columns(
        make_df(
            spark,
            [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
            PAGES_SCHEMA,
        )
    )
    predictions = identify_languages(pages, model).orderBy("page_id").collect()
    assert [row.language for row in predictions] == [case[2] for case in cases]
    assert predictions[0].confidence > 0.99 and 1 / 3 < predictions[-1].confidence < 0.7
    assert predictions[-1].text_language is None


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(make_df(spark, [], PAGES_SCHEMA), model).collect() == []
    untrained_model = TrigramLanguageModel.fit(
        make_df(spark, [], "text STRING, lang STRING")
    )
    pages = make_df(
        spark, [(None, "http://a.test/", "<html lang=en>some text")] * 2, PAGES_SCHEMA
    )
    assert [
        row.language for row in identify_languages(pages, untrained_model).collect()
    ] == ["und", "und"]
