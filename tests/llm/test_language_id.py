"""Languages of texts made up for the tests: held-out accuracy and odd rows."""

import random

import pytest

from casepanel.llm.language_id import UNDETERMINED, learn_languages, with_language

SYLLABLES = {"aa": "ka lo mi tu ren sol vak".split(), "bb": "ich ung sch ber ver ein zu".split(),
             "cc": "é que ou ment eau les ça".split()}


def made_up(language, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(3)
    rows = [(i, made_up(x, rng, rng.randrange(1, 200)), x) for i in range(300) for x in SYLLABLES]
    rows += [(1, rows[0][1], "aa")] * 500 + [(2, None, "aa"), (3, "", "bb"), (4, "ka lo", None)]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_accuracy(spark, dictionaries):
    rng = random.Random(4)
    rows = [(made_up(x, rng, rng.choice([3, 10, 100, 3000])), x) for _ in range(60) for x in SYLLABLES]
    rows += [(text.upper() + " 12 !!", x) for text, x in rows[:30]]
    got = with_language(spark.createDataFrame(rows, "text string, lang string"), dictionaries).collect()
    assert sum(r.language == r.lang for r in got) / len(got) > 0.98
    assert all(0 <= r.language_lead <= 1 for r in got)


def test_odd_rows(spark, dictionaries):
    rows = [(None, 1), ("", 2), ("12 .. !", 3), ("漢字", 4), ("ich ungver schein zuein", None), ("ich ungver schein zuein", None)]
    got = with_language(spark.createDataFrame(rows, "text string, language int"), dictionaries).collect()
    assert [r.language for r in got[:3]] == [UNDETERMINED] * 3 and not any(r.language_sure for r in got[:3])
    assert got[3].language in SYLLABLES and got[4].language == got[5].language == "bb"


def test_without_labelled_texts(spark):
    docs = spark.createDataFrame([("abc", None)], "text string, lang string")
    assert with_language(docs, learn_languages(docs)).first().language == UNDETERMINED
    only = learn_languages(spark.createDataFrame([("abc", "aa")], "text string, lang string"))
    assert with_language(docs, only).first().language == "aa"
