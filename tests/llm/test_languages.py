"""Language identification on invented languages, each with its own syllables."""

from __future__ import annotations

import random

from keylog.llm.languages import identify_languages, subwords, train

# Made up for the test: no real words.
SYLLABLES = {"aa": "ka to mi re su no".split(), "bb": "schl eng ost ver ück tz".split(), "cc": "ли на го сто ва пр".split(), "dd": "ka no eng el ia os".split()}


def _text(draw: random.Random, language: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randrange(1, 4))) for _ in range(words))


def _docs(spark, draw, words, rows):
    languages = [draw.choice(list(SYLLABLES)) for _ in range(rows)]
    return spark.createDataFrame([(i, _text(draw, lang, draw.randrange(*words)), lang, 0) for i, lang in enumerate(languages)], "doc_id long, text string, lang string, score int")


def test_held_out_accuracy_and_odd_texts(spark):
    draw = random.Random(4)
    taught = _docs(spark, draw, (3, 200), 1200)
    extra = spark.createDataFrame([(9000, None, "aa", 0), (9001, "123 456", "bb", 0), (9002, "ka to", None, 0)], taught.schema)
    model = train(taught.union(extra))
    assert model.languages == sorted(SYLLABLES)
    asked = _docs(spark, draw, (8, 60), 400)
    found = identify_languages(asked, model).join(asked.select("doc_id", "lang"), "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.98 * len(found)
    accepted = [row for row in found if row.accepted]
    assert len(accepted) >= 0.9 * len(found) and all(0 <= row.score <= 1 for row in found)

    long = _text(draw, "bb", 200_000)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, " 12-34 !?"), (3, "k"), (4, long), (4, long)], "doc_id long, text string")
    rows = sorted(map(tuple, identify_languages(odd, model).collect()))
    assert rows[:3] == [(i, "und", 0.0, False) for i in range(3)]
    assert rows[3][1] in SYLLABLES and [row[1] for row in rows[4:]] == ["bb", "bb"]
    assert identify_languages(odd.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka to", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, train(docs)).first().lang_pred == "und"
    one = docs.na.fill("aa")
    assert identify_languages(one, train(one)).first().lang_pred == "aa"


def test_subwords_know_words_and_not_their_separators():
    assert sorted(subwords("Ab, cd")) == sorted(subwords("ab \n\n CD"))
    assert len(set(subwords("ab cd")) & set(subwords("ab"))) == 6
