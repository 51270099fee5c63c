import random

from pyspark.sql import functions as F

from starload.llm.language import identify_language, train_on

SOUNDS = {"aa": "bakolimu", "bb": "strenchpf", "cc": "éàoiuxvl", "dd": "жщыюдвот"}


def text(rnd, lang, words):
    return " ".join("".join(rnd.choice(SOUNDS[lang]) for _ in range(rnd.randrange(2, 9))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    rnd = random.Random(2)
    rows = [(i, text(rnd, lang, rnd.randrange(3, 120)), lang) for i, lang in enumerate(list(SOUNDS) * 100)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = train_on(df.where("doc_id < 300"))
    held = identify_language(df.where("doc_id >= 300"), model)
    assert held.where("lang_pred = lang and not rejected").count() >= 97
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, text(rnd, "bb", 400_000)), (5, "жщ")]
    odd_df = spark.createDataFrame([(i, t, "x", 7) for i, t in odd], "doc_id bigint, text string, lang_pred string, score int")
    got = {r.doc_id: r for r in identify_language(odd_df, model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "bb", "dd"]
    assert [got[i].rejected for i in range(1, 5)] == [True, True, True, False]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_language(df.limit(0), model).count() == 0


def test_no_labelled_rows(spark):
    df = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string").withColumn("lang", F.lit(None).cast("string"))
    got = identify_language(df, train_on(df)).first()
    assert (got.lang_pred, got.rejected) == ("und", True)
