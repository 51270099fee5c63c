import random

import numpy as np
from pyspark.sql import functions as F

from starload.llm import toxicity
from starload.llm.toxicity import score_toxicity, train_on


def prose(rnd, n, bad):
    """Made-up words; those of bad texts include some that start with 'grum' or 'zok'."""
    words = ["".join(rnd.choice("bakolimenu") for _ in range(rnd.randrange(2, 7))) for _ in range(n)]
    for _ in range(max(1, n // 25) if bad else 0):
        words[rnd.randrange(n)] = rnd.choice(["grum", "zok"]) + "".join(rnd.choice("aeiou") for _ in range(2))
    return " ".join(words)


def test_held_out_texts_and_odd_rows(spark):
    rnd = random.Random(5)
    rows = [(i, prose(rnd, rnd.randrange(20, 150), i % 4 == 0), int(i % 4 == 0)) for i in range(1600)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train_on(df.where("doc_id < 1300").select("doc_id", "text"), df.select("doc_id", "toxic", F.lit("k").alias("text")))
    held = score_toxicity(df.where("doc_id >= 1300"), model)
    assert held.where("(score >= 0.5) = (toxic = 1)").count() >= 285
    odd = [(1, None), (2, ""), (3, " \n"), (4, "ba " * 200_000 + "grumae zokea grumou"), (5, "ba"), (6, "ba " * 300)]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(
        [(i, t, "x") for i, t in odd], "doc_id bigint, text string, score string"), model).collect()}
    assert got[1] == got[2] == got[3] == 0 and got[4] > 0.5 > got[6] and all(0 <= s <= 1 for s in got.values())
    assert score_toxicity(df.limit(0), model).count() == 0


def test_without_both_labels(spark):
    df = spark.createDataFrame([(1, "some text", 0), (2, "more", None)], "doc_id bigint, text string, toxic int")
    assert score_toxicity(df, train_on(df, df)).where("score >= 0.5").count() == 0


def test_slopes_equal_differences_of_the_loss():
    rng = np.random.default_rng(0)
    units = toxicity.UNITS
    model = toxicity.ToxicityModel(*(rng.normal(0, 0.5, s).astype(np.float32) for s in (
        (2, 2), (2, 2), (2, 2), (2, units, 3 * units), 2 * units, 2 * units + 1)), 0.0)
    inputs = rng.normal(0, 1, (7, 6 * units)).astype(np.float32)
    windows, labels = rng.integers(0, 6, (5, toxicity.WINDOW)), np.array([0, 1, 1, 0, 1], dtype=np.float32)

    def loss():
        return np.log1p(np.exp(-(2 * labels - 1) * toxicity._logits(model, inputs, windows).astype(np.float64))).mean()

    slopes = toxicity._gradients(model, inputs, windows, labels)[1:]
    for values, slope in zip((model.recurrent, model.attention, model.output), slopes):
        for at in [tuple(rng.integers(0, n) for n in values.shape) for _ in range(5)]:
            kept = values[at]
            values[at] = kept + 1e-2
            up = loss()
            values[at] = kept - 1e-2
            down = loss()
            values[at] = kept
            assert abs((up - down) / 2e-2 - slope[at]) < 2e-3
