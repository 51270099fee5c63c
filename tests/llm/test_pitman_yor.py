import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starload.llm.pitman_yor import language_model_scores, seat


def test_base_scores_are_exact_and_the_model_beats_them(spark):
    rnd = random.Random(7)
    follow = {w: [f"w{rnd.randrange(300)}" for _ in range(4)] for w in (f"w{i}" for i in range(300))}
    rows = []
    for i in range(600):
        word, text = f"w{rnd.randrange(300)}", []
        for _ in range(rnd.randrange(0, 120)):
            text.append(word if rnd.random() < 0.97 else f"new{rnd.randrange(10**6)}")
            word = rnd.choice(follow[word])
        rows.append((i, "  ".join(text).upper() if i % 2 else " ".join(text), "k"))
    rows += [(900, None, "k"), (901, "", None), (902, "w1 " * 100_000, "k")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    got = {r.doc_id: r for r in language_model_scores(df, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*(text or "").lower().split(), None] for i, text, _ in rows}
    counts = Counter(t for i, own in tokens.items() if i % 5 != 1 for t in own)
    total = sum(counts.values())
    assert set(got) == set(tokens)
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert abs(got[i].base_score - base) < 1e-6 * len(own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
    held = [i for i in tokens if i % 5 == 1 and i < 900]
    assert sum(got[i].score for i in held) > 0.9 * sum(got[i].base_score for i in held)
    assert all(r.score < 0 and r.perplexity > 1 for r in got.values())
    assert language_model_scores(df.limit(0), F.lit(True)).count() == 0


def test_tables_follow_the_seating_process():
    """Mean number of tables against seating every customer singly."""
    rng = np.random.default_rng(4)
    for customers, pull in ((3, 0.7), (20, 2.0), (400, 1.5)):
        fast = seat(np.full(3000, customers), np.full(3000, pull), 0.6, rng).mean()
        single = []
        for _ in range(1000):
            tables = 1
            for seated in range(1, customers):
                tables += rng.random() < pull / (pull + seated - 0.6 * tables)
            single.append(tables)
        assert abs(fast - np.mean(single)) < 0.05 * np.mean(single) + 0.05
