import math
import random
import re
from collections import Counter

import numpy as np

from starload.llm.quality import distances, judge_quality, learn_references

# Made-up languages: common words, and letters for the rest.
LANGUAGES = {"aa": (["the", "of", "and", "to", "in"], "bcdefgh"), "bb": (["le", "et", "des", "à", "où"], "lmnoépq")}


def prose(rnd, lang, size):
    common, letters = LANGUAGES[lang]
    words = [rnd.choice(common) if rnd.random() < 0.5 else "".join(rnd.choice(letters) for _ in range(rnd.randrange(3, 9)))
             for _ in range(size)]
    return " ".join(w + ("." if rnd.random() < 0.1 else "") for w in words)


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def test_measures_and_verdicts(spark):
    rnd = random.Random(4)
    good = [(prose(rnd, lang, rnd.randrange(120, 400)), lang) for lang in ["aa", "bb"] * 60]
    # Made-up junk: symbols after every word, and lists without common words.
    junk = [("%%% ".join(prose(rnd, "aa", 200).split()), "aa"),
            (" | ".join("".join(rnd.choice("bcdefgh") for _ in range(6)) for _ in range(200)), "aa")]
    odd = [(None, "aa"), ("", None), ("one two", "bb"), ("A b\nA b\n \n \nA b\r\n" * 30, "aa"), ("É é x\n" * 60, None),
           ("".join(rnd.choice("ab \n#é🎉") for _ in range(5000)), "bb")]
    rows = [(i, text, lang, i) for i, (text, lang) in enumerate(good + junk + odd)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words int").repartition(6)
    references = learn_references(df)
    assert set(references.languages) >= {"aa", "bb"} and {"the", "où"} <= set(references.common)
    got = {r.doc_id: r for r in judge_quality(df, references).collect()}
    assert len(got) == len(rows)
    for i, text, _, _ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), i
    assert all(got[i].kept for i in range(len(good)))
    assert not any(got[i].kept for i in range(len(good), len(good) + len(junk)))
    assert not any(r.kept and r.base_failed for r in got.values())


def test_distance_is_that_of_jensen_and_shannon():
    def divergence(p, q):
        return sum(a * math.log2(a / b) for a, b in zip(p, q) if a)

    rnd = np.random.default_rng(5)
    p, q = rnd.dirichlet(np.ones(6), 5), rnd.dirichlet(np.ones(6), 3)
    p[0, 0] = 0
    p[0] /= p[0].sum()
    found = distances(p, q)
    for i, a in enumerate(p):
        for j, b in enumerate(q):
            middle = (a + b) / 2
            assert math.isclose(found[i, j] ** 2, (divergence(a, middle) + divergence(b, middle)) / 2, abs_tol=1e-12)


def test_without_references_only_the_base_rules_count(spark):
    df = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)), None), (2, None, None)], "doc_id bigint, text string, lang string")
    empty = learn_references(df.limit(0))
    assert empty.languages == []
    assert {r.doc_id: r.kept for r in judge_quality(df, empty).collect()} == {1: True, 2: False}
    assert judge_quality(df.limit(0), empty).count() == 0
