import random
import re
from collections import Counter

from starload.llm.collocations import collocations, phrase_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows, longest):
    """Phrase counts by looking at every place of every text."""
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[i:i + size])] += 1
    return counts


def ranked(rows, least, percent, top, longest=3):
    counts = counted(rows, longest)
    phrases = {k: a for k, a in counts.items() if " " in k[1] and a >= least}
    found = {}
    for (lang, phrase), a in phrases.items():
        words = phrase.split(" ")
        if any(other == lang and 100 * b >= percent * a and longer != phrase and f" {phrase} " in f" {longer} "
               for (other, longer), b in phrases.items()):
            continue
        cuts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, phrase.encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, counts[lang, ""], -score)
            for lang, best in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)}


def test_counts_and_ranks_equal_those_of_every_place(spark):
    rnd = random.Random(3)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "Éa", "x y", "a-b"] + [f"w{i}" for i in range(40)]
    passage = " ".join(rnd.choice(vocabulary) for _ in range(120))
    rows = [(rnd.choice(["en", "de", None]), "".join(
        rnd.choice(vocabulary) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", " ; "]) for _ in range(rnd.randrange(0, 90))))
        for _ in range(150)]
    rows += [("en", passage), ("en", passage), ("de", passage + " end")] * 4
    rows += [("en", None), (None, ""), ("fr", " \n."), ("en", "new york city " * 4000)]
    df = spark.createDataFrame([(i, lang, text, "x") for i, (lang, text) in enumerate(rows)],
                               "doc_id bigint, lang string, text string, phrase string").repartition(5)
    got = {(r.lang, r.phrase): r.times for r in phrase_counts(df, least=1).collect()}
    assert got == {k: n for k, n in counted(rows, 3).items() if n}
    for least, percent, top in [(3, 50, 2000), (2, 80, 15)]:
        result = collocations(df, least=least, covered_percent=percent, top=top)
        assert {tuple(r) for r in result.collect()} == ranked(rows, least, percent, top)
    four = collocations(df, longest=4, least=3, top=50)
    assert {tuple(r) for r in four.collect()} == ranked(rows, 3, 50, 50, longest=4)


def test_texts_without_phrases_give_no_rows(spark):
    df = spark.createDataFrame([(1, "en", "alone"), (2, None, None)], "doc_id bigint, lang string, text string")
    assert collocations(df, least=1).count() == 0
    assert collocations(df.limit(0)).count() == 0
