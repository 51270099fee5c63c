import hashlib
import random

from starload.llm.fingerprints import edited_fingerprints, fingerprints, likeness


def test_every_row_follows_its_order(spark):
    rnd = random.Random(6)
    rows = [(i * 13 % 997, "".join(rnd.choice("abé🎉 \n") for _ in range(rnd.randrange(0, 300))), "x") for i in range(300)]
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "long " * 60_000, "x"), (-5, "same", "x"), (2003, "same", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, part string").repartition(7)
    got = {r.doc_id: r for r in edited_fingerprints(df).collect()}
    ordered = sorted((i, t or "") for i, t, _ in rows)
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint, got[i].edited_fingerprint) == tuple(fingerprints([text, edited]))
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    assert got[-5].fingerprint == got[2003].fingerprint
    assert edited_fingerprints(df.limit(0)).count() == 0
    alone = edited_fingerprints(df.where("doc_id = -5")).first()
    assert alone.edited_sha256 == hashlib.sha256(b"sasa").hexdigest() and alone.near_next == 1


def test_likeness_is_the_agreement_from_both_ends():
    rnd = random.Random(1)
    for _ in range(300):
        a = "".join(rnd.choice("abcd") for _ in range(rnd.randrange(1, 400)))
        cut = rnd.randrange(len(a) + 1)
        b = a[:cut] + "".join(rnd.choice("xyz") for _ in range(rnd.randrange(0, 60)))
        if len(b) == len(a) and rnd.random() < 0.5:
            b = b[:-1] + a[-1]
        step = 1 << max(0, -(-max(len(a), len(b)) // 32) - 1).bit_length()
        near = likeness(*fingerprints([a, b]))
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert near == likeness(*fingerprints([b, a]))
        assert abs(near - same / max(len(a), len(b))) <= 2 * step / max(len(a), len(b)) or len(a) == len(b)
    assert likeness(*fingerprints(["", ""])) == 1 and likeness(*fingerprints(["", "a"])) == 0
    assert likeness(*fingerprints(["aXb" * 100, "aXb" * 50 + "?" + "Xb" + "aXb" * 49])) > 0.9
