import random

import corpus_pipeline


def prose(rnd, n):
    return [rnd.choice(["the", "of", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600))]) for _ in range(n)]


def test_every_stage_takes_effect(spark, scratch_dir):
    rnd = random.Random(12)
    texts = {i: prose(rnd, rnd.randrange(80, 200)) for i in range(60)}
    texts[10] = list(texts[4])
    texts[11] = [*texts[4][:100], "changed", *texts[4][101:]]
    shared, item = prose(rnd, 70), prose(rnd, 30)
    for i in (20, 21):
        texts[i][40:40] = shared
    texts[30][10:10] = item
    rows = [(i, " ".join(t), "en", "k", 7) for i, t in texts.items()]
    rows += [(70, None, "en", None, None), (71, "123 456", None, "k", 7), (72, "", "en", "k", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(got) == set(range(60)) - {10, 11, 30}
    assert len(got[20].text.split()) == len(texts[20]) and len(got[21].text.split()) == len(texts[21]) - 70
    assert all(r.n_chars == len(r.text) and r.decoded and len(r.ids) > 0 for r in got.values())
