import random

from starload.llm.decontaminate import BenchmarkIndex, benchmark_leaks


def runs(text):
    words = (text or "").lower().split()
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def prose(rnd, n):
    return " ".join(rnd.choice(["the", "of", "and", *(f"w{i}" for i in range(300))]) for _ in range(n))


def test_contained_items_are_found_and_no_others(spark):
    rnd = random.Random(4)
    items = [(i, prose(rnd, rnd.randrange(12, 50))) for i in range(60)] + [(90, None), (91, ""), (92, "one two")]
    rows = []
    for i in range(200):
        text = prose(rnd, rnd.randrange(0, 400)).split()
        if i % 3 == 0:
            item = items[i % 60][1].upper().split()
            if i % 2:
                item[rnd.randrange(len(item))] = "changed"
            at = rnd.randrange(len(text) + 1)
            text[at:at] = item
        rows.append((i, "  ".join(text), 1))
    rows += [(900, None, 1), (901, "", 1), (902, prose(rnd, 60_000) + " " + items[5][1], 1), (None, items[5][1], 1)]
    want = set()
    for i, text, _ in rows:
        held = set(runs(text))
        for item, own in items:
            if i is not None and (r := list(dict.fromkeys(runs(own)))):
                half = (len(r) + 1) // 2
                shares = [sum(x in held for x in part) / len(part) for part in (r, r[:half], r[half:])]
                if shares[0] >= 0.8 and min(shares) >= 0.5:
                    want.add((i, item))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = [(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()]
    assert len(want) > 40 and len(got) == len(set(got)) and set(got) == want
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_retrieval_equals_scoring_every_item():
    rnd = random.Random(8)
    index = BenchmarkIndex(list(range(120)), [prose(rnd, rnd.randrange(5, 30)) for _ in range(120)], 0.8)
    terms = list(index.postings)
    for _ in range(50):
        query = rnd.sample(terms, rnd.randrange(1, 200))
        total = dict.fromkeys(range(120), 0.0)
        for t in query:
            for item, part in zip(index.postings[t].items, index.postings[t].parts):
                total[item] += part
        assert {i for i, _ in index.retrieve(query)} == {i for i, s in total.items() if s >= 0.999999}
