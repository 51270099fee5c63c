import os
import random

from tokenizers import Tokenizer

from starload.llm.bpe import WordBpe, encode_decode

TEXTS = [
    "Hello  World! été 123 ﬁ <|endoftext|> x<|startoftext|>y", "", None, " \t\n ", "a\xa0b c​d",
    "İstanbul ΑΣ ΑΣ. ẞ", "\x00\x01 it'S don'T 'll'", "é 日本語 🎉 é", "x" * 3000, "a\x1cb \x1f \x85c",
    "'s't're <|endoftext|", "ab" * 500 + " !?.,;'\"",
]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(texts):
    library = Tokenizer.from_file(path())
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(i, library.decode(i, skip_special_tokens=False)) for i in ids]


def test_equals_the_tokenizers_library(spark):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id int, text string, ids string")
    got = encode_decode(df, path()).orderBy("doc_id").collect()
    assert [(r.ids, r.decoded) for r in got] == expected(TEXTS)
    assert encode_decode(df.limit(0), path()).count() == 0


def test_random_strings_equal_the_tokenizers_library():
    rnd = random.Random(5)
    alphabet = "abcdeothnirs ABÉéßñ'’.,!-0129\n\t日ж" + "́"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(60))) for _ in range(3000)]
    with open(path(), encoding="utf-8") as f:
        coder = WordBpe(f.read())
    got = []
    for text in texts:
        data, decoded = coder.encode(text)
        got.append(([int.from_bytes(data[i:i + 4], "little") for i in range(0, len(data), 4)], decoded))
    assert got == expected(texts)
