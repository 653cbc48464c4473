import os

from tokenizers import Tokenizer

from conveyance.llm.token_counts import count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library_on_whole_texts(spark, scratch):
    texts = [None, "", " \n\t ", "It's a test, isn't it?", "été ́x", "a<|endoftext|>b <|startoftext|>", "A b c\x85d\x1ce",
             "日本語 テキスト", "don 't do 's 1234 \U0001f600\U0001f600", "x" * 30_000, "word " * 50_000, "ΑΣ ΑΣ. İ ǅ", "a\x00b",
             "same  words", "same\nwords", "SAME words"]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, "no id", "x", 1)],
                                 "doc_id long, text string, digest string, n_tokens int")
    library = Tokenizer.from_file(PATH)
    rows = count_tokens(docs, PATH, cache=f"{scratch}/cache", most_tokens=100).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False))
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (n, len(text.encode()), n > 100), text[:40]


def test_cache_is_read_and_only_gets_new_texts(spark, scratch):
    def docs(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    cache = f"{scratch}/cache"
    count_tokens(docs("one two", "one  two", "three"), PATH, cache).collect()
    assert spark.read.parquet(cache).count() == 2
    rows = count_tokens(docs("three", "four", "four"), PATH, cache).collect()
    assert len(rows) == 3 and spark.read.parquet(cache).count() == 3
    assert count_tokens(docs("x").limit(0), PATH, cache).count() == 0


def test_ids_may_repeat_or_be_missing(spark):
    texts = ["one", "one two", "one two three", "one two three four"]
    docs = spark.createDataFrame([(7, texts[0]), (7, texts[1]), (7, texts[1]), (None, texts[2]), (None, texts[3])], "doc_id long, text string")
    rows = count_tokens(docs, PATH).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in rows) == [
        (0, 13, 3), (0, 18, 4), (7, 3, 1), (7, 7, 2), (7, 7, 2)]
