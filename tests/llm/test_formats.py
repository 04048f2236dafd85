"""Archives, URL rules, tokens and chat texts: what is written must read back exactly."""

import base64
import os

import tiktoken
from pyspark.sql import functions as F

from fragledger.llm import archive, chat, tokens, urls

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_archived_pages_read_back_through_the_index(spark):
    big = "é" * 60
    pages = [(1, "http://a.com/x?q=1 2", big), (2, None, big), (3, "HTTP://A.com/x?q=1 2", "short"),
             (4, "no scheme", "short"), (5, "http://b.a.com/\r\nX: y", None), (6, "http://b.a.com/", ""),
             (6, "http://b.a.com/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("key", F.lit(0))
    written = archive.write_archive(table)
    rows = archive.lookup(written, table).collect()
    assert sorted((int(r["record_id"]), r["url"], r["record_type"], r["refers_to"]) for r in rows
                  if r["url"]) == sorted((i, url, "response", None) for i, url, _ in pages if url)
    found = {int(r["record_id"]): r for r in rows}
    assert (found[2]["record_type"], found[2]["refers_to"], found[2]["payload_bytes"]) == ("revisit", "1", 120)
    assert found[1]["payload"].decode() == big and found[5]["payload"] == b""
    one = archive.lookup(written, spark.createDataFrame([("http://a.com/x?q=1 2",), ("http://c.com",)], "url string"))
    assert {int(r["record_id"]) for r in one.collect()} == {1, 3}
    empty = archive.write_archive(table.limit(0))
    assert archive.lookup(empty, table).count() == 0


def test_directory_search_finds_keys_that_span_blocks():
    blocks = [["a", 0, 1], ["c", 1, 1], ["c", 2, 1], ["d", 3, 1]]
    assert list(archive.find(blocks, "c")) == [0, 1, 2]
    assert list(archive.find(blocks, "b")) == [0] and list(archive.find(blocks, "A")) == []


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("Bad.com", "/x", "block"), ("bad.com", "/x", "allow"),
                                   ("ok.bad.com", "/x", "allow"), ("", "/", "block"), ("net", None, "block")],
                                  "host string, path string, verdict string")
    pages = ["http://bad.com/xyz", "http://ok.bad.com/x", "http://notbad.com/x", "http://bad.com", None,
             "bad.com/x", "ftp://A.NET?x", "://", "http://bad.com/X"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string").withColumn("rule", F.lit(1))
    found = urls.judge(table, urls.build_rules(rules)).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found] == [
        ("bad.com/x", "block"), ("ok.bad.com/x", "allow"), ("com/", "allow"), (None, "allow"), (None, "allow"),
        (None, "allow"), ("net", "block"), (None, "allow"), ("com/", "allow")]


def test_colliding_digests_are_told_apart():
    import numpy as np
    import pyarrow as pa
    digests, rules = np.array([5, 5, 9], np.uint64), pa.array(["a", "b", "c"])
    assert urls.probe(digests, rules, np.array([5, 5, 9], np.uint64), ["b", "x", "c"]).tolist() == [1, -1, 2]


def test_token_ids_equal_tiktoken_and_decode_exactly(spark):
    texts = [None, "", " ", "Hello  world's\n\n 12345 naïve 日本語 🙂\x00", "a" * 5000, "<|endoftext|> <unk> ▁x"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    with open(VOCABULARY, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in tokens.decode(tokens.encode(table, VOCABULARY), VOCABULARY).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == plain.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_conversations_read_back_exactly(spark):
    # Made up: texts that imitate the format's own marks.
    turns = [(1, 2, "assistant", "<|end|>\\"), (1, 0, "user", "a<|turn|>b\n"), (1, 1, "user", None),
             (1, 3, "assistant", "<\\|x"), (2, None, None, "\\\\<|"), (2, 0, "assistant", ""),
             (3, 1, "user", "same"), (3, 1, "user", "same"), (None, 0, "user", "no key"),
             (4, 0, "a\n<\\nb<", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(table.withColumn("formatted", F.lit(1))).select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_trained(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()
    found = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["trained"]) for r in rows}
    assert found == {
        1: ([("user", "a<|turn|>b\n"), ("user", ""), ("assistant", "<|end|>\\"), ("assistant", "<\\|x")],
            ["<|end|>\\", "<\\|x"]),
        2: ([("", "\\\\<|"), ("assistant", "")], [""]),
        3: ([("user", "same"), ("user", "same")], []), None: ([("user", "no key")], []),
        4: ([("a\n<\\nb<", "x")], [])}
    assert next(r["formatted"] for r in rows if r["conv_id"] == 1).count(chat.START) == 2
