"""The whole-table jobs on small made-up tables, every column against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from fragledger.llm import jobs, tokens

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACED = "[^\x20\x09-\x0D]+"
PASSAGE = "one two three four five six seven eight nine ten eleven"
TEXTS = [None, "", "...", "a", f"Before {PASSAGE.upper()} after", "CC-BY  and all rights reserved, CC by",
         "under the General\nPublic License", "é ünï 漢字 #$| x", "same line\nsame line\n\nsame line", "w " * 80,
         " ".join(f"word{i}" for i in range(70)), "tab\tand\x0bvertical  's ’s 12 345"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ["en", "fr"][i % 2], "s", len(t or ""), 0.5) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double") \
        .write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(7, PASSAGE), (10, "ünï 漢字"), (3, None)], "item_id long, text string") \
        .write.parquet(f"{root}/benchmark.parquet")
    pages = ["<p>" + "x" * 200, None, "short", "<p>" + "x" * 200, "short", "é" * 60, "é" * 60]
    spark.createDataFrame([(i + 5, f"http://a.example/{i}", h) for i, h in enumerate(pages)],
                          "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repetition_rules(spark, folder):
    found = by_id(jobs.repetition_rules(spark, folder))
    for i, text in enumerate(TEXTS):
        words, lines = re.findall(SPACED, text or ""), [x for x in (text or "").split("\n") if re.search(SPACED, x)]
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(found[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        len(lines) - len(set(lines)), len(repeated), failed)
        assert found[i]["kept"] == (not failed)


def test_benchmark_overlap(spark, folder):
    found = by_id(jobs.benchmark_overlap(spark, folder))
    for i, text in enumerate(TEXTS):
        hit = {4: (11, ["7"]), 7: (2, ["10"])}.get(i, (0, []))
        assert tuple(found[i]) == (i, len(re.findall(WORD, lowered(text))), hit[0], len(hit[1]), sha(",".join(hit[1])), hit[0] > 0)


def test_license_labels(spark, folder):
    found = by_id(jobs.license_labels(spark, folder))
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for i, text in enumerate(TEXTS):
        words = re.findall(WORD, lowered(text))
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if tuple(words[k:k + len(p)]) == p]
        at = [k for k, _ in places]
        r = found[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert {x for _, x in places} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_byte_bpe_tokens(spark, folder):
    ranks = tokens.read_ranks(jobs.byte_bpe_file())
    known = tiktoken.Encoding("test", pat_str=tokens.SPLIT, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(ranks)})
    found = by_id(jobs.byte_bpe_tokens(spark, folder))
    for i, text in enumerate(TEXTS):
        ids = known.encode_ordinary(text or "")
        assert tuple(found[i]) == (i, len(ids), sha(" ".join(map(str, ids))), sha(text or ""))


def test_models_hold_out_a_fifth(spark, folder):
    quality, languages = by_id(jobs.document_quality(spark, folder)), by_id(jobs.document_languages(spark, folder))
    for i, text in enumerate(TEXTS):
        assert quality[i]["held_out"] == languages[i]["held_out"] == held_out(i)
        assert quality[i]["predicted"] == int(quality[i]["score"] >= 0.3) and 0 <= quality[i]["score"] <= 1
        lettered = any(c.isalpha() for c in text or "")
        assert languages[i]["lang_pred"] in (("en", "fr") if lettered else ("und",)) and 0 <= languages[i]["score"] <= 1


def test_archived_pages(spark, folder):
    found = {r["page_id"]: r for r in jobs.archived_pages(spark, folder).collect()}
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()
    bodies = {r["page_id"]: (r["html"] or "").encode() for r in pages}
    for i, body in bodies.items():
        first = min(k for k, other in bodies.items() if other == body)
        again = len(body) >= 100 and first != i
        assert tuple(found[i])[:5] == (i, len(body), sha(body), "revisit" if again else "response", first if again else None)


def test_chat_digests(spark):
    # Made-up turns whose texts hold another chat format's control strings.
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"),
             (2, 0, "user", None), (2, 1, "assistant", "é\n<|x|>"), (2, 2, "assistant", "")]
    found = {r["conv_id"]: r for r in jobs.chat_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2):
        own = sorted(t for t in turns if t[0] == conv)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        r = found[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), sha("".join(f"{t[2]}\n{t[3] or ''}\n" for t in own)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), sha(loss)) and r["formatted_chars"] > len(loss)
