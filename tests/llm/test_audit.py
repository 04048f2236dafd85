"""The filter audit against running every filter in every order."""

import random
import re
from fractions import Fraction
from itertools import combinations, permutations
from math import factorial

from fragledger.llm import audit


def test_shapley_rows_equal_the_average_over_orders():
    rng = random.Random(3)
    for n in (1, 2, 4, 5):
        value = [0] + [rng.randrange(100) for _ in range((1 << n) - 1)]
        for i, row in enumerate(audit.shapley_rows(n)):
            total = 0
            for size in range(n):
                for s in combinations([j for j in range(n) if j != i], size):
                    mask = sum(1 << j for j in s)
                    total += factorial(size) * factorial(n - size - 1) * (value[mask | 1 << i] - value[mask])
            assert sum(Fraction(f) * v for f, v in zip(row, value)) == total


def failed(rows, i):
    doc_id, text, _ = rows[i]
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    out = set()
    if len(words) < 200:
        out.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        out.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
        out.add("C")
    if re.search(r"[#$%&*|]", text):
        out.add("D")
    if doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in rows):
        out.add("E")
    return out


def test_every_order_and_step_equals_running_the_filters(spark):
    rng = random.Random(5)
    make = lambda n, kinds: " ".join(f"wörd{rng.randrange(kinds)}" for _ in range(n))
    texts = [None, "", "A", "a # b", "É" * 99 + "A", "x" * 300_000, make(199, 900), make(200, 900), make(200, 60),
             make(300, 40) + " |", "AB " * 250, make(250, 10**6) + " ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGH"]
    rows = [(i, texts[rng.randrange(len(texts))], rng.choice(["a", "b", "", None])) for i in range(60)]
    rows += [(3, rows[3][1], "a"), (None, "A", "b"), (None, None, None)]
    labels = [(i, rng.randrange(2), rng.choice([0, 1, None])) for i in range(0, 60, 2)] + [(4, 1, 1), (None, 1, 1)]
    documents = spark.createDataFrame([(*r, "extra") for r in rows],
                                      "doc_id long, text string, source string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit.filter_audit(
        audit.document_failures(documents, marks)).collect()}
    fails = [failed(rows, i) for i in range(len(rows))]
    good, toxic = ({d for d, *m in labels if d is not None and m[k] == 1} for k in (0, 1))
    parts = {r[2] or "" for r in rows}
    assert len(found) == 600 * len(parts)
    for part in parts:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        removed = dict.fromkeys("ABCDE", 0)
        want = {}
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                removed[f] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in fails[i] for i in own) - len(gone),
                    sum(fails[i] == {f} for i in own), sum(rows[i][0] in good for i in gone),
                    sum(rows[i][0] in toxic for i in gone))
        for key, counts in want.items():
            assert found[key] == (*counts, removed[key[1][key[2] - 1]])


def test_without_documents_there_is_no_part(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.filter_audit(audit.document_failures(documents, labels)).count() == 0
