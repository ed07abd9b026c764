"""Periodic runs, filter audits and language models against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.filter_audit import audit_filters
from quarry.llm.language_model import ORDER, byte_runs, predict, score_texts, text_bytes
from quarry.llm.periodic_runs import find_periodic_runs, periodic_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, lang string"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q))
                          for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_runs_equal_the_plain_search():
    pick = random.Random(3)
    for _ in range(400):
        n, kinds = pick.randrange(90), pick.choice([1, 2, 3, 6])
        words = [pick.randrange(kinds) for _ in range(n)]
        if n and pick.random() < 0.7:
            start = pick.randrange(n)
            period = 1 + (n - start) // pick.randrange(3, 9)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        assert [tuple(r) for r in periodic_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_runs_of_odd_rows(spark):
    said = "well I never " * 5 + "said so"
    rows = [(1, None, "a", "x"), (2, "", "a", "x"), (3, said, None, "x"), (3, said, None, "x"),
            (None, "no " * 7, "b", None), (4, "no " * 5, "b", None), (5, "a b " * 40_000, "b", None)]
    found = find_periodic_runs(spark.createDataFrame(rows, DOCS))
    by_key = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert [tuple(r) for r in by_key[3].runs] == [(0, 15, 3)]
    assert by_key[3].collapsed == "well I never said so"
    assert [tuple(r) for r in by_key[None].runs] == [(0, 7, 1)] and by_key[None].collapsed == "no"
    assert by_key[1].runs == by_key[2].runs == by_key[4].runs == []
    assert [tuple(r) for r in by_key[5].runs] == [(0, 80_000, 2)]
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    assert digests[3][1:6] == (1, 0, 15, 3, 5000)
    assert digests[3].runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert digests[1][1:6] == (0, None, None, None, None)
    assert digests[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert find_periodic_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_longest_run_breaks_ties_by_start(spark):
    text = "a b a b a b a b x c c c c c c c c"
    row = run_digests(find_periodic_runs(spark.createDataFrame([(1, text, "", "")], DOCS))).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 8, 2)


def plain_audit(docs: list, labels: dict) -> dict:
    first, fails = {}, {}
    for key, text, _ in sorted(docs):
        text = text or ""
        words = WORD.findall(text)
        fails[key] = "".join(name for name, failed in (
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
            ("D", re.search(r"[#$%&*|]", text)), ("E", text in first)) if failed)
        first.setdefault(text, key)
    out, shapley = {}, Counter()
    for part in {source or "" for *_, source in docs}:
        mine = [key for key, _, source in docs if (source or "") == part]
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order):
                gone = {k for k in left if name in fails[k]}
                redundant = sum(name in fails[k] for k in set(mine) - left)
                left -= gone
                shapley[part, name] += len(gone)
                out[part, "".join(order), step + 1] = [
                    len(left), len(gone), redundant, sum(fails[k] == name for k in mine),
                    sum(labels.get(k, (0, 0))[0] == 1 for k in gone),
                    sum(labels.get(k, (0, 0))[1] == 1 for k in gone)]
    return {key: [*counts, shapley[key[0], key[1][key[2] - 1]]] for key, counts in out.items()}


def test_audit_equals_filtering_in_every_order(spark):
    pick = random.Random(5)
    texts = [None, "", "A", "short # text", " ".join(f"w{i}" for i in range(60)),
             "same words " * 30, "LOUD " * 60, " ".join(f"w{i} |" for i in range(60))]
    docs = [(i, pick.choice(texts), pick.choice(["a", "b", None])) for i in range(60)]
    labels = {i: (pick.randrange(2), pick.randrange(2)) for i in range(0, 60, 2)}
    table = spark.createDataFrame([(*d, "en") for d in docs], DOCS)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = audit_filters(table, marks).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == plain_audit(docs, labels)
    assert len(rows) == 3 * 120 * 5
    assert audit_filters(table.limit(0), marks).count() == 0
    assert {r.good_lost for r in audit_filters(table, marks.limit(0)).collect()} == {0}


def plain_prediction(seen: Counter, context: bytes, byte: int) -> float:
    """Escapes from the longest context to shorter ones, without bytes already ruled out."""
    p, ruled_out = 1.0, set()
    for order in range(ORDER, -1, -1):
        ending = context[len(context) - order:]
        counts = {b: n for (c, b), n in seen.items() if c == ending and b not in ruled_out}
        if not counts:
            continue
        total = sum(counts.values()) + len(counts)
        if byte in counts:
            return p * counts[byte] / total
        p *= len(counts) / total
        ruled_out |= set(counts)
    return p / (256 - len(ruled_out))


def test_scores_equal_the_plain_model(spark):
    learned = ["the cat sat on the mat", "The hat\tsat", "a cat", "", "the cat sat on the mat"]
    asked = ["the bat sat", "Éa", None, "zz top", "the cat sat on the mat"]
    rows = [(i, t, "x", "yes") for i, t in enumerate(learned)] + [
        (i + 100, t, None, None) for i, t in enumerate(asked)]
    scored = {r.doc_id: r for r in score_texts(
        spark.createDataFrame(rows, DOCS), F.col("lang") == "yes").collect()}

    def plain(text):
        return " ".join(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    seen, tokens = Counter(), Counter()
    for text in map(plain, learned):
        tokens.update([*text.split(), None])
        data = b"\xff" * ORDER + text.encode() + b"\xff"
        for at in range(ORDER, len(data)):
            seen.update((data[at - k:at], data[at]) for k in range(ORDER + 1))
    n, v = tokens.total(), len(tokens)
    for key, text, *_ in rows:
        text, row = plain(text), scored[key]
        data = b"\xff" * ORDER + text.encode() + b"\xff"
        expected = sum(math.log10(plain_prediction(seen, data[at - ORDER:at], data[at]))
                       for at in range(ORDER, len(data)))
        assert row.score == pytest.approx(expected, rel=1e-5), text
        own = [*text.split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in tokens for t in own), n)
        assert row.base_score == pytest.approx(
            sum(math.log10((tokens[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own))


def test_probabilities_of_a_context_sum_to_one():
    texts = pa.array(["abracadabra", "abrupt cadence", "a cab"])
    runs, _ = byte_runs(*text_bytes(texts))
    pairs = np.bincount(runs & 0xFFFF, minlength=1 << 16)
    for context in (b"adabr", b"xyabr", b"zzzzr"):
        start = int.from_bytes(context) << 8
        branch = (runs >> 8 & 0xFFFF) == (start >> 8 & 0xFFFF)
        known, counts = np.unique(runs[branch], return_counts=True)
        asked = np.setdiff1d(start + np.arange(256), known)
        every = np.append(known, asked)
        p = 10 ** predict(every, np.append(counts, np.zeros(len(asked), int)), pairs)
        assert p[every >> 8 == start >> 8].sum() == pytest.approx(1)


def test_models_of_odd_tables(spark):
    table = spark.createDataFrame([(1, "abc", "", ""), (1, "abc", "", ""), (None, None, None, None)], DOCS)
    rows = score_texts(table, F.lit(False)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 2, 2] and {r.train_tokens for r in rows} == {0}
    assert min(r.score for r in rows) == pytest.approx(4 * math.log10(1 / 256))
    assert score_texts(table.limit(0), F.lit(True)).count() == 0
