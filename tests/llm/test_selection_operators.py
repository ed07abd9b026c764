"""URL rules, near duplicates, toxicity, mixing and the filters built on them, on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.decontamination import drop_contaminated
from quarry.llm.mixing import mix, source_targets, with_copies
from quarry.llm.near_duplicates import aligned, connected, drop_near_duplicates, group_near_duplicates
from quarry.llm.toxicity import drop_toxic, score_toxicity
from quarry.llm.url_rules import judge_urls

SHAPE = "doc_id long, text string, source string, key string, row int, size string"


def docs_of(spark, texts, sources=("a",)):
    """Further columns have names that the operators use inside."""
    return spark.createDataFrame(
        [(i, t, sources[i % len(sources)], "k", i, None) for i, t in enumerate(texts)], SHAPE).repartition(3)


def plain_verdict(url, rules):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = next((rest[:i] for i, c in enumerate(rest) if c in "/?#"), rest)
    path = rest[len(host):]
    path = next((path[:i] for i, c in enumerate(path) if c in "?#"), path)
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" * ("/" in r) + p)]
    best = max(fits, key=lambda r: (r.partition("/")[0].count("."), len(r)), default=None)
    return host, path, best, rules.get(best, "allow")


def test_url_verdicts_are_those_of_trying_every_rule(spark):
    rules = queries.URL_RULES | {"example.com/en/deep": "block", "org": "block", "b.org/x": "allow"}
    pick, urls = random.Random(1), [None, "", "no scheme", "http://", "a://B.ORG", "x://example.com?/en/", "://org/x//"]
    for _ in range(500):
        host = ".".join(pick.choice(["www", "Example", "example", "com", "net", "b", "org", ""])
                        for _ in range(pick.randrange(1, 5)))
        urls.append(f"http://{host}" + pick.choice(["", "/", "/en", "/en/", "/en/deeper", "/es/1", "/x", "?q=/en/", "#a"]))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, rules).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(urls[r.page_id], rules), urls[r.page_id]


def near_copies(pick, n_texts=30):
    """(texts, group of each): originals, exact copies and copies with a few words changed."""
    texts, groups = [], []
    for g in range(n_texts):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.randrange(60, 400))]
        for copy in range(pick.randrange(1, 6)):
            changed = list(words)
            for _ in range(len(words) // 60 if copy > 1 else 0):
                changed[pick.randrange(len(words))] = f"new{pick.randrange(5000)}"
            texts.append(" ".join(changed))
            groups.append(g)
    return texts, groups


def test_near_copies_are_grouped_and_others_left_alone(spark):
    texts, groups = near_copies(random.Random(4))
    got = {r.doc_id: r for r in group_near_duplicates(docs_of(spark, texts)).collect()}
    first = {}
    for i, g in enumerate(groups):
        assert got[i].group_id == first.setdefault(g, i)
        assert got[i].kept == (first[g] == i)
    assert drop_near_duplicates(docs_of(spark, texts)).count() == len(first)


def test_near_copies_on_one_template_are_told_from_the_rest(spark):
    # All share 88% of their text. Only the two of a pair share more, from 82% to 89% similarity.
    pick, texts = random.Random(8), []
    template = [f"t{i}" for i in range(220)]
    for pair in range(200):
        same = [f"s{pair}x{i}" for i in range(6 + pair % 6 * 2)]
        for _ in range(2):
            own = [f"own{pick.randrange(10**9)}" for _ in range(30 - len(same))]
            texts.append(" ".join(template + same + own))
    got = {r.doc_id: r.group_id for r in group_near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_blank_short_and_null_texts_are_grouped_by_equality(spark):
    texts = [None, None, "", "", "!!", "??", "one two", "One, two", "one", "the " * 3000, "the " * 3000, "a b c d e f"]
    got = {r.doc_id: r.group_id for r in group_near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 9, 11: 11}
    assert group_near_duplicates(docs_of(spark, ["x"]).limit(0)).count() == 0


def test_alignment_respects_order():
    a = np.arange(100, dtype=np.uint64)
    assert aligned(a, a, 0.8) == 1.0
    assert aligned(a, a[::-1].copy(), 0.8) == 0.0
    assert aligned(a, np.concatenate([a[10:], a[:10]]), 0.8) == pytest.approx(90 / 110)
    assert aligned(a, a[:70], 0.8) == 0.0
    assert aligned(a[:35], a[:28], 0.8) == 0.8


def test_connected_keys_share_the_smallest(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(50, 40), (40, 60), (7, 1)]
    got = dict(connected(spark.createDataFrame(links, "hub long, key long")).collect())
    assert got == {i: 1 for i in range(2, 21)} | {50: 40, 60: 40}


def test_held_out_toxic_texts_are_found_and_clean_ones_left(spark):
    # Made up for the test: nonsense words, and "grobnik" forms that stand for insults.
    pick, texts = random.Random(6), []
    for i in range(1500):
        words = [f"{pick.choice('aeiou')}{pick.choice('lmnr')}{pick.randrange(300)}" for _ in range(40)]
        if i % 5 == 0:
            at = pick.randrange(39)
            words[at:at + 2] = ["you", "Grobnik" + pick.choice(["", "s", "ov", "ish,"])]
        texts.append(" ".join(words))
    docs = docs_of(spark, [*texts, None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).where("doc_id < 1500")
    for r in score_toxicity(docs, labels).collect():
        assert 0 <= r.score <= 1
        assert r.predicted == (r.doc_id % 5 == 0 and r.doc_id < 1500)
    mentions = docs_of(spark, ["Grobnik", "he said that the word Grobnik is not used by anybody"])
    unlabelled = docs.union(mentions.withColumn("doc_id", F.col("doc_id") + 5000))
    assert [r.predicted for r in score_toxicity(unlabelled, labels).where("doc_id >= 5000").collect()] == [0, 0]
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns and left.count() == 1202


def test_without_labels_nothing_is_toxic(spark):
    docs = docs_of(spark, ["a b c", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_toxicity(docs, labels).collect()] == [0, 0]


def test_targets_are_reshared_until_none_is_above_its_cap(spark):
    sizes = {"a": 100, "b": 5000, "c": 10, "d": 0, "e": 900, None: 700}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weights = dict(zip(sizes, [5, 2, 1, 5, 2, 1]))
    total, want = 1.5 * sum(sizes.values()), {}
    while True:  # share by weight, cut at the caps, share the rest again
        open_ = {s: w for s, w in weights.items() if s not in want}
        left = total - sum(want.values())
        shares = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        above = {s: 2.0 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]}
        want |= above or shares
        if not above:
            break
    assert {r.source: r.target for r in rows} == pytest.approx(want)


def test_the_mix_comes_near_its_targets_and_is_the_same_again(spark):
    pick = random.Random(8)
    docs = docs_of(spark, ["w " * pick.randrange(200) for _ in range(3000)] + [None], ["a", "a", "a", "b", None])
    size = F.regexp_count("text", F.lit(r"\S+"))
    rows = with_copies(docs, size).collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.doc.source] += r.copies * r.size
        targets[r.doc.source] = r.target
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.02 * target + 200
    again = with_copies(docs.repartition(11), size)
    assert {(r.doc.doc_id, r.copies) for r in again.collect()} == {(r.doc.doc_id, r.copies) for r in rows}
    mixed = Counter(r.doc_id for r in mix(docs).collect())
    assert mixed == Counter({r.doc.doc_id: r.copies for r in rows if r.copies})


def test_contaminated_documents_go_with_all_their_columns(spark):
    docs = docs_of(spark, ["a b c d e", "x a b c", None, "b c"])
    items = spark.createDataFrame([("i", "A, b; c")], "item_id string, text string")
    left = drop_contaminated(docs, items, 3)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3]
