"""Each operator against a plain version, on odd rows made up for the test and on given tables."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import queries
from quarry.llm.decontamination import find_benchmark
from quarry.llm.passages import remove_repeats
from quarry.llm.personal_data import BASE, find_personal_data, redact
from quarry.llm.quality_rules import judge_quality
from quarry.llm.token_counts import count_tokens
from quarry.llm.token_files import REMEMBERED, WordIds, pack, read_tokens, unpack, write_tokens
from quarry.llm.words import split_words
from tests.conftest import data_root
from tests.llm import plain

SHAPE = "doc_id long, text string, lang string, source string, key string, row int"


def odd_texts():
    """Made-up texts: null, blank, repeated, with odd white space, shared passages and long runs."""
    pick = random.Random(5)
    words = "the of and lorem ipsum Dolor sit, amet. x9 café ñandú don't <|endoftext|> 你好 a\x0bb".split(" ")
    passage = " ".join(pick.choice(words) for _ in range(30))
    texts = [None, "", " \n\t ", "one", passage, passage, passage.upper(), "the " * 300, "the " * 40,
             "a\x1cb\x85c d\xa0e  f \t\n g", " lead and trail ", "\n".join(["same line"] * 4 + ["", ""]),
             "x" * 5000, "<|endoftext|> mid <|startoftext|>end", "\U0001f600 " * 20 + passage[:60]]
    for _ in range(40):
        text = [pick.choice(words) for _ in range(pick.randrange(80))]
        if pick.random() < 0.5:
            text[pick.randrange(len(text) + 1):0] = passage.split(" ")[pick.randrange(8):]
        texts.append(pick.choice([" ", "  ", "\n"]).join(text))
    return texts


@pytest.fixture(scope="module")
def odd(spark):
    """Further columns have names that the operators use inside."""
    rows = [(i * 3 % 1000, t, [None, "en", "de", "xx"][i % 4], None, "k", i)
            for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SHAPE).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def pairs(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


@pytest.mark.parametrize("window", [3, 10, 50])
def test_repeats_are_those_of_the_plain_version(odd, window):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept, [tuple(s) for s in r.repeats])
           for r in remove_repeats(odd, window).collect()}
    assert got == plain.repeats(pairs(odd), window)


def test_rows_of_one_document_keep_what_only_one_of_them_repeats(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "e f g h"), (3, "x a b c y e f g h"), (None, "a b c d")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert sorted((r.doc_id or 0, r.kept, [tuple(s) for s in r.repeats]) for r in got) == [
        (0, "a b c d", []), (1, "a b c d", []), (2, "", [(0, 4, 1)]), (2, "e f g h", []),
        (3, "x y", [(1, 4, 1), (5, 9, 2)])]


def test_benchmark_hits_are_those_of_the_plain_version(spark, odd):
    items = [(7, "Lorem ipsum DOLOR sit amet x9 café"), (10, "the"), (11, None), (12, " ... "),
             (13, "don't"), (2, odd_texts()[4]), (2, "x9"), (None, "ipsum")]
    got = find_benchmark(odd, spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    want = plain.leaks(pairs(odd), items, 4)
    for r in got:
        n, hit, found = want[r.doc_id]
        assert (r.n_words, r.n_hit, r["items"]) == (n, len(hit), [x for x in found if x != "None"])
        assert [i for a, b in zip(r.starts, r.ends) for i in range(a, b)] == hit
        assert sorted(map(tuple, r.matches), key=repr) == plain.longest_matches(dict(pairs(odd))[r.doc_id], items, 4)


def test_quality_counts_are_those_of_the_plain_version(odd):
    texts = dict(pairs(odd))
    for r in judge_quality(odd).collect():
        want = plain.base_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_quality_distances_are_those_of_the_plain_version(spark):
    docs = queries.table(spark, data_root("sf0.001"), "documents").select(
        "doc_id", "text", F.expr("IF(doc_id % 9 = 0, NULL, IF(doc_id % 10 = 0, 'xx', lang))").alias("lang"))
    want = plain.quality([tuple(r) for r in docs.collect()])
    for r in judge_quality(docs).collect():
        class_distance, word_distance, kept = want[r.doc_id]
        assert r.class_distance == pytest.approx(class_distance, abs=1e-6)
        assert r.word_distance == pytest.approx(word_distance, abs=1e-6)
        assert r.kept == kept


@pytest.mark.parametrize("remembered", [1, 10**6])
def test_token_counts_are_the_tokenizers_own(odd, remembered):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer, texts = Tokenizer.from_file(path), dict(pairs(odd))
    for r in count_tokens(odd, path, 20, remembered=remembered).collect():
        text = texts[r.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 20)


def test_token_files_hold_the_tokenizers_ids_in_order(spark, odd, tmp_dir):
    path = queries.tokenizer_file("word_bpe_49k.json")
    write_tokens(odd, f"{tmp_dir}/tokens", path)
    tokenizer, texts = Tokenizer.from_file(path), dict(pairs(odd))
    got = {r.doc_id: (r.start, r.ids) for r in read_tokens(spark, f"{tmp_dir}/tokens").collect()}
    start = 0
    for key in sorted(texts):
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert got.pop(key) == (start, ids)
        start += len(ids)
    assert not got


@pytest.fixture(scope="module")
def word_tokenizer():
    with open(queries.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("remembered", [0, REMEMBERED])
def test_marks_behind_words_keep_the_tokenizers_ids(word_tokenizer, remembered):
    # Made-up words; some end in letters that normal forms take apart, or look like special tokens.
    stems = ["", "Word", "é", "e\u0301", "İ", "\u0958", "\ufb2a", "\u212b", "don't", "7", "…", "a-b", "_",
             "<|endoftext|>", "<|ENDOFTEXT", "x<|endoftext|>y", "\u00a0", "ß", "\uac00", "\u0338"]
    marks = ["", ".", "###", "'", "'s", "|>", "$'.", "=\u0338", "_", "~^`"]
    texts = [None, "", *(a + b for a in stems for b in marks), " ".join(a + b for b in marks for a in stems)]
    tokenizer, encoder = Tokenizer.from_str(word_tokenizer), WordIds(word_tokenizer, remembered)
    want = [[*tokenizer.encode(x or "", add_special_tokens=False).ids, 2] for x in texts]
    for _ in range(2):
        ids, counts = encoder.encode(split_words(pa.array(texts)), 2)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_a_word_is_encoded_once_whatever_marks_follow(word_tokenizer):
    encoder = WordIds(word_tokenizer, REMEMBERED)
    encoder.encode(split_words(pa.array(["Word word. word### word$$ word' WORD"])), 2)
    assert set(encoder.places) == {"word", "", ".", "###", "$$", "'"}


def test_packed_ids_come_back_whole():
    pick = np.random.default_rng(3)
    for top in (1, 2, 50_000, 2**40, 2**64 - 1):
        for n in (0, 1, 59, 60, 61, 8192, 20_001):
            ids = pick.integers(0, top, n, dtype=np.uint64, endpoint=True)
            ids[pick.random(n) < 0.5] //= np.uint64(1000)
            assert (unpack(*pack(ids), n) == ids).all()


def test_small_ids_take_less_room():
    assert len(pack(np.ones(6000, np.uint64))[0]) <= 102


def test_personal_data_has_the_spans_of_the_plain_version(spark):
    card = "4111 1111-1111 1111"  # the well-known test number, made up for tests
    texts = [None, "", "a@b.c@d.e x%y@host.example.com.", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004 ",
             f"\U0001f600 é {card}, {card[:-1]}2 +1 (555) 010-2030 +49", "a" * 20_000, "1" * 20_000,
             "a@b" + ".c" * 5000, "+1" + "(" * 3000, "call 555-010-2030 now", "a@b a@b.c%x@d.ef @ . +12345678901"]
    pick = random.Random(2)
    texts += ["".join(pick.choice("a.@1 2-+(5") for _ in range(200)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain.personal_data(texts[r.doc_id])
        named = [f"{BASE[k]}:{a}:{b}" for a, k, b in want]
        assert r.base_sha256 == plain.sha(",".join(named)), texts[r.doc_id][:99]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in want) for i in range(4)]
        assert set(named) <= set(r.spans.split(","))


@pytest.mark.parametrize("operator", [
    lambda d: remove_repeats(d), lambda d: judge_quality(d), lambda d: find_personal_data(d),
    lambda d: find_benchmark(d, d.selectExpr("doc_id item_id", "text")),
    lambda d: count_tokens(d, queries.tokenizer_file("byte_bpe_50k.json"))])
def test_an_empty_table_gives_an_empty_result(empty, operator):
    assert operator(empty).count() == 0


def test_whole_tables_match_the_plain_versions(spark):
    root = data_root("sf0.001")
    docs = queries.table(spark, root, "documents")
    texts = dict(pairs(docs))
    want = plain.repeats(texts.items(), 50)
    for r in queries.repeated_passages(spark, root).collect():
        n, gone, kept, _ = want[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, gone, plain.sha(kept))
    items = [tuple(r) for r in queries.table(spark, root, "benchmark").select("item_id", "text").collect()]
    want = plain.leaks(texts.items(), items, 10)
    for r in queries.benchmark_leaks(spark, root).collect():
        n, hit, found = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            n, len(hit), len(found), plain.sha(",".join(found)), bool(hit))
    tokenizer, start = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json")), 0
    for r in queries.token_file_digests(spark, root).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_tokenizers_are_found_by_the_environment():
    assert os.path.isfile(queries.tokenizer_file("byte_bpe_50k.json"))


def test_personal_data_of_a_shuffled_table_stays_with_its_documents(spark):
    # Made-up addresses and numbers. Partitions of a shuffled table may merge differently in each job.
    n = 20_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("some words "), F.when(F.col("id") % 3 == 0, F.concat(F.lit("a"), "id", F.lit("@example.org"))).otherwise(
            F.when(F.col("id") % 3 == 1, F.concat(F.lit("+1 202-555-"), F.lpad("id", 5, "0"))).otherwise("")),
        F.lit(" or "), F.when(F.col("id") % 50 == 0, F.concat(
            F.lit("202-555-"), F.lpad(F.col("id") % 9000, 4, "0"))).otherwise("more in 2019 b12")).alias("text")) \
        .repartition("doc_id")
    found = find_personal_data(docs).collect()
    assert len(found) == n
    assert all((r.n_email, r.n_phone) == (int(r.doc_id % 3 == 0), int(r.doc_id % 3 == 1)) for r in found)
    national = [r for r in found if r.doc_id % 50 == 0]
    assert sum("dialled" in r.spans or "token" in r.spans for r in national) >= 0.9 * len(national)


def test_spans_are_redacted(spark):
    rows = [("héy a@b.org, +1 202 555 0101!", "email:4:11,phone:13:28"), ("abcdef", "x:1:4,y:2:3,z:4:5"),
            ("plain", ""), (None, "x:0:1"), ("plain", None)]
    got = spark.createDataFrame(rows, "text string, spans string").select(redact(F.col("text"), F.col("spans"))).collect()
    assert [r[0] for r in got] == ["héy [email], [phone]!", "a[x][z]f", "plain", None, "plain"]
