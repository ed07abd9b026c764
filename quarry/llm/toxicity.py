"""Toxicity by a weighted pattern grammar over clauses.

Words are read as one of five signs: insult, threat, target, negation, report. Three small transducers
run over a clause, composed into one. The first marks what a negation covers, the second what is told
after a reporting verb or stands in quotes, the third waits for the clause's end and says what kind of
clause it was: a threat to somebody, an insult to somebody, several insults, a bare insult, or one that
was only denied or reported. A text's score weighs its clauses by kind. One bare insult word in a text
is a mention and counts for nothing.

Insults and all weights are learned from labelled documents: insults are word beginnings that toxic
documents have and others hardly ever do, weighted by log odds; the weights of the kinds are a logistic
regression on labelled documents that the insults were not taken from.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import map_bytes, slices, split_words
from quarry.session import ensure_checkpoint_dir

#: Labelled documents that are learned from, at most; they are chosen by a hash of their keys.
SAMPLE = 20_000

THREATS = "kill hurt beat shoot stab burn die destroy töten schlagen tuer frapper matar golpear".split()
TARGETS = ("you your yourself he him his she her they them their du dich dein ihr euch sie "
           "tu toi ton vous votre il elle ils usted tú ustedes ellos ella").split()
NEGATIONS = "not no never none without nicht kein keine nie ne pas jamais sans nunca sin ni".split()
REPORTS = ("said says say wrote writes called calls quoted claimed sagte sagt schrieb nannte dit "
           "disait écrit appelé dijo dice escribió llamó").split()
PLAIN, INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE, END = range(8)
#: Marks that transducers add to a sign.
DENIED, TOLD = 8, 16
#: Words that a negation covers.
REACH = 3

#: Letters of word beginnings; a closing mark counts as a letter, so whole short words are included.
LENGTHS = range(4, 10)
MARK = "\x01"
#: A word beginning is an insult if it is in this share of toxic texts at least, in as many of them
#: at least, and has these log odds.
LEAST_SHARE, LEAST_TEXTS, LEAST_ODDS = 0.01, 3, 4.0

#: Kinds of clauses; a clause without a match has none.
FEATURES = ("excused", "bare", "piled", "aimed", "threat")

_CODES = np.arange(256)
_FOLD = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_TRIM = ".,;:!?\"'()[]#*$%&|<>-"


def _beginnings(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """The beginnings of each plain word, one length after another; null where it is shorter."""
    marked = pc.binary_join_element_wise(vocabulary, MARK, "")
    length = pc.utf8_length(marked)
    for k in LENGTHS:
        yield pc.if_else(pc.greater_equal(length, k), pc.utf8_slice_codeunits(marked, 0, k), None)


def _plain(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(map_bytes(vocabulary, _FOLD), characters=_TRIM)


def _count_beginnings(known: pa.Array | None):
    """Texts, toxic or not, that have each word beginning; only of toxic ones if none is known."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            rows, plain = words.rows(), _plain(words.vocabulary)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for beginnings in _beginnings(plain):
                if known is not None:
                    codes, names = pc.index_in(beginnings, value_set=known, skip_nulls=True), known
                else:
                    coded = beginnings.dictionary_encode()
                    codes, names = coded.indices, coded.dictionary
                codes = pc.fill_null(codes, -1).to_numpy(zero_copy_only=False)[words.codes]
                has = codes >= 0
                pairs = np.unique(rows[has] * max(1, len(names)) + codes[has])
                at, code = np.divmod(pairs, max(1, len(names)))
                yes = np.bincount(code[toxic[at]], minlength=len(names))
                no = np.bincount(code[~toxic[at]], minlength=len(names))
                yield pa.RecordBatch.from_arrays(
                    [names.cast(pa.string()), pa.array(yes), pa.array(no)],
                    ["beginning", "yes", "no"]).filter(pa.array(yes + no > 0))
    return count


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Word beginnings with their log odds, from rows with text and toxic (boolean)."""
    shape = "beginning string, yes long, no long"
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    least = max(LEAST_TEXTS, math.ceil(LEAST_SHARE * toxic))
    # At most 1 / LEAST_SHARE times the beginnings of one text are this frequent.
    frequent = sample.where("toxic").mapInArrow(_count_beginnings(None), shape) \
        .groupBy("beginning").agg(F.sum("yes").alias("yes")).where(F.col("yes") >= least).collect()
    if not frequent:
        return {}
    known = pa.array([r.beginning for r in frequent])
    counts = sample.mapInArrow(_count_beginnings(known), shape).groupBy("beginning").agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    odds = F.log((F.col("yes") + 0.5) / (toxic + 1)) - F.log((F.col("no") + 0.5) / (clean + 1))
    return dict(counts.select("beginning", odds.alias("odds")).where(
        F.col("odds") >= min(LEAST_ODDS, math.log(clean + 2) - 1)).collect())


class Transducer(NamedTuple):
    """Reads symbols from state 0 on; moves[state][symbol] is the next state and the symbol written."""

    moves: list[dict[int, tuple[int, int]]]

    def then(self, other: Transducer) -> Transducer:
        """One transducer that writes what ``other`` writes when it reads what this one writes."""
        pairs, moves = {(0, 0): 0}, []
        for mine, its in (queue := [(0, 0)]):
            step = {}
            for symbol, (after, written) in self.moves[mine].items():
                its_after, out = other.moves[its][written]
                if (after, its_after) not in pairs:
                    pairs[after, its_after] = len(pairs)
                    queue.append((after, its_after))
                step[symbol] = pairs[after, its_after], out
            moves.append(step)
        return Transducer(moves)


def denials() -> Transducer:
    """Marks the insults and threats among the REACH words behind a negation."""
    return Transducer([{sign: (
        REACH if sign == NEGATION else 0 if sign == END else max(0, left - 1),
        sign | DENIED if left and sign in (INSULT, THREAT) else sign) for sign in range(8)}
        for left in range(REACH + 1)])


def reports() -> Transducer:
    """Marks the insults and threats behind a reporting verb or an opening quote."""
    return Transducer([{sign | mark: (
        int(sign != END and (told or sign in (REPORT, QUOTE))),
        sign | mark | (TOLD if told and sign in (INSULT, THREAT) else 0))
        for sign in range(8) for mark in (0, DENIED)} for told in (False, True)])


def kinds() -> Transducer:
    """Writes the kind of a clause at its end (its place in FEATURES, from 1 on), and 0 before."""
    # States: whether a target, a threat or an excused match was seen, and up to two insults.
    states = list(product((0, 1), (0, 1), (0, 1), (0, 1, 2)))
    moves = []
    for target, threat, excused, insults in states:
        kind = (5 if threat and target else 4 if insults and target else 3 if insults > 1 else
                2 if insults else 1 if excused else 0)
        step = {}
        for sign, mark in product(range(8), (0, DENIED, TOLD, DENIED | TOLD)):
            after = (target or int(sign == TARGET), threat or int(sign == THREAT and not mark),
                     excused or int(mark > 0), min(2, insults + int(sign == INSULT and not mark)))
            step[sign | mark] = (0, kind) if sign == END else (states.index(after), 0)
        moves.append(step)
    return Transducer(moves)


class Grammar:
    """Reads words as signs and runs the transducers over clauses."""

    clauses = denials().then(reports()).then(kinds())

    def __init__(self, insults: dict[str, float]):
        self.insults = pa.array(list(insults), pa.string())
        self.odds = np.append(np.array(list(insults.values()), float), 0.0)

    def signs(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sign of each word and its weight as an insult."""
        plain = _plain(vocabulary)
        signs, odds = np.zeros(len(plain), np.int8), np.zeros(len(plain))
        for sign, listed in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS)):
            signs[pc.is_in(plain, value_set=pa.array(listed)).to_numpy(zero_copy_only=False)] = sign
        for beginnings in _beginnings(plain):
            found = pc.index_in(beginnings, value_set=self.insults, skip_nulls=True)
            found = pc.fill_null(found, len(self.odds) - 1).to_numpy(zero_copy_only=False)
            odds = np.maximum(odds, self.odds[found])
        signs[odds > 0] = INSULT
        return signs, odds

    def kind(self, signs: list[int], quoted: list[bool]) -> int:
        """The kind of one clause, from 1 on, or 0 if nothing matches."""
        state, moves = 0, self.clauses.moves
        for sign, quote in zip(signs, quoted, strict=True):
            if quote:
                state, _ = moves[state][QUOTE]
            state, _ = moves[state][sign]
        return moves[state][END][1]

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text and kind of clause, the damped sum of the clauses' weights.

        A clause weighs as much as its strongest insult, or 1 without any. The strongest bare insult of
        a text is left out.
        """
        words = split_words(texts)
        signs, odds = self.signs(words.vocabulary)
        ends = pc.match_substring_regex(words.vocabulary, r"[.!?;:]\W*$").to_numpy(zero_copy_only=False)
        quotes = pc.match_substring_regex(words.vocabulary, r'^["“„«]').to_numpy(zero_copy_only=False)
        out, codes = np.zeros((len(texts), len(FEATURES))), words.codes
        hits = np.flatnonzero((signs[codes] == INSULT) | (signs[codes] == THREAT))
        bounds = np.union1d(np.flatnonzero(ends[codes]) + 1, words.offsets)
        clauses = np.unique(np.searchsorted(bounds, hits, side="right"))
        rows = np.searchsorted(words.offsets, bounds[clauses - 1], side="right") - 1
        bare = np.zeros(len(texts))
        for row, clause in zip(rows.tolist(), clauses.tolist(), strict=True):
            at = codes[bounds[clause - 1]:bounds[clause]]
            kind = self.kind(signs[at].tolist(), quotes[at].tolist())
            if kind:
                weight = odds[at].max() or 1.0
                out[row, kind - 1] += weight
                if FEATURES[kind - 1] == "bare":
                    bare[row] = max(bare[row], weight)
        out[:, FEATURES.index("bare")] -= bare
        return np.log1p(out)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights with the intercept last, by Newton's method with a ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (y - p) - ridge @ weights)
        weights = weights + step / max(1.0, np.abs(step).max() / 5)
    return weights


def held_out(key: str) -> Column:
    """A third of all keys, by the CRC-32 of the key as text; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          sample: int = SAMPLE) -> tuple[Grammar, np.ndarray]:
    """The grammar and the weights of FEATURES, from at most ``sample`` labelled documents."""
    chosen = labels.where(~held_out(key) & F.col("toxic").isNotNull()).select(
        F.col(key).alias("key"), (F.col("toxic") > 0).alias("toxic")) \
        .orderBy(F.xxhash64("key"), "key").limit(sample)
    # Copies of one text would make all its words look like signs of its label.
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null") \
        .join(F.broadcast(chosen), "key").withColumn("half", F.xxhash64("text") % 2 == 0) \
        .dropDuplicates(["text"]).checkpoint()
    grammar = Grammar(learn_insults(texts.where("half").select("text", "toxic")))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = grammar.features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), *(pa.array(x) for x in found.T)], ["toxic", *FEATURES])

    rows = texts.where("not half").select("text", "toxic").mapInArrow(
        measure, "toxic boolean, " + ", ".join(f"{f} double" for f in FEATURES)).collect()
    table = np.array([tuple(r) for r in rows], float).reshape(-1, len(FEATURES) + 1)
    return grammar, fit_logistic(table[:, 1:], table[:, 0])


def _scores(grammar: Grammar, weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(grammar.features(texts) @ weights[:-1] + weights[-1], -30, 30)))


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: float = 0.7, key: str = "doc_id",
                   text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """One row per document: key, held_out, score (0 to 1), predicted (1 from ``limit`` on).

    Null and blank texts have no clause and get the score of texts in which nothing matches.
    Repeated rows score alike. Without labels, or without toxic ones, every score is low.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    grammar, weights = learn(docs, labels, key, text, sample)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(_scores(grammar, weights, part.column("text")))],
                ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        score, f"key {kind}, score double").select(
        F.col("key").alias(key), held_out("key").alias("held_out"), "score",
        (F.col("score") >= limit).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.7, key: str = "doc_id",
               text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score under ``limit``.

    Null and blank texts stay. Repeated rows stay or go together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    grammar, weights = learn(docs, labels, key, text, sample)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array(np.concatenate([np.empty(0), *(
            _scores(grammar, weights, part.column("text")) for part in parts)]))

    return docs.where(docs[text].isNull() | (score(docs[text]) < limit))
