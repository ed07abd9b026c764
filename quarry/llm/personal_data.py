"""Finds personal data: e-mail and IP addresses, card and phone numbers, and what looks like them.

Generators propose spans of text by pattern. Those of the four kinds that pass the kind's check (the
Luhn sum, say) are personal data. Two wide generators propose everything else with digits in it.
Boosted trees then compare format and context of these proposals with those of the spans found so
far, and add the ones that score like them.

All work is in DataFrame operations. Positions come from the lengths of the pieces between matches,
summed along each text, so they count characters and not bytes.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

_LOCAL = "[A-Za-z0-9._%+-]"
#: Kind, pattern, and a pattern that texts without a match mostly lack. The look-behinds and the
#: possessive repeats don't change what matches; they keep long texts in linear time.
GENERATORS = (
    ("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    ("card", r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9][\x20-]?[0-9]"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    ("token", r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+", "[0-9]"),
    ("dialled", r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", r"[0-9][ .-][0-9]{4}"),
)
KINDS = tuple(kind for kind, *_ in GENERATORS)
BASE = KINDS[:4]
ROW = len(KINDS)

_UP_TO_255 = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Characters of context on either side.
CONTEXT = 16
FEATURES = ("length", "digits", "letters", "capitals", "marks", "dots", "groups",
            "ends_open", "digits_before", "digits_after", "colon_before", "quoted")


def _pieces(text: Column, kind: int) -> Column:
    """For each match, and once for the end of the text, the text before it and the match."""
    _, pattern, hint = GENERATORS[kind]
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    pieces = F.transform(zipped, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"),
        F.right(x["gap"], F.lit(CONTEXT)).alias("before"), F.left(x["gap"], F.lit(CONTEXT)).alias("start"),
        x["found"].alias("found")))
    return F.when(text.rlike(hint), pieces)


def propose(texts: DataFrame) -> DataFrame:
    """All proposals for the rows (row, key, text): row, key, kind, start, end, found, before, after.

    Every row also gets one of kind ROW without any text, so that none is lost.
    """
    row = F.array(F.struct(
        F.lit(ROW).alias("kind"), F.lit(0).alias("i"), F.lit(0).alias("gap"), F.lit("").alias("before"),
        F.lit("").alias("start"), F.lit("").alias("found")))
    every = F.flatten(F.array_compact(F.array(row, *(_pieces(F.col("text"), k) for k in range(len(KINDS))))))
    along = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce(F.length("found"), F.lit(0))).over(along)
    return texts.select("row", "key", F.explode(every).alias("p")).select("row", "key", "p.*").select(
        "row", "key", "kind", "found", "before", F.lead("start").over(along).alias("after"),
        (end - F.length("found")).alias("start"), end.alias("end")).where("found is not null")


def _checked() -> Column:
    """Whether a proposal of one of the four kinds is what it looks like."""
    digits = F.regexp_replace("found", "[^0-9]", "")
    return F.element_at(F.array(
        F.lit(True),
        F.col("found").rlike(rf"^({_UP_TO_255}\.){{3}}{_UP_TO_255}$"),
        F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        F.length(digits).between(10, 15)), F.col("kind") + 1)


def _features() -> dict[str, Column]:
    found, before, after = F.col("found"), F.col("before"), F.coalesce("after", F.lit(""))
    share = {name: F.regexp_count(found, F.lit(pattern)) for name, pattern in (
        ("digits", "[0-9]"), ("letters", "[a-z]"), ("capitals", "[A-Z]"), ("marks", r"[^A-Za-z0-9\s]"),
        ("dots", r"\."), ("groups", "[0-9]+"))}
    made = {"length": F.length(found), **share, "ends_open": found.rlike("[^A-Za-z0-9]$"),
            "digits_before": F.regexp_count(before, F.lit("[0-9]")),
            "digits_after": F.regexp_count(after, F.lit("[0-9]")),
            "colon_before": before.rlike(r"[:=]\s*$"), "quoted": found.contains('"')}
    return {name: column.cast("double") for name, column in made.items()}


def add_alike(spans: DataFrame, sample: int = 20_000, mistakes: float = 0.001) -> DataFrame:
    """The proposals (known is false) that boosted trees score like known spans.

    Proposals that look like a phone number without its country are neither good nor bad examples. The
    trees learn from at most ``sample`` spans, chosen by hash. Of the other proposals kept back from
    training, at most a share of ``mistakes`` scores above the threshold, which is 0.5 at least.
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        spans.withColumns(_features())).withColumn("label", F.col("known").cast("double"))
    turn = F.xxhash64("found", "before")
    unclear = ~F.col("known") & F.col("found").rlike(GENERATORS[KINDS.index("dialled")][1])
    learned = rows.where(~unclear & (turn % 4 != 0)).orderBy(turn, "row", "start", "kind").limit(sample) \
        .select("features", "label").checkpoint()
    if learned.select("label").distinct().count() < 2:
        return spans.limit(0)
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=7).fit(learned)
    scored = trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
    kept_back = scored.where((turn % 4 == 0) & ~unclear & ~F.col("known")).agg(
        F.percentile_approx("score", 1 - mistakes, 100_000)).first()[0]
    return scored.where(~F.col("known") & (F.col("score") > max(0.5, kept_back or 0.0))) \
        .select(spans.columns)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    ``spans`` has all spans as kind:start:end, by start and then kind, joined by commas; the end is
    exclusive. ``base_sha256`` is the SHA-256 of the same text with the four checked kinds alone.
    Null and blank texts have no spans. Repeated rows are searched alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    inside = Window.partitionBy("row").orderBy("start", "kind")
    base = F.col("kind") < len(BASE)
    proposed = propose(texts).where(~base | _checked())
    ends = F.max(F.when(base, F.col("end"))).over(inside)
    starts = F.min(F.when(base, F.col("start"))).over(
        inside.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Of the wide proposals, those that touch no span of the four kinds are open.
    spans = proposed.select(
        "*", base.alias("known"),
        (F.coalesce(ends > F.col("start"), F.lit(False))
         | F.coalesce(starts < F.col("end"), F.lit(False))).alias("taken"),
    ).where(F.col("known") | ~F.col("taken") | (F.col("kind") == ROW)).drop("taken").checkpoint()
    found = spans.where(F.col("kind") != ROW)
    spans = spans.where(F.col("known") | (F.col("kind") == ROW)).union(add_alike(found))

    one = F.when(F.col("kind") != ROW, F.struct("start", "kind", "end", F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, (*KINDS, ""))), F.col("kind") + 1), "start", "end").alias("span")))
    found = spans.groupBy("row", "key").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{kind}") for k, kind in enumerate(BASE)),
        F.sort_array(F.collect_list(one)).alias("all"))
    of_base = F.filter("all", lambda x: x["kind"] < len(BASE))
    return found.select(
        F.col("key").alias(key),
        *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in BASE),
        F.sha2(F.coalesce(F.array_join(of_base["span"], ","), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.array_join(F.col("all")["span"], ","), F.lit("")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span (kind:start:end, by start, joined by commas) replaced by its kind in brackets.

    Where spans overlap, the first one's end counts on. Null texts stay null, null spans change nothing.
    """
    each = F.filter(F.split(spans, ","), lambda s: s != "")
    done = F.aggregate(each, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda a, s: _redact_one(text, a, s))
    return F.when(F.coalesce(spans, F.lit("")) == "", text).otherwise(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def _redact_one(text: Column, done: Column, span: Column) -> Column:
    part = F.split(span, ":")
    start, end = part[1].cast("int"), part[2].cast("int")
    name = F.concat(F.substring(text, done["at"] + 1, start - done["at"]), F.lit("["), part[0], F.lit("]"))
    return F.struct(F.greatest(done["at"], end).alias("at"), F.concat(
        done["out"], F.when(start >= done["at"], name).otherwise("")).alias("out"))
