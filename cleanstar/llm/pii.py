"""Personal data in whole texts, found and redacted with Spark expressions only.

Fixed formats give the base spans, which always count. Generators with high recall
propose further spans, such as a phone number that touches other digits or an address
written with ``(at)``. Boosted trees judge each proposal by its format and context, and
a threshold for each kind, calibrated on examples held out from training, selects those
that are added. The trees are trained with Spark on made-up examples and then written
out as one expression, so scoring needs no shuffle. The time for a text is in proportion
to its length and its number of spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Possessive quantifiers and word starts keep matching linear; they find what the plain formats find.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSAL_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?[(\[{](?:at|AT)[)\]}] ?| at | @ ?|@ )[A-Za-z0-9-]++"
    r"(?:(?: ?[(\[{](?:dot|DOT)[)\]}] ?| dot |\.)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3})(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])(?:[0-9]{4}([ ./-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9+])(?:(?:\+|00)[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
}
CONTEXT_CHARS = 24
CONTEXT_WORDS = {
    "email": r"(?i)e-?mail|contact|write|mailto|reach",
    "ip": r"(?i)\bip\b|address|host|server|login",
    "card": r"(?i)card|visa|credit|payment|paid",
    "phone": r"(?i)phone|tel|call|mobile|fax|dial",
}
#: Words that stand before "at" in plain sentences, not names of mailboxes.
PLAIN_WORDS = r"(?i)^(?:arrived|available|dinner|found|hosted|is|look(?:s|ed|ing)?|lunch|met|more|online|open|read|stay(?:s|ed)?|us|was)\b"
DECOY_WORDS = r"(?i)version|order|invoice|isbn|part|serial|section|ref|build|ticket|[=#/*]\s*$"
TREES, DEPTH, EXAMPLES = 12, 4, 6000
#: Of the proposals above a threshold, this share must be right on held-out examples.
PRECISION = 0.98
#: Items of an array that are worked on together where results build on the ones before.
BLOCK = 300


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a text of 12 to 19 digits has a right check digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = digit * (1 + (F.length(digits) - place) % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(places, F.lit(0), lambda done, place: done + worth(place))
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = F.split(value, r"\.")
        return F.forall(part, lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


_SPAN = "start:int,stop:int,value:string,before:string,after:string"


def _no_spans() -> Column:
    return F.array().cast(f"array<struct<{_SPAN}>>")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    """An array in parts of ``BLOCK`` items."""
    numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int"))
    return F.transform(numbers, lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))


def _running(values: Column, first: int, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the integer ``values``, ``first`` combined with all values before it.

    Spark copies what an aggregate has built so far at every step. So each block is reduced
    by itself, and only then filled in, which keeps these copies short.
    """

    def onward(start: Column, part: Column) -> Column:
        found = F.aggregate(part, F.array(start), lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v))))
        return F.slice(found, F.lit(1), F.size(part))

    def fill(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda part: F.aggregate(part, F.lit(first), lambda done, v: combine(done, v)))
        return F.flatten(F.zip_with(_with(totals, lambda t: onward(F.lit(first), t)), blocks, onward))

    return _with(_with(values, _blocks), fill)


def matches(text: Column, pattern: str) -> Column:
    """All matches in ``text``: an array of ``start``, ``stop`` (in characters, exclusive) and ``value``.

    For features, ``before`` holds the last characters from the match before on, and
    ``after`` the next two.
    """
    none = F.array(F.lit(""))

    def with_neighbours(both: Column) -> Column:
        found, gaps, n = both["found"], both["gaps"], F.size(both["found"])
        return F.arrays_zip(
            F.slice(gaps, F.lit(1), n).alias("gap"), found.alias("value"),
            F.slice(F.concat(none, found), F.lit(1), n).alias("last"),
            F.slice(gaps, F.lit(2), n).alias("rest"), F.slice(F.concat(found, none), F.lit(2), n).alias("next"),
        )

    def span(pair: Column, at: Column) -> Column:
        begins = at + F.length(pair["gap"])
        return F.struct(
            begins.alias("start"), (begins + F.length(pair["value"])).alias("stop"), pair["value"].alias("value"),
            F.right(F.concat(pair["last"], pair["gap"]), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.concat(pair["rest"], pair["next"]), F.lit(2)).alias("after"),
        )

    def placed(pairs: Column) -> Column:
        places = _running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"])), 0, lambda a, b: a + b)
        return F.when(F.size(pairs) > 0, F.zip_with(pairs, places, span)).otherwise(_no_spans())

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return _with(_with(both, with_neighbours), placed)


def _tagged(kind: str, spans: Column) -> Column:
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number, *[s[c].alias(c) for c in ("stop", "value", "before", "after")]))


def _base_spans(kind: str, text: Column, has_digits: Column) -> Column:
    worth = {"email": text.contains("@"), "ip": has_digits & text.contains("."), "card": has_digits, "phone": text.contains("+")}
    found = F.when(worth[kind], matches(text, BASE_PATTERNS[kind])).otherwise(_no_spans())
    return F.filter(_tagged(kind, found), lambda span: _is_valid(kind, span["value"]))


FEATURES = (
    "kind", "n_digits", "n_chars", "luhn", "in_range", "separators", "brackets", "spaced", "prefixed",
    "joined_before", "joined_after", "context", "decoy", "known_ending", "whole_address", "written_dot", "half_joined", "plain_word",
)


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a proposed span, as numbers."""
    value, kind, before, after = (span[c] for c in ("value", "kind", "before", "after"))
    context = reduce(lambda rest, k: F.when(kind == KINDS.index(k), before.rlike(CONTEXT_WORDS[k])).otherwise(rest), KINDS, F.lit(False))
    columns = {
        "kind": kind,
        "n_digits": F.length(_digits(value)),
        "n_chars": F.length(value),
        "luhn": passes_luhn(_digits(value)),
        "in_range": F.when(kind == 1, value.contains(":") | _is_valid("ip", F.regexp_replace(value, " ", ""))).otherwise(False),
        "separators": F.length(F.regexp_replace(value, "[^ ./-]", "")),
        "brackets": value.rlike(r"[(\[{]"),
        "spaced": value.rlike(r" (?:at|dot|@|\.) | \.|\. "),
        "prefixed": value.rlike(r"^(?:\+|00)"),
        "joined_before": before.rlike(r"[A-Za-z0-9._/=#-]$"),
        "joined_after": after.rlike(r"^(?:[A-Za-z0-9_/=%]|[.-][0-9])"),
        "context": context,
        "decoy": before.rlike(DECOY_WORDS),
        # Two letters after a full stop can also begin a sentence.
        "known_ending": F.when(value.rlike(r"(?i)[^a-z](?:com|org|net|edu|gov|info|io)$"), 2).when(value.rlike(r"(?i)[^a-z][a-z]{2}$"), 1).otherwise(0),
        "whole_address": value.rlike(r"(?i)(?:@|[(\[{]at[)\]}]| dot ).*[^a-z](?:com|org|net|edu|gov|info|io|[a-z]{2})$"),
        "written_dot": value.rlike(r"(?i) dot |[(\[{]dot"),
        # A space on one side of the at sign only: "ann@ firm", but not "we met @ noon".
        "half_joined": value.rlike(r"[^ ]@ | @[^ ]"),
        "plain_word": value.rlike(PLAIN_WORDS),
    }
    return {name: column.cast("double") for name, column in columns.items()}


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as an expression of features, and the least score for each kind."""

    score: Callable[[dict[str, Column]], Column]
    thresholds: dict[str, float]


def made_up_examples(spark: SparkSession, count: int = EXAMPLES, first: int = 0) -> DataFrame:
    """Made-up texts with one piece of personal data or one look-alike each.

    Columns ``id`` (from ``first``), ``text``, ``label`` (1 for personal data) and
    ``kind_of_example`` (its place in ``KINDS``). The texts follow from ``id`` alone, so
    training gives the same model every time.
    """
    def draw(salt: int, size: int) -> Column:
        return F.pmod(F.xxhash64(F.col("id"), F.lit(salt)), F.lit(size))

    def number(salt: int, length: int) -> Column:
        return F.lpad(draw(salt, 10**length).cast("string"), length, "0")

    def pick(salt: int, *choices: Column | str) -> Column:
        columns = [c if isinstance(c, Column) else F.lit(c) for c in choices]
        return F.element_at(F.array(*columns), draw(salt, len(columns)).cast("int") + 1)

    def joined(*parts: Column | str) -> Column:
        return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])

    stem = joined("4", number(1, 14))
    check = F.element_at(F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: passes_luhn(joined(stem, d.cast("string")))), 1)
    card, wrong_card = joined(stem, check.cast("string")), joined(stem, ((check + 1 + draw(2, 9)) % 10).cast("string"))
    grouped = lambda digits: F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1 ")
    name = pick(3, "ann", "j.smith", "maria.lopez", "k_weber7", "dupont.42", "info")
    site = pick(4, "example", "mail3.example", "post-office", "firm", "uni")
    ending = pick(5, "com", "org", "net", "de", "fr")
    phone = joined(pick(6, "+1 ", "+44 ", "", "001 "), pick(7, joined("(", number(8, 3), ") "), joined(number(8, 3), "-")), "555-", number(9, 4))
    octet = lambda salt: draw(salt, 256).cast("string")
    ip = joined(octet(10), pick(14, ".", " . "), octet(11), ".", octet(12), ".", octet(13))
    real = pick(
        15,
        joined(name, pick(16, " (at) ", "(at)", "[at]", " at ", " @ ", "@ ", " @"), site, pick(17, " (dot) ", "[dot]", " dot ", "."), ending),
        joined(ip, pick(18, "", ", ", " ")),
        joined(pick(19, "", joined("555-", number(20, 4), " ")), pick(21, card, grouped(card))),
        joined(phone, pick(22, "", joined(" ", card))),
    )
    word = pick(23, "looking", "arrived", "we met", "stay", "open")
    thing = pick(36, word, "ten pens", "the party", "two seats", "songs")
    false = pick(
        15,
pick(
            37,
            joined(thing, pick(24, " at noon.The", " at home.And", " at site.html", " at school.It", " at 5.30", " @ 3.99", " @ home.Then", " @ noon.it", " @ home.we")),
            joined(word, pick(38, " at example.com", " at firm.org", " at uni.de")),
        ),
        joined(pick(25, "version ", "section ", "build "), octet(10), ".", octet(11), ".", octet(12), ".", number(13, 3)),
        joined(pick(26, "order ", "serial ", "", "isbn "), pick(27, wrong_card, grouped(wrong_card))),
        joined(pick(28, "part ", "ref ", "invoice ", "ticket #"), number(29, 3), "-", number(30, 3), pick(31, "-", ""), number(32, 4)),
    )
    lead = pick(33, "The note says ", "and then ", "", "see also ", "of the ", "contact: ", "call ", "card ", "ip ")
    label = draw(34, 2)
    text = joined(lead, F.when(label == 1, real).otherwise(false), pick(35, ".", " and so on", "", ", thanks"))
    kind = draw(15, 4).cast("int").alias("kind_of_example")
    return spark.range(first, first + count, 1, 4).select("id", text.alias("text"), label.cast("int").alias("label"), kind)


def _may_hold(text: Column, has_digits: Column) -> dict[str, Column]:
    """Whether a text has the signs that every match of a kind's generator contains."""
    written_at = text.rlike(r"(?:[(\[{](?:at|AT)[)\]}] ?| at | @ ?|@ )[A-Za-z0-9-]++(?: ?[(\[{](?:dot|DOT)[)\]}]| dot |\.)")
    address = (has_digits & text.contains(".")) | text.rlike("[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:")
    return {"email": written_at, "ip": address, "card": has_digits, "phone": has_digits}


def _proposals(text: Column, has_digits: Column) -> Column:
    """Spans of all generators; a text that lacks a format's signs is not searched for it."""
    worth = _may_hold(text, has_digits)
    return F.concat(*[_tagged(kind, F.when(worth[kind], matches(text, PROPOSAL_PATTERNS[kind])).otherwise(_no_spans())) for kind in KINDS])


def train_span_model(spark: SparkSession, count: int = EXAMPLES) -> SpanModel:
    """Train the trees on made-up examples and calibrate a threshold for each kind.

    A fifth of the examples is held out. A threshold is the least score, one half or more,
    from which on held-out proposals of that kind are right in ``PRECISION`` of all cases.
    """
    texts = made_up_examples(spark, count).cache()
    spans = texts.select("id", "label", "text", F.explode(_proposals(F.col("text"), F.lit(True))).alias("span"))
    rows = spans.select("id", "label", *[c.alias(n) for n, c in _features(F.col("span")).items()])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).cache()
    held_out = F.col("id") % 5 == 0
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, maxBins=32, seed=7, checkpointInterval=-1).fit(rows.where(~held_out))

    judged = trees.transform(rows.where(held_out)).select("kind", "label", vector_to_array("probability")[1].alias("score"))
    thresholds = dict.fromkeys(KINDS, 2.0)  # above any score: nothing of that kind is added
    # At most one row for each held-out example and proposal.
    labels = judged.collect()
    for number, kind in enumerate(KINDS):
        scored = [(r["score"], r["label"]) for r in labels if r["kind"] == number]
        for least in sorted({score for score, _ in scored if score >= 0.5}):
            selected = [label for score, label in scored if score >= least]
            if sum(selected) >= PRECISION * len(selected):
                thresholds[kind] = least - 1e-9
                break
    rows.unpersist()
    texts.unpersist()

    roots = [(weight, _tree(tree._call_java("rootNode"))) for weight, tree in zip(trees.treeWeights, trees.trees, strict=True)]

    def score(features: dict[str, Column]) -> Column:
        margin = reduce(lambda a, b: a + b, [F.lit(weight) * tree(features) for weight, tree in roots])
        return 1 / (1 + F.exp(-2 * margin))

    return SpanModel(score, thresholds)


def _tree(node) -> Callable[[dict[str, Column]], Column]:
    """A decision tree of the trained model as a nested choice."""
    if node.subtreeDepth() == 0:
        value = float(node.prediction())
        return lambda _: F.lit(value)
    name, limit = FEATURES[node.split().featureIndex()], float(node.split().threshold())
    left, right = _tree(node.leftChild()), _tree(node.rightChild())
    return lambda features: F.when(features[name] <= limit, left(features)).otherwise(right(features))


def _clear_of(spans: Column, taken: Column) -> Column:
    """The ``spans`` that overlap none of the ``taken`` ones, found among sorted neighbours."""
    nothing = F.lit(None).cast(_PROPOSED)
    both = F.array_sort(F.concat(
        F.transform(taken, lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("stop"), nothing.alias("span"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s.alias("span"))),
    ))

    def free(both: Column) -> Column:
        stops = F.transform(both, lambda b: F.when(b["span"].isNull(), b["stop"]).otherwise(0))
        starts = F.transform(F.reverse(both), lambda b: F.when(b["span"].isNull(), b["start"]).otherwise(_FAR))
        reached, ahead = _running(stops, 0, F.greatest), F.reverse(_running(starts, _FAR, F.least))
        room = F.zip_with(reached, ahead, lambda r, a: F.struct(r.alias("reached"), a.alias("ahead")))
        return F.zip_with(both, room, lambda b, r: F.when((b["start"] >= r["reached"]) & (b["stop"] <= r["ahead"]), b["span"]))

    return F.when((F.size(taken) > 0) & (F.size(spans) > 0), F.filter(_with(both, free), lambda s: s.isNotNull())).otherwise(spans)


def _first_of_overlapping(spans: Column) -> Column:
    """The ``spans``, which are sorted, without those that overlap one before them."""
    reached = _running(F.transform(spans, lambda s: s["stop"]), 0, F.greatest)
    first = F.filter(F.zip_with(spans, reached, lambda s, r: F.when(s["start"] >= r, s)), lambda s: s.isNotNull())
    return F.when(F.size(spans) > 1, first).otherwise(spans)


_FAR = 2**31 - 1
_PROPOSED = f"struct<{_SPAN.replace('start:int,', 'start:int,kind:int,')}>"


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``base_spans`` and ``all_spans``.

    Both are arrays of ``start``, ``kind`` (its place in ``KINDS``), ``stop`` and ``value``,
    ordered; positions count characters and ``stop`` is exclusive. A proposal is added
    where the model selects it, and it overlaps neither a base span nor a selected proposal
    with an earlier place. Null and empty texts have no spans. All rows and columns stay; columns
    with the names of the new ones are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digits = F.col("__digits")
    base = [_base_spans(kind, text, digits) for kind in KINDS]

    def selected(span: Column) -> Column:
        least = reduce(lambda rest, k: F.when(span["kind"] == KINDS.index(k), model.thresholds[k]).otherwise(rest), KINDS, F.lit(2.0))
        return model.score(_features(span)) >= least

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "kind", "stop", "value")]))

    kept = docs.drop("base_spans", "all_spans")
    marked = kept.withColumn("__digits", text.rlike("[0-9]"))
    found = marked.select("*", F.array_sort(plain(F.concat(*base))).alias("base_spans"), _proposals(text, digits).alias("__proposed"))
    free = found.withColumn("__free", _clear_of(F.col("__proposed"), F.col("base_spans")))
    chosen = free.withColumn("__chosen", F.array_sort(F.filter("__free", selected)))
    added = plain(_first_of_overlapping(F.col("__chosen")))
    return chosen.withColumn("all_spans", F.array_sort(F.concat("base_spans", added))).select(*kept.columns, "base_spans", "all_spans")


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of that kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def spans_as_text(spans: str) -> Column:
    """``kind:start:stop`` of every span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["stop"])), ",")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every found span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Where spans overlap, the later one's rest is covered too. A null text stays null.
    """
    marks = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    text = F.col("text")
    def redact_block(part: Column) -> Column:
        # Finding a place means counting from the start, so a block of spans gets its own piece of the text.
        first = F.element_at(part, 1)["at"]
        piece = F.array(F.substring(text, first + 1, F.element_at(part, -1)["start"] - first))

        def replaced(piece: Column, span: Column) -> Column:
            gap = F.substring(piece, span["at"] - first + 1, F.greatest(span["start"] - span["at"], F.lit(0)))
            return F.concat(gap, F.when(span["start"] >= span["at"], F.element_at(marks, span["kind"] + 1)).otherwise(""))

        return F.array_join(F.flatten(F.transform(piece, lambda p: F.transform(part, lambda span: replaced(p, span)))), "")

    def redacted(found: Column) -> Column:
        reached = _running(F.transform(found, lambda span: span["stop"]), 0, F.greatest)
        spans = F.zip_with(found, reached, lambda s, r: F.struct(r.alias("at"), *[s[c].alias(c) for c in ("start", "stop", "kind")]))
        rest = F.substring(text, F.array_max(F.transform(found, lambda span: span["stop"])) + 1, F.length(text))
        clean = F.concat(F.array_join(F.transform(_with(spans, _blocks), redact_block), ""), rest)
        return F.when(F.size(found) > 0, clean).otherwise(text)

    return find_personal_data(docs, model).withColumn("text", _with(F.col("all_spans"), redacted)).select(*docs.columns)
