import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from cleanstar.llm import pii, runs
from cleanstar.sources.tables import read_table

# The plain formats, without what makes them fast.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def brute_force(text):
    found = []
    for number, (kind, pattern) in enumerate(FORMATS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and any(int(part) > 255 for part in match[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((match.start(), number, match.end(), kind))
    return [f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(found)]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_span_model(spark)


# Addresses and numbers are made up for the test.
ODD_TEXTS = [
    None,
    "",
    "no data",
    "a@b.com+x@y.com,z@w",
    "é😀 bo.x@mail.example.com 1.2.3.4.5.6.7.8 300.1.1.1 007.1.01.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+1 (269) 555-3296 4111111111111111 next",
    "+1 (269) 555-3296. +44 20 7946 0958 +(",
    "ann (at) example (dot) com looking at noon.The end",
    "9" * 5000,
    "a.b" * 5000 + "@" + "x.y" * 3000,
    "1 " * 3000,
    "+1" + "(" * 5000,
]


def test_base_spans_equal_a_plain_search(documents, model):
    found = pii.find_personal_data(documents(ODD_TEXTS), model)
    rows = found.select("doc_id", pii.spans_as_text("base_spans").alias("base"), pii.spans_as_text("all_spans").alias("spans")).collect()
    for row in rows:
        expected = brute_force(ODD_TEXTS[row.doc_id])
        assert row.base == ",".join(expected)
        assert set(expected) <= set(row.spans.split(",")) | {""}


def test_model_adds_what_plain_formats_miss(documents, model):
    rows = pii.find_personal_data(documents(ODD_TEXTS), model).select("doc_id", pii.spans_as_text("all_spans").alias("spans")).collect()
    spans = {r.doc_id: r.spans.split(",") for r in rows}
    assert spans[6] == ["phone:0:17", "card:18:34"]
    assert spans[8] == ["email:0:26"]
    assert spans[2] == [""]


# Addresses made up for the test, each with what the whole text should become.
WRITTEN_OUT = {
    "john@ example.com": "[EMAIL]",
    "ann@ firm dot de": "[EMAIL]",
    "li at vip.163.com": "[EMAIL]",
    "write to bob @example.org, thanks": "write to [EMAIL], thanks",
    "we arrived at 5.30 today": "we arrived at 5.30 today",
    "ten pens @ 3.99 each": "ten pens @ 3.99 each",
    "We met @ noon.it was late": "We met @ noon.it was late",
    "Dinner @ home.we ate": "Dinner @ home.we ate",
}


def test_addresses_without_other_signs_in_the_text_are_redacted(documents, model):
    rows = pii.redact(documents(list(WRITTEN_OUT)), model).orderBy("doc_id").collect()
    assert [r.text for r in rows] == list(WRITTEN_OUT.values())


def test_no_generator_finds_more_without_its_prefilter(documents):
    ats = ["@ ", " @", " @ ", " at ", "(at)", " [AT] ", "{at} "]
    dots = [".", " dot ", "(dot)", " [DOT] "]
    texts = [f"a{at}b{dot}c" for at in ats for dot in dots] + [f"x a{at}1-2{dot}163{dot}com y" for at in ats for dot in dots]
    texts += ["fe:ed:be:ef:ab:cd:ef:aa", "1:2:3:4:5:6:7:8", "1 . 2 . 3 . 4", "4111/1111/1111/1111", "(555)5550199", *ODD_TEXTS[1:]]
    text = F.col("text")
    searched = F.concat(*[pii._tagged(kind, pii.matches(text, pii.PROPOSAL_PATTERNS[kind])) for kind in pii.KINDS])
    rows = documents(texts).select("text", pii._proposals(text, text.rlike("[0-9]")).alias("found"), searched.alias("searched")).collect()
    assert [r.text for r in rows if r.found != r.searched] == []
    assert all(r.searched for r in rows[: len(ats) * len(dots) * 2 + 5])


def test_redaction_covers_spans_and_keeps_rows(documents, model):
    docs = documents(["mail ann@example.com now", None, "", "+1 (269) 555-3296 4111111111111111 x"], ids=[1, 1, None, 4])
    rows = pii.redact(docs, model).collect()
    assert sorted(str(r.text) for r in rows) == ["", "None", "[PHONE] [CARD] x", "mail [EMAIL] now"]
    assert {r.score for r in rows} == {"clash"}
    assert pii.redact(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_a_plain_search(spark, data_root, folder):
    texts = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/{folder}", "documents").select("doc_id", "text").collect()}
    extra = 0
    for row in runs.personal_data(spark, f"{data_root}/{folder}").collect():
        expected = brute_force(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        extra += len(set(row.spans.split(",")) - set(expected) - {""})
    assert extra < 50


def test_precision_and_recall_on_separate_examples(spark, model):
    # Other made-up examples than the trees have seen, each with one piece of personal data or one look-alike.
    examples = pii.made_up_examples(spark, 2000, first=1_000_000)
    found = pii.find_personal_data(examples, model).withColumnRenamed("kind_of_example", "kind")
    of_kind = lambda spans: F.exists(spans, lambda s: s["kind"] == F.col("kind"))
    # A look-alike in a plain format counts as personal data in any case, so only added spans can be wrong.
    added = of_kind(F.array_except("all_spans", "base_spans"))
    rows = found.groupBy("kind").agg(
        F.count_if(of_kind("all_spans") & (F.col("label") == 1)).alias("found"), F.count_if(F.col("label") == 1).alias("real"),
        F.count_if(added & (F.col("label") == 1)).alias("right"), F.count_if(added & (F.col("label") == 0)).alias("wrong"),
    )
    for r in rows.collect():
        assert r.right >= 0.95 * (r.right + r.wrong), (pii.KINDS[r.kind], r)
        assert r.found >= 0.85 * r.real, (pii.KINDS[r.kind], r)


def test_many_spans_take_time_in_proportion(spark, documents, model):
    n = 40_000
    docs = documents(["ann@example.com " * n, "ann (at) example.com or " * n])
    started = time.monotonic()
    sizes = pii.find_personal_data(docs, model).select(F.size("all_spans")).collect()
    assert [r[0] for r in sizes] == [n, n]
    assert [len(r.text) for r in pii.redact(docs, model).collect()] == [8 * n, len("[EMAIL] or ") * n]
    assert time.monotonic() - started < 120
