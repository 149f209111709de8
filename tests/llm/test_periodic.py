from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from cleanstar.llm import periodic


def plain_runs(words, repeats, shortest):
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(shortest, repeats * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


LOOPS = st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=5), st.integers(1, 12)), max_size=6)


@settings(max_examples=500, deadline=None)
@given(LOOPS, st.sampled_from([3, 4]), st.sampled_from([3, 8, 24]))
def test_runs_equal_a_plain_search(loops, repeats, shortest):
    words = [word for loop, times in loops for word in loop * times]
    assert periodic.runs_of_words(words, repeats, shortest) == plain_runs(words, repeats, shortest)


def test_long_texts_of_one_word_and_of_a_long_loop():
    assert periodic.runs_of_words([b"a"] * 300_000) == [(0, 300_000, 1)]
    loop = [str(i) for i in range(40_000)]
    assert periodic.runs_of_words(["x", *loop, *loop, *loop, "0"]) == [(1, 120_001, 40_000)]


def test_report_of_odd_documents(spark, documents):
    # Made-up texts: words without a run, a loop of three words, white space of other kinds.
    texts = [None, "", "no run here", "so " + "on and on " * 9, "la la " * 30 + "\n\t end", "la la " * 30 + "\n\t end"]
    docs = documents(texts, ids=[None, 2, 3, 4, 5, 5])
    found = {r.doc_id: r for r in periodic.find_periodic_runs(docs).collect()}
    assert len(found) == 5
    assert found[4].collapsed == "so on and on" and [tuple(r) for r in found[4].runs] == [(1, 27, 3)]
    assert found[5].collapsed == "la la end"
    report = {r.doc_id: r for r in periodic.report_runs(periodic.find_periodic_runs(docs)).collect()}
    assert (report[4].n_runs, report[4].start, report[4].exponent_milli) == (1, 1, 9000)
    assert report[None].n_runs == 0 and report[None].length is None
    assert periodic.find_periodic_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_is_compared_exactly(spark):
    runs = [Row(start=0, length=24, period=8), Row(start=30, length=31, period=10), Row(start=90, length=62, period=20)]
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    (row,) = periodic.report_runs(spark.createDataFrame([(1, runs, "")], schema)).collect()
    assert (row.start, row.period, row.exponent_milli) == (30, 10, 3100)
