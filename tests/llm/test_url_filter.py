import pytest

from cleanstar.llm import runs, url_filter
from cleanstar.sources.tables import fresh_root, read_table


def judge(url, rules):
    """Host, path, rule and verdict by trying every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), v, h + p) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, verdict, rule = max(fits, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_equal_trying_every_rule(spark, data_root, folder):
    urls = {r.page_id: r.url for r in read_table(spark, f"{data_root}/{folder}", "pages").collect()}
    rows = runs.judged_urls(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r) for r in rows} == {(i, *judge(url, runs.URL_RULES)) for i, url in urls.items()}


def test_odd_addresses(spark):
    urls = [None, "", "a.com/x", "HTTP://WWW.Example.COM/en/x?y#z", "http://com", "http://com/", "x://example.com#/en/", "http://notexample.com/en/",
            "http://Äx.net/es/é\n?", "http://a://b.net/fr/", "http://" + "a." * 5000 + "net/fr/" + "b" * 5000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(3, urls[3], "")], "page_id long, url string, rule string")
    rules = spark.createDataFrame(list(runs.URL_RULES), "host string, path string, verdict string")
    rows = url_filter.judge_urls(spark, pages, rules).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(str((i, *judge(u, runs.URL_RULES))) for i, u in [*enumerate(urls), (3, urls[3])])
    assert url_filter.judge_urls(spark, pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(spark, pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_for_its_universe(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)  # so that there are many errors to encode
    folder = fresh_root(spark, "keys-test")
    spark.range(3000).selectExpr("cast(id as string) as key").write.parquet(folder)
    universe = spark.read.parquet(folder)
    cascade = url_filter.BloomCascade(spark, universe.where("key % 7 = 0"), universe)
    assert len(cascade.levels) > 2
    assert universe.where(cascade.holds(universe.key) != (universe.key % 7 == 0)).count() == 0


def test_filters_grow_with_the_list_and_not_with_the_corpus(spark):
    folder = fresh_root(spark, "keys-test")
    spark.range(200_000).selectExpr("cast(id as string) as key").write.parquet(folder)
    universe = spark.read.parquet(folder)
    cascade = url_filter.BloomCascade(spark, universe.where("key < 5"), universe)
    assert sum(level.words for level in cascade.levels) < 20
    assert {r.key for r in universe.where(cascade.holds(universe.key)).collect()} == set("01234")


def test_a_list_too_long_for_one_filter_is_judged_in_shares(spark, monkeypatch):
    rules = [(f"h{i}.com", f"/{i % 3}"[: i % 3], "block" if i % 2 else "allow") for i in range(60)] + [("com", "/", "block")]
    urls = [f"https://{'www.' * (i % 2)}h{i}.com/{i % 4}" for i in range(90)] + [None, "x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    monkeypatch.setattr(url_filter, "MAX_WORDS", 5)
    shared = []
    build = url_filter.BloomCascade
    monkeypatch.setattr(url_filter, "BloomCascade", lambda *args: shared.append(build(*args)) or shared[-1])
    rows = url_filter.judge_urls(spark, pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(shared) > 4
    assert {tuple(r) for r in rows} == {(i, *judge(u, rules)) for i, u in enumerate(urls)}
