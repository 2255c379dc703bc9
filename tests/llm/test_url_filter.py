"""URL filter: rules, domains and host reputations.  All pages, hosts and texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aerolap.llm import url_filter
from aerolap.llm.lookups import look_up
from aerolap.llm.queries import judged_urls

PAGES = "page_id bigint, url string, html string, host string, rule string"


def line(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(9))


@pytest.mark.parametrize("url, host, path, rule", [
    ("http://A.Example.ORG/es/x?q=1", "a.example.org", "/es/x", "example.org/es/"),
    ("https://example.org/en/17#top", "example.org", "/en/17", "example.org/en/1"),
    ("https://example.org/en/27", "example.org", "/en/27", "org/"),
    ("ftp://myexample.org/es/", "myexample.org", "/es/", "org/"),
    ("http://example.org?x=/es/", "example.org", "", None),
    ("http://a.com/fr", "a.com", "/fr", None),
    ("x://ÄB.com/de/://", "Äb.com", "/de/://", "com/de/"),
    ("example.org/es/", "", "", None), ("", "", "", None), (None, "", "", None), ("://", "", "", None),
])
def test_longest_rule(spark, url, host, path, rule):
    rules = ["org/", "com/fr/", "example.org/es/", "example.org/en/1", "com/de/"]
    parts = spark.createDataFrame([(url,)], "url string").select(*[
        c.alias(n) for c, n in zip(url_filter.split_url(F.col("url")), ("host", "path"))])
    row = parts.select("host", "path", url_filter.matching_rule(F.col("host"), F.col("path"), rules).alias("rule")).first()
    assert tuple(row) == (host, path, rule)


def test_registered_domains(spark):
    cases = {"a.b.example.com": ("example.com", "com"), "x.shop.co.uk": ("shop.co.uk", "co.uk"), "shop.uk": ("shop.uk", "uk"),
             "co.uk": ("co.uk", "co.uk"), "com": ("com", "com"), "10.1.2.3": ("10.1.2.3", ""), "": ("", "")}
    df = spark.createDataFrame([(s,) for s in cases], "site string")
    got = {r.site: (r.d, r.s) for r in df.select("site", *[
        c.alias(n) for c, n in zip(url_filter._levels(F.col("site")), "ds")]).collect()}
    assert got == cases


def test_hosts_that_show_bad_texts_are_blocked(spark):
    rng = random.Random(6)
    good, bad = [line(rng) for _ in range(40)], [line(rng) for _ in range(40)]
    texts = [(t, False) for t in good] + [(t + "\n" + good[0][:20], True) for t in bad] + [(None, True), (bad[0], None)]
    documents = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, b) for i, (_, b) in enumerate(texts)], "doc_id bigint, bad boolean")
    pages, every = [], iter(range(10_000))
    for host, share, n in (("spam.evil.com", 0.95, 300), ("new.evil.com", 1.0, 1), ("fine.good.com", 0.03, 60), ("one.good.com", 1.0, 1),
                           *((f"h{i}.evil.com", 0.95, 20) for i in range(8)), *((f"h{i}.good.com", 0.03, 20) for i in range(8))):
        for _ in range(n):
            text = rng.choice(bad if rng.random() < share else good)
            pages.append((next(every), f"http://{host}/p", f"<p>{text}</p><script>x('</p>')</script><p>{line(rng)}", "a", "b"))
    pages += [(next(every), "http://unseen.evil.com/", None, None, None), (next(every), None, "", None, None),
              (None, "http://fine.good.com/ok", f"<p>{good[1]}", None, None)]
    got = url_filter.judge(spark.createDataFrame(pages, PAGES), "html", documents, labels, allow=["h1.evil.com/"], block=["h1.good.com/"])
    rows = got.select("page.url", "host", "verdict", "bad_share").collect()
    assert len(rows) == len(pages)
    verdicts = {r.host: r.verdict for r in rows}
    assert verdicts["spam.evil.com"] == verdicts["h2.evil.com"] == verdicts["h1.good.com"] == "block"
    assert {h: verdicts[h] for h in ("fine.good.com", "one.good.com", "h1.evil.com", "")} == dict.fromkeys(
        ("fine.good.com", "one.good.com", "h1.evil.com", ""), "allow")
    share = {r.host: r.bad_share for r in rows}
    # Without labelled pages of its own, a host is judged like its domain; a single page moves it little.
    assert share["unseen.evil.com"] > 0.8 and share["one.good.com"] < 0.3


def test_without_labelled_texts_and_on_empty_tables(spark, scratch_dir):
    nothing = spark.createDataFrame([], "doc_id bigint, text string, bad boolean")
    pages = spark.createDataFrame([(1, "http://a.com/x", "<p>text", None, None)] * 2, PAGES)
    assert [r.verdict for r in url_filter.judge(pages, "html", nothing, nothing).collect()] == ["allow"] * 2
    for name, schema in (("pages", "page_id bigint, url string, html string"), ("documents", "doc_id bigint, text string"),
                         ("labels", "doc_id bigint, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert judged_urls(spark, scratch_dir).count() == 0


def test_look_up_deals_frequent_keys_over_tasks(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"))
    table = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("most")).where("key % 5 = 0").cache()
    got = look_up(rows, table, "key", F.col("id"), share=0.01)
    want = rows.join(table.drop("rows"), "key").select(*got.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
