"""Path templates: depth, wildcards, merging and rejection.  All addresses are made up for the test."""

import pytest

from aurix.llm.url_templates import judge_urls, with_templates


def _judged(spark, urls, rules):
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()
    assert sorted(r.id for r in found) == list(range(len(urls)))
    return {urls[r.id]: r for r in found}


def test_branches_differ_at_any_depth(spark):
    deep = "http://a.org/1/b/c/d/e"
    urls = [f"{deep}/{kind}/{page}{i}" for kind in ("bad", "good") for page in ("x", "y") for i in range(200)]
    found = _judged(spark, urls, [(verdict, "a.org", f"/1/b/c/d/e/{kind}/x") for verdict, kind in (("block", "bad"), ("allow", "good"))])
    assert {(u.split("/")[-2], r.verdict) for u, r in found.items()} == {("bad", "block"), ("good", "allow")}
    assert {r.template for r in found.values()} == {"/*/b/c/d/e/bad", "/*/b/c/d/e/good"}


def test_varied_segments_become_wildcards(spark):
    urls = [f"http://a.org/user{i}/{kind}/0" for i in range(100) for kind in ("spam", "news")]
    rules = [("block" if kind == "spam" else "allow", "a.org", f"/user{i}/{kind}") for i in range(10, 20) for kind in ("spam", "news")]
    rules += [("block", "a.org", f"/user{i}/spam") for i in range(20, 80)]
    found = _judged(spark, urls, rules)
    assert {r.template for r in found.values()} == {"/*/spam", "/*/news"}
    assert found["http://a.org/user99/spam/0"].verdict == "block" and found["http://a.org/user99/news/0"].verdict == "allow"


@pytest.mark.parametrize("n", [1, 300])
def test_hosts_without_examples_are_allowed(spark, n):
    urls = [f"http://bad.org/a/{i}" for i in range(n)] + ["http://clean.org/a", "http://clean.org", None, "", "http:///a"]
    found = _judged(spark, urls, [("block", "bad.org", "/")])
    assert {r.verdict for u, r in found.items() if u and "bad" in u} == {"block"}
    assert {r.verdict for u, r in found.items() if not u or "bad" not in u} == {"allow"}


def test_similar_branches_share_their_examples(spark):
    """Branches with few blocked pages each are judged by all of them; one that differs stands alone."""
    blocked = {"p": 8, "q": 8, "r": 8, "s": 8, "t": 8, "mixed": 40, "fine": 0}
    rows = [("a.org", f"/{b}", "block" if i < n else "allow") for b, n in blocked.items() for i in range({"mixed": 100, "fine": 400}.get(b, 8))]
    found = {r.template: r.share for r in with_templates(spark.createDataFrame(rows, "host string, path string, verdict string")).distinct().collect()}
    assert found["/fine"] < 0.05 and len({found[f"/{b}"] for b in "pqrst"}) == 1
    assert found["/mixed"] < found["/p"]


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string"), [("block", "a.org", "/")]).count() == 0
