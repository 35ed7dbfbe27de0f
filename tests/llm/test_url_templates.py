"""URL templates on hosts whose paths have many different first segments."""

from emporium.llm.url_templates import filter_urls


def test_labelled_sections_keep_their_verdict_among_many(spark):
    rows = [("a.org", f"/ads/x{i}", True) for i in range(50)]
    rows += [("a.org", f"/section{chr(97 + i)}/{page}", False) for i in range(24) for page in "pqrs"]
    # Each user has few pages, but all users together tell what the second segment means.
    rows += [("b.org", f"/user{chr(97 + i)}/{kind}/{page}", kind == "ads") for i in range(26) for kind in ("ads", "blog") for page in "pq"]
    asked = {("a.org", "/ads/new"): True, ("a.org", "/sectiona/new"): False, ("a.org", "/adds/new"): False,
             ("b.org", "/newcomer/ads/p"): True, ("b.org", "/usera/ads/new"): True, ("b.org", "/newcomer/blog/p"): False}
    urls = spark.createDataFrame(rows + [(*url, None) for url in asked], "host string, path string, unwanted boolean")
    found = filter_urls(urls).filter("unwanted IS NULL").collect()
    assert {(r.host, r.path): r.rejected for r in found} == asked


def test_a_deep_segment_can_decide(spark):
    rows = [("a.org", f"/a/b/c/d/e/{kind}/{page}", kind == "ads") for kind in ("ads", "news") for page in "pqrstuvwxyz"]
    asked = {"/a/b/c/d/e/ads/new": True, "/a/b/c/d/e/news/new": False, "/other": False}
    urls = spark.createDataFrame(rows + [("a.org", path, None) for path in asked], "host string, path string, unwanted boolean")
    found = filter_urls(urls).filter("unwanted IS NULL").collect()
    assert {r.path: r.rejected for r in found} == asked


def test_labels_of_other_hosts_reject_nothing(spark):
    rows = [("bad.org", f"/ads/{k}", True) for k in range(60)] + [("good.org", f"/news/{k}", False) for k in range(40)]
    rows += [("new.org", "/ads/1", None), (None, None, None), ("new.org", "/ads/1", None)]
    urls = spark.createDataFrame(rows, "host string, path string, unwanted boolean").selectExpr("*", "'kept' AS segments", "1 AS node")
    found = filter_urls(urls)
    assert found.columns == ["host", "path", "unwanted", "segments", "node", "template", "rejected"]
    assert {(r.host, r.rejected, r.segments) for r in found.collect()} == {
        ("bad.org", True, "kept"), ("good.org", False, "kept"), ("new.org", False, "kept"), (None, False, "kept")}
    assert found.count() == len(rows) and filter_urls(urls.limit(0)).count() == 0
    assert filter_urls(urls.filter("unwanted IS NULL")).filter("rejected").count() == 0
