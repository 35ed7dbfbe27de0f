"""Vector, archive and URL operators on small made-up rows."""

import hashlib

import numpy as np

from emporium.llm.pivot_index import link_near_vectors
from emporium.llm.url_templates import filter_urls, longest_rule, url_host, url_path
from emporium.llm.vantage_tree import nearest_vectors
from emporium.llm.warc import read_archive, storage_uri, write_archive
from emporium.sources.tables import fresh_dir

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    near = np.repeat(base[:20], 4, axis=0) + 0.03 * rng.normal(size=(80, 16))
    points = np.vstack([base, near, base[:5]]).astype(np.float32)
    rows = [(i, p.tolist(), None if i == 7 else i % 2) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    return points, spark.createDataFrame(rows + [(1000 + i, v, 0) for i, v in enumerate(odd)], SCHEMA)


def test_near_vectors_match_brute_force(spark):
    points, table = _vectors(spark)
    units = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    label = np.arange(len(points)) % 2
    linked = (units @ units.T >= 0.93) & (label[:, None] == label)
    linked[7], linked[:, 7] = False, False
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in link_near_vectors(table).collect()}
    assert len(found) == len(points) + 6
    assert [found[i].n_links for i in range(len(points))] == linked.sum(1).tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(6))
    assert link_near_vectors(table.limit(0)).count() == 0


def test_nearest_vectors_are_exact_with_factor_one(spark):
    points, table = _vectors(spark)
    found = nearest_vectors(table, table.filter("vec_id % 10 = 0"), k=4, factor=1.0).collect()
    exact = points.astype(float)
    for query in range(0, len(points), 10):
        away = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(len(points)), away)) if i != query][:4]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_archive_reads_back_every_page(spark):
    long = "é<p>" * 50
    pages = [(5, "http://b.example/x", long), (3, None, long), (9, "no url\r\n", long), (1, "http://b.example/x", "short"),
             (2, "http://b.example/x", "short"), (4, "http://" + "a" * 3000 + "/", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    read = {r.page_id: r for r in read_archive(table, write_archive(table, fresh_dir(spark, "archive"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in read.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), 1: ("response", None), 2: ("response", None),
        4: ("response", None)}
    assert hashlib.sha256(read[3].payload).digest() == hashlib.sha256(long.encode()).digest()
    assert bytes(read[4].payload) == b""


def test_url_templates_follow_labels(spark):
    rows = [(i, f"https://A.example/{'ads' if i % 2 else 'news'}/{i}?q=/#f", None if i > 60 else i % 2 == 1) for i in range(90)]
    rows += [(100, None, None), (101, "no host", None)]
    urls = spark.createDataFrame(rows, "id long, url string, unwanted boolean")
    parts = urls.withColumns({"host": url_host(urls.url), "path": url_path(urls.url)})
    found = {r.id: r for r in filter_urls(parts).collect()}
    assert found[3].host == "a.example" and found[3].path == "/ads/3" and found[101].host == found[100].path == ""
    assert all(found[i].rejected == (i % 2 == 1) for i in range(90))
    rules = {"example/": "allow", "a.example/ads/1": "block"}
    ruled = parts.select("id", longest_rule(parts.host, parts.path, rules).alias("rule")).filter("id in (1, 3, 100)")
    assert [r.rule for r in ruled.orderBy("id").collect()] == ["a.example/ads/1", "example/", None]


def test_archive_of_large_pages(spark):
    pages = [(i, f"http://example.org/{i}", chr(97 + i) * 9_000_000) for i in range(5)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    read = read_archive(table, write_archive(table, fresh_dir(spark, "archive")))
    sizes = {r.page_id: (r.n, r.first) for r in read.selectExpr(
        "page_id", "octet_length(payload) as n", "substr(cast(payload as string), 1, 1) as first").collect()}
    assert sizes == {i: (9_000_000, chr(97 + i)) for i in range(5)}


def test_storage_address():
    assert storage_uri("s3a://bucket/a/b") == storage_uri("s3n://bucket/a/b") == "s3://bucket/a/b"
    assert storage_uri("hdfs://host/a") == "hdfs://host/a" and storage_uri("/tmp/s3a") == "/tmp/s3a"
