"""Source divergence and lexical search against plain Python, and quality on held-out texts."""

import math
import random
import re
from collections import Counter, defaultdict

from emporium.llm.lexical_search import search_items
from emporium.llm.quality import score_quality, train_quality
from emporium.llm.source_divergence import audit_sources

# Made-up texts with the odd cases that corpora hold.
ODD_TEXTS = [None, "", "  ", "!!", "Über über ÜBER", "a A a. b-b b7b", "naïve 語 語語 x" * 3, "word " * 3000]


def made_up_documents(n=160):
    rng = random.Random(3)
    words = ["Ab", "ab", "cd7", "é", "É", "语", "the", "of", "Of"] + [f"w{chr(97 + k)}{chr(97 + k % 7)}" for k in range(26)]
    rows = [(k, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 60))),
             rng.choice(["en", "de", "en", None]), rng.choice(["s1", "s1", "s2", "s3", None, ""])) for k in range(n)]
    rows += [(n + k, text, "en", "s2") for k, text in enumerate(ODD_TEXTS)]
    rows += [(n + 100 + k, rows[5][1], "en", "s1") for k in range(15)]
    return rows + [(n + 200, "only here", "xx", "s1"), (n + 201, None, "yy", "s1"), (n + 202, "", "yy", "s2")]


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain_divergence(rows, least_docs=3, top=200):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= least_docs]
        own = {s: c for (at, s), c in groups.items() if at == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        gain = lambda a, b: (a - b) ** 2 // b
        for s in own:
            pair = [(sum(gain(p[s][t], p[other][t]) for t in kept), other) for other in own if other != s]
            term = [(gain(p[s][t], q[t]), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, values in (("pair", pair), ("term", term)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1) if part == "pair" or k <= top]
    return sorted(out)


def test_source_divergence_equals_plain_arithmetic(spark):
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)
    found = audit_sources(documents.withColumn("total", documents["doc_id"]))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows)
    assert sorted(map(tuple, audit_sources(documents, top_terms=2).collect())) == plain_divergence(rows, top=2)
    assert audit_sources(documents.limit(0)).count() == 0


def plain_search(rows, items, k=10):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    bags = {doc_id: Counter(split(text)) for doc_id, text, *_ in rows}
    n, total = sum(1 for b in bags.values() if b), sum(sum(b.values()) for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    out = []
    for item, text in items:
        terms = split(text)
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in terms}
        scores = []
        for doc_id, bag in bags.items():
            m = 100 - 75 + 75 * sum(bag.values()) * n // total
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_lexical_search_equals_scoring_every_document(spark):
    rows = made_up_documents()
    items = [(1, "ab the THE the wcc"), (2, "É语 é"), (3, "nowhere to be found"), (4, None), (5, rows[5][1]), (6, "word 語語"), (7, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)
    queries = spark.createDataFrame(items + items[:1], "item_id long, text string")
    expected = plain_search(rows, items)
    found = search_items(documents, queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected
    # In several passes, and with fewer results than documents of the best class.
    assert sorted(map(tuple, search_items(documents, queries, block_chars=20).collect())) == expected
    assert sorted(map(tuple, search_items(documents, queries, k=3).collect())) == plain_search(rows, items, k=3)
    assert search_items(documents.limit(0), queries).count() == 0
    assert search_items(documents, queries.limit(0)).count() == 0


def test_quality_finds_bad_passages_in_held_out_texts(spark):
    rng = random.Random(4)

    def text(good):
        words = [rng.choice(["river", "stone", "garden", "letter", "of", "the", "was"]) for _ in range(rng.choice([40, 400, 900]))]
        if not good:
            at = rng.randrange(len(words) - 30)
            words[at : at + 30] = [w.upper() + "!!" for w in words[at : at + 30]]
        return " ".join(words) + "."

    rows = [(k, text(k % 4 > 0), int(k % 4 > 0)) for k in range(600)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(r[0], r[2]) for r in rows if r[0] < 400] + [(0, 1), (1, None), (None, 1), (2, 7), (9999, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(documents, train_quality(documents, labels)).collect()}
    right = sum((scores[k] >= 0.5) == bool(good) for k, _, good in rows if k >= 400)
    assert right >= 190


def test_quality_of_odd_texts_and_one_sided_labels(spark):
    odd = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(len(ODD_TEXTS))], "doc_id long, quality int")
    scored = score_quality(odd.withColumn("other", odd["score"]), train_quality(odd, labels)).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r.score <= 1 and r.other == "kept" for r in scored)
    assert scored[0].score == scored[1].score
    assert train_quality(odd, labels.filter("quality = 1")) == 1.0
    assert train_quality(odd, labels.limit(0)) == 0.5
    assert score_quality(odd.limit(0), 0.5).count() == 0
