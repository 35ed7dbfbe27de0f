"""Text operators on small made-up rows, against plain Python or exact round trips."""

import itertools
import os
import random

import pytest

from emporium.llm.bpe import decode_ids, encode_text, load_ranks, token_characters
from emporium.llm.chat import format_conversations, read_conversations
from emporium.llm.language import identify_languages, sample_languages
from emporium.llm.mixing import mix_sources
from emporium.llm.shingle_join import group_similar_texts
from emporium.llm.toxicity import score_toxicity, train_toxicity

ODD_TEXTS = [None, "", " \n\t ", "one", "😀 é x  \r\n y", "<|turn|></s>[INST] \\ <\\/s>", "word " * 30_000]


@pytest.fixture(scope="module")
def ranks(spark):
    return load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _components(texts):
    sets = {}
    for key, text in texts:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return {key: (len(sets[key]), root[key]) for key in sets}


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(2)
    quoted = [f"q{i}" for i in range(40)]
    rows = []
    for group in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 30, 120]))] + quoted * (group % 3 == 0)
        for _ in range(rng.choice([1, 2, 6])):
            text = list(base)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = f"x{rng.randrange(99)}"
            rows.append((len(rows), " ".join(text)))
    rows += [(1000 + i, text) for i, text in enumerate(ODD_TEXTS + ODD_TEXTS)]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in rows], "doc_id long, text string, set_key string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_texts(docs.repartition(5)).collect()}
    assert found == _components(rows)
    assert group_similar_texts(docs.limit(0)).count() == 0


def test_token_ids_decode_to_the_text(spark, ranks):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id long, text string")
    ids = docs.select("text", encode_text(docs.text, ranks).alias("ids"))
    for row in ids.select("text", decode_ids(ids.ids, ranks).alias("back"), token_characters(ids.ids, ranks).alias("at"), "ids").collect():
        assert bytes(row.back).decode() == (row.text or "")
        assert len(row.at) == len(row.ids) and row.at == sorted(row.at)


def test_chat_reads_back_and_masks_assistant_texts(spark, ranks):
    # Made-up turns.
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant", None] * 3, ODD_TEXTS))]
    turns = spark.createDataFrame(rows + [(None, None, "user", "x")], "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in read_conversations(format_conversations(turns, ranks), ranks).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(role or "", text or "") for _, _, role, text in rows]
    assert back[1].trained == [text or "" for _, _, role, text in rows if role == "assistant"]
    assert back[1].rendered.count("<|turn|>") == len(rows) and len(back) == 2


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 9), None if i % 5 == 0 else "s" * (i % 3 + 1)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, "only null")], "doc_id long, text string, source string")
    found = mix_sources(docs).toPandas()
    assert len(found) == 301 and (found["taken"] <= 3 * found["size"]).all()
    by_source = found.merge(docs.drop("text").toPandas(), on="doc_id").groupby("source", dropna=False)
    assert ((by_source["taken"].sum() - by_source["target"].first()).abs() <= 0.5).all()
    assert abs(by_source["target"].first().sum() - found["size"].sum()) < 1e-6
    assert mix_sources(docs.limit(0)).count() == 0


def test_classifiers_on_odd_rows_and_held_out_texts(spark):
    rng = random.Random(3)
    vocabulary = {lang: ["".join(rng.choices(letters, k=6)) for _ in range(60)] for lang, letters in
                  (("aa", "abcde"), ("bb", "fghij"))}
    rows = []
    for i in range(600):
        lang = "aa" if i % 2 else "bb"
        words = rng.choices(vocabulary[lang], k=30) + ["wretchling"] * (i % 4 == 0)  # a made-up insult
        rows.append((i, " ".join(words), lang, int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, rest = table.filter("doc_id < 400"), table.filter("doc_id >= 400")
    odd = spark.createDataFrame([(k, t) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string")

    model = train_toxicity(train, train.select("doc_id", "toxic"))
    assert score_toxicity(rest, model).filter("(score >= 0.5) != (toxic = 1)").count() == 0
    assert score_toxicity(odd, model).filter("score >= 0 and score < 0.5").count() == len(ODD_TEXTS)

    assert identify_languages(rest, train).filter("lang_pred != lang").count() == 0
    assert [r.lang_pred for r in identify_languages(odd, train).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert identify_languages(odd, train.limit(0)).filter("lang_pred = 'und'").count() == len(ODD_TEXTS)


def test_language_samples_hold_different_texts(spark):
    words = ["".join(pair) for pair in itertools.product("abcdefg", repeat=2)][:40]
    texts = spark.createDataFrame([(w, "aa") for w in words for _ in range(30)] + [("zz", "bb")], "text string, lang string")
    for wanted in (10, 64):
        drawn = sample_languages(texts, "text", "lang", sample_texts=wanted)["aa"].decode().split()
        assert len(drawn) == len(set(drawn)) == min(wanted, 40)


def test_insults_are_found_beside_any_punctuation_and_without_spaces(spark):
    rng = random.Random(4)
    # Made-up insults among made-up words.
    latin = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50)]
    signs = [chr(0x4E00 + i) for i in range(300)]
    rows = []
    for i in range(800):
        toxic = int(i % 4 == 0)
        if i % 8 < 4:
            text = " ".join(rng.choices(latin, k=20) + ["wretchling"] * toxic)
        else:
            text = "".join(rng.choices(signs, k=20) + ["龍龜"] * toxic + rng.choices(signs, k=20))
        rows.append((i, text, toxic))
    train = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(train, train.select("doc_id", "toxic"))
    clean = " ".join(latin[:9])
    insults = [f"{clean} {before}wretchling{after}" for before, after in ("¡!", "“”", "«»", "  ", "—…", "😀😀", "、。")]
    insults += ["".join(signs[:30]) + "龍龜" + "".join(signs[30:40]), "abc龍龜"]
    texts = spark.createDataFrame([(t, 1) for t in insults] + [(clean, 0), ("".join(signs[:40]), 0)], "text string, toxic int")
    assert [r.text for r in score_toxicity(texts, model).filter("(score >= 0.5) != (toxic = 1)").collect()] == []


def test_toxicity_tells_words_apart_by_all_their_letters(spark):
    # Made-up words stand in for insults; a harmless word begins like the long one.
    rng = random.Random(8)
    insult, harmless, short = "щбрыкозявчатый", "щбрыколистный", "жбя"
    plain = ["дом", "река", "очень", "большой", "старый", "город", "жбяка"]
    texts = [(k, " ".join(rng.choices(plain, k=20) + [insult if k % 2 else short] * (k % 4 < 2))) for k in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 < 2)) for k, _ in texts], "doc_id long, toxic int")
    cases = {"insult": f"это {insult} дом", "capitals": f"это «{insult.upper()}»!", "short": f"он {short}, да",
             "harmless": f"это {harmless} дом", "longer": "это жбяка и дом"}
    found = score_toxicity(spark.createDataFrame(list(cases.items()), "case string, text string"), train_toxicity(documents, labels))
    toxic = {r.case for r in found.collect() if r.score >= 0.5}
    assert toxic == {"insult", "capitals", "short"}
