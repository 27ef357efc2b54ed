"""Each text operator against a plain version of itself, and on odd rows."""

import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from itemsift.llm import (byte_pairs, components, host_rules, importance, language, main_text, mixing, near_copies, top_products,
                          toxicity)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


def made_up_text(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 4))) for _ in range(n))


def test_languages_are_told_apart(spark, odd_docs):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, 60, "abcdef" if i % 2 else "efghij"), "one" if i % 2 else "two") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 40"))
    got = language.identify_languages(docs.where("doc_id >= 40"), profiles, ["doc_id"]).collect()
    assert len(got) == 20 and all(r["lang_pred"] == ("one" if r["doc_id"] % 2 else "two") for r in got)
    odd = {r["doc_id"]: r for r in language.identify_languages(odd_docs, profiles, ["doc_id"]).collect()}
    assert len(odd) == odd_docs.count() and odd[0]["lang_pred"] == odd[2]["lang_pred"] == "und"
    assert language.identify_languages(docs.limit(0), language.learn_profiles(docs.limit(0)), ["doc_id"]).count() == 0


def test_copies_of_a_text_are_chosen_one_by_one(spark):
    copies = spark.range(1000).selectExpr("id as doc_id", "'the same words again' as text", "'one' as lang")
    assert language.learn_profiles(copies, max_docs=20).languages == ["one"]


def test_toxic_words_are_learned_and_found_disguised(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, 50) + (" zorkish" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert lexicon.score("some long text with a Z0RKISH word") >= toxicity.TOXIC_FROM
    assert lexicon.score("a text without") == lexicon.score(None) == lexicon.score("") == 0
    got = toxicity.score_toxicity(docs, lexicon, ["doc_id", "toxic"]).collect()
    assert all(r["predicted"] == r["toxic"] for r in got)
    assert toxicity.score_toxicity(odd_docs, lexicon, ["doc_id", "size"]).count() == odd_docs.count()


def test_exceptions_cancel_hits():
    lexicon = toxicity.Lexicon({"scun": 3.0}, frozenset({"scunthorpe"}), 1.0)
    assert lexicon.score("scunthorpe") == 0 and lexicon.score("scunner") > 0


def plain_measures(text):
    words = WORDS.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    at = {}
    for k in range(len(words) - 7):
        at.setdefault(tuple(words[k:k + 8]), []).append(k)
    repeated = {k + j for v in at.values() if len(v) > 1 for k in v for j in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_rule_measures_equal_a_plain_count(spark, odd_docs):
    rng = random.Random(3)
    rows = [(100 + i, " ".join(rng.choice("abc") for _ in range(rng.randint(0, 60))) + rng.choice(["", " |", "\na b\na b"]), "s")
            for i in range(60)]
    docs = odd_docs.select("doc_id", "text", "source").union(spark.createDataFrame(rows, DOCS))
    got = {r["doc_id"]: r for r in host_rules.judged(docs).collect()}
    for row in docs.collect():
        assert tuple(got[row["doc_id"]][m] for m in host_rules.MEASURES) == plain_measures(row["text"])


def test_documents_of_bad_hosts_go(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, 40 if i % 10 == 0 else 5), "bad") for i in range(100)]
    rows += [(100 + i, made_up_text(rng, 40), f"good{i % 5}") for i in range(100)] + [(999, made_up_text(rng, 40), None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r["doc_id"] for r in host_rules.keep_good(docs).collect()}
    assert kept == set(range(100, 200)) | {999}
    assert host_rules.keep_good(docs).columns == docs.columns and host_rules.keep_good(docs.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body class="main"><header><a href=/>Home</a></header>
<nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>Title &amp; more</h1></header><p>First   <b>bold</b>text<br>goes on.<p>Tiny.<aside>Related things</aside>
<form>Name <input></form><div class="comments"><p>I, a reader, have much to say about this article and say it.</p></div></article>
<div class="sidebar"><p>Nothing to see in this bar beside the text, go on.</p></div><footer>&copy; us</footer>"""


def test_main_text_is_the_article_only():
    assert main_text.main_text(PAGE) == "Title & more\nFirst boldtext goes on.\nTiny."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") == ""


@pytest.mark.parametrize("before, after", [
    ('<div class="content with-sidebar"><article>', "</article>"), ('<article class="post reviews">', "</article>"),
    ('<form action="/"><div class="content">', "</div>"), ('<form><div class="with-sidebar"><main>', "</main>")])
def test_wrappers_of_the_whole_page_do_not_hide_the_article(before, after):
    said = "The river rose again last night and took the old bridge with it."
    page = f"""<body><nav><a href=/>Home</a></nav>{before}<h1>News</h1><p>{said}<p>{said}{after}
<div class="comments"><p>I, a reader, have much to say about this article and say it.</p></div>
<aside><article>Another story that has a few more words than one would think.</article></aside></div></form>
<footer>All of this belongs to us and to nobody else in the world.</footer>"""
    assert main_text.main_text(page) == f"News\n{said}\n{said}"


@pytest.mark.parametrize("icon", ['<svg class="icon" />', "<svg/>", "<math/>", "<svg><path d='M0 0'/>", "<object data=a>",
                                  "<svg/><svg><text>unseen</text></svg>"])
def test_icons_do_not_swallow_the_text_after_them(icon):
    said = "The river rose again last night and took the old bridge with it."
    page = f"<article><h1>{icon}News</h1><p>{said}</p></article><footer><svg/>Us</footer>"
    assert main_text.main_text(page) == f"News\n{said}"
    later = f"<article><h1><svg/>News</h1><p>{said}</p><svg><text>unseen</text></svg></article>"
    assert main_text.main_text(later) == f"News\n{said}"


def test_cut_is_the_cheapest():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randint(1, 7)
        evidence = [rng.randint(-6, 6) for _ in range(n)]
        edges = [(a, b, rng.randint(0, 4)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(side):
            return sum(max(0, -e) if s else max(0, e) for e, s in zip(evidence, side)) + sum(
                c for a, b, c in edges if side[a] != side[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.article_side(evidence, edges)) == best


@pytest.mark.parametrize("block", [8_192, 40])
def test_top_products_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_products, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(top_products, "QUERY_BLOCK", max(3, block // 8))
    rng = np.random.default_rng(6)
    vectors = rng.integers(-5, 6, (150, 8))
    rows = [(i, [float(x) / 64 for x in v]) for i, v in enumerate(vectors.tolist())]
    odd = [(500, None), (501, [None] * 8), (520, [float("nan")] * 8), (540, [math.inf] * 8), (None, [1.0] * 8)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = docs.select("vec_id", top_products.whole_components(docs["embedding"]).alias("components"))
    got = [tuple(r) for r in top_products.top_products(whole, whole["vec_id"] % 10 == 0, 7).collect()]
    want = []
    for q in range(0, 150, 10):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(150) if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(got) == want
    assert top_products.top_products(whole.limit(0), whole["vec_id"] % 10 == 0).count() == 0


@pytest.mark.parametrize("block", [8_192, 60])
def test_repeated_vectors_take_one_place(spark, monkeypatch, block):
    monkeypatch.setattr(top_products, "CANDIDATE_BLOCK", block)
    rng = np.random.default_rng(12)
    vectors = rng.integers(-5, 6, (150, 2, 8)).tolist()
    # Each ID has one vector three times and another one once.
    rows = [(i, v) for i, (a, b) in enumerate(vectors) for v in (a, a, a, b)]
    docs = spark.createDataFrame(rows, "vec_id long, components array<long>")
    got = [tuple(r) for r in top_products.top_products(docs, docs["vec_id"] % 10 == 0, 7).collect()]
    want = []
    for q in range(0, 150, 10):
        best = sorted((-int((np.array(vectors[q]) @ np.array(vectors[i]).T).max()), i) for i in range(150) if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(got) == want


def test_only_candidates_within_the_bounds_are_scored(monkeypatch):
    rng = np.random.default_rng(13)
    rows = np.floor(rng.normal(0, 8, (2000, 64)))
    queries, ids, scored = rows[:50], np.arange(2000), []
    einsum = np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b: scored.append(len(a)) or einsum(how, a, b))
    q, found, s = top_products.best_products(queries, rows, np.arange(50)[:, None] == ids, ids, 20)
    assert 0 < sum(scored) < 0.1 * 50 * 2000
    products = queries @ rows.T
    products[np.arange(50), np.arange(50)] = -np.inf
    want = np.argsort(-products, axis=1, kind="stable")[:, :20]
    assert np.array_equal(found.reshape(50, 20), want) and np.array_equal(s, products[q, found])


def test_tokens_equal_the_public_library(spark, odd_docs):
    codec = byte_pairs.default_codec()
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(7)
    signs = " \n\t aab'sll \x1c\x85é²½漢字🙂0123.,!_　"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 50))) for _ in range(3000)]
    texts += [r["text"] or "" for r in odd_docs.collect()]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == public.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    rows = {r["doc_id"]: r["token_ids"] for r in byte_pairs.with_tokens(odd_docs, codec, ["doc_id"]).collect()}
    assert rows == {r["doc_id"]: public.encode_ordinary(r["text"] or "") for r in odd_docs.collect()}


def test_resampling_keeps_what_reads_well(spark):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, 80, "abcdefghij" if i % 5 else "#$%&*|"), i % 5 > 0) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows[:150]], "doc_id long, quality int")
    assert {r["doc_id"] for r in importance.resample(docs, labels).collect()} == {i for i, _, g in rows if g}
    assert importance.resample(docs, labels.limit(0)).count() == 300
    values = spark.createDataFrame([(float(x),) for x in [5, 1, 1, 3, 9, 9]], "v double")
    assert [importance.kth_largest(values, "v", k, 2) for k in range(1, 7)] == [9, 9, 5, 3, 1, 1]


def plain_components(texts, words, percent):
    sets = {i: set(zip(*[t[k:] for k in range(min(words, len(t)))])) for i, t in
            ((i, (text or "").lower().split()) for i, text in texts) if t}
    ids = sorted(sets)
    place = {i: k for k, i in enumerate(ids)}
    links = [(place[a], place[b]) for a in ids for b in ids
             if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    a, b = np.array(links or np.empty((0, 2)), int).reshape(-1, 2).T
    root = components.roots(len(ids), a, b)
    return {i: ids[root[place[i]]] if i in place else i for i, _ in texts}


@pytest.mark.parametrize("block", [1_500, 12])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block, odd_docs):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng = random.Random(9)
    texts = [(r["doc_id"] + 1000, r["text"]) for r in odd_docs.collect() if (r["text"] or "").isascii()]
    for family in range(4):
        words = made_up_text(rng, 120).split()
        for k in range(25):
            mine = list(words)
            for _ in range(k % 5):
                mine[rng.randrange(120)] = "new"
            texts.append((family * 100 + k, " ".join(mine)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_copies.near_copies(docs, 3, 85).collect()}
    want = plain_components(texts, 3, 85)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert all(r["kept"] == (i == want[i]) for i, r in got.items())
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["id"]: r["root"] for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_mix_reaches_its_targets(spark, odd_docs):
    rng = random.Random(10)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), "abcd"[min(3, i % 7)]) for i in range(2000)] + [(5000, "x y", None)]
    docs = spark.createDataFrame(rows, DOCS)
    sizes = docs.select("doc_id", "source", mixing.words_in(docs["text"]).alias("size"))
    plan = {r["source"]: r for r in mixing.plan_mix(sizes).collect()}
    total = sum(r["source_size"] for r in plan.values())
    assert math.isclose(sum(r["target"] for r in plan.values()), 1.5 * total)
    taken = {}
    for row in mixing.mixed(docs).collect():
        taken[row["source"]] = taken.get(row["source"], 0) + len(row["text"].split())
    for source, row in plan.items():
        assert row["target"] <= 2 * row["source_size"]
        assert abs(taken.get(source, 0) - row["target"]) <= 40
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(odd_docs).columns == odd_docs.columns and mixing.mixed(docs.limit(0)).count() == 0
