"""Text operators against brute force, exact answers or held-out accuracy, odd rows included."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from stridelab.llm import attention, decontaminate, dedup, language, mixing, neighbours, pages, quality, scoring, threads, toxicity, words

DOCUMENT = "doc_id long, text string, lang string, source string"
VOCABULARY = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ale", "ori", "unt", "eska", "im")]


def prose(rng: random.Random, n: int, words: list[str] = VOCABULARY) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    return [(900, None, None, None), (901, "", "en", "a"), (902, " \n ", "en", None), (903, "123 ...", None, "a"), (904, "é" * 70_000 + " x", "en", "a")]


def test_classifiers_find_what_marks_a_class_in_unseen_texts(spark, odd_rows):
    rng = random.Random(1)
    texts = [prose(rng, 60) + (" vilescum" if i % 4 == 0 else "") for i in range(400)]
    marks = np.array([int(i % 4 == 0) for i in range(400)])
    df = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts[300:])] + odd_rows, DOCUMENT)
    model = toxicity.train_toxicity(pa.array(texts[:300]), marks[:300])
    got = {r.doc_id: r.s for r in df.select("doc_id", toxicity.toxicity_score(model, "text").alias("s")).collect()}
    assert all((got[i] >= toxicity.THRESHOLD) == bool(marks[300 + i]) for i in range(100))
    junk = [t if i % 4 else " | ".join(t.split()) for i, t in enumerate(texts)]
    model = quality.train_quality(pa.array(junk[:300]), 1 - marks[:300], epochs=8)
    scores = model.score(pa.array([*junk[300:], None, ""])).to_numpy()
    assert np.mean((scores[:100] >= 0.5) == (marks[300:] == 0)) > 0.95
    assert all(0 <= x <= 1 for x in [*got.values(), *scores])


def test_language_of_whole_and_mixed_texts(spark, odd_rows):
    rng = random.Random(2)
    one, two = [w + "ing" for w in VOCABULARY], [w + "heit" for w in VOCABULARY]
    rows = [(i, prose(rng, 50, (one, two)[i % 2]), ("en", "de")[i % 2], "s") for i in range(200)]
    model = language.fit_language(spark.createDataFrame(rows, DOCUMENT), 100)
    got = {r.doc_id: r.found for r in spark.createDataFrame(rows[:20] + odd_rows, DOCUMENT).select("doc_id", language.identify_language(model, "text").alias("found")).collect()}
    assert all(got[i]["lang"] == ("en", "de")[i % 2] for i in range(20))
    assert all(got[i]["lang"] == language.UNDETERMINED for i in (900, 901, 902, 903)) and got[904]["lang"] != language.UNDETERMINED
    _, chances = model.word_probabilities(pa.array([prose(rng, 20, one) + " " + prose(rng, 20, two)]))
    assert (chances[:15, model.labels.index("en")] > 0.5).all() and (chances[-15:, model.labels.index("de")] > 0.5).all()


@pytest.mark.parametrize("block_bytes", [1 << 24, 200])
def test_benchmark_words_equal_brute_force(spark, odd_rows, block_bytes):
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate((25, 12, 10, 4, 1, 0, 30))] + [(7, None), (0, "again " + prose(rng, 11))]
    texts = [prose(rng, 30) + " " + " ".join((rng.choice(items)[1] or "").split()[2:]).upper() + ". " + prose(rng, 9) for _ in range(60)]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)] + odd_rows
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows: dict[tuple, set] = {}
    for i, text in items:
        words = split(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(i))
    found = decontaminate.find_overlap(spark.createDataFrame(rows, DOCUMENT), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    for row in found.collect():
        words, hit, ids = split(row.text), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= owners
        assert (row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == (len(words), len(hit), sorted(ids))


def test_near_duplicate_groups_equal_brute_force(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(dedup, "TILE", 8)  # so that buckets of this size are cut
    rng = random.Random(4)
    texts = [prose(rng, n) for n in (3, 3, 5, 40, 80)]
    base = prose(rng, 120).split()
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(120)] = "changed"
        texts.append(" ".join(copy))
    rows = [(i, t, "en", "s") for i, t in enumerate(texts + texts[:3])] + odd_rows

    def shingles(text: str | None) -> set:
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in dedup.near_duplicates(spark.createDataFrame(rows + rows[:2], DOCUMENT)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert dedup.near_duplicates(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_neighbours_are_mostly_the_true_ones(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 1500)] + rng.normal(size=(1500, 16)) * 0.3
    vectors[7] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [1.0]), (2400, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 100 = 0"), block=6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1500, 100)) and got[100][0] == (7, 0.0)
    right = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        true = [i for i in np.argsort(distance, kind="stable") if i != query][:10]
        right += len(set(true) & {i for i, _ in found})
        assert all(abs(distance[i] - s) < 1e-9 for i, s in found)
    assert right >= 0.9 * 10 * len(got)
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_search_ranks_few_of_its_candidates(monkeypatch):
    rng, ranked, rank = np.random.default_rng(1), [], neighbours.nearest
    vectors = rng.normal(size=(4000, 8))
    ids = np.concatenate([np.arange(3000), np.arange(1000)])  # a thousand ids come twice, with different vectors
    asked = vectors[1500:1540]
    tables = neighbours.Tables(rng.normal(size=(8, neighbours.TABLES * neighbours.PROJECTIONS)), np.full(neighbours.TABLES * neighbours.PROJECTIONS, 0.5), 1000.0)
    monkeypatch.setattr(neighbours, "nearest", lambda k, query, *rest: ranked.append(len(query)) or rank(k, query, *rest))
    rows = pa.record_batch({"vec_id": ids, "embedding": pa.array(vectors.tolist())})
    found = next(neighbours.Search(tables, ids[1500:1540], asked, 1, 10)(iter([rows]))).to_pylist()
    for i, query in enumerate(range(1500, 1540)):  # the cells are so wide that every vector is a candidate
        distances = {}
        for number, distance in zip(ids.tolist(), np.sqrt(((vectors - asked[i]) ** 2).sum(1)).tolist()):
            distances[number] = min(distance, distances.get(number, np.inf))
        expected = sorted((distance, number) for number, distance in distances.items() if number != query)[:10]
        assert [(r["score"], r["vec_id"]) for r in found if r["query_id"] == query] == expected
    assert sum(ranked) < 4000 * 40 / 4


def test_queries_far_from_all_others_have_all_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(size=(30, 16)) * 5, np.repeat(rng.normal(size=(20, 16)), 50, 0) + rng.normal(size=(1000, 16)) * 0.001])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id < 40"), block=15).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(got) == list(range(40)) and all(len(x) == 10 for x in got.values())
    for query in range(30):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        assert got[query] == [i for i in np.argsort(distance, kind="stable") if i != query][:10]


def test_main_text_of_a_page():
    # A page made up for the test.
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, and this sentence is long enough to look like prose to anyone.</div>
    <article><h1>Title &amp; more</h1><p>First&nbsp;<b>part</b><br>of it.<p>Short.<div class=ad>Buy now, buy all of it, buy today!</div></article>
    <section id="comments"><article><p>I, a reader, have an opinion on this that I want to share.</p></article></section><footer>(c) me</footer>"""
    assert pages.main_text(page) == "Title & more\n\nFirst part of it.\n\nShort."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<!-- x") == ""
    article = "<article><p>This is the text of an article, long enough to be told from a menu.</p></article>"
    for before in ("<select><option>en<option>de</select>", "<datalist><option value=a><option value=b></datalist>", '<svg class="i"/>', "<svg><svg></svg>x</svg>", "<button>Go<svg/></button>", "<head><title>T</title><meta name=a>", "<object data=/a/>x</object>", "</svg>"):
        assert pages.main_text(f"<html>{before}{article}") == "This is the text of an article, long enough to be told from a menu."
    rng = random.Random(6)
    for _ in range(30):  # the cut is the cheapest labelling of all
        evidence = [rng.uniform(-2, 2) for _ in range(7)]
        edges = [(a, b, rng.random()) for a in range(7) for b in range(a) if rng.random() < 0.5]
        cost = lambda keep: sum(max(x, 0) if not k else max(-x, 0) for x, k in zip(evidence, keep)) + sum(w for a, b, w in edges if keep[a] != keep[b])
        best = min(cost([bool(i >> j & 1) for j in range(7)]) for i in range(128))
        assert cost(pages.minimum_cut(evidence, edges)) == pytest.approx(best)


def test_replies_follow_what_they_quote(spark):
    # Mail made up for the test.
    rows = [(1, "Shall we meet?\nOn Monday", "a"), (2, "Yes!\nThey wrote:\n> Shall we meet?\n> On Monday", "b"), (3, "> Yes!\nGood.\n>> Shall we meet?", "a"), (4, "thanks", "c"), (5, "thanks", "d"), (6, "> thanks\nWelcome", "e"), (7, None, None), (8, "> nobody wrote this", "f")]
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in threads.link_conversations(spark.createDataFrame(rows, "message_id long, text string, best string")).collect()}
    assert got == {1: (1, 0, None, "Shall we meet?\nOn Monday"), 2: (1, 1, 1, "Yes!"), 3: (1, 2, 2, "Good."), 4: (4, 0, None, "thanks"), 5: (5, 0, None, "thanks"), 6: (4, 1, 4, "Welcome"), 7: (7, 0, None, ""), 8: (8, 0, None, "")}


def test_shortages_go_to_siblings_first(spark):
    capacity = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 50.0}
    assert mixing.allocate(capacity, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.allocate({("a", "x"): 10.0, ("b", "z"): 500.0}, {}, 100) == {("a", "x"): 10, ("b", "z"): 90}
    rows = [(i, None if i % 5 == 0 else "s", 10 if i % 7 else None) for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, n int"), ["source"], "n", share=0.5, epochs=4)
    tokens: dict = {}
    for r in mixed.collect():
        tokens[r.source] = tokens.get(r.source, 0) + r.copies * (r.n or 0)
    half = sum(n or 0 for *_, n in rows) / 4
    assert tokens.keys() == {None, "s"} and all(half <= x <= half + 10 for x in tokens.values())


def test_base_scores_equal_counts_and_odd_texts_have_scores(spark, odd_rows):
    rng = random.Random(8)
    rows = [(i, prose(rng, 40), "en", "s") for i in range(80)] + odd_rows
    df = spark.createDataFrame(rows, DOCUMENT)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], scoring.TOKENIZER), "rb") as file:
        got = {r.doc_id: r for r in scoring.score_texts(df, df.where("doc_id < 40").select("text"), file.read(), common=20).collect()}
    split = lambda t: [*(t or "").split(), None]
    seen = [w for _, t, *_ in rows[:40] for w in split(t)]
    for i, text, *_ in rows:
        words = split(text)
        base = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in seen for w in words), len(seen))
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_texts_outside_the_first_sample_teach_the_model(spark):
    rng = random.Random(9)
    rows = [(i, "north wind south rain " * 500 if i % 2 else prose(rng, 500)) for i in range(400)]
    asked = [(0, "north wind south rain " * 10), (1, "rain south wind north " * 10)]
    df, both = (spark.createDataFrame(x, "doc_id long, text string") for x in (rows, asked))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], scoring.TOKENIZER), "rb") as file:
        got = {r.doc_id: r.score for r in scoring.score_texts(both, df, file.read(), sample=0).collect()}
    assert got[0] > got[1] + 10 and got[0] > -40


def test_subwords_of_known_words_are_remembered(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], scoring.TOKENIZER), "rb") as file:
        ranks = file.read()
    encoding, asked = attention._encoding(ranks)[0], []
    encode = encoding.encode_to_numpy
    monkeypatch.setattr(encoding, "encode_to_numpy", lambda text: asked.append(text) or encode(text))
    want = [encoding.encode_ordinary(f" {x}") for x in ("zyxa", "zyxb\u00e9", "zyxc")]
    end = len(attention._encoding(ranks)[1]) - 1
    for texts, ids in ((["Zyxa zyxb\u00e9"], want[:2]), (["zyxb\u00e9 zyxc ZYXA"], [want[1], want[2], want[0]])):
        found = words.Words(pa.array(texts))
        stream, bounds = attention.token_stream(ranks, found, *found.distinct())
        assert stream.tolist() == [*itertools.chain(*ids), end] and bounds.tolist() == [0, len(stream)]
    assert sorted(" ".join(asked).split()) == ["zyxa", "zyxb\u00e9", "zyxc"]


def test_gradients_say_how_the_loss_changes():
    rng = np.random.default_rng(3)
    model = attention.start_attention(np.arange(1600, 0, -1))
    bounds = np.append(0, np.cumsum(rng.integers(1, attention.WINDOW + 1, 90)))
    stream = rng.integers(0, 1599, bounds[-1])
    first, text, _ = model.windows(bounds)
    found = attention.gradients(model, *model.inputs(model.slot[stream], bounds, first, text), len(stream))
    for name, x in model.parameters.items():
        way, losses = found[name] / np.linalg.norm(found[name]), []
        for step in (0.01, -0.01):
            model.parameters[name] = (x + step * way).astype(np.float32)
            losses.append(-model.score(stream, bounds).sum() * np.log(10) / len(stream))
        model.parameters[name] = x
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(np.linalg.norm(found[name]), rel=0.05)


def test_only_positions_to_score_are_attended_from():
    rng = np.random.default_rng(5)
    model = attention.start_attention(np.arange(1600, 0, -1))
    before = rng.integers(0, 1600, (3, attention.WINDOW))
    (*_, weights, mixed), (*_, later, mixed_later) = model.attend(before), model.attend(before, attention.OVERLAP)
    assert later.shape == (3, attention.WINDOW - attention.OVERLAP, attention.WINDOW)
    assert later == pytest.approx(weights[:, attention.OVERLAP :], abs=1e-6)
    assert mixed_later == pytest.approx(mixed.reshape(3, attention.WINDOW, -1)[:, attention.OVERLAP :].reshape(mixed_later.shape), abs=1e-5)


def test_scores_stay_right_when_odds_are_large():
    rng = np.random.default_rng(6)
    model = attention.start_attention(np.arange(1600, 0, -1))
    stream, bounds = rng.integers(0, 1599, 500), np.array([0, 3, 3, 90, 500])
    scores = model.score(stream, bounds)
    for name in ("class_bias", "member_bias"):
        model.parameters[name] = model.parameters[name] + np.float32(200)  # alike for all, so no share changes
    assert model.score(stream, bounds) == pytest.approx(scores, rel=1e-4) and (scores <= 0).all()


def test_corpus_keeps_only_languages_it_is_labelled_with(spark, odd_rows):
    rng = random.Random(10)
    one, two = [w + "ing" for w in VOCABULARY], [w + "heit" for w in VOCABULARY]
    clean = [(i, prose(rng, rng.randint(3, 80), (one, two)[i % 2]), ("en", "de")[i % 2], "s") for i in range(400)]
    clean += [(400, clean[0][1].upper(), None, "s"), (401, prose(rng, 30, one) + " " + prose(rng, 30, two), None, "s")]
    foreign = ["Все люди рождаются свободными и равными в своем достоинстве и правах.", "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。", " ".join("".join(rng.choices("qwxyzkvj", k=6)) for _ in range(40))]
    rows = clean + [(500 + i, t, None, "s") for i, t in enumerate(foreign)] + odd_rows[:4]
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()}
    assert kept == {r[0] for r in clean}


def test_a_text_has_to_read_like_the_language_identified():
    rng = random.Random(11)
    texts = pa.array([prose(rng, 40, [w + ("ing", "heit")[i % 2] for w in VOCABULARY]) for i in range(200)])
    model = language.learn_known_languages(texts, np.array(["en", "de"] * 100))
    assert model.known(texts).to_pylist() == [True] * 200
    model.language.weights = model.language.weights[:, ::-1]  # takes each language for the other
    assert model.known(texts).to_pylist() == [False] * 200


def test_corpus_drops_copies_that_are_80_percent_similar(spark):
    words = prose(random.Random(11), 104).split()  # 100 shingles
    near, far = (" ".join(words[:-n] + [f"new{i}" for i in range(n)]) for n in (10, 13))  # 90 of 110 and 87 of 113 are shared
    rows = [(1, " ".join(words), "en", "s"), (2, near, "en", "s"), (3, " ".join(words[::-1]), "en", "s"), (4, far[::-1], "en", "s"), (5, " ".join(words)[::-1], "en", "s")]
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()}
    assert kept == {1, 3, 4, 5}


def test_corpus_drops_copies_that_share_or_lack_an_id(spark):
    one, two, three, four = (prose(random.Random(i), 40) for i in range(12, 16))
    rows = [(1, one, "en", "s"), (1, one, "en", "s"), (2, two, "en", "s"), (2, three, "en", "s"), (None, one, "en", "t"), (None, four, "en", "s"), (None, four, "en", "t"), (None, four, "en", "t"), (3, two, "en", "s")]
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()]
    assert len(kept) == 4 and {text for _, text in kept} == {one, two, three, four} and (3, two) in kept
