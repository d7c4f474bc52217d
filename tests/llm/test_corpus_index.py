"""Exact duplicates, ranked search and token alignment against plain versions of each."""

from __future__ import annotations

import gc
import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from stridelab.llm import alignment, exact, search

WORDS = [f"{a}{b}" for a in "bcdfgl" for b in ("ale", "Ori", "unt", "eska")]
DOCUMENT = "doc_id long, text string, rank int, digest string, item_id string"


def documents(spark, texts):
    """Rows with columns whose names the results also use."""
    return spark.createDataFrame([(i, t, 7, "x", "y") for i, t in texts], DOCUMENT)


def digest(text):
    return hashlib.sha256((text or "").encode().lower()).hexdigest()


def test_equal_texts_keep_the_largest_id(spark, monkeypatch):
    monkeypatch.setattr(exact, "BUCKET_DIGESTS", 3)
    monkeypatch.setattr(exact, "FEWEST_BUCKETS", 1)
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choices(WORDS, k=2)) if i % 3 else "THE same É") for i in range(400)]
    texts += [(900, None), (901, ""), (902, "é"), (903, "É"), (904, "x" * 300_000), (905, "X" * 300_000), (None, "ab"), (7000, "AB"), (None, "alone")]
    groups = defaultdict(list)
    for i, t in texts:
        groups[digest(t)].append(i)
    got = exact.exact_duplicates(documents(spark, texts)).collect()
    assert got[0].__fields__ == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    want = [(i, max((x for x in same if x is not None), default=None), len(same), h) for h, same in groups.items() for i in same]
    assert sorted(map(str, [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got])) == sorted(map(str, want))
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact.exact_duplicates(documents(spark, [])).count() == 0


def test_digests_can_leave_the_index_and_come_back(spark, monkeypatch):
    monkeypatch.setattr(exact, "BUCKET_DIGESTS", 50)
    rng, live, index = random.Random(2), {}, exact.DigestIndex(spark, buckets=1)

    def rows(numbers):
        return spark.createDataFrame([(bytes.fromhex(digest(str(x % 700))), x) for x in numbers], "digest binary, doc_id long")

    for _ in range(3):
        gone, new = rng.sample(range(700), 150), rng.choices(range(5000), k=400)
        index = index.update(rows(new), rows(gone))
        for x in gone:
            live.pop(x, None)
        for x in new:
            keep, copies = live.get(x % 700, (x, 0))
            live[x % 700] = (max(keep, x), copies + 1)
        found = {r.digest.hex(): (r.keep_id, r.copies) for r in index.find(rows(range(700))).collect()}
        assert found == {digest(str(x)): v for x, v in live.items()}
    assert index.buckets > 1


def test_a_filter_forgets_only_what_is_deleted():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    kept = exact.CuckooFilter.of(digests[:2500], 1)
    assert all(x in kept for x in digests[:2500])
    assert sum(x in kept for x in digests[2500:]) < 10
    for x in digests[:1000]:
        kept.delete(x)
    assert all(x in kept for x in digests[1000:2500])
    assert sum(x in kept for x in digests[:1000]) < 10


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def ranked(texts, items, top):
    held = [(i, Counter(terms(t))) for i, t in texts]
    n, total = sum(bool(x) for _, x in held), sum(x.total() for _, x in held)
    often = Counter(t for _, x in held for t in x)
    wanted = defaultdict(set)
    for item, text in items:
        if text is not None:
            wanted[item] |= set(terms(text))
    for item, own in wanted.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * often[t] + 1))) for t in own}
        scores = []
        for i, x in held:
            penalty = 50 + 50 * x.total() * n // max(total, 1)
            scores.append((-sum(w * (10**9 * x[t] // (1000 * x[t] + 20 * penalty)) for t, w in weights.items() if x[t]), i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0 and x[1] is not None)[:top], 1))


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_search_ranks_like_a_scan_of_all_documents(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(search, "FIRST_SCORED", 5)
    rng = random.Random(3)
    words = [f"{x}{i}" for x in WORDS for i in range(6)]
    texts = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    texts += [(i + 1000, t) for i, t in texts[:80]] + [(5000, None), (5001, ""), (5002, "... !"), (5003, "É " * 50_000), (None, words[0])]
    items = [(i, " ".join(rng.choices(words, k=k))) for i, k in enumerate((1, 5, 30, 70, 130))]
    items += [(5, None), (6, ""), (7, "nowhere"), (8, "é É"), (1, words[3]), (2, items[2][1])]
    got = search.search(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 20, block_bytes)
    assert sorted(map(tuple, got.collect())) == sorted(ranked(texts, items, 20))


def test_search_without_rows(spark):
    none, items = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(documents(spark, [(1, "a")]), none).count() == 0
    assert search.search(documents(spark, []), items).count() == 0


def tokenizer_files():
    return (open(os.path.join(os.environ["TOKENIZER_DIR"], x), "rb").read() for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def whole_alignment(aligner, text):
    """Groups and links from whole texts' tokens, by the lengths of their bytes."""
    if not text:
        return [], []
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    raw = [[own[x] for x in ids] for own, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
    if any(b"".join(x) != f" {text}".encode() for x in raw):
        return [], []
    ends = [list(itertools.accumulate(map(len, x))) for x in raw]
    groups, last = [], 0
    for cut in sorted({*ends[0]} & {*ends[1]}):
        groups.append("|".join(",".join(str(x) for x, end in zip(ids, own) if last < end <= cut) for ids, own in zip((a, b), ends)))
        last = cut
    spans = [list(zip(ids, [0, *own], own)) for ids, own in zip((a, b), ends)]
    return groups, [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]


def test_tokens_align_as_in_whole_texts(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS + ["漢字", "naïve", "🧿🧿", "don't", "x,", "(y)", "３"], k=12)) for _ in range(40)]
    texts += ["a ", "  a  b", "<|endoftext|> </s> <s>", "a▁b", "\n x\t y   z", "é ́", "a\x00b", "a  b  c", " ", "Ω" * 3000, None, "", texts[0]]
    byte_level, pieces = tokenizer_files()
    aligner = alignment.Aligner(byte_level, pieces)
    want = [whole_alignment(aligner, t) for t in texts]
    counts = Counter(x for _, links in want for x in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = alignment.align_tokens(documents(spark, enumerate(texts)), byte_level, pieces)
    for common in (1_000_000, 20):
        got = alignment.rate_links(rows, common_links=common).orderBy("doc_id").collect()
        assert len(got) == len(texts)
        for row, (groups, links) in zip(got, want):
            assert (row.alignment.n_groups, row.alignment.n_links) == (len(groups), len(links))
            assert row.alignment.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            assert row.n_best == sum(counts[x] == most[x[0]] for x in links)
            assert row.count_sum == sum(counts[x] for x in links)
    assert alignment.rate_links(alignment.align_tokens(documents(spark, []), byte_level, pieces)).count() == 0


def test_parts_of_characters_end_where_their_bytes_do():
    import numpy as np

    starts = np.array([0, 1, 4, 5])  # a space, a character of three bytes, a letter
    ends = alignment.token_ends(starts, np.array([0, 1, 1, 2]), np.array([2, 2, 2, 3]), np.array([2, 1, 1, 1]))
    assert ends.tolist() == [2, 3, 4, 5]


def test_words_known_or_not_give_the_same(monkeypatch):
    byte_level, pieces = tokenizer_files()
    texts = pa.array([" ".join(WORDS[i:]) for i in range(20)])
    whole = alignment.Aligner(byte_level, pieces).align(texts)
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 5)
    small = alignment.Aligner(byte_level, pieces)
    assert pa.concat_arrays([small.align(texts[i : i + 1]) for i in range(20)]).equals(whole)


def test_aligning_new_words_holds_the_collector_of_cycles_back():
    aligner, runs = alignment.Aligner(*tokenizer_files()), []
    texts = pa.array([" ".join(f"{w}{i}" for w in WORDS) for i in range(500)])
    aligner.align(texts[:1])  # imports what it needs
    gc.collect()
    gc.callbacks.append(watch := lambda phase, info: runs.append(phase))
    try:
        aligner.align(texts)
    finally:
        gc.callbacks.remove(watch)
    assert runs.count("start") <= 1 and gc.isenabled()  # one may follow at the end


def test_words_that_a_tokenizer_alters_leave_other_texts_whole():
    aligner = alignment.Aligner(*tokenizer_files())
    first = aligner.align(pa.array(["north", "a▁b", "north a▁b", "south north"])).to_pylist()
    assert [x["n_a"] > 0 for x in first] == [True, False, False, True]
    assert aligner.align(pa.array(["a▁b", "south north"])).to_pylist() == first[1::2]
