"""Aligning the tokens that two tokenizers give the same text.

One tokenizer is a byte-level BPE, the other a piece model with byte fallback. Both
report which characters of the text each token covers; these spans are the coarse cuts.
Where several tokens share a character the spans can't tell them apart, and the tokens'
decoded bytes give the exact ends.

Neither vocabulary has a token that runs over a single space into the next word, so a
text is the sum of its words: each distinct word is encoded and aligned once, and a
document only adds up its words.

How common a link between two token ids is can only be told from the whole corpus. The
links of every document are stored, counted, and joined with their counts. The most
common ones, which make up most rows and are bounded in number, are broadcast; the
others are joined by a shuffle.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.common import table, text_udf
from stridelab.llm.words import ranges
from stridelab.session import fresh_path

#: A single space between two other characters.
WORD_CUT = re.compile(r"(?<=\S) (?=\S)")
LONGER_SPACE = re.compile(r" \s|\s |^ | $")
#: Aligned words that a worker remembers.
KNOWN_WORDS = 600_000
#: Links whose counts are broadcast at most.
COMMON_LINKS = 1_000_000
ALIGNMENT = "n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, links: array<long>, times: array<int>"


def words_of(text: str | None) -> list[str]:
    """The text's words, cut at single spaces; longer white space stays inside a word."""
    if not text:
        return []
    return WORD_CUT.split(text) if LONGER_SPACE.search(text) else text.split(" ")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(0x100 + i): x for i, x in enumerate(others)}


def token_ends(starts: np.ndarray, begins: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The byte where each token ends, from the byte where each character starts, the
    characters between which the tokens lie, and the tokens' lengths in bytes.

    A span that is empty, or that ends after the next one begins, belongs to a token that
    holds a part of a character; its end follows from the bytes so far.
    """
    following = np.append(begins[1:], ends[-1:])
    return np.where((begins == ends) | (following < ends), np.cumsum(lengths), starts[ends])


class Rows(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        return row


@contextmanager
def no_collector() -> Iterator[None]:
    """Encoding makes many small lists, which the collector of cycles would visit again and again in vain."""
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


class Aligner:
    """Both tokenizers, and the words aligned so far.

    ``known`` gives a word's row in the other fields: ``exact`` (whether both tokenizers
    give the word back), ``totals`` (tokens of both sides, groups and links), ``texts``
    (its groups, as ``a1,a2|b1;a3|b2;``) and ``links``, from ``first`` on.
    """

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_buffer(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(alphabet[c] for c in x) if all(c in alphabet for c in x) else x.encode() for x in names]
        self.b_bytes = [
            bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
            for i, x in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        if any(re.search(r"\S ", x.decode(errors="replace")) for x in (*self.a_bytes, *self.b_bytes)):
            raise ValueError("a token that runs over the end of a word can't be aligned word by word")
        # Every id as text, followed by what separates it from the next one.
        self.a_texts, self.b_texts = (np.array([[f"{i},", f"{i}{end}"] for i in range(len(x))], object) for x, end in ((self.a_bytes, "|"), (self.b_bytes, ";")))
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.known = Rows()
        self.texts: list[str] = []
        self.exact, self.totals = np.zeros(0, bool), np.zeros((0, 4), np.int64)
        self.first, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode and align new words, which take the next rows."""
        one = self.a.encode_batch([f" {x}" for x in words], add_special_tokens=False)
        two = self.b.encode(words, return_type="offset_mapping", num_threads=1)
        coded = [[x.ids for x in one], [x.offsets for x in one], [x["ids"] for x in two], [x["offsets"] for x in two]]
        data = [f" {x}".encode() for x in words]
        exact = self._given_back(data, coded[0], self.a_bytes) & self._given_back(data, coded[2], self.b_bytes)
        self.exact = np.concatenate([self.exact, exact])
        if not exact.all():  # the others count as words without tokens
            data, *coded = ([x if whole else x[:0] for x, whole in zip(part, exact)] for part in (data, *coded))
        # From here on all words are one text, end to end.
        byte_ends = np.cumsum([len(x) for x in data])
        starts = np.flatnonzero(np.frombuffer(b"".join(data), np.int8) >= -64)  # not inside a character
        word_starts = np.searchsorted(starts, np.append(0, byte_ends[:-1]))
        starts = np.append(starts, byte_ends[-1])
        a, a_counts, a_ends = self._flat(*coded[:2], self.a_sizes, word_starts, starts)
        b, b_counts, b_ends = self._flat(*coded[2:], self.b_sizes, word_starts, starts, added=1)
        # Between two neighbouring ends of either side lie one token of each: a link.
        at_a, at_b = np.zeros((2, byte_ends[-1] + 1), bool)
        at_a[a_ends] = at_b[b_ends] = True
        ends, both = np.flatnonzero(at_a | at_b), np.flatnonzero(at_a & at_b)
        links = a[np.searchsorted(a_ends, ends)] * len(self.b_bytes) + b[np.searchsorted(b_ends, ends)]
        n_groups, n_links = (np.diff(np.searchsorted(x, byte_ends, "right"), prepend=0) for x in (both, ends))
        # A group's text has its tokens of the first side, then those of the second.
        a_group, b_group = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        texts = np.empty(len(a) + len(b), object)
        texts[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.a_texts[a, (both[a_group] == a_ends).astype(int)]
        texts[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = self.b_texts[b, (both[b_group] == b_ends).astype(int)]
        texts, stops = texts.tolist(), np.cumsum(a_counts + b_counts).tolist()
        self.texts += ["".join(texts[x:y]) for x, y in zip([0, *stops], stops)]
        self.totals = np.concatenate([self.totals, np.stack([a_counts, b_counts, n_groups, n_links], 1)])
        self.first = np.concatenate([self.first, len(self.links) + np.cumsum(n_links) - n_links])
        self.links = np.concatenate([self.links, links])

    @staticmethod
    def _given_back(data: list[bytes], ids: list[list[int]], tokens: list[bytes]) -> np.ndarray:
        """Whether each word's tokens have exactly its bytes."""
        return np.fromiter((b"".join([tokens[i] for i in x]) == whole for x, whole in zip(ids, data)), bool, len(data))

    @staticmethod
    def _flat(ids: list, spans: list, sizes: np.ndarray, word_starts: np.ndarray, starts: np.ndarray, added: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, tokens of each word and ends in bytes. ``added`` characters in front of a word aren't in its spans."""
        counts = np.array([len(x) for x in ids])
        flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
        begins, ends = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * len(flat)).reshape(-1, 2).T + np.repeat(word_starts + added, counts)
        begins[(np.cumsum(counts) - counts)[counts > 0]] -= added
        return flat, counts, token_ends(starts, begins, ends, sizes[flat])

    def align(self, texts: pa.Array) -> pa.Array:
        """An ALIGNMENT of each text; one that is null, empty or not given back exactly has no tokens."""
        with no_collector():
            return self._align([words_of(x) for x in texts.to_pylist()])

    def _align(self, cut: list[list[str]]) -> pa.Array:
        before = len(self.known)
        rows = [list(map(self.known.__getitem__, x)) for x in cut]
        if before < len(self.known) > KNOWN_WORDS:
            self.forget()
            before, rows = 0, [list(map(self.known.__getitem__, x)) for x in cut]
        if before < len(self.known):
            self.learn(list(islice(self.known, before, None)))
        if not self.exact.all():
            altered = set(np.flatnonzero(~self.exact).tolist())
            rows = [x if altered.isdisjoint(x) else [] for x in rows]
        digests = [hashlib.sha256("".join([self.texts[i] for i in x])[:-1].encode()).hexdigest() if x else "" for x in rows]
        counts, words = np.array([len(x) for x in rows], np.int64), np.fromiter(chain.from_iterable(rows), np.int64)
        sums = np.cumsum(np.concatenate([np.zeros((1, 4), np.int64), self.totals[words]]), 0)[np.append(0, np.cumsum(counts))]
        totals, owners = np.diff(sums, axis=0), np.repeat(np.arange(len(rows)), counts)
        sizes, width = self.totals[words, 3], len(self.a_bytes) * len(self.b_bytes)
        held = np.sort(np.repeat(owners, sizes) * width + self.links[ranges(self.first[words], sizes)])
        new = np.flatnonzero(np.diff(held, prepend=-1))
        held, times = held[new], np.diff(new, append=len(held))
        ends = np.append(0, np.cumsum(np.bincount(held // width, minlength=len(rows))))
        a, b = np.divmod(held % width, len(self.b_bytes))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, kind)) for x, kind in ((a << 32 | b, pa.int64()), (times, pa.int32()))]
        return pa.StructArray.from_arrays([*map(pa.array, totals.T.copy()), pa.array(digests, pa.string()), *lists], ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"])


@functools.lru_cache(1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(documents: DataFrame, byte_level: bytes, pieces: bytes, column: str = "alignment") -> DataFrame:
    """Add each text's token counts, groups and links between the two tokenizers.

    ``byte_level`` is the content of a tokenizer file for ``tokenizers``, ``pieces`` that
    of a ``sentencepiece`` model. The new struct has n_a, n_b, n_groups, n_links,
    groups_sha256 (of ``a1,a2|b1;a3|b2``, empty without tokens), and the distinct links with the times each
    occurs. A text that is null, empty, or that either tokenizer alters, has no tokens.
    """

    def score(texts: pa.Array) -> pa.Array:
        return _aligner(byte_level, pieces).align(texts)

    return documents.withColumn(column, text_udf(score, f"struct<{ALIGNMENT}>")("text"))


def link_counts(aligned: DataFrame, column: str = "alignment") -> DataFrame:
    """For each link between two token ids (a, b): how many rows hold it, and whether no
    other link of the same ``a`` is in more rows."""
    counts = aligned.select(F.explode(f"{column}.links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = counts.withColumn("a", F.shiftright("link", 32)).withColumn("b", F.col("link").bitwiseAND(F.lit((1 << 32) - 1)))
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(best, "a").select("link", "a", "b", "n", (F.col("n") == F.col("most")).alias("is_best"))


def rate_links(aligned: DataFrame, column: str = "alignment", common_links: int = COMMON_LINKS) -> DataFrame:
    """Add to ``aligned`` n_best, the links that are their ``a``'s most common ones, and
    count_sum, the rows that hold each link, summed over the links.

    Rows are rated one by one, repeated ones too. Input columns of the two names are replaced.
    """
    spark = aligned.sparkSession
    aligned.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path := fresh_path(spark, "alignments"))
    rows = spark.read.parquet(path)
    link_counts(rows, column).write.parquet(path := fresh_path(spark, "links"))
    counts = spark.read.parquet(path).select("link", "n", "is_best")
    # At most so many links can each have this share of all occurrences.
    least = (counts.agg(F.sum("n")).first()[0] or 0) / common_links
    common, rare = counts.where(F.col("n") > least), counts.where(F.col("n") <= least)
    held = rows.select("row_number", F.explode(F.arrays_zip(f"{column}.links", f"{column}.times")).alias("held")).select("row_number", F.col("held.links").alias("link"), "held.times")
    rated = held.join(F.broadcast(common), "link").union(held.join(F.broadcast(common), "link", "left_anti").join(rare, "link").select("link", "row_number", "times", "n", "is_best"))
    sums = rated.groupBy("row_number").agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return rows.drop("n_best", "count_sum").join(sums, "row_number", "left").drop("row_number").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """For every document: its tokens in both vocabularies, how they group and link, and how usual the links are.

    ``tokenizers`` is the folder of the tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    byte_level, pieces = (open(os.path.join(folder, x), "rb").read() for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    rated = rate_links(align_tokens(table(spark, root, "documents").select("doc_id", "text"), byte_level, pieces).drop("text"))
    return rated.select("doc_id", "alignment.n_a", "alignment.n_b", "alignment.n_groups", "alignment.n_links", "n_best", "count_sum", "alignment.groups_sha256")
