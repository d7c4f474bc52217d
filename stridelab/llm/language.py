"""Language identification with a linear-chain conditional random field.

Every word gets a label. A word's own evidence is the sum of learned weights of its
hashed features: the word itself (the lexicon), its first and last bytes and its
n-grams. Learned transitions between neighbouring words tie the labels together, so
switches of language inside a text show in the word labels. Forward-backward gives
each word's probabilities; a document's are their mean.

A chain covers up to ``CHAIN`` words; a longer text has several chains, and every word
is in exactly one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm.common import balanced_sample, remainder, table, text_udf, train_in_task
from stridelab.llm.words import ALPHANUMERIC, Words, ranges

BUCKETS = 1 << 16
CHAIN = 48
WORD_BYTES = 12
UNDETERMINED = "und"


def _word_features(words: Words, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, owners = words.subwords(where, (2, 3), (1, 2, 3, 4))
    return (found % np.uint64(BUCKETS)).astype(np.int64), owners


def _marginals(evidence: np.ndarray, present: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains padded to one length.

    evidence: positive factors [chain, word, label]; transitions: positive factors
    [label, next label]. Returns each word's label probabilities and the expected
    number of each transition.
    """
    chains, length, labels = evidence.shape
    forward = np.empty_like(evidence)
    message = np.full((chains, labels), 1 / labels, evidence.dtype)
    for i in range(length):
        message = (message @ transitions if i else message) * evidence[:, i]
        message /= message.sum(1, keepdims=True)
        forward[:, i] = message
    backward = np.ones_like(evidence)
    for i in range(length - 2, -1, -1):
        message = (evidence[:, i + 1] * backward[:, i + 1]) @ transitions.T
        message /= message.sum(1, keepdims=True)
        backward[:, i] = np.where(present[:, i + 1, None], message, 1)
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    return both, backward


@dataclass
class LanguageModel:
    """Weights [bucket, label] of word features and transition weights [label, next]."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of the texts and each one's probability of every language."""
        words = Words(texts, ALPHANUMERIC)
        where, which = words.distinct()
        buckets, owners = _word_features(words, where)
        scores = np.stack([np.bincount(owners, self.weights[buckets, k], len(where)) for k in range(len(self.labels))], 1)
        factors = np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0)).astype(np.float32)
        chains = -(-words.counts // CHAIN)
        first = words.bounds[:-1].repeat(chains) + CHAIN * ranges(np.zeros(len(chains), np.int64), chains)
        sizes = np.minimum(CHAIN, words.bounds[1:].repeat(chains) - first)
        present = np.arange(CHAIN) < sizes[:, None]
        evidence = np.ones((len(first), CHAIN, len(self.labels)), np.float32)
        evidence[present] = factors[which]
        return words, _marginals(evidence, present, np.exp(self.transitions).astype(np.float32))[0][present]

    def identify(self, texts: pa.Array) -> pa.Array:
        """The likeliest language of each text and its mean probability over the words."""
        words, chances = self.word_probabilities(texts)
        total = np.stack([np.bincount(words.owners, chances[:, k], len(texts)) for k in range(len(self.labels))], 1)
        mean = total / np.maximum(words.counts, 1)[:, None]
        best = mean.argmax(1)
        names = pa.array(self.labels).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(np.clip(mean[np.arange(len(best)), best], 0, 1).astype(np.float64))], ["lang", "score"])


def train_language(texts: pa.Array, langs: np.ndarray, epochs: int = 3, batch: int = 256, rate: float = 0.3) -> LanguageModel:
    """Learn features and transitions by gradient ascent on the conditional likelihood.

    Training chains are spliced from runs of 8 to 40 words of differently labelled
    texts, as code-switched text is, so that transitions are learned too.
    """
    labels = sorted(set(langs.tolist()))
    truth = np.searchsorted(labels, langs)
    rng = np.random.default_rng(3)
    weights = np.zeros((BUCKETS, len(labels)))
    moved = np.full(weights.shape, 1e-6)
    transitions = np.eye(len(labels))
    transitions_moved = np.full(transitions.shape, 1e-6)
    model = LanguageModel(labels, weights, transitions)
    for _ in range(epochs):
        order = rng.permutation(len(truth))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            words = Words(texts.take(pa.array(rows)), ALPHANUMERIC)
            if not len(words):
                continue
            where, which = words.distinct()
            buckets, owners = _word_features(words, where)
            # Runs of words of random length, shuffled, and laid end to end.
            cuts = np.unique(np.concatenate([words.bounds[:-1][words.counts > 0], np.cumsum(rng.integers(8, 41, len(words) // 8 + 1))]))
            cuts = cuts[cuts < len(words)]
            sizes = np.diff(np.append(cuts, len(words)))
            shuffled = rng.permutation(len(cuts))
            spliced = ranges(cuts[shuffled], sizes[shuffled])
            chains = -(-len(spliced) // CHAIN)
            present = (np.arange(chains * CHAIN) < len(spliced)).reshape(chains, CHAIN)
            right = np.eye(len(labels))[truth[rows][words.owners[spliced]]]
            scores = np.stack([np.bincount(owners, weights[buckets, k], len(where)) for k in range(len(labels))], 1)
            evidence = np.ones((chains, CHAIN, len(labels)))
            evidence[present] = np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0))[which[spliced]]
            factors = np.exp(transitions)
            chances, backward = _marginals(evidence, present, factors)
            forward = chances / backward
            forward /= forward.sum(2, keepdims=True)
            after = evidence[:, 1:] * backward[:, 1:]
            pairs = forward[:, :-1, :, None] * factors * after[:, :, None, :]
            pairs /= pairs.sum((2, 3), keepdims=True)
            target = np.zeros_like(evidence)
            target[present] = right
            seen = np.einsum("cij,cik->jk", target[:, :-1], target[:, 1:])
            step = (seen - pairs[present[:, 1:]].sum(0)) / len(spliced)
            transitions_moved += step**2
            transitions += rate * step / np.sqrt(transitions_moved)
            off = (right - chances[present]) / len(spliced)
            for k in range(len(labels)):
                step = np.bincount(buckets, np.bincount(which[spliced], off[:, k], len(where))[owners], BUCKETS)
                moved[:, k] += step**2
                weights[:, k] += rate * step / np.sqrt(moved[:, k])
    return model


@dataclass
class KnownLanguages:
    """Tells texts in a learned language from all others.

    The random field names the language of every word, but compares the learned languages
    with each other only, so it gives foreign text a language too. A word's fit checks the
    name: it is how common the word's features are in that language, in standard deviations
    from the language's own words. A text's fit is the mean of its distinct words'. Words with
    digits don't count, and a long run of letters, as in scripts without spaces, counts as
    several words.
    """

    language: LanguageModel  # has learned from texts in lower case
    shares: np.ndarray  # logarithm of each feature's share in a language: [bucket, label]
    centre: np.ndarray
    spread: np.ndarray
    usual: float = 0.0
    deviation: float = 0.0
    slack: float = np.inf

    def fits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's fit and the number of words it rests on."""
        words, chances = self.language.word_probabilities(pc.utf8_lower(texts))
        where, which = words.distinct()
        counts = _plain(words, where) * -(-(words.ends - words.starts)[where] // WORD_BYTES)
        fit = (_word_fits(self.shares, words, where) - self.centre) / self.spread
        # A word counts once for every language it has in a text.
        labelled = which * fit.shape[1] + chances.argmax(1)
        owners, labelled = np.divmod(np.unique(words.owners * max(fit.size, 1) + labelled), max(fit.size, 1))
        counts = counts.repeat(fit.shape[1])[labelled]
        many = np.bincount(owners, counts, len(texts))
        return np.bincount(owners, fit.ravel()[labelled] * counts, len(texts)) / np.maximum(many, 1), many

    def limit(self, many: np.ndarray) -> np.ndarray:
        """The lowest fit of a text in a learned language; short texts vary more."""
        return self.usual - self.slack - 5 * self.deviation / np.sqrt(np.maximum(many, 1))

    def known(self, texts: pa.Array) -> pa.Array:
        fit, many = self.fits(texts)
        return pa.array((many > 0) & (fit >= self.limit(many)))


def _plain(words: Words, where: np.ndarray) -> np.ndarray:
    """Which words have no digit."""
    digits = np.append(0, np.cumsum((words.data >= 0x30) & (words.data <= 0x39)))
    return digits[words.ends[where]] == digits[words.starts[where]]


def _word_fits(shares: np.ndarray, words: Words, where: np.ndarray) -> np.ndarray:
    buckets, owners = _word_features(words, where)
    many = np.bincount(owners, minlength=len(where))
    return np.stack([np.bincount(owners, shares[buckets, k], len(where)) / many for k in range(shares.shape[1])], 1)


def learn_known_languages(texts: pa.Array, langs: np.ndarray) -> KnownLanguages | None:
    """Count features in every other text; the texts between them set the limit."""
    labels, truth = np.unique(langs, return_inverse=True)
    if not len(labels):
        return None
    order = np.argsort(truth, kind="stable")
    taught, others = order[::2], order[1::2]
    words = Words(pc.utf8_lower(texts.take(pa.array(taught))), ALPHANUMERIC)
    where, which = words.distinct()
    buckets, owners = _word_features(words, where)
    plain, label = _plain(words, where), truth[taught][words.owners]
    often = np.stack([np.bincount(which[label == k], minlength=len(where)) * plain for k in range(len(labels))], 1)
    found = np.stack([np.bincount(buckets, often[owners, k], BUCKETS) for k in range(len(labels))], 1) + 0.5
    shares = np.log(found / found.sum(0))
    fit, total = _word_fits(shares, words, where), np.maximum(often.sum(0), 1)
    centre = (fit * often).sum(0) / total
    language = train_language(pc.utf8_lower(texts), langs)
    model = KnownLanguages(language, shares, centre, np.sqrt(((fit - centre) ** 2 * often).sum(0) / total) + 1e-3)
    fit, many = model.fits(texts.take(pa.array(others)))
    fit, many = fit[many > 0], many[many > 0]
    if len(fit):
        model.usual = float(np.average(fit, weights=many))
        model.deviation = float(np.sqrt(np.mean(many * (fit - model.usual) ** 2)))
        model.slack = 0.0
        model.slack = 0.25 + max(0.0, float(np.quantile(model.limit(many) - fit, 0.999)))
    return model


def labelled_texts(documents: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` whole documents of each language; ``at`` is the order in which to learn."""
    rows = balanced_sample(documents.select("doc_id", "lang", "text"), "doc_id", "lang", per_language)
    return rows.where(F.col("text").isNotNull()).select("text", "lang", F.xxhash64("doc_id").alias("at"))


def _texts_and_languages(sample: pa.Table) -> tuple[pa.Array, np.ndarray]:
    rows = sample.sort_by("at")
    return pa.concat_arrays(rows["text"].chunks or [pa.array([], pa.string())]), np.array(rows["lang"].to_pylist(), dtype=str)


def fit_language(documents: DataFrame, per_language: int = 500) -> LanguageModel:
    """Train on about ``per_language`` whole documents of each language."""
    return train_language(*_texts_and_languages(labelled_texts(documents, per_language).toArrow()))


def in_known_language(documents: DataFrame, text: str, per_language: int = 500) -> Column:
    """Whether a text is in one of the languages that ``documents`` are labelled with.

    Each word is given a language, and the text has to read like the languages of its words.
    False for texts that are null or have no word of letters, and when there are no labels.
    """
    model = train_in_task(labelled_texts(documents, per_language), lambda rows: learn_known_languages(*_texts_and_languages(rows)))
    if model is None:
        return F.lit(False)
    return F.col(text).rlike(r"\p{L}") & text_udf(model.known, "boolean")(F.col(text))


def identify_language(model: LanguageModel, text: str | Column) -> Column:
    """A struct of the language and its score.

    Texts that are null or have no letter are ``und`` with score 0, as is everything
    when the model has learned no language.
    """
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.labels:
        return unknown
    found = text_udf(model.identify, "lang string, score double")(text)
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning outside the held-out quarter."""
    documents = table(spark, root, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = fit_language(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify_language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
