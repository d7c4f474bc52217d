"""A small causal self-attention language model in numpy.

Tokens are the subwords of lower-cased words, and an end of text. One attention layer
reads the tokens before, a feed-forward layer follows, and the next token's probability
is that of its class times that within the class, so a prediction looks at a few dozen
numbers instead of the whole vocabulary. Subwords outside the model's vocabulary share
one slot, whose probability is divided by their smoothed counts.

Long texts are scored in overlapping windows. Each token is scored once, by the first
window that holds it, with at least ``OVERLAP`` tokens (or the text's start) before it.
"""

from __future__ import annotations

import base64
import functools
from dataclasses import dataclass
from typing import Any

import numpy as np

from stridelab.llm.words import Words, ranges

WINDOW, OVERLAP = 32, 8
WIDTH, HIDDEN = 16, 32
CLASSES, MEMBERS = 40, 40
#: Words whose subwords a worker remembers, before it begins anew.
KNOWN_WORDS = 400_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]


@functools.lru_cache(1)
def _encoding(ranks: bytes) -> tuple[Any, np.ndarray]:
    """The tokenizer of a rank file's content, and which of its ids begin with a space."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    spaced = np.zeros(max(table.values()) + 2, bool)
    spaced[[i for piece, i in table.items() if piece[:1] == b" "]] = True
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), spaced


class Subwords:
    """The subword ids of the words that a worker has met, by the words' hashes, which are kept in order."""

    def __init__(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def find(self, ranks: bytes, words: Words, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.hashes[where]
        at = np.searchsorted(self.hashes, hashes)
        met = np.append(self.hashes, np.uint64(0))[at] == hashes
        met &= at < len(self.hashes)
        rows = np.append(self.rows, 0)[at]
        new = np.flatnonzero(~met)
        if len(new):
            new = new[np.argsort(hashes[new])]
            ids, starts = _encode(ranks, words, where[new])
            rows[new] = np.arange(len(self.rows), len(self.rows) + len(new))
            self.ids, self.starts = np.append(self.ids, ids.astype(np.int32)), np.append(self.starts[:-1], len(self.ids) + starts)
            self.hashes, self.rows = np.insert(self.hashes, at[new], hashes[new]), np.insert(self.rows, at[new], rows[new])
        starts = self.starts[rows]
        sizes = self.starts[rows + 1] - starts
        return self.ids[ranges(starts, sizes)].astype(np.int64), np.append(0, np.cumsum(sizes))


_met: dict[bytes, Subwords] = {}


def subwords(ranks: bytes, words: Words, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of the given words, all different, end to end, and where each word's begin."""
    if ranks not in _met or len(_met[ranks].rows) > KNOWN_WORDS:
        _met.clear()
        _met[ranks] = Subwords()
    return _met[ranks].find(ranks, words, where)


def _encode(ranks: bytes, words: Words, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoding, spaced = _encoding(ranks)
    sizes = words.ends[where] - words.starts[where]
    text = np.full(sizes.sum() + len(where), 32, np.uint8)  # a space before every word
    text[ranges(np.cumsum(sizes + 1) - sizes, sizes)] = _LOWER[words.data[ranges(words.starts[where], sizes)]]
    ids = encoding.encode_to_numpy(text.tobytes().decode()).astype(np.int64)
    starts = np.flatnonzero(spaced[ids])
    if len(starts) != len(where):  # an odd character took a space into another subword
        parts = [encoding.encode_ordinary(f" {words.text(i)}") for i in where.tolist()]
        ids, starts = np.concatenate(parts).astype(np.int64), np.cumsum([0, *map(len, parts)])[:-1]
    return ids, np.append(starts, len(ids))


def token_stream(ranks: bytes, words: Words, where: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's subword ids and an end (one past the last id), end to end, and their bounds."""
    ids, starts = subwords(ranks, words, where)
    ids, starts = np.append(ids, len(_encoding(ranks)[1]) - 1), np.append(starts, len(ids) + 1)
    which = np.insert(which, words.bounds[1:], len(where))  # the end follows a text's words like one more
    sizes = np.diff(starts)[which]
    ends = np.cumsum(sizes)
    return ids[ranges(starts[which], sizes)], np.append(0, ends[words.bounds[1:] + np.arange(len(words.bounds) - 1)])


def _bounded(x: np.ndarray) -> bool:
    """Whether exponentials and their sums are neither zero nor too large."""
    return not x.size or (x.max() < 60 and x.min() > -60)


def _odds(x: np.ndarray) -> np.ndarray:
    """Exponentials, in place; relative to the largest of each row, where they need it."""
    if not _bounded(x):
        x -= x.max(-1, keepdims=True)
    return np.exp(x, out=x)


def _log_shares(x: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Logarithm of the share that each row's right place has in its odds."""
    if not _bounded(x):
        x -= x.max(-1, keepdims=True)
    own = x[np.arange(len(x)), right]
    return own - np.log(_sums(np.exp(x, out=x)))


def _sums(x: np.ndarray) -> np.ndarray:
    """The sum of every row; a matrix product takes far less time for short rows."""
    return x @ np.ones(x.shape[-1], np.float32)


@dataclass
class AttentionModel:
    """slot: each subword id's place in the vocabulary; rare: natural logarithm of each id's
    share of its slot (0 for those with a slot of their own)."""

    slot: np.ndarray
    rare: np.ndarray
    parameters: dict[str, np.ndarray]

    def shaped(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Parts of ``values`` in the form of the parameters."""
        parts = np.split(values, np.cumsum([x.size for x in self.parameters.values()])[:-1])
        return {name: part.reshape(x.shape) for part, (name, x) in zip(parts, self.parameters.items())}

    def windows(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First token, text and number of scored tokens' predecessors of every window."""
        step = WINDOW - OVERLAP
        sizes = np.diff(bounds)
        many = 1 + np.maximum(0, -(-(sizes - WINDOW) // step))
        place = ranges(np.zeros(len(many), np.int64), many)
        return np.repeat(bounds[:-1], many) + place * step, np.repeat(np.arange(len(many)), many), place

    def inputs(self, slots: np.ndarray, bounds: np.ndarray, first: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens before, tokens to predict, and which of them exist: [window, position]."""
        at = first[:, None] + np.arange(WINDOW)
        present = at < bounds[text + 1][:, None]
        at = np.minimum(at, len(slots) - 1)
        before = np.where(at == bounds[text][:, None], CLASSES * MEMBERS, slots[at - 1])
        return before, slots[at], present

    def attend(self, before: np.ndarray, begin: int = 0) -> tuple[np.ndarray, ...]:
        """Each position's input, its query, key and value side by side, and from position
        ``begin`` on its attention to the positions up to itself, and the mixture of their values."""
        p = self.parameters
        x = p["tokens"].take(before, 0)
        x += p["places"]
        sides = x.reshape(-1, WIDTH) @ np.concatenate([p["query"], p["key"], p["value"]], 1)
        q, k, v = _thirds(sides.reshape(*before.shape, -1))
        attention = q[:, begin:] @ k.transpose(0, 2, 1)
        if not _bounded(attention):
            attention = np.where(_BEFORE[begin:] > 0, attention, -np.inf)
        attention = _odds(attention)
        attention *= _BEFORE[begin:]
        attention *= (1 / _sums(attention))[..., None]
        return x.reshape(-1, WIDTH), sides, attention, (attention @ v).reshape(-1, WIDTH)

    def feed(self, x: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The feed-forward layer's input, its inner values and the last layer, which has a column of ones for the biases."""
        p = self.parameters
        h = mixed @ p["out"]
        h += x
        inner = h @ p["up"]
        np.maximum(inner, 0, out=inner)
        last = np.ones((len(x), WIDTH + 1), np.float32)
        np.add(h, inner @ p["down"], out=last[:, :WIDTH])
        return h, inner, last

    def outputs(self) -> tuple[np.ndarray, np.ndarray]:
        """The weights of classes and of their members, with the biases as the last row."""
        p = self.parameters
        return np.concatenate([p["classes"], p["class_bias"][None]]), np.concatenate([p["members"], p["member_bias"][:, None]], 1)

    def score(self, stream: np.ndarray, bounds: np.ndarray, batch: int = 128) -> np.ndarray:
        """Log10 probability of each text."""
        slots, (classes, members) = self.slot[stream], self.outputs()
        total = np.bincount(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), self.rare[stream], len(bounds) - 1)
        first, text, place = self.windows(bounds)
        for begin, chosen in ((0, np.flatnonzero(place == 0)), (OVERLAP, np.flatnonzero(place))):
            for i in range(0, len(chosen), batch):
                part = chosen[i : i + batch]
                before, target, present = self.inputs(slots, bounds, first[part], text[part])
                x, _, _, mixed = self.attend(before, begin)
                x, target, present = x.reshape(*before.shape, WIDTH)[:, begin:].reshape(-1, WIDTH), target[:, begin:].ravel(), present[:, begin:]
                order, edges = by_class(target, np.flatnonzero(present))
                last, target = self.feed(x.take(order, 0), mixed.take(order, 0))[2], target.take(order)
                value = _log_shares(last @ classes, target // MEMBERS) + _log_shares(member_odds(last, members, edges), target % MEMBERS)
                total += np.bincount(text[part].take(order // (WINDOW - begin)), value, len(total))
        return total / np.log(10)


def _thirds(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return x[..., :WIDTH], x[..., WIDTH : 2 * WIDTH], x[..., 2 * WIDTH :]


def by_class(target: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The given rows in order of their targets' classes, and where each class begins and ends."""
    kinds = (target[rows] // MEMBERS).astype(np.uint8)
    return rows[np.argsort(kinds, kind="stable")], [0, *np.cumsum(np.bincount(kinds, minlength=CLASSES)).tolist()]


def member_odds(last: np.ndarray, members: np.ndarray, edges: list[int]) -> np.ndarray:
    """How each row, in order of classes, rates the members of its class."""
    within = np.empty((len(last), MEMBERS), np.float32)
    for weights, a, b in zip(members, edges, edges[1:]):
        np.matmul(last[a:b], weights, out=within[a:b])
    return within


_BEFORE = np.tri(WINDOW, dtype=np.float32)


def start_attention(counts: np.ndarray) -> AttentionModel:
    """A model that has learned nothing yet; ``counts`` says how often each subword id, and at last the end, occurs."""
    rng = np.random.default_rng(4)
    own = np.argsort(-counts, kind="stable")[: CLASSES * MEMBERS - 1]
    slot = np.full(len(counts), CLASSES * MEMBERS - 1)
    # Neighbours in frequency share a class, so frequent ones are told apart by few numbers.
    slot[own] = np.arange(len(own))
    rest = slot == CLASSES * MEMBERS - 1
    rare = np.where(rest, np.log((counts + 1) / max((counts + 1)[rest].sum(), 1)), 0.0)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5 if len(shape) > 1 else 0, shape).astype(np.float32)

    p = {
        "tokens": start(CLASSES * MEMBERS + 1, WIDTH) * 8, "places": start(WINDOW, WIDTH) * 0.5, "query": start(WIDTH, WIDTH), "key": start(WIDTH, WIDTH), "value": start(WIDTH, WIDTH), "out": start(WIDTH, WIDTH),
        "up": start(WIDTH, HIDDEN), "down": start(HIDDEN, WIDTH), "classes": start(WIDTH, CLASSES), "class_bias": np.zeros(CLASSES, np.float32), "members": start(CLASSES, WIDTH, MEMBERS), "member_bias": np.zeros((CLASSES, MEMBERS), np.float32),
    }
    return AttentionModel(slot, rare, p)


class Adam:
    """Changes a model's parameters in place, one batch of windows at a time.

    ``values`` holds all of them, one after another; the model's arrays become parts of it."""

    def __init__(self, model: AttentionModel) -> None:
        self.model, self.step = model, 0
        self.values = np.concatenate([x.ravel() for x in model.parameters.values()])
        self.mean, self.square = np.zeros_like(self.values), np.zeros_like(self.values)
        model.parameters = model.shaped(self.values)

    def learn(self, before: np.ndarray, target: np.ndarray, present: np.ndarray, rate: float) -> None:
        self.step += 1
        found = gradients(self.model, before, target, present, present.sum())
        change = np.concatenate([found[name].ravel() for name in self.model.parameters])
        self.mean *= 0.9
        self.mean += np.float32(0.1) * change
        self.square *= 0.99
        change *= change
        change *= 0.01
        self.square += change
        np.sqrt(self.square, out=change)
        change *= (1 - 0.99**self.step) ** -0.5
        change += 1e-8
        np.divide(self.mean, change, out=change)
        change *= rate / (1 - 0.9**self.step)
        self.values -= change


def gradients(model: AttentionModel, before: np.ndarray, target: np.ndarray, present: np.ndarray, tokens: int) -> dict[str, np.ndarray]:
    """How the loss of some windows changes with every parameter, as a share of ``tokens`` tokens' mean loss."""
    p, (classes, members) = model.parameters, model.outputs()
    x, sides, attention, mixed = model.attend(before)
    h, inner, last = model.feed(x, mixed)
    order, edges = by_class(target.ravel(), np.flatnonzero(present))
    last, target, at, share = last.take(order, 0), target.ravel().take(order), np.arange(len(order)), np.float32(1 / tokens)
    g = {}
    off, within = _odds(last @ classes), _odds(member_odds(last, members, edges))
    for odds, right in ((off, target // MEMBERS), (within, target % MEMBERS)):
        odds *= (share / _sums(odds))[:, None]
        odds[at, right] -= share
    of_classes, of_members, dlast = last.T @ off, np.empty_like(members), np.zeros((len(x), WIDTH), np.float32)
    for weights, change, a, b in zip(p["members"].transpose(0, 2, 1), of_members, edges, edges[1:]):
        np.matmul(last[a:b].T, within[a:b], out=change)
        np.matmul(within[a:b], weights, out=dlast[a:b])
    dlast[: len(order)] += off @ p["classes"].T
    g["classes"], g["class_bias"], g["members"], g["member_bias"] = of_classes[:-1], of_classes[-1], of_members[:, :-1], of_members[:, -1]
    back = np.full(len(x), len(x) - 1)  # of positions without a token, whose row is zero
    back[order] = at
    df = dlast.take(back, 0)
    g["down"] = inner.T @ df
    dinner = df @ p["down"].T
    dinner *= inner > 0
    g["up"] = h.T @ dinner
    dx = dinner @ p["up"].T
    dx += df
    g["out"] = mixed.T @ dx
    dmixed = dx @ p["out"].T
    q, k, v = _thirds(sides.reshape(*before.shape, -1))
    dsides = np.empty_like(sides)
    dq, dk, dv = _thirds(dsides.reshape(*before.shape, -1))
    np.matmul(attention.transpose(0, 2, 1), dmixed.reshape(v.shape), out=dv)
    da = dmixed.reshape(v.shape) @ v.transpose(0, 2, 1)
    da -= _sums(dmixed * mixed).reshape(*before.shape, 1)
    da *= attention
    np.matmul(da, k, out=dq)
    np.matmul(da.transpose(0, 2, 1), q, out=dk)
    g["query"], g["key"], g["value"] = _thirds(x.T @ dsides)
    dx += dsides @ np.concatenate([p["query"], p["key"], p["value"]], 1).T
    g["places"] = dx.reshape(len(before), -1).sum(0).reshape(WINDOW, WIDTH)
    g["tokens"], order = np.zeros_like(p["tokens"]), np.argsort(before.ravel().astype(np.uint16), kind="stable")
    token = before.ravel().take(order)
    starts = np.flatnonzero(np.diff(token, prepend=-1))
    g["tokens"][token[starts]] = np.add.reduceat(dx.take(order, 0), starts)
    return g


def train_attention(model: AttentionModel, stream: np.ndarray, bounds: np.ndarray, steps: int = 2000, batch: int = 128, rate: float = 0.02) -> None:
    """Learn from random windows of a sample's tokens."""
    rng = np.random.default_rng(4)
    first, text, _ = model.windows(bounds)
    slots, adam = model.slot[stream], Adam(model)
    for step in range(1, steps + 1 if len(first) else 1):
        chosen = rng.integers(0, len(first), batch)
        adam.learn(*model.inputs(slots, bounds, first[chosen], text[chosen]), rate * min(1, 3 * (1 - step / (steps + 1))))


def learn_all(adam: Adam, stream: np.ndarray, bounds: np.ndarray, rate: float, batch: int = 128) -> None:
    """Learn once from every token: windows follow each other without overlap, in random order."""
    sizes = np.diff(bounds)
    many = -(-sizes // WINDOW)
    first = np.repeat(bounds[:-1], many) + ranges(np.zeros(len(many), np.int64), many) * WINDOW
    text, slots = np.repeat(np.arange(len(many)), many), adam.model.slot[stream]
    order = np.random.default_rng(len(first)).permutation(len(first))
    for at in range(0, len(order), batch):
        chosen = order[at : at + batch]
        # The first steps are small, as their direction rests on few windows.
        adam.learn(*adam.model.inputs(slots, bounds, first[chosen], text[chosen]), rate * min(1, (adam.step + 1) / 50))
