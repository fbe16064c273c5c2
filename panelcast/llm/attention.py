"""A small causal self-attention model over subword ids, trained and run in numpy.

The model predicts the class of the next id from a window of earlier ones; an id's share of its class comes from
counts. Windows overlap: each holds as many ids of context as ids that it scores, so every id is scored once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

CLASSES, WIDTH, OWN, STRIDE = 64, 16, 1024, 8
SEEN = 2 * STRIDE
#: Columns of the profiles by which ids are put into classes.
PROFILE = 128


@dataclass(frozen=True)
class Vocabulary:
    """Maps ids to inputs (frequent ids have their own, others share one per class) and to classes."""

    inputs: np.ndarray
    classes: np.ndarray

    @property
    def start(self) -> int:
        return OWN + CLASSES


def profile_columns(counts: np.ndarray) -> np.ndarray:
    """The column that each id has in the profiles of its successors: frequent ids have their own, others share the last."""
    columns = np.full(len(counts), PROFILE - 1)
    columns[np.argsort(-counts, kind="stable")[: PROFILE - 1]] = np.arange(min(len(counts), PROFILE - 1))
    return columns


def group_ids(counts: np.ndarray, profile: np.ndarray, rounds: int = 8) -> Vocabulary:
    """Put ids that follow similar ids into common classes, by k-means on how often each column's ids precede them."""
    size = len(counts)
    frequent = np.argsort(-counts, kind="stable")
    profile = np.sqrt(profile / np.maximum(1, counts)[:, None]).astype(np.float32)
    centre = profile[frequent[:CLASSES]].copy()
    met = frequent[: np.count_nonzero(counts)]  # the others have no profile and share the last class
    classes = np.full(size, CLASSES - 1)
    for _ in range(rounds):
        classes[met] = (profile[met] @ centre.T - (centre**2).sum(1) / 2).argmax(1)
        member = np.zeros((CLASSES, len(met)), np.float32)
        member[classes[met], np.arange(len(met))] = counts[met]
        centre = member @ profile[met] / np.maximum(1, member.sum(1))[:, None]
    inputs = OWN + classes
    inputs[frequent[:OWN]] = np.arange(OWN)
    return Vocabulary(inputs.astype(np.int32), classes.astype(np.int32))


def windows(sequences: list[np.ndarray], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (n x 16, -1 where there are none), the classes to predict (n x 8, -1 for none), and each window's text."""
    length = np.array([len(s) for s in sequences])
    blocks = -(-length // STRIDE)
    text = np.repeat(np.arange(len(sequences)), blocks)
    first = (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * STRIDE
    flat = np.concatenate([*sequences, np.zeros(0, np.int64)]).astype(np.int64)
    begin = (np.cumsum(length) - length)[text]
    place = first[:, None] + np.arange(-STRIDE, STRIDE) - 1  # the input before each position
    inside = (place >= 0) & (place < length[text][:, None])
    given = np.where(inside, vocabulary.inputs[flat[np.where(inside, begin[:, None] + place, 0)]], -1)
    given[place == -1] = vocabulary.start
    target = first[:, None] + np.arange(STRIDE)
    live = target < length[text][:, None]
    return given, np.where(live, vocabulary.classes[flat[np.where(live, begin[:, None] + target, 0)]], -1), text


_OFFSET = STRIDE + np.arange(STRIDE)[:, None] - np.arange(SEEN)  # how far back each visible input lies
_CAUSAL = _OFFSET >= 0


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials of scores, which stay far from the limits of 32-bit numbers unless training diverges."""
    return np.exp(np.minimum(x, x.dtype.type(60)))


class AttentionModel:
    """One attention layer with learned distances and a residual connection."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        shapes = {"embed": (OWN + CLASSES + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}
        self.weights = {k: draw.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
        self.weights |= {"bias": np.zeros(CLASSES, np.float32), "distance": np.zeros(SEEN, np.float32)}

    def _forward(self, given: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        seen = w["embed"][given]
        here = seen[:, STRIDE:]
        query = (w["embed"] @ w["query"])[given[:, STRIDE:]]
        key, value = (w["embed"] @ w["key"])[given], (w["embed"] @ w["value"])[given]
        score = query @ key.transpose(0, 2, 1) / WIDTH**0.5 + w["distance"][_OFFSET.clip(0)]
        score += np.where(_CAUSAL & (given >= 0)[:, None], np.float32(0), np.float32(-1e9))
        attend = _exp(score)
        attend /= attend @ np.ones((SEEN, 1), attend.dtype)
        mixed = here + attend @ value
        logits = (mixed.reshape(-1, WIDTH) @ w["out"] + w["bias"]).reshape(*mixed.shape[:2], CLASSES)
        return seen, here, query, key, value, attend, mixed, logits

    def log_probabilities(self, given: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural logarithm of each target class's probability; 0 where there is no target."""
        logits = self._forward(given)[-1]
        chosen = np.take_along_axis(logits, target.clip(0)[..., None], -1)[..., 0]
        return np.where(target >= 0, chosen - np.log(_exp(logits) @ np.ones(CLASSES, logits.dtype)), 0.0)

    def gradients(self, given: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log probability of the targets."""
        w = self.weights
        seen, here, query, key, value, attend, mixed, logits = self._forward(given)
        share = _exp(logits)
        error = -share / share.sum(-1, keepdims=True)
        np.put_along_axis(error, target.clip(0)[..., None], np.take_along_axis(error, target.clip(0)[..., None], -1) + 1, -1)
        error *= ((target >= 0) / max(1, (target >= 0).sum()))[..., None].astype(np.float32)
        d_mixed = error @ w["out"].T
        d_attend = d_mixed @ value.transpose(0, 2, 1)
        d_score = attend * (d_attend - (d_attend * attend).sum(-1, keepdims=True))
        d_query, d_key = d_score @ key / WIDTH**0.5, d_score.transpose(0, 2, 1) @ query / WIDTH**0.5
        d_value = attend.transpose(0, 2, 1) @ d_mixed
        d_seen = d_key @ w["key"].T + d_value @ w["value"].T
        d_seen[:, STRIDE:] += d_mixed + d_query @ w["query"].T
        valid = given >= 0
        rows, flat = given[valid], d_seen[valid]

        def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

        return {
            "embed": np.stack([np.bincount(rows, flat[:, j], len(w["embed"])) for j in range(WIDTH)], 1),
            "query": over(here, d_query), "key": over(seen, d_key), "value": over(seen, d_value),
            "out": over(mixed, error), "bias": error.sum((0, 1)),
            "distance": np.bincount(_OFFSET[_CAUSAL], d_score.sum(0)[_CAUSAL], SEEN),
        }

    def fit(self, parts: Iterable[tuple[np.ndarray, np.ndarray]], batch: int = 512, rate: float = 0.01, seed: int = 0) -> int:
        """One pass of stochastic gradient steps (Adam) over the windows of each part in random order; returns their number."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        draw, step = np.random.default_rng(seed), 0
        for given, target in parts:
            order = draw.permutation(len(given))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                step += 1
                for k, g in self.gradients(given[rows], target[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    change = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] + change).astype(np.float32)
        return step
