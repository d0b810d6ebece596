"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters enter as small class numbers. Arrays are laid out (features, texts),
so that many windows advance together, one character a step. Label 0 is "no
span"; a span never turns into one of another label without a 0 between.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 256
#: Half of what neighbouring windows overlap.
MARGIN = 20
#: Windows that advance together; their arrays fit a processor's cache.
TOGETHER = 4096
NEVER = -1e4


@dataclass
class Tagger:
    """inputs: 2 x (4 hidden, classes); carry: 2 x (4 hidden, hidden); output: (labels, 2 hidden); moves: (labels, labels)."""

    inputs: np.ndarray
    carry: np.ndarray
    output: np.ndarray
    moves: np.ndarray


def new_tagger(classes: int, labels: int, hidden: int, seed: int) -> Tagger:
    rng = np.random.default_rng(seed)
    inputs = rng.normal(0, 0.3, (2, 4 * hidden, classes))
    inputs[:, hidden: 2 * hidden] += 1  # remember at first
    return Tagger(*(a.astype(np.float32) for a in (
        inputs, rng.normal(0, 0.3, (2, 4 * hidden, hidden)), rng.normal(0, 0.3, (labels, 2 * hidden)), np.zeros((labels, labels)))))


def _allowed(labels: int) -> np.ndarray:
    out = np.full((labels, labels), NEVER, np.float32)
    out[0], out[:, 0], out[np.diag_indices(labels)] = 0, 0, 0
    return out


def _step(inputs: np.ndarray, carry: np.ndarray, x: np.ndarray, h: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, ...]:
    """One character for all texts; gates are in, forget, out, candidate."""
    n = len(h)
    gates = np.take(inputs, x, axis=1, mode="clip")
    gates += carry @ h
    np.tanh(gates, out=gates)
    gates[: 3 * n] *= 0.5
    gates[: 3 * n] += 0.5
    c = gates[n: 2 * n] * c + gates[:n] * gates[3 * n:]
    squashed = np.tanh(c)
    return gates, c, squashed, gates[2 * n: 3 * n] * squashed


def label_scores(tagger: Tagger, x: np.ndarray) -> np.ndarray:
    """(length, labels, texts) from x: (length, texts)."""
    length, texts = x.shape
    hidden = tagger.carry.shape[2]
    scores = np.zeros((length, len(tagger.output), texts), np.float32)
    for way in (0, 1):
        h = c = np.zeros((hidden, texts), np.float32)
        output = tagger.output[:, way * hidden: (way + 1) * hidden]
        for t in range(length) if way == 0 else range(length - 1, -1, -1):
            _, c, _, h = _step(tagger.inputs[way], tagger.carry[way], x[t], h, c)
            scores[t] += output @ h
    return scores


def best_labels(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi over (length, labels, texts), given which moves between labels are possible."""
    length, labels, texts = scores.shape
    best = scores[0].copy()
    stayed = np.zeros((length, labels, texts), bool)
    # The span that ended before each place without one; most places have none.
    left: list[np.ndarray | None] = [None] * length
    stay, enter, leave = np.diag(moves)[:, None].copy(), moves[0][:, None], moves[1:, :1].copy()
    for t in range(1, length):
        ending, none = best[1:] + leave, best[0] + moves[0, 0]
        kept, entered = best + stay, best[:1] + enter
        np.greater_equal(kept, entered, out=stayed[t])
        best = np.maximum(kept, entered)
        highest = ending.max(0)
        ended = highest > none
        if ended.any():
            left[t] = np.where(ended, ending.argmax(0) + 1, 0)
        best[0] = np.maximum(highest, none)
        best += scores[t]
    out = np.zeros((length, texts), np.uint8)
    now, every = best.argmax(0), np.arange(texts)
    for t in range(length - 1, -1, -1):
        before = left[t]
        if now.any():
            out[t] = now
            now = np.where(now == 0, 0 if before is None else before, np.where(stayed[t][now, every], now, 0))
        elif before is not None:
            now = before
    return out


def tag(tagger: Tagger, texts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A label for every character of many texts, laid end to end; a text's labels depend on that text only.

    Texts are cut into overlapping windows. Where two overlap, one gives way to
    the other at a character that both label alike, the one nearest the middle,
    so that the labels of a whole text fit together and no span is cut.
    """
    step = WINDOW - 2 * MARGIN
    sizes = np.diff(bounds)
    count = np.maximum(1, -(-(sizes - 2 * MARGIN) // step)) * (sizes > 0)
    text = np.repeat(np.arange(len(sizes)), count)
    first = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[:-1][text] + first * step
    end = bounds[1:][text]
    out = np.zeros(len(texts), np.uint8)
    if not len(text):
        return out
    at = np.arange(WINDOW)[:, None]
    even = -(-len(text) // -(-len(text) // TOGETHER))
    labels = np.empty((WINDOW, len(text)), np.uint8)
    for k in range(0, len(text), even):
        some = slice(k, k + even)
        places = start[some] + at
        x = np.where(places < end[some], texts[np.minimum(places, len(texts) - 1)], 0).astype(np.intp)
        labels[:, some] = best_labels(label_scores(tagger, x), tagger.moves)
    overlap = np.arange(2 * MARGIN)[:, None]
    differ = labels[-2 * MARGIN:, :-1] != labels[: 2 * MARGIN, 1:]
    seam = (np.abs(overlap - MARGIN) + 2 * MARGIN * differ).argmin(0)
    follows = first[1:] > 0
    begin, stop = np.zeros(len(text), int), np.full(len(text), WINDOW)
    begin[1:][follows] = seam[follows]
    stop[:-1][follows] = WINDOW - 2 * MARGIN + seam[follows]
    window, place = np.nonzero(((labels > 0) & (at >= begin) & (at < stop) & (start + at < end)).T)
    out[start[window] + place] = labels[place, window]
    return out


def _likelihood_slopes(scores: np.ndarray, moves: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the labels' log likelihood by scores and by moves (forward-backward sums)."""
    length, labels, texts = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    total = lambda a, axis: a.max(axis) + np.log(np.exp(a - a.max(axis, keepdims=True)).sum(axis))
    for t in range(1, length):
        ahead[t] = scores[t] + total(ahead[t - 1][:, None] + moves[:, :, None], 0)
    for t in range(length - 2, -1, -1):
        behind[t] = total(moves[:, :, None] + (scores[t + 1] + behind[t + 1])[None], 1)
    whole = total(ahead[-1], 0)
    chance = np.exp(ahead + behind - whole)
    pairs = np.exp(ahead[:-1, :, None] + moves[:, :, None] + (scores[1:] + behind[1:])[:, None] - whole).sum((0, 3))
    right = (gold[:, None] == np.arange(labels)[:, None]).astype(np.float32)
    moved = np.einsum("tin,tjn->ij", right[:-1], right[1:])
    return right - chance, moved - pairs


def _slopes(tagger: Tagger, x: np.ndarray, gold: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean log likelihood for every parameter, by back-propagation through time."""
    length, texts = x.shape
    n = tagger.carry.shape[2]
    history = []
    scores = np.zeros((length, len(tagger.output), texts), np.float32)
    for way in (0, 1):
        h = c = np.zeros((n, texts), np.float32)
        kept = []
        for t in range(length) if way == 0 else range(length - 1, -1, -1):
            gates, new_c, squashed, new_h = _step(tagger.inputs[way], tagger.carry[way], x[t], h, c)
            kept.append((t, h, c, gates, squashed, new_h))
            h, c = new_h, new_c
            scores[t] += tagger.output[:, way * n: (way + 1) * n] @ h
        history.append(kept)
    by_score, by_move = _likelihood_slopes(scores, tagger.moves, gold)
    out = [np.zeros_like(p) for p in (tagger.inputs, tagger.carry, tagger.output)]
    classes = np.arange(tagger.inputs.shape[2])[:, None]
    for way, kept in enumerate(history):
        back_h = back_c = np.zeros((n, texts), np.float32)
        for t, h, c, gates, squashed, new_h in reversed(kept):
            i, f, o, g = gates[:n], gates[n: 2 * n], gates[2 * n: 3 * n], gates[3 * n:]
            out[2][:, way * n: (way + 1) * n] += by_score[t] @ new_h.T
            dh = tagger.output[:, way * n: (way + 1) * n].T @ by_score[t] + back_h
            dc = dh * o * (1 - squashed**2) + back_c
            # A gate is (tanh(z) + 1) / 2, so its slope is 2 gate (1 - gate).
            dz = np.concatenate([dc * g * 2 * i * (1 - i), dc * c * 2 * f * (1 - f), dh * squashed * 2 * o * (1 - o), dc * i * (1 - g**2)])
            out[0][way] += dz @ (x[t] == classes).T.astype(np.float32)
            out[1][way] += dz @ h.T
            back_h, back_c = tagger.carry[way].T @ dz, dc * f
    return [p / texts for p in (*out, by_move)]


def fit(x: np.ndarray, gold: np.ndarray, classes: int, labels: int, hidden: int = 6, steps: int = 400,
        batch: int = 64, rate: float = 0.03, seed: int = 5) -> Tagger:
    """Fit a tagger to labelled windows, both (length, texts), with Adam over seeded batches."""
    tagger = new_tagger(classes, labels, hidden, seed)
    tagger.moves += _allowed(labels)
    parameters = [tagger.inputs, tagger.carry, tagger.output, tagger.moves]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    rng = np.random.default_rng(seed)
    for step in range(1, steps + 1):
        some = rng.integers(0, x.shape[1], batch)
        slopes = _slopes(tagger, x[:, some], gold[:, some])
        size = np.sqrt(sum(float((s**2).sum()) for s in slopes))
        now = rate * min(1.0, 2.0 * (1 - step / (steps + 1)))
        for p, m, v, slope in zip(parameters, first, second, slopes):
            slope = slope * min(1.0, 5 / max(size, 1e-9))
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            p += now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return tagger
