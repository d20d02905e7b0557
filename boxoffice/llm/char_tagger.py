"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

It learns from windows of ``WINDOW`` characters and tags windows of any width. Tag 0 is outside; kind k begins with tag
2k + 1 and goes on with tag 2k + 2.
"""

from __future__ import annotations

import numpy as np

WINDOW = 48
_CLASSES = 98
# No character beyond U+3000 is a space.
_CLASS_OF = np.array([c - 31 if 32 <= c <= 126 else 96 if chr(c).isspace() else 97 for c in range(0x3002)], np.uint8)


def char_classes(text: str, step: int = 1 << 20) -> np.ndarray:
    """Class number of every character: ASCII characters apart, all letters beyond together."""
    # Long texts are converted in parts, as four bytes a character add up.
    parts = (text[k:k + step].encode("utf-32-le", "surrogatepass") for k in range(0, len(text), step))
    return np.concatenate([np.empty(0, np.uint8), *(_CLASS_OF[np.minimum(np.frombuffer(p, np.uint32), 0x3001)] for p in parts)])


def windows(values: np.ndarray, width: int = WINDOW, margin: int = WINDOW // 4) -> np.ndarray:
    """Windows of ``width`` over all ``values``, a row each, with zeros before the first value and after the last.

    Neighbours overlap by two margins: the rows in turn, without ``margin`` values at
    either end, are ``values`` again.
    """
    step = width - 2 * margin
    padded = np.zeros(-(-len(values) // step) * step + 2 * margin, values.dtype)
    padded[margin:margin + len(values)] = values
    return np.lib.stride_tricks.sliding_window_view(padded, width)[::step] if len(values) else np.empty((0, width), values.dtype)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharTagger:
    """Weights of the tagger, its forward pass and its training steps."""

    def __init__(self, kinds: int, hidden: int = 20, embedding: int = 12, seed: int = 5):
        r, self.hidden, self.tags = np.random.default_rng(seed), hidden, 2 * kinds + 1
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"embed": draw(_CLASSES, embedding), "out": draw(2 * hidden, self.tags),
                  "bias": np.zeros(self.tags, np.float32), "move": np.zeros((self.tags, self.tags), np.float32)}
        for way in ("ahead", "back"):
            self.p |= {f"{way}_x": draw(embedding, 4 * hidden), f"{way}_h": draw(hidden, 4 * hidden),
                       f"{way}_b": np.zeros(4 * hidden, np.float32)}
        self.moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        self.steps = 0

    def _lstm(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States for ``x`` (time, row, value) and what the backward pass needs."""
        n, h = self.hidden, np.zeros((x.shape[1], self.hidden), np.float32)
        c, states, trail = h, np.empty((*x.shape[:2], n), np.float32), []
        inputs = x @ self.p[f"{way}_x"] + self.p[f"{way}_b"]
        for t in range(len(x)):
            z = inputs[t] + h @ self.p[f"{way}_h"]
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            trail.append((h, before, i, f, o, new, squashed))
            states[t] = h = o * squashed
        return states, trail

    def _lstm_slopes(self, x: np.ndarray, way: str, trail: list, slope: np.ndarray, slopes: dict) -> np.ndarray:
        n, w = self.hidden, self.p[f"{way}_h"]
        dz = np.empty((*x.shape[:2], 4 * n), np.float32)
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, before, i, f, o, new, squashed = trail[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                    dc * i * (1 - new ** 2)], 1)
            dc, dh = dc * f, dz[t] @ w.T
        previous = np.stack([s[0] for s in trail])
        slopes[f"{way}_x"] = np.einsum("tbi,tbj->ij", x, dz)
        slopes[f"{way}_h"] = np.einsum("tbi,tbj->ij", previous, dz)
        slopes[f"{way}_b"] = dz.sum((0, 1))
        return dz @ self.p[f"{way}_x"].T

    def _emissions(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        x = self.p["embed"][codes.T]
        ahead, trail = self._lstm(x, "ahead")
        back, trail_back = self._lstm(x[::-1], "back")
        states = np.concatenate([ahead, back[::-1]], 2)
        return states @ self.p["out"] + self.p["bias"], (x, states, trail, trail_back)

    def _marginals(self, e: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log forward and backward sums of the CRF, and the log total."""
        move = self.p["move"]
        ahead, back = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, len(e)):
            ahead[t] = e[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(len(e) - 2, -1, -1):
            back[t] = _log_sum(move + (e[t + 1] + back[t + 1])[:, None, :], 2)
        return ahead, back, _log_sum(ahead[-1], 1)

    def learn(self, codes: np.ndarray, tags: np.ndarray, rate: float = 0.01) -> float:
        """One Adam step on windows ``codes`` with their ``tags``; returns the mean loss."""
        e, (x, states, trail, trail_back) = self._emissions(codes)
        ahead, back, total = self._marginals(e)
        tags, rows = tags.T, np.arange(codes.shape[0])
        times = np.arange(len(e))[:, None]
        score = e[times, rows, tags].sum(0) + self.p["move"][tags[:-1], tags[1:]].sum(0)
        de = np.exp(ahead + back - total[:, None])
        de[times, rows, tags] -= 1
        de /= len(rows)
        pairs = np.exp(ahead[:-1, :, :, None] + self.p["move"] + (e[1:] + back[1:])[:, :, None, :] - total[:, None, None])
        moves = pairs.sum((0, 1))
        np.subtract.at(moves, (tags[:-1], tags[1:]), 1)
        slopes = {"move": moves / len(rows), "out": np.einsum("tbi,tbj->ij", states, de), "bias": de.sum((0, 1))}
        ds = de @ self.p["out"].T
        dx = self._lstm_slopes(x, "ahead", trail, ds[:, :, :self.hidden], slopes)
        dx = dx + self._lstm_slopes(x[::-1], "back", trail_back, ds[::-1, :, self.hidden:], slopes)[::-1]
        slopes["embed"] = np.zeros_like(self.p["embed"])
        np.add.at(slopes["embed"], codes.T, dx)
        self.steps += 1
        for k, g in slopes.items():
            m, v = self.moments[k]
            m += 0.1 * (np.clip(g, -1, 1) - m)
            v += 0.01 * (np.clip(g, -1, 1) ** 2 - v)
            self.p[k] -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-7)
        return float((total - score).mean())

    def _scores(self, codes: np.ndarray) -> np.ndarray:
        """What ``_emissions`` gives for ``codes`` (row, time), as (time, tag, row), without what only learning needs."""
        n, size, ways, half = self.hidden, self.p["embed"].shape[1], ("ahead", "back"), np.float32(.5)
        # A sigmoid is a tanh of half its input, raised by one and halved. States stay doubled instead, and weights on them are halved.
        halved = np.repeat(np.float32([.5, 1]), [3 * n, n])
        weights = np.stack([np.concatenate([self.p[f"{w}_h"] * half, self.p[f"{w}_x"], self.p[f"{w}_b"][None]]) * halved
                            for w in ways]).swapaxes(1, 2)
        out, letters = (self.p["out"] * half).reshape(2, n, -1).swapaxes(1, 2).copy(), self.p["embed"].T.copy()
        times = codes.T.astype(np.intp)
        # A column per window and both directions at once. Every step works in the same few arrays: new ones would cost more
        # than the arithmetic. One product takes states, characters and bias together.
        entering = np.ones((2, n + size + 1, len(codes)), np.float32)
        h, ahead, back = entering[:, :n], entering[0, n:-1], entering[1, n:-1]
        h[:] = 0
        z, (c, squashed) = np.empty((2, 4 * n, len(codes)), np.float32), np.zeros((2, 2, n, len(codes)), np.float32)
        gates, (i, f, o, new) = z[:, :3 * n], (z[:, k:k + n] for k in range(0, 4 * n, n))
        e = np.empty((len(times), 2, self.tags, len(codes)), np.float32)
        for now, last, scores in zip(times, times[::-1], e):
            letters.take(now, 1, out=ahead, mode="clip")
            letters.take(last, 1, out=back, mode="clip")
            np.matmul(weights, entering, out=z)
            np.tanh(z, out=z)
            gates += 1
            c *= f
            i *= new
            c += i
            c *= half
            np.multiply(o, np.tanh(c, out=squashed), out=h)
            np.matmul(out, h, out=scores)
        return e[:, 0] + e[::-1, 1] + self.p["bias"][:, None]

    def _may_leave(self, e: np.ndarray) -> np.ndarray:
        """Whether a path through ``e`` (time, tag, row) can beat staying outside: False only where none does."""
        move = self.p["move"] - self.p["move"][0, 0]
        enter, leave, within = move[0, 1:].max(), move[1:, 0].max(), move[1:, 1:].max()
        # The most that a stretch of other tags can gain is a difference of two sums; at the ends of a window a move is saved.
        gains = e[:, 1:].max(1) - e[:, 0] + within
        ends = np.cumsum(gains, 0, float)
        starts = gains - ends
        starts[1:] += enter
        ends[:-1] += leave
        return (np.maximum.accumulate(starts, 0) + ends).max(0) - within > -.01

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per window the best tags, and the probability of each of them; 1 where the whole window is outside."""
        tags, sure = np.zeros(codes.shape, np.int64), np.ones(codes.shape, np.float32)
        rows, scores = [], []
        # The arrays of so many windows stay in the processor's cache.
        for k in range(0, max(1, len(codes)), 320):
            e = self._scores(codes[k:k + 320])
            rows.append(np.flatnonzero(self._may_leave(e)))
            scores.append(e[:, :, rows[-1]].swapaxes(1, 2))
            rows[-1] += k
        rows, e = np.concatenate(rows), np.concatenate(scores, 1)
        if len(rows):
            tags[rows] = self._best_path(e)
            left = tags[rows].any(1)
            rows, e = rows[left], e[:, left]
        if len(rows):
            ahead, back, total = self._marginals(e)
            chance = np.exp(ahead + back - total[:, None])
            sure[rows] = np.take_along_axis(chance, tags[rows].T[:, :, None], 2)[:, :, 0].T
        return tags, sure

    def _best_path(self, e: np.ndarray) -> np.ndarray:
        best, came = e[0], np.zeros(e.shape, np.int8)
        for t in range(1, len(e)):
            step = best[:, :, None] + self.p["move"]
            came[t], best = step.argmax(1), e[t] + step.max(1)
        tags, rows = np.empty(e.shape[:2], np.int64), np.arange(e.shape[1])
        tags[-1] = best.argmax(1)
        for t in range(len(e) - 1, 0, -1):
            tags[t - 1] = came[t][rows, tags[t]]
        return tags.T
