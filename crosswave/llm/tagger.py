"""A character-level bidirectional LSTM with a CRF on top, trained and run in numpy."""

from __future__ import annotations

import numpy as np

CHARS = 130


def char_codes(texts: list[str], width: int) -> np.ndarray:
    """ASCII characters as they are, other letters as 128, all else as 129; rows are padded with 0."""
    out = np.zeros((len(texts), width), np.int64)
    for row, text in enumerate(texts):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        out[row, :len(codes)] = np.where(codes < 128, codes, 128)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lstm(codes: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, row, unit) and what the backward pass needs."""
    rows, steps, size = *codes.shape, len(u)
    h, c = np.zeros((rows, size), np.float32), np.zeros((rows, size), np.float32)
    states, kept = np.zeros((steps, rows, size), np.float32), []
    for t in range(steps):
        z = w[codes[:, t]] + h @ u
        gates = _sigmoid(z[:, :3 * size])
        i, f, o, g = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:], np.tanh(z[:, 3 * size:])
        before, new = (h, c), f * c + i * g
        c, squashed = new, np.tanh(new)
        h = o * squashed
        states[t] = h
        kept.append((before, i, f, o, g, squashed))
    return states, kept


def _lstm_back(codes: np.ndarray, u: np.ndarray, kept: list, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights from those of the hidden states."""
    dw, du = np.zeros((CHARS, u.shape[1]), np.float32), np.zeros_like(u)
    dh, dc = np.zeros_like(d[0]), np.zeros_like(d[0])
    one_hot = np.eye(CHARS, dtype=np.float32)
    for t in reversed(range(len(d))):
        (h, c), i, f, o, g, squashed = kept[t]
        dh = dh + d[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
        dw += one_hot[codes[:, t]].T @ dz
        du += h.T @ dz
        dh, dc = dz @ u.T, dc * f
    return dw, du


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Tags characters; ``weights`` holds the LSTMs of both directions, the output layer and the transitions."""

    def __init__(self, tags: int, size: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)

        def some(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.15, shape).astype(np.float32)

        self.weights = {"wf": some(CHARS, 4 * size), "uf": some(size, 4 * size), "wb": some(CHARS, 4 * size),
                        "ub": some(size, 4 * size), "out": some(2 * size + 1, tags), "next": some(tags, tags)}

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (row, time, tag)."""
        return self._forward(codes)[0].transpose(1, 0, 2)

    def _forward(self, codes: np.ndarray) -> tuple:
        w = self.weights
        ahead, kept = _lstm(codes, w["wf"], w["uf"])
        back, kept_back = _lstm(codes[:, ::-1], w["wb"], w["ub"])
        states = np.concatenate([ahead, back[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        return states @ w["out"], states, kept, kept_back

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags of each row, and its gradients."""
        w, rows, steps = self.weights, len(codes), codes.shape[1]
        scores, states, kept, kept_back = self._forward(codes)
        step = w["next"]
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + step, 1)
            back[-t - 1] = _log_sum(step + (scores[-t] + back[-t])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d = np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        time, row = np.indices((steps, rows))
        right = tags.T
        loss = total.sum() - scores[time, row, right].sum() - step[right[:-1], right[1:]].sum()
        d[time, row, right] -= 1
        np.add.at(pairs, (right[:-1], right[1:]), -1)
        size = len(w["uf"])
        dh = d @ w["out"].T
        g = {"next": pairs, "out": np.einsum("trh,trk->hk", states, d)}
        g["wf"], g["uf"] = _lstm_back(codes, w["uf"], kept, dh[:, :, :size])
        g["wb"], g["ub"] = _lstm_back(codes[:, ::-1], w["ub"], kept_back, dh[::-1, :, size:2 * size])
        return loss / rows, {k: v / rows for k, v in g.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, rows: int = 64, rate: float = 0.02, seed: int = 1) -> None:
        """Train with Adam on random rows."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for n in range(1, steps + 1):
            pick = rng.integers(0, len(codes), rows)
            _, gradients = self.gradients(codes[pick], tags[pick])
            for k, g in gradients.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= rate * min(1, 2 - 2 * n / steps) * (mean[k] / (1 - 0.9 ** n)) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-6)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags of one sequence of scores (time, tag)."""
        step, best = self.weights["next"], scores[0]
        came = np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            options = best[:, None] + step
            came[t] = options.argmax(axis=0)
            best = options.max(axis=0) + scores[t]
        path = [int(best.argmax())]
        for t in range(len(scores) - 1, 0, -1):
            path.append(int(came[t][path[-1]]))
        return np.array(path[::-1])
