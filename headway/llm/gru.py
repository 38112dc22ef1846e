"""A small gated recurrent language model in numpy.

The output is factored: first the class of the next word, then the word among
the ``WIDTH`` of its class. The last class stands for all rare words. Texts are
read in windows; the state at the end of a window begins the next one.
"""

from __future__ import annotations

import numpy as np

WIDTH = 64
HIDDEN = 24
EMBEDDING = 16

Weights = dict[str, np.ndarray]


def initial(counts: np.ndarray, rare: float, seed: int = 1) -> Weights:
    """Weights that start from word frequencies; ``counts`` is in the order of word ids, ``rare`` the rest."""
    draw = np.random.default_rng(seed)
    classes = -(-len(counts) // WIDTH)
    padded = np.zeros(classes * WIDTH)
    padded[:len(counts)] = counts
    table = padded.reshape(classes, WIDTH)
    normal = lambda *shape: draw.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
    return {
        "embed": draw.normal(0, 1, (classes * WIDTH + 1, EMBEDDING)).astype(np.float32),
        "inward": normal(EMBEDDING, 3 * HIDDEN), "bias": np.zeros(3 * HIDDEN, np.float32),
        "again": normal(HIDDEN, 3 * HIDDEN),
        "class": np.zeros((HIDDEN, classes + 1), np.float32),
        "class_bias": np.log(np.append(table.sum(1), rare) + 1e-3).astype(np.float32),
        "word": np.zeros((classes, HIDDEN, WIDTH), np.float32),
        "word_bias": np.log(table + 1e-6).astype(np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def word_inputs(w: Weights) -> np.ndarray:
    """What each word adds to the gates."""
    return w["embed"] @ w["inward"] + w["bias"]


def read(w: Weights, table: np.ndarray, words: np.ndarray, fresh: np.ndarray, state: np.ndarray,
         trace: list | None = None) -> np.ndarray:
    """States after each of the ``words`` (step, text); ``fresh`` marks where a text begins and the state is empty.

    ``table`` holds the words' inputs to the gates.
    """
    inputs = table[words]
    states = np.empty((*words.shape, HIDDEN), np.float32)
    for t in range(len(words)):
        state = np.where(fresh[t][:, None], np.float32(0), state)
        again = state @ w["again"]
        gates = _sigmoid(inputs[t, :, :2 * HIDDEN] + again[:, :2 * HIDDEN])
        keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(inputs[t, :, 2 * HIDDEN:] + use * again[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((state, keep, use, new, again[:, 2 * HIDDEN:]))
        state = new + keep * (state - new)
        states[t] = state
    return states


def _choices(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray,
             errors: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the ``chosen`` output of each state under a softmax, and the loss gradient if asked for."""
    rows, x = np.arange(len(states)), states @ weights
    x += bias
    x -= x.max(1, keepdims=True)
    picked = x[rows, chosen]
    np.exp(x, out=x)
    total = x.sum(1)
    if errors:
        x /= total[:, None]
        x[rows, chosen] -= 1
    return picked - np.log(total), x if errors else None


def log_probability(w: Weights, states: np.ndarray, words: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each word after its state, and the loss gradient of the states if asked for."""
    classes, learns = len(w["word"]), grads is not None
    kind = (words // WIDTH).astype(np.int16)
    order = np.argsort(kind, kind="stable")  # words of a class lie together, rare ones last
    states, words, kind = states[order], words[order], kind[order]
    ends = np.searchsorted(kind, np.arange(classes + 1))
    logs, error = _choices(states, w["class"], w["class_bias"], kind, learns)
    if learns:
        grads["class"], grads["class_bias"] = states.T @ error, error.sum(0)
        grads["word"], grads["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        back = error @ w["class"].T
    for k in range(classes):
        part = slice(ends[k], ends[k + 1])
        if ends[k] < ends[k + 1]:
            own, error = _choices(states[part], w["word"][k], w["word_bias"][k], words[part] % WIDTH, learns)
            logs[part] += own
            if learns:
                grads["word"][k], grads["word_bias"][k] = states[part].T @ error, error.sum(0)
                back[part] += error @ w["word"][k].T
    out = np.empty_like(logs)
    out[order] = logs
    if not learns:
        return out, None
    found = np.empty_like(back)
    found[order] = back
    return out, found


def gradients(w: Weights, words: np.ndarray, targets: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[Weights, np.ndarray, float]:
    """Gradients of the mean loss over one window (truncated there), its last state, and the loss."""
    trace: list = []
    states = read(w, word_inputs(w), words, fresh, state, trace)
    grads: Weights = {}
    logs, back = log_probability(w, states.reshape(-1, HIDDEN), targets.ravel(), grads)
    back = back.reshape(states.shape)
    inputs = np.empty((*words.shape, 3 * HIDDEN), np.float32)
    grads["again"] = np.zeros_like(w["again"])
    later = np.zeros_like(state)
    for t in reversed(range(len(words))):
        before, keep, use, new, again = trace[t]
        error = back[t] + later
        change = error * (1 - keep) * (1 - new * new)
        inputs[t] = np.concatenate([error * (before - new) * keep * (1 - keep), change * again * use * (1 - use), change], 1)
        own = inputs[t].copy()
        own[:, 2 * HIDDEN:] *= use
        grads["again"] += before.T @ own
        later = np.where(fresh[t][:, None], np.float32(0), error * keep + own @ w["again"].T)
    flat = inputs.reshape(-1, 3 * HIDDEN)
    named = words.ravel()
    order = np.argsort(named.astype(np.int16) if len(w["embed"]) < 1 << 15 else named, kind="stable")
    named = named[order]
    first = np.flatnonzero(np.diff(named, prepend=-1))
    grads["inward"], grads["bias"] = w["embed"][words.ravel()].T @ flat, flat.sum(0)
    grads["embed"] = np.zeros_like(w["embed"])
    grads["embed"][named[first]] = np.add.reduceat((flat @ w["inward"].T)[order], first)
    return {k: g / words.size for k, g in grads.items()}, states[-1], float(-logs.mean())


def train(w: Weights, words: np.ndarray, end: int, lanes: int = 512, steps: int = 24, rate: float = 0.03) -> Weights:
    """One pass over a stream of texts, each closed by the word ``end``, read in parallel lanes (Adam)."""
    w = {k: v.copy() for k, v in w.items()}
    lanes = max(1, min(lanes, len(words) // steps))
    length = -(-len(words) // lanes)
    after = np.pad(words, (0, lanes * length - len(words)), constant_values=end).reshape(lanes, length).T
    before = np.concatenate([np.full((1, lanes), end, after.dtype), after[:-1]])
    state = np.zeros((lanes, HIDDEN), np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    total = -(-length // steps)
    for i in range(total):
        part = slice(i * steps, (i + 1) * steps)
        grads, state, _ = gradients(w, before[part], after[part], before[part] == end, state)
        pace = rate * (1 - i / total) * (1 - 0.99 ** (i + 1)) ** 0.5 / (1 - 0.9 ** (i + 1))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= pace * mean[k] / (np.sqrt(square[k]) + 1e-6)
    return w


def score(w: Weights, words: np.ndarray, sizes: np.ndarray, end: int, steps: int = 32) -> np.ndarray:
    """Natural log-probability of whole texts (``sizes`` words each, the closing ``end`` included)."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    total, table = np.zeros(len(sizes)), word_inputs(w)
    state = np.zeros((len(sizes), HIDDEN), np.float32)
    for begin in range(0, int(sizes.max(initial=0)), steps):
        live = int(np.searchsorted(-sizes, -begin))
        at = begin + np.arange(min(steps, int(sizes[0]) - begin))[:, None]
        valid = at < sizes[:live]
        after = words[np.where(valid, starts[:live] + at, 0)]
        before = np.where(at > 0, words[np.where(valid & (at > 0), starts[:live] + at - 1, 0)], end)
        states = read(w, table, before, np.broadcast_to(at == 0, before.shape), state[:live])
        state = states[-1]
        logs, _ = log_probability(w, states[valid], after[valid])
        total[:live] += np.bincount(np.nonzero(valid)[1], logs, live)
    out = np.empty(len(sizes))
    out[order] = total
    return out
