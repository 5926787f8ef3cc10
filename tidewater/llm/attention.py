"""A small causal language model in numpy: one attention layer over subword classes.

A position's query meets the keys of the positions before it in its window; what
it gathers from them, with its own subword, sets the weights of a mixture of
``parts`` learned distributions over all classes. So a probability costs a few
multiplications for each part, not one for each class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Positions scored in a window, and those before them that are only looked at.
SCORED, CONTEXT = 32, 16
WINDOW = SCORED + CONTEXT
WINDOWS_AT_ONCE = 32
# Powers beyond the first are cut off, so that no sum overflows; the second keeps logarithms finite.
LARGEST, LEAST = 60, 1e-30


class Attention:
    """The model's parameters, all in one vector, with its probabilities and gradients."""

    def __init__(self, classes: int, size: int = 16, hidden: int = 32, parts: int = 32, values: np.ndarray | None = None):
        shapes = {"embed": (classes + 1, size), "query": (size, size), "key": (size, size), "value": (size, size), "distance": (WINDOW,),
                  "into": (2 * size, hidden), "into_bias": (hidden,), "out": (hidden, parts), "out_bias": (parts,), "parts": (classes, parts)}
        sizes = {name: int(np.prod(shape)) for name, shape in shapes.items()}
        if values is None:
            random = np.random.default_rng(0)
            scale = {"embed": 0.5, "distance": 0, "into_bias": 0, "out_bias": 0, "parts": 0.5}
            values = np.concatenate([random.normal(0, scale.get(name, shape[0] ** -0.5), sizes[name]) for name, shape in shapes.items()])
        self.classes, self.size = classes, size
        self.values = values.astype(np.float32)
        self.at = np.cumsum([0, *sizes.values()])
        self.shapes = shapes
        self.p = self._named(self.values)
        behind = np.arange(WINDOW)[None, :] - np.arange(CONTEXT, WINDOW)[:, None]
        self.behind = np.maximum(-behind, 0)
        self.ahead = np.where(behind > 0, -1e9, 0).astype(np.float32)

    def _named(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        return {name: vector[a:b].reshape(shape) for (name, shape), a, b in zip(self.shapes.items(), self.at, self.at[1:])}

    def distributions(self) -> np.ndarray:
        """The probability of each class in each part of the mixture."""
        raised = np.exp(self.p["parts"] - self.p["parts"].max(axis=0))
        return raised / raised.sum(axis=0)

    def forward(self, seen: np.ndarray) -> dict[str, np.ndarray]:
        """The weights of the mixture at the last SCORED positions of each window, with all that led to them.

        Weights are positive but not divided by their sums, which are given beside them.
        """
        p = self.p
        x = p["embed"][seen]
        own = x[:, CONTEXT:]
        q, k = own @ (p["query"] * self.size ** -0.5), x @ p["key"]
        # A last component of 1 adds up the attention itself.
        v = np.concatenate([x @ p["value"], np.ones((*seen.shape, 1), np.float32)], axis=2)
        weights = q @ k.transpose(0, 2, 1)
        weights += p["distance"][self.behind] + self.ahead
        np.exp(np.minimum(weights, LARGEST, out=weights), out=weights)
        gathered = weights @ v
        both = np.concatenate([own, gathered[..., :-1] / gathered[..., -1:]], axis=2).reshape(-1, 2 * self.size)
        hidden = np.tanh(both @ p["into"] + p["into_bias"])
        mix = hidden @ p["out"] + p["out_bias"]
        np.exp(np.minimum(mix, LARGEST, out=mix), out=mix)
        return {"x": x, "q": q, "k": k, "v": v[..., :-1], "weights": weights, "total": gathered[..., -1:], "both": both, "hidden": hidden,
                "mix": mix, "sum": mix @ np.ones(mix.shape[1], np.float32)}

    def gradient(self, seen: np.ndarray, following: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Of the mean negative log probability; positions for which ``counts`` is false are left out."""
        parts = self.distributions()
        f, p, windows = self.forward(seen), self.p, len(seen)
        f["weights"] /= f["total"]
        f["mix"] /= f["sum"][:, None]
        out = np.zeros_like(self.values)
        g = self._named(out)
        counts = counts.ravel().astype(np.float32) / max(1, counts.sum())
        share = f["mix"] * parts[following.ravel()]
        share *= (counts / (share @ np.ones(share.shape[1], np.float32) + LEAST))[:, None]
        _add_rows(g["parts"], following.ravel(), -share)
        g["parts"] += parts * share.sum(axis=0)
        mix = f["mix"] * counts[:, None] - share
        g["out"][:], g["out_bias"][:] = f["hidden"].T @ mix, mix.sum(axis=0)
        hidden = (mix @ p["out"].T) * (1 - f["hidden"] ** 2)
        g["into"][:], g["into_bias"][:] = f["both"].T @ hidden, hidden.sum(axis=0)
        both = (hidden @ p["into"].T).reshape(windows, SCORED, -1)
        own, gathered = both[..., :self.size], both[..., self.size:]
        weights = gathered @ f["v"].transpose(0, 2, 1)
        # The mean over what a position attends to follows from what it has gathered.
        weights -= np.einsum("wps,wps->wp", gathered, f["both"].reshape(both.shape)[..., self.size:])[..., None]
        weights *= f["weights"]
        g["distance"][:] = np.bincount(self.behind.ravel(), weights.sum(axis=0).ravel(), WINDOW)
        q, k, v = weights @ f["k"], weights.transpose(0, 2, 1) @ f["q"], f["weights"].transpose(0, 2, 1) @ gathered
        scale, flat = self.size ** -0.5, lambda a: a.reshape(-1, self.size)
        g["query"][:] = flat(f["x"][:, CONTEXT:]).T @ flat(q) * scale
        g["key"][:], g["value"][:] = flat(f["x"]).T @ flat(k), flat(f["x"]).T @ flat(v)
        x = k @ p["key"].T + v @ p["value"].T
        x[:, CONTEXT:] += own + q @ p["query"].T * scale
        _add_rows(g["embed"], seen.ravel(), flat(x))
        return out

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float) -> int:
        """One step of Adam for each batch of windows; the number of steps."""
        mean, square, step = np.zeros_like(self.values), np.zeros_like(self.values), 0
        for step, batch in enumerate(batches, 1):
            g = self.gradient(*batch)
            mean *= 0.9
            mean += 0.1 * g
            square *= 0.99
            g *= g
            g *= 0.01
            square += g
            np.sqrt(square, out=g)
            g += 1e-8
            np.divide(mean, g, out=g)
            g *= rate * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
            self.values -= g
        return step

    def log_probabilities(self, texts: list[np.ndarray], opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithms of the probability of every class in the texts, one after the other, and of any ``opening`` class there.

        Each position counts in one window only.
        """
        seen, following, counts, _ = windows_of(texts, self.classes)
        parts = self.distributions()
        # The sum over opening classes goes along as one more class.
        parts = np.concatenate([parts, parts[opening].sum(axis=0, keepdims=True)]).astype(np.float32)
        found = np.empty((2, len(seen) * SCORED), dtype=np.float32)
        for at in range(0, len(seen), WINDOWS_AT_ONCE):
            part = slice(at * SCORED, (at + WINDOWS_AT_ONCE) * SCORED)
            f = self.forward(seen[at:at + WINDOWS_AT_ONCE])
            found[0, part] = np.einsum("nk,nk->n", f["mix"], parts[following[at:at + WINDOWS_AT_ONCE].ravel()]) / f["sum"]
            found[1, part] = f["mix"] @ parts[-1] / f["sum"]
        return tuple(np.log(found[:, counts.ravel()] + LEAST))


def _add_rows(to: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add each row at its place; places may repeat."""
    width = to.shape[1]
    cells = places[:, None] * width + np.arange(width)
    to += np.bincount(cells.ravel(), rows.ravel(), to.size).reshape(to.shape)


def windows_of(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts (none of them empty), each starting where the last but CONTEXT positions of the one before end.

    Returns what each position sees, what follows its last SCORED positions, which of
    these are in the text, and the window's text. Before a text, ``start`` is seen.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    numbers = -(-sizes // SCORED)
    cells = CONTEXT + numbers * SCORED
    begins = np.cumsum(cells) - cells + CONTEXT
    inside = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    joined = np.concatenate(texts) if texts else np.zeros(0, dtype=np.int64)
    following, counts = np.zeros(cells.sum(), dtype=np.int32), np.zeros(cells.sum(), dtype=bool)
    following[inside], counts[inside] = joined, True
    seen = np.full(cells.sum() + 1, start, dtype=np.int32)
    seen[inside + 1] = joined
    seen[begins] = start
    owner = np.repeat(np.arange(len(texts)), numbers)
    at = begins[owner] + SCORED * (np.arange(len(owner)) - (np.cumsum(numbers) - numbers)[owner])
    scored = at[:, None] + np.arange(SCORED)
    return seen[at[:, None] + np.arange(-CONTEXT, SCORED)], following[scored], counts[scored], owner
