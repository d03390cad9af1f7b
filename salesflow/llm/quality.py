"""Document quality by a small convolutional network over bytes, in numpy.

Learned filters look at every run of WIDTH bytes of a text.  Their strongest responses within each
chunk of CHUNK bytes feed a hidden layer; chunks overlap by half and cover the whole text.  The
strongest hidden values over all chunks are combined into one probability.  Long texts are scored
in portions, so memory stays bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shared import bound_batches, sample_of_groups

WIDTH, FILTERS, HIDDEN = 4, 24, 16
CHUNK = 256
#: Labelled documents of each class that the network is fitted on at most, and their greatest length.
FIT_ROWS, FIT_CHARS = 600, 50_000
EPOCHS, BATCH, RATE = 10, 16, 0.01
#: Bytes of a text that are scored at a time; a multiple of half a chunk.
PORTION = 1 << 15


class ByteNetwork:
    """Filters, hidden layer and output; ``score`` gives the probability of label 1."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {
            "filters": normal(WIDTH, 256, FILTERS),
            "hidden": normal(FILTERS, HIDDEN),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "output": normal(HIDDEN),
            "output_bias": np.zeros(1, np.float32),
        }
        self.pairs: list[np.ndarray] = []

    def freeze(self) -> None:
        """Tabulate the filters' responses to two bytes at once, which halves the look-ups of ``score``."""
        filters = self.weights["filters"]
        self.pairs = [(filters[k][:, None] + filters[k + 1]).reshape(65536, FILTERS) for k in range(0, WIDTH, 2)]

    def score(self, text: str | None) -> float:
        """Null and empty texts count as a chunk of zero bytes."""
        data, w = _bytes(text), self.weights
        last, best = len(data) - WIDTH + 1, np.full(HIDDEN, -np.inf, np.float32)
        codes = data[:-1].astype(np.int32) << 8 | data[1:]
        for at in range(0, max(last - CHUNK // 2, 1), PORTION):
            to = min(at + PORTION + CHUNK // 2, last)
            strongest = _chunk_maxima(sum(table[codes[at + 2 * k : to + 2 * k]] for k, table in enumerate(self.pairs)))
            best = np.maximum(best, (strongest @ w["hidden"] + w["hidden_bias"]).max(0))
        return _sigmoid(np.maximum(best, 0) @ w["output"] + w["output_bias"][0])

    def gradient(self, text: str, label: int) -> dict[str, np.ndarray]:
        """Gradient of the log loss; it flows through the strongest chunks and places only."""
        data, w = _bytes(text), self.weights
        last = len(data) - WIDTH + 1
        responses = sum(w["filters"][k][data[k : last + k]] for k in range(WIDTH))
        strongest = _chunk_maxima(responses)
        values = strongest @ w["hidden"] + w["hidden_bias"]
        chunk = values.argmax(0)
        top = np.maximum(values[chunk, np.arange(HIDDEN)], 0)
        error = np.float32(_sigmoid(top @ w["output"] + w["output_bias"][0]) - label)
        back = error * w["output"] * (top > 0)
        filters = np.zeros_like(w["filters"])
        for c in np.unique(chunk[back != 0]):
            from_here = w["hidden"] @ np.where(chunk == c, back, 0)
            at = c * (CHUNK // 2) + responses[c * (CHUNK // 2) :][:CHUNK].argmax(0)
            for k in range(WIDTH):
                filters[k, data[at + k], np.arange(FILTERS)] += from_here
        return {
            "filters": filters, "hidden": strongest[chunk].T * back, "hidden_bias": back,
            "output": error * top, "output_bias": np.array([error]),
        }

    def fit(self, texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = 0) -> None:
        """Adam on small batches; both classes weigh the same."""
        draw, labels = np.random.default_rng(seed), np.asarray(labels)
        weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = draw.permutation(len(texts))
            for batch in np.array_split(order, -(-len(order) // BATCH)):
                step += 1
                found = [(self.gradient(texts[i], labels[i]), weight[labels[i]]) for i in batch]
                for name, value in self.weights.items():
                    slope = sum(g[name] * much for g, much in found) / len(batch)
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.99 * square[name] + 0.01 * slope**2
                    pace = RATE * (1 - epoch / epochs) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                    value -= (pace * mean[name] / (1 - 0.9**step)).astype(np.float32)
        self.freeze()


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace").ljust(WIDTH, b"\0"), np.uint8)


def _chunk_maxima(responses: np.ndarray) -> np.ndarray:
    """Strongest response of each filter in each chunk; chunks begin half a chunk apart."""
    halves = np.maximum.reduceat(responses, np.arange(0, len(responses), CHUNK // 2), axis=0)
    return np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def fit_network(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    fit_rows: int = FIT_ROWS,
) -> ByteNetwork:
    """A network fitted on at most ``fit_rows`` labelled documents of each class, chosen by a hash of their ids.

    Rows without an id, text or label are left out, and so are texts over FIT_CHARS characters, so
    that the driver gets a bounded sample.  Without labelled rows the network stays as it began.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label")).distinct()
    usable = docs.filter(F.length(text_col) <= FIT_CHARS).select(id_col)
    chosen = sample_of_groups(known.join(usable, id_col, "left_semi"), "label", id_col, fit_rows)
    sample = (
        docs.filter(F.length(text_col) <= FIT_CHARS)
        .select(id_col, F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), id_col)
        .select("text", "label", id_col)
        .toPandas()
        .sort_values([id_col, "label"])
    )
    network = ByteNetwork()
    if len(sample):
        network.fit(list(sample["text"]), list(sample["label"]))
    network.freeze()
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score``, the probability that a text is of good quality.

    An earlier column of that name is replaced.
    """
    bound_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shipped.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score(F.col(text_col)))
