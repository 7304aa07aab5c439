"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchgrid.llm.batches import attach, raw_texts

_UPPER = bytes(range(65, 91))
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\r\x0b\x0c"
_SENTENCE = b".,;:'\"!?()-"
_PLAIN = _LETTERS + _DIGITS + _SPACE + _SENTENCE
N_FEATURES = 12


def line_features(line: bytes) -> tuple[float, ...]:
    """What a line looks like, whatever its language: shares of kinds of characters, and repetition."""
    size, words = len(line), line.split()
    if not words:
        return (0.0,) * (N_FEATURES - 1) + (1.0,)
    count = len(words)
    letters = size - len(line.translate(None, _LETTERS))
    return (
        math.log1p(size), math.log1p(count), letters / size,
        (size - len(line.translate(None, _UPPER))) / (letters + 1),
        (size - len(line.translate(None, _DIGITS))) / size,
        len(line.translate(None, _PLAIN)) / count,
        line.count(b"!") / count,
        min(size / count, 30.0) / 10,
        len(set(words)) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        float(words[-1][-1:] in (b".", b"!", b"?", b":")),
        0.0,
    )


def document_lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their weights (length in bytes, at least 1) and the lines of each text."""
    lines = [text.split(b"\n") for text in texts]
    return (np.array([line_features(x) for doc in lines for x in doc]),
            np.array([max(1, len(x)) for doc in lines for x in doc], float), np.array([len(doc) for doc in lines]))


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it, 0 where there is none."""
    starts = np.cumsum(counts) - counts
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[starts], after[starts + counts - 1] = 0, 0
    return np.concatenate([features, before, after, np.ones((len(features), 1))], axis=1)


def forward_backward(unary: np.ndarray, counts: np.ndarray, good: float, bad: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of good for each line, from the lines up to it and from those after it.

    ``good`` and ``bad`` are the weights of two neighbouring lines that are both good or both bad. All
    documents advance together, one line at a time.
    """
    def step(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + good, 0) - np.logaddexp(odds, bad)

    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    ahead, behind = unary.copy(), np.zeros_like(unary)
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        ahead[at] += step(ahead[at - 1])
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        behind[at - 1] = step(unary[at] + behind[at])
    return ahead, behind


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class LineModel:
    """Weights of the line field, and the calibration of its mean marginals to document labels."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    good: float
    bad: float
    slope: float = 1.0
    offset: float = 0.0

    def odds(self, features: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log-odds of each document's length-weighted mean probability of good lines."""
        inputs = with_neighbours((features - self.centre) / self.scale, counts)
        ahead, behind = forward_backward(inputs @ self.weights, counts, self.good, self.bad)
        starts = np.cumsum(counts) - counts
        chance = np.add.reduceat(_sigmoid(ahead + behind) * weights, starts) / np.add.reduceat(weights, starts)
        chance = np.clip(chance, 1e-9, 1 - 1e-9)
        return np.log(chance) - np.log1p(-chance)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(self.slope * self.odds(*document_lines(texts)) + self.offset)


def fit_line_model(features: np.ndarray, weights: np.ndarray, counts: np.ndarray, labels: np.ndarray,
                   rounds: int = 300, penalty: float = 1e-3) -> LineModel:
    """Fit the field by its likelihood, with every line labelled as its document, then the calibration."""
    model = LineModel(features.mean(axis=0), features.std(axis=0) + 1e-6, np.zeros(3 * N_FEATURES + 1), 0.0, 0.0)
    inputs = with_neighbours((features - model.centre) / model.scale, counts)
    truth = np.repeat(labels, counts).astype(float)
    pairs = np.delete(np.arange(len(truth)), np.cumsum(counts) - 1)
    share = np.repeat(1 / counts, counts) / len(counts)
    values = np.zeros(inputs.shape[1] + 2)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for n in range(1, rounds + 1):
        unary, good, bad = inputs @ values[:-2], values[-2], values[-1]
        ahead, behind = forward_backward(unary, counts, good, bad)
        after = unary[pairs + 1] + behind[pairs + 1]
        joint = np.stack([ahead[pairs] + good + after, ahead[pairs], after, np.full(len(pairs), bad)])
        joint = np.exp(joint - np.logaddexp.reduce(joint, axis=0))
        both = truth[pairs]
        slope = np.concatenate([inputs.T @ ((truth - _sigmoid(ahead + behind)) * share),
                                [np.sum((both - joint[0]) * share[pairs]), np.sum((1 - both - joint[3]) * share[pairs])]])
        slope -= penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + 0.05 * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-9)
    model.weights, model.good, model.bad = values[:-2], float(values[-2]), float(values[-1])
    odds = model.odds(features, weights, counts)
    line = np.zeros(2)
    design = np.stack([odds, np.ones_like(odds)], axis=1)
    for _ in range(50):
        chance = _sigmoid(design @ line)
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-2 * np.eye(2)
        line = line + np.linalg.solve(bend, design.T @ (labels - chance) - 1e-2 * line)
    model.slope, model.offset = float(max(line[0], 1e-6)), float(line[1])
    return model


def train_line_model(docs: DataFrame, labels: DataFrame, identity: str = "doc_id", text: str = "text",
                     label: str = "quality", most_documents: int = 4000, most_lines: int = 500) -> LineModel:
    """Train on a bounded sample of the labelled documents.

    The sample takes the ``most_documents`` labels whose ids hash lowest, of them the documents of up to
    ``most_lines`` lines. Labels are 1 for good and 0 for bad; others and null ones are passed over. With
    no labelled document at all, every text scores the same.
    """
    chosen = (labels.select(F.col(f"`{identity}`").alias("id"), F.col(f"`{label}`").cast("int").alias("label"))
              .where("label in (0, 1) and id is not null").orderBy(F.xxhash64("id"), "id", "label").limit(most_documents))
    rows = (docs.select(F.col(f"`{identity}`").alias("id"), F.col(f"`{text}`").alias("text"))
            .join(F.broadcast(chosen), "id"))

    def describe(texts: pa.Array) -> list[pa.Array]:
        found = [document_lines([t])[:2] for t in raw_texts(texts)]
        return [pa.array([x.ravel() for x, _ in found], pa.list_(pa.float64())),
                pa.array([w for _, w in found], pa.list_(pa.float64()))]

    kind = T.StructType([T.StructField(n, T.ArrayType(T.DoubleType())) for n in ("features", "weights")])
    found = sorted(attach(rows, [F.col("text")], kind, describe, drop=("text",))
                   .where(F.size("weights") <= most_lines).collect())
    if not found:
        return LineModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(3 * N_FEATURES + 1), 0.0, 0.0)
    return fit_line_model(np.concatenate([np.reshape(r.features, (-1, N_FEATURES)) for r in found]),
                          np.concatenate([r.weights for r in found]), np.array([len(r.weights) for r in found]),
                          np.array([r.label for r in found]))


def with_quality(docs: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """``docs`` with the column score, from 0 (bad) to 1 (good).

    The field labels every line from its own and its neighbours' features; the marginal chances of good
    lines, weighted by length, make the document's score. A null or empty text is one empty line.
    """
    return attach(docs, [F.col(f"`{text}`")], T.StructType([T.StructField("score", T.DoubleType())]),
                  lambda texts: [pa.array(model.scores(raw_texts(texts)), pa.float64())])
