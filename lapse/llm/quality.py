"""Text quality from a byte-level convolutional network, in numpy.

Filters over ``WIDTH`` consecutive bytes run over the whole text. It is cut
into chunks that overlap by the filters' width, so no position is left out;
each filter's greatest response in a chunk is kept, passed through a ramp and
averaged over the chunks, and a logistic unit makes one probability of them.

The network is fitted in one place on a bounded sample of labelled texts and
then scores all texts where they lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.words import blocks, text_bytes

WIDTH, FILTERS, CHUNK = 6, 8, 512
#: Chunks whose responses are held at once.
SLICE = 2048
#: Labelled texts the network is fitted on, and the bytes of them.
SAMPLE_ROWS, SAMPLE_BYTES = 3000, 16_000_000


@dataclass
class Network:
    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all texts with padding, first position of each chunk, text of each chunk).

    A chunk covers the CHUNK filter positions from its start; the last filter
    position of a text starts at its last byte.
    """
    data = np.frombuffer(b"".join(t + b"\0" * WIDTH for t in texts), np.uint8)
    sizes = np.array([len(t) + WIDTH for t in texts], np.int64)
    begin = np.cumsum(sizes) - sizes
    per = np.maximum(1, -(-(sizes - WIDTH) // CHUNK))
    owner = np.repeat(np.arange(len(texts)), per)
    return data, begin[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(per) - per, per)) * CHUNK, owner


def _pooled(data: np.ndarray, starts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Greatest response of each filter in each chunk; ``pairs`` holds the filters by pairs of bytes."""
    top, edges = [], np.append(starts, len(data) - WIDTH + 1)
    for first in range(0, len(starts), SLICE):
        own = starts[first : first + SLICE]
        size = edges[first + len(own)] - own[0]
        part = data[own[0] : own[0] + size + WIDTH - 1]
        two = part[:-1].astype(np.uint16) << np.uint16(8) | part[1:]
        out = pairs[0][two[:size]]
        for k in range(1, WIDTH // 2):
            out += pairs[k][two[2 * k : 2 * k + size]]
        top.append(np.maximum.reduceat(out, own - own[0], axis=0))
    return np.concatenate(top)


def _by_pairs(filters: np.ndarray) -> np.ndarray:
    return (filters[0::2, :, None] + filters[1::2, None, :]).reshape(WIDTH // 2, 65536, -1).astype(np.float32)


def score_texts(net: Network, texts: list[bytes], pairs: np.ndarray | None = None) -> np.ndarray:
    """Probability of label 1 for each text; an empty text has one chunk of padding."""
    data, starts, owner = _layout(texts)
    hidden = np.maximum(_pooled(data, starts, _by_pairs(net.filters) if pairs is None else pairs) + net.bias, 0)
    mean = np.add.reduceat(hidden, np.searchsorted(owner, np.arange(len(texts)))) / np.bincount(owner)[:, None]
    return 1 / (1 + np.exp(-np.clip(mean @ net.weights + net.offset, -30, 30)))


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 6, seed: int = 1) -> Network:
    """Fit by stochastic gradient descent (Adam), both labels weighing the same in total."""
    rng = np.random.default_rng(seed)
    p = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1)]
    first, second, step = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p], 0
    share = np.bincount(labels, minlength=2) / max(len(labels), 1)
    weight = 0.5 / np.maximum(share, 1e-9)[labels]
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for part in np.array_split(order, max(1, len(order) // 32)):
            if not len(part):
                continue
            data, starts, owner = _layout([texts[i] for i in part])
            size = len(data) - WIDTH + 1
            out = sum(p[0][j][data[j : j + size]] for j in range(WIDTH))
            ends = np.append(starts[1:], size)
            top = np.stack([s + out[s:e].argmax(0) for s, e in zip(starts, ends, strict=True)])
            hidden = np.maximum(out[top, np.arange(FILTERS)] + p[1], 0)
            chunks = np.bincount(owner)[owner][:, None]
            mean = np.zeros((len(part), FILTERS))
            np.add.at(mean, owner, hidden / chunks)
            error = (1 / (1 + np.exp(-(mean @ p[2] + p[3]))) - labels[part]) * weight[part] / len(part)
            back = np.where(hidden > 0, error[owner, None] * p[2] / chunks, 0)
            grad = [np.zeros_like(p[0]), back.sum(0), error @ mean + 1e-4 * p[2], error.sum(keepdims=True)]
            for j in range(WIDTH):
                np.add.at(grad[0][j], (data[top + j], np.arange(FILTERS)), back)
            step += 1
            for x, g, m, v in zip(p, grad, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                x -= 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(*p[:3], float(p[3][0]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label") -> Network:
    """Fit the network on a sample of the labelled documents, drawn by hash of id.

    The sample has at most SAMPLE_ROWS labels and SAMPLE_BYTES of whole texts;
    a text that alone exceeds a hundredth of that is left out. Null labels are
    ignored and null texts are empty. Without any label the network is
    untrained and its scores mean nothing.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "label").limit(SAMPLE_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.where(F.octet_length("text") <= SAMPLE_BYTES // 100)
    drawn = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "text").limit(SAMPLE_ROWS).collect()
    sample = [(r["text"].encode(), r["label"]) for r in drawn]
    last = int(np.searchsorted(np.cumsum([len(t) for t, _ in sample]), SAMPLE_BYTES, "right"))
    return fit([t for t, _ in sample[:last]], np.array([y for _, y in sample[:last]], np.int64))


def score(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: the probability that its text has label 1. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _by_pairs(shared.value.filters)
        for whole in blocks(batches):
            for b in (whole.slice(i, 64) for i in range(0, whole.num_rows, 64)):
                yield pa.RecordBatch.from_arrays([b["id"], pa.array(score_texts(shared.value, text_bytes(b["text"]), pairs), pa.float64())], ["id", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
