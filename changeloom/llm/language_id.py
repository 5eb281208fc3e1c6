"""Language identification with a small byte-level convolutional network.

The network embeds each byte, runs filters of several widths over the text,
takes each filter's maximum over a fixed-length window and feeds a softmax.
It is trained in numpy on a bounded sample of labelled text and applied to
every window of every text; a text's score for a language is the mean of its
windows' probabilities, weighted by their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.tables import free_name

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
LEAST_STEPS = 400
UNDETERMINED = "und"
WORDISH = re.compile(r"[^\W\d_]")


@dataclass
class ByteConvNet:
    """Weights of the network; `labels` are the languages it can name."""

    labels: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, labels: list[str], seed: int) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        w = {"embed": rng.normal(0, 0.5, (256, EMBEDDING))}
        w["embed"][0] = 0  # padding
        for width in WIDTHS:
            w[f"filter{width}"] = rng.normal(0, 1 / np.sqrt(width * EMBEDDING), (width * EMBEDDING, FILTERS))
            w[f"bias{width}"] = np.zeros(FILTERS)
        w["out"] = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(labels)))
        w["out_bias"] = np.zeros(len(labels))
        return cls(labels, {k: v.astype(np.float32) for k, v in w.items()})

    def _columns(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Embedded byte n-grams: (window, position, width x embedding)."""
        embedded = self.weights["embed"][windows]
        places = windows.shape[1] - width + 1
        return np.concatenate([embedded[:, k : k + places] for k in range(width)], axis=2)

    def probabilities(self, windows: np.ndarray, at_once: int = 16) -> np.ndarray:
        """Language probabilities of byte windows, shape (window, label).

        All filters run as one matrix product over a few windows at a time, in
        buffers that are reused and stay in the processor's cache; a filter
        narrower than the widest has zeros for the bytes it doesn't see.
        """
        w, widest, span = self.weights, max(WIDTHS), windows.shape[1]
        filters = np.zeros((FILTERS * len(WIDTHS), widest * EMBEDDING), np.float32)
        for i, width in enumerate(WIDTHS):
            filters[i * FILTERS : (i + 1) * FILTERS, : width * EMBEDDING] = w[f"filter{width}"].T
        bias = np.concatenate([w[f"bias{width}"] for width in WIDTHS])
        embedding = np.ascontiguousarray(w["embed"].T)
        columns = np.zeros((widest * EMBEDDING, at_once * span), np.float32)
        response = np.empty((len(filters), at_once * span), np.float32)
        pooled = np.empty((len(windows), len(filters)), np.float32)
        for at in range(0, len(windows), at_once):
            flat = windows[at : at + at_once].reshape(-1)
            size = len(flat)
            for d in range(EMBEDDING):
                np.take(embedding[d], flat, out=columns[d, :size], mode="clip")
            for k in range(1, widest):
                columns[k * EMBEDDING : (k + 1) * EMBEDDING, : size - k] = columns[:EMBEDDING, k:size]
            np.matmul(filters, columns, out=response)
            shaped = response.reshape(len(filters), at_once, span)[:, : size // span]
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                pooled[at : at + at_once, own] = shaped[own, :, : span - width + 1].max(axis=2).T
        return _softmax(np.maximum(pooled + bias, 0) @ w["out"] + w["out_bias"])

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Cross-entropy gradients; only each filter's strongest position carries any."""
        w, rows = self.weights, np.arange(len(windows))
        kept, pooled = {}, []
        for width in WIDTHS:
            columns = self._columns(windows, width)
            response = columns @ w[f"filter{width}"]
            best = response.argmax(axis=1)
            value = np.take_along_axis(response, best[:, None], axis=1)[:, 0] + w[f"bias{width}"]
            kept[width] = (best, columns[rows[:, None], best])
            pooled.append(np.maximum(value, 0))
        hidden = np.concatenate(pooled, axis=1)
        error = _softmax(hidden @ w["out"] + w["out_bias"])
        error[rows, truth] -= 1
        error /= len(windows)
        grads = {"out": hidden.T @ error, "out_bias": error.sum(0), "embed": np.zeros_like(w["embed"])}
        back = (error @ w["out"].T) * (hidden > 0)
        for i, width in enumerate(WIDTHS):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            best, grams = kept[width]
            grads[f"filter{width}"] = np.einsum("bf,bfk->kf", part, grams)
            grads[f"bias{width}"] = part.sum(0)
            to_bytes = (part[:, :, None] * w[f"filter{width}"].T[None]).reshape(len(windows), FILTERS, width, EMBEDDING)
            for k in range(width):
                np.add.at(grads["embed"], windows[rows[:, None], best + k], to_bytes[:, :, k])
        grads["embed"][0] = 0
        return grads


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text cut into zero-padded windows: (bytes, index of the text, bytes filled)."""
    counts = np.array([-(-len(t) // WINDOW_BYTES) for t in texts], dtype=np.int64)
    padded = b"".join(t.lower().ljust(n * WINDOW_BYTES, b"\0") for t, n in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    filled = np.full(len(owner), WINDOW_BYTES)
    last = np.cumsum(counts)[counts > 0] - 1
    filled[last] = [len(t) - (n - 1) * WINDOW_BYTES for t, n in zip(texts, counts.tolist()) if n]
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), owner, filled


def fit(texts: list[bytes], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.004, seed: int = 7) -> ByteConvNet:
    """Train on labelled texts with Adam; a third of the windows are cut short so that short texts are learned too.

    Small samples are gone through more often, until LEAST_STEPS batches were seen.
    """
    names = sorted(set(labels))
    net = ByteConvNet.fresh(names, seed)
    if len(names) < 2:
        return net
    windows, owner, filled = cut_windows(texts)
    windows, truth = windows.copy(), np.array([names.index(x) for x in labels])[owner]
    rng = np.random.default_rng(seed)
    for i in rng.permutation(len(windows))[: len(windows) // 3]:
        windows[i, rng.integers(12, 120) :] = 0
    first = {k: np.zeros_like(v) for k, v in net.weights.items()}
    second = {k: np.zeros_like(v) for k, v in net.weights.items()}
    step, epochs = 0, max(epochs, -(-LEAST_STEPS // -(-len(windows) // batch)))
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen, step = order[at : at + batch], step + 1
            speed = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in net.gradients(windows[chosen], truth[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                net.weights[k] -= (speed * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return net


def classify(net: ByteConvNet, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of every whole text; `und` with score 0 for texts without a letter."""
    known = [i for i, t in enumerate(texts) if t and net.labels and any(m.group().isalpha() for m in WORDISH.finditer(t))]
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    totals, weight = np.zeros((len(known), max(len(net.labels), 1))), np.zeros(len(known))
    group, held = [], 0

    def run() -> None:
        windows, owner, filled = cut_windows([texts[known[i]].encode("utf-8", "replace") for i in group])
        where = np.array(group)[owner]
        np.add.at(totals, where, net.probabilities(windows) * filled[:, None])
        np.add.at(weight, where, filled)

    for i, k in enumerate(known):
        group.append(i)
        held += len(texts[k])
        if held > 4_000_000 or i == len(known) - 1:
            run()
            group, held = [], 0
    for i, k in enumerate(known):
        best = int(totals[i].argmax())
        names[k], scores[k] = net.labels[best], min(1.0, totals[i, best] / weight[i])
    return names, scores


def train(labelled: DataFrame, text: str = "text", label: str = "lang", per_label: int = 1000, window_chars: int = 500, seed: int = 7) -> ByteConvNet:
    """Fit the network on about `per_label` different texts of each label, one passage of `window_chars` characters from each.

    That sample bounds what reaches the driver. Texts are picked by a hash of
    their content and passages start anywhere in the text, so re-runs agree.
    Rows with a null text or label teach nothing; without any labelled row the
    network knows no language and every text is undetermined.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).dropna()
    counts = {r["label"]: max(r["texts"], 1) for r in rows.groupBy("label").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return ByteConvNet.fresh([], seed)
    share = F.coalesce(*[F.when(F.col("label") == k, F.lit(min(1.0, per_label / n))) for k, n in counts.items()])
    mixed = F.xxhash64("text", F.lit(seed))
    span = F.greatest(F.char_length("text") - window_chars, F.lit(0)) + 1
    sample = (
        rows.where(F.pmod(mixed, F.lit(1_000_003)) < share * 1_000_003)
        .select("label", F.substring("text", (F.pmod(F.xxhash64("text", F.lit(seed + 1)), span) + 1).cast("int"), F.lit(window_chars)).alias("passage"))
        .distinct()
        .orderBy("label", "passage")
        .collect()
    )
    return fit([r["passage"].encode("utf-8", "replace") for r in sample], [r["label"] for r in sample], seed=seed)


def language_of(net: ByteConvNet, text: Column) -> Column:
    """Struct column (lang, score) of each text."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = classify(net, batch.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Spark repeats deterministic functions when it moves a filter below them.
    return predict.asNondeterministic()(text)


def identified(docs: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """`docs` without the rows whose text is in no language (null, or without letters); a null label becomes the predicted one.

    The network learns from the labelled rows of `docs`. Without any, labels
    stay null and the same rows go.
    """
    net = train(docs, text, label)
    if not net.labels:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    name = free_name(docs, "_found")
    found = docs.withColumn(name, language_of(net, F.col(text))["lang"]).where(F.col(name) != UNDETERMINED)
    return found.withColumn(label, F.coalesce(label, F.col(name).cast(docs.schema[label].dataType))).drop(name)


def unseen(doc_id: str) -> Column:
    """True for the third of documents held out from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    Returns doc_id, held_out, lang_pred and score. A null or letterless text
    is `und` with score 0; repeated documents get a row each.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    net = train(docs.where(~unseen("doc_id")))
    found = docs.select("doc_id", unseen("doc_id").alias("held_out"), language_of(net, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
