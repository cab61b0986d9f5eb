"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length, each filter's strongest response in a
window is kept, and a softmax layer turns these into languages. As the input is one byte at a time,
a filter is a table of weights by position and byte, so no multiplication is needed. All windows of a
text are judged and their probabilities averaged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendtab.llm.columns import map_batches, raw

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows judged at a time: their responses then fit the processor's cache.
TOGETHER = 8
#: Pieces of WINDOW characters to learn from in a text that is longer than all of them.
PIECES = 16
#: Labelled texts to learn from, at most; chosen by a hash of the text, as many for each language.
MAX_LABELLED = 4000
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``filters``: for each width an array (position, byte, filter); ``out`` and ``bias``: the last layer."""

    languages: list[str]
    filters: list[np.ndarray] = field(default_factory=list)
    out: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    training: bool = False

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter in each window (0 at least), and where it is."""
        strongest, places = [], []
        windows = windows.astype(np.intp)
        for table in self.filters:
            length = windows.shape[1] - len(table) + 1
            response = table[0].take(windows[:, :length], axis=0, mode="clip")
            for k in range(1, len(table)):
                response += table[k].take(windows[:, k:k + length], axis=0, mode="clip")
            places.append(response.argmax(axis=1) if self.training else np.zeros(0))
            strongest.append(response.max(axis=1))
        return np.maximum(np.concatenate(strongest, axis=1), 0), places

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for each window of bytes."""
        return softmax(self.pooled(windows)[0] @ self.out + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray) -> np.ndarray:
    """All bytes of a text in rows of WINDOW; the last row reaches back, a short text is filled with spaces."""
    if len(data) <= WINDOW:
        return np.pad(data, (0, WINDOW - len(data)), constant_values=32)[None]
    whole = data[:len(data) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return np.concatenate([whole, data[None, -WINDOW:]]) if len(data) % WINDOW else whole


def train(texts: list[list[bytes]], labels: list[str], steps: int = 600, batch: int = 64, rate: float = 0.01,
          seed: int = 0) -> ByteNetwork:
    """Fit a network with Adam on random windows of ``texts``, whole and shortened ones; each text is a list of pieces."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels])
    model = ByteNetwork(names, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                        rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
                        np.zeros(len(names), np.float32), training=True)
    weights = [*model.filters, model.out, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    groups = [np.flatnonzero(target == k) for k in range(len(names))]
    arrays = [[np.frombuffer(piece, np.uint8) for piece in t] for t in texts]
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(groups[k]) for k in rng.integers(0, len(names), batch)])
        windows = np.full((batch, WINDOW), 32, np.uint8)
        for row, i in zip(windows, chosen, strict=True):
            size = WINDOW if rng.random() < 0.6 else int(rng.integers(8, WINDOW))
            piece = arrays[i][rng.integers(len(arrays[i]))]
            at = int(rng.integers(0, max(1, len(piece) - size + 1)))
            part = piece[at:at + size]
            row[:len(part)] = part
        hidden, places = model.pooled(windows)
        error = softmax(hidden @ model.out + model.bias)
        error[np.arange(batch), target[chosen]] -= 1
        error /= batch
        back = (error @ model.out.T) * (hidden > 0)
        slopes = []
        for k, (table, place) in enumerate(zip(model.filters, places, strict=True)):
            slope = np.zeros_like(table)
            for j in range(len(table)):  # only where a filter was strongest does it learn
                np.add.at(slope[j], (windows[np.arange(batch)[:, None], place + j], np.arange(FILTERS)),
                          back[:, k * FILTERS:(k + 1) * FILTERS])
            slopes.append(slope)
        slopes += [hidden.T @ error, error.sum(axis=0)]
        for w, g, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.training = False
    return model


def _share_of_each(labelled: DataFrame, most: int) -> DataFrame:
    """At most ``most`` different texts of ``labelled`` (lang, digest, pieces), or one for each language if that is more.

    Each language has an equal share, its texts with the smallest hashes; copies of a text count once. Rows are
    thinned out by their hash first, so no task holds more than a few times a share.
    """
    sizes = labelled.select("lang", "digest").distinct().groupBy("lang").agg(F.count("*").alias("total")).collect()
    if not sizes:
        return labelled.limit(0)
    share = max(1, most // len(sizes))
    totals = F.broadcast(labelled.sparkSession.createDataFrame(sizes, "lang string, total long"))
    place = F.pmod(F.xxhash64("digest", "lang"), F.col("total"))
    few = (labelled.join(totals, "lang").withColumn("place", place).where(F.col("place") < 2 * share + 20)
           .groupBy("lang", "digest", "place").agg(F.min("pieces").alias("pieces")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "digest"))
    return few.withColumn("rank", rank).where(F.col("rank") <= share).select("lang", "digest", "pieces")


def _pieces() -> Column:
    """A short ``text`` as a whole, a longer one as pieces from random places, chosen by its ``digest``."""
    text, size = F.col("text"), F.length("text")
    cut = F.transform(F.sequence(F.lit(1), F.lit(PIECES)), lambda k: text.substr(
        (F.pmod(F.xxhash64("digest", k), size - WINDOW + 1) + 1).cast("int"), F.lit(WINDOW)))
    return F.when(size > PIECES * WINDOW, cut).otherwise(F.array(text))


def train_on(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> ByteNetwork | None:
    """A network for the languages of ``labelled`` (text, lang); None without usable rows.

    Uses at most ``max_labelled`` different texts, as many for each language, and of long ones pieces from all over.
    """
    usable = (labelled.where("lang IS NOT NULL AND length(text) > 0")
              .select("lang", F.xxhash64("text").alias("digest"), "text").withColumn("pieces", _pieces()))
    rows = _share_of_each(usable, max_labelled).orderBy("digest", "lang").toPandas()
    return train([[x.encode() for x in own] for own in rows["pieces"]], list(rows["lang"])) if len(rows) else None


def identify_languages(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``docs`` (doc_id, text), from its whole text.

    ``score`` is the mean probability of the language over the text's windows. Texts without a letter,
    empty and NULL ones are ``und`` with score 0, as is everything without a model.
    """
    def run(columns: dict[str, pa.Array]) -> dict:
        data, offsets = raw(columns["text"])
        names, scores = [], []
        for i, text in enumerate(columns["text"]):
            if model is None or not any(map(str.isalpha, text.as_py() or "")):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            windows, total = cut_windows(data[offsets[i]:offsets[i + 1]]), np.zeros(len(model.languages))
            for k in range(0, len(windows), TOGETHER):
                total += model.predict(windows[k:k + TOGETHER]).sum(axis=0)
            names.append(model.languages[int(total.argmax())])
            scores.append(float(total.max() / len(windows)))
        return {"doc_id": columns["doc_id"], "lang_pred": names, "score": scores}

    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
