"""Score the quality of documents with a Bradley-Terry model.

A document has a worth that is linear in features of its text, and one document is preferred to
another with the probability sigmoid(worth - other worth).  The weights are learned from all pairs of a
good and a poor labelled document, by logistic loss on the differences of their features.  The
threshold is the quantile of worth below which lie as many labelled documents as are labelled poor.

Pairs are never listed: documents are counted in narrow steps of worth, and steps are paired.  So every
labelled document takes part, and only sums over them reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linkrank.llm.tables import read_table
from linkrank.llm.word_hash import odd_constants, pieces_of_text, word_hashes
from linkrank.session import materialize, release

# The score at the threshold quantile; documents from there on are accepted.
ACCEPTED = 0.7
# Steps of worth in which documents are paired, and how many of them make a difference of 1; the outermost are open.
STEPS = 2048
STEPS_PER_WORTH = 64

_KINDS = 8
_KIND = np.full(256, 5, np.uint8)  # symbols
for _kind, _bytes in enumerate(
    [range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\x0c", b".,;:'\"-?()"]
):
    _KIND[list(_bytes)] = _kind
_KIND[10] = 6
_KIND[128:] = 7


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text: its mix of characters, its repetition and its length."""
    out = []
    for data, offsets in pieces_of_text(texts):
        n = len(offsets) - 1
        owner = np.repeat(np.arange(n), np.diff(offsets))
        kinds = np.bincount(owner * _KINDS + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS)
        shares = kinds / np.maximum(1, kinds.sum(axis=1))[:, None]
        hashes, bounds = word_hashes(data, offsets)
        factor = odd_constants(1, 4)[0]
        rest = []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            words = hashes[begin:end]
            count = max(1, len(words))
            pairs = words[:-1] * factor + words[1:]
            rest.append(
                (
                    (words[:-1] == words[1:]).sum() / count,
                    1 - len(np.unique(words)) / count,
                    1 - len(np.unique(pairs)) / max(1, len(pairs)) if len(pairs) else 0.0,
                    np.log1p(count),
                    kinds[len(rest)].sum() / count,
                )
            )
        repeated, same_words, same_pairs, length, width = np.array(rest, float).reshape(n, 5).T
        upper = kinds[:, 1] / np.maximum(1, kinds[:, 0] + kinds[:, 1])
        rare = np.column_stack([shares[:, [2, 5]], repeated, same_pairs, upper])
        out.append(np.column_stack([shares, rare, np.log1p(50 * rare), same_words, length, np.log1p(width)]))
    return np.concatenate(out) if out else np.zeros((0, _KINDS + 13))


@dataclass
class QualityModel:
    """Centre, spread and weights of the features, and the worth at the threshold."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def worth(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.spread @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1, rising with worth; ACCEPTED at the threshold."""
        shift = np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(self.worth(features) - self.threshold + shift, -30, 30)))


# Gives the sum, over all labelled documents, of a function of their features and of which of them are good.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def fit(features: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> QualityModel:
    """Learn from labelled feature rows; without both labels every text gets the same worth."""
    return _fit(lambda part: part(features, good), features.shape[1], penalty)


def _fit(total: Total, n: int, penalty: float = 1e-3) -> QualityModel:
    """Learn from ``n`` features of documents that are only seen through ``total``."""
    many, poor = total(lambda x, good: np.array([len(good), (~good).sum()], float))
    if poor in (0, many):
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(n), 0.0)
    centre = total(lambda x, good: x.sum(axis=0)) / many
    spread = np.sqrt(total(lambda x, good: ((x - centre) ** 2).sum(axis=0)) / many)
    model = QualityModel(centre, np.where(spread > 1e-9, spread, 1), np.zeros(n), 0.0)
    for _ in range(30):
        step = _newton_step(total, model, (many - poor) * poor, penalty)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    model.threshold = (_worth_at(total, model, poor) + _worth_at(total, model, min(poor + 1, many))) / 2
    return model


def _newton_step(total: Total, model: QualityModel, pairs: float, penalty: float) -> np.ndarray:
    """The change of the weights that a Newton step over all pairs asks for."""
    n = len(model.weights)

    def placed(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = (x - model.centre) / model.spread
        place = np.floor(scaled @ model.weights * STEPS_PER_WORTH) + STEPS // 2
        return scaled, np.clip(place, 0, STEPS - 1).astype(int) + STEPS * ~good

    def summed(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        scaled, place = placed(x, good)
        return np.column_stack([np.bincount(place, column, 2 * STEPS) for column in (np.ones(len(x)), *scaled.T)])

    better, worse = total(summed).reshape(2, STEPS, n + 1)
    worths = [sums[:, 1:] @ model.weights / np.maximum(1, sums[:, 0]) for sums in (better, worse)]
    preferred = 1 / (1 + np.exp(-np.clip(worths[0][:, None] - worths[1], -30, 30)))
    bent = preferred * (1 - preferred)
    weight = np.concatenate([bent @ worse[:, 0], bent.T @ better[:, 0]])

    # how strongly all documents of the other side push one of a given worth: up if it is good, else down
    grid = (np.arange(STEPS + 1) - STEPS // 2) / STEPS_PER_WORTH
    up = 1 / (1 + np.exp(np.clip(grid[:, None] - worths[1], -30, 30))) @ worse[:, 0]
    down = 1 / (1 + np.exp(np.clip(worths[0] - grid[:, None], -30, 30))) @ better[:, 0]

    def pushed(x: np.ndarray, good: np.ndarray) -> np.ndarray:
        scaled, place = placed(x, good)
        worth = scaled @ model.weights
        push = np.where(good, np.interp(worth, grid, up), -np.interp(worth, grid, down))
        return np.column_stack([(scaled * weight[place][:, None]).T @ scaled, push @ scaled])

    mixed = better[:, 1:].T @ bent @ worse[:, 1:]
    sums = total(pushed)
    curve, slope = sums[:, :n] - mixed - mixed.T, sums[:, n]
    return np.linalg.solve(curve / pairs + penalty * np.eye(n), slope / pairs - penalty * model.weights)


def _worth_at(total: Total, model: QualityModel, rank: float) -> float:
    """The worth of the document in place ``rank``, from 1, by rising worth; off by 1e-9 at most."""
    low, high = -1.0, 1.0
    while total(lambda x, good: np.array([(model.worth(x) <= high).sum()], float))[0] < rank:
        high *= 8
    while total(lambda x, good: np.array([(model.worth(x) <= low).sum()], float))[0] >= rank:
        low *= 8
    while high - low > max(1e-9, 1e-15 * max(high, -low)):
        edges = np.linspace(low, high, 1001)
        upto = total(lambda x, good: np.searchsorted(np.sort(model.worth(x)), edges, side="right").astype(float))
        k = int(np.clip(np.searchsorted(upto, rank), 1, 1000))
        low, high = float(edges[k - 1]), float(edges[k])
    return high


def labelled_features(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """(quality, features) of every labelled document; see :func:`train_quality_model`.

    Texts stay where they are read: only their few numbers are moved to meet the labels.
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)")
    if usable is not None:
        known = known.filter(usable)
    known = (
        known.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .filter("quality = most")
        .select("doc_id", "quality")
    )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column("text")).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.FixedSizeListArray.from_arrays(features, _KINDS + 13).cast(pa.list_(pa.float64()))],
                ["doc_id", "features"],
            )

    texts = documents.select("doc_id", "text")
    if usable is not None:
        texts = texts.filter(usable)
    return (
        texts.mapInArrow(compute, "doc_id long, features array<double>")
        .join(known, "doc_id")
        .dropDuplicates(["doc_id"])
        .select(F.col("quality").cast("int").alias("quality"), "features")
    )


def train_quality_model(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """Fit on all labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 poor, null unknown); ``usable`` is a condition on
    doc_id that training rows must meet.  Ids with contradicting labels are left out.
    """
    found = materialize(labelled_features(documents, labels, usable))
    n = _KINDS + 13

    def total(part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        nothing = part(np.zeros((0, n)), np.zeros(0, bool))

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = nothing
            for batch in batches:
                features = batch.column("features").flatten().to_numpy().reshape(-1, n)
                sums = sums + part(features, batch.column("quality").to_numpy() == 1)
            yield pa.RecordBatch.from_arrays([pa.array([sums.astype(float).tobytes()], pa.binary())], ["sums"])

        sums = found.mapInArrow(summed, "sums binary").rdd.map(lambda row: np.frombuffer(row["sums"]))
        return sums.treeAggregate(np.zeros(nothing.size), np.add, np.add).reshape(nothing.shape)

    model = _fit(total, n)
    release(found)
    return model


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a column score between 0 and 1, higher for better texts.

    A null text is scored like an empty one.  An existing column named score is replaced.
    """
    documents = documents.drop("score")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    schema = StructType([*documents.schema.fields, StructField("score", DoubleType())])
    return documents.mapInArrow(compute, schema)


def fold(parts: int) -> Column:
    """The part, from 0 to ``parts`` - 1, that a document's id falls in."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the ids.

    Columns: doc_id, held_out (not used for training), score and predicted (1 if accepted).  A
    document without an id is held out.
    """
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    model = train_quality_model(documents, read_table(spark, tables, "labels"), fold(4) != 2)
    held_out = F.coalesce(fold(4) == 2, F.lit(True))
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
