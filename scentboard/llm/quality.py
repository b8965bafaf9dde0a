"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad. A text's margin is the difference between
its two compressed sizes divided by their sum. Logistic calibration maps it to a probability.

Highly repetitive text barely uses either dictionary, so its margin is near zero regardless of
quality. The calibration therefore includes a redundancy feature derived from the same two sizes.
"""

import json
from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, first, length, xxhash64

from scentboard.llm.batches import map_in_slices
from scentboard.llm.rows import to_utf8_bytes
from scentboard.sources.scratch import (
    discarding_intermediates,
    materialize_with_metrics,
)

COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 3

# The dictionary trainer selects segments of this size by their most frequent 8-byte substrings.
_SEGMENT_BYTES = 1024
_LABELS = {"bad": 0, "good": 1}


class CompressionMarginScorer:
    """Compute quality features by compressing texts with both dictionaries."""

    def __init__(self, bad_dictionary: bytes, good_dictionary: bytes):
        self._compressors = [
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_content_size=False,
                write_dict_id=False,
            )
            for dictionary in (bad_dictionary, good_dictionary)
        ]

    def of(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return one (margin, redundancy) feature row per text.

        The margin ranges from -1 to 1 and is positive when the good dictionary compresses better.
        Redundancy is the log of the mean compression ratio, or zero for incompressible text.
        """
        bad_sizes, good_sizes = (
            np.array([len(compressor.compress(text)) for text in texts])
            for compressor in self._compressors
        )
        ratios = 2 * np.array([len(text) for text in texts]) / (bad_sizes + good_sizes)
        return np.column_stack(
            [
                (bad_sizes - good_sizes) / (bad_sizes + good_sizes),
                np.log(np.maximum(ratios, 1)),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """The two compression dictionaries and their logistic calibration coefficients."""

    bad_dictionary: bytes = b""
    good_dictionary: bytes = b""
    slope: float = 0.0
    redundancy_shift: float = 0.0
    intercept: float = 0.0

    def score(self, text_column: str) -> Column:
        """Return the probability that each full text is good, or 0 if it is null or empty."""

        def score_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
            scorer = CompressionMarginScorer(self.bad_dictionary, self.good_dictionary)
            for texts in (batch.to_pylist() for batch in batches):
                logits = (
                    scorer.of(texts) @ [self.slope, self.redundancy_shift]
                    + self.intercept
                )
                yield pa.array(_sigmoid(logits) * [bool(text) for text in texts])

        return map_in_slices(score_batches, to_utf8_bytes(text_column), "double")

    def to_json(self) -> str:
        """Serialize the model to JSON for reuse on later crawls."""
        dictionaries = [
            b64encode(d).decode() for d in (self.bad_dictionary, self.good_dictionary)
        ]
        coefficients = [self.slope, self.redundancy_shift, self.intercept]
        return json.dumps({"dictionaries": dictionaries, "curve": coefficients})

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        """Deserialize a model produced by ``to_json``."""
        payload = json.loads(text)
        return cls(*map(b64decode, payload["dictionaries"]), *payload["curve"])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = 2000,
    sample_bytes: int = 8 << 20,
    dictionary_bytes: int = 256 << 10,
) -> QualityModel:
    """Train a quality model on the documents that ``labels`` marks as good (1) or bad (0).

    For each class, up to ``sample_rows`` distinct texts totalling at most ``sample_bytes`` are
    sampled by hash and collected in full to the driver. The calibration is fitted on out-of-fold
    margins, with each class weighted by its size before sampling.

    Other labels, null IDs, and texts that are null, empty or longer than ``sample_bytes`` are
    excluded. Duplicate texts and rows count once; a text with both labels counts in both classes.
    If either class is empty, the returned model scores every non-empty text 0.5.
    """
    texts_df = docs.select(
        col(id_column).alias("id"),
        xxhash64(text_column).alias("draw"),
        to_utf8_bytes(text_column).alias("text"),
    ).filter(length("text").between(1, sample_bytes))
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    )
    candidates_df = texts_df.select("id", "draw", length("text").alias("size")).join(
        labels_df, "id"
    )
    with discarding_intermediates(docs.sparkSession):
        candidates_df, class_sizes = materialize_with_metrics(
            candidates_df.drop("id").distinct(),
            "labelled-texts",
            **{
                name: count_if(col("label") == label) for name, label in _LABELS.items()
            },
        )
        if not all(class_sizes.values()):
            return QualityModel()
        hashes = [
            _select_draws_within_budget(
                candidates_df.filter(col("label") == label), sample_rows, sample_bytes
            )
            for label in _LABELS.values()
        ]
    sampled_df = texts_df.filter(
        expr(f"draw IN ({', '.join(map(str, hashes[0] + hashes[1]))})")
    )
    text_by_hash = dict(sampled_df.groupBy("draw").agg(first("text")).collect())
    samples = [
        [bytes(text_by_hash[text_hash]) for text_hash in class_hashes]
        for class_hashes in hashes
    ]
    weights = [
        class_sizes[name] / len(sample) for name, sample in zip(_LABELS, samples)
    ]
    coefficients = _fit_platt_scaling(
        _cross_validate_margins(samples, dictionary_bytes), weights
    )
    return QualityModel(
        *(_train_dictionary(sample, dictionary_bytes) for sample in samples),
        *coefficients,
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column ranging from 0 to 1, in a single scan with no shuffle.

    Null and empty texts score 0, and long texts are not truncated. The score depends only on the
    text, so duplicate rows get the same score. Empty input produces empty output.
    """
    return docs.withColumn("score", model.score(text_column))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(model.score(text_column) >= threshold)


def _select_draws_within_budget(
    candidates_df: DataFrame, max_rows: int, byte_budget: int
) -> list[int]:
    hashes = []
    for text_hash, size in (
        candidates_df.select("draw", "size").orderBy("draw").limit(max_rows).collect()
    ):
        if size <= byte_budget:
            hashes.append(text_hash)
            byte_budget -= size
    return hashes


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            size, texts, k=_SEGMENT_BYTES, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Training fails with too few samples, so use the texts as a raw content dictionary.
        return b"\n".join(texts)[:size]
    return dictionary.as_bytes()


def _cross_validate_margins(
    samples: list[list[bytes]], dictionary_bytes: int
) -> list[np.ndarray]:
    margins = [np.empty((len(sample), 2)) for sample in samples]
    for fold in range(CALIBRATION_FOLDS):
        train_samples = [
            [
                text
                for index, text in enumerate(sample)
                if index % CALIBRATION_FOLDS != fold
            ]
            for sample in samples
        ]
        scorer = CompressionMarginScorer(
            *(_train_dictionary(texts, dictionary_bytes) for texts in train_samples)
        )
        for sample, class_margins in zip(samples, margins):
            class_margins[fold::CALIBRATION_FOLDS] = scorer.of(
                sample[fold::CALIBRATION_FOLDS]
            )
    return margins


def _fit_platt_scaling(
    margins: list[np.ndarray], class_weights: list[float]
) -> list[float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the slope finite."""
    counts = [len(class_margins) for class_margins in margins]
    targets = np.repeat([1 / (counts[0] + 2), 1 - 1 / (counts[1] + 2)], counts)
    weights = np.repeat(class_weights, counts)
    features = np.column_stack([np.concatenate(margins), np.ones(sum(counts))])

    def loss(trial_coefficients: np.ndarray) -> float:
        logits = features @ trial_coefficients
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        hessian = features.T * (weights * scores * (1 - scores)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (weights * (targets - scores))
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(8)), key=loss
        )
        if np.abs(step).max() < 1e-6:
            break
    return coefficients.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
