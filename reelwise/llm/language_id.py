"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample
using follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., KDD 2013), and
the probabilities are calibrated by temperature scaling on a held-out part of the sample (Guo et al.,
ICML 2017). Feature hashing keeps the model size independent of the vocabulary, and prediction is a scan
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    count,
    create_map,
    length,
    lit,
    row_number,
)

from reelwise.functions.arrays import (
    concat_ranges,
    to_record_batch,
    sum_runs,
    get_run_offsets,
)
from reelwise.functions.randomness import DEFAULT_SEED, uniform
from reelwise.llm.text import iter_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The feature id and the text's index in its chunk are packed into 32 bits; `_CHUNK_BYTES` allows 2,048 texts.
FEATURE_BITS = 17
N_FEATURES = 1 << FEATURE_BITS
_CHUNK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_EXCERPT_CHARS = (8, 24, 100)
_BATCH_EXAMPLES = 32
_CALIBRATION_PERIOD = 5


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the classifier.

    Attributes:
        order: Maximum character n-gram length; all shorter n-grams are features too.
        sample_documents: Maximum number of labelled documents in the training sample.
        sample_chars: Character budget after which no more documents are added to the sample. Both limits
            are split evenly across languages.
        epochs: Number of passes over the sample.
        alpha: Scale of the per-coordinate learning rate.
        beta: Smoothing term that damps the learning rate in early updates.
        l1: L1 penalty, which sets the weights of uninformative n-grams to exactly 0.
        l2: L2 penalty, which shrinks the remaining weights.
        seed: Random seed for sampling and example order.
    """

    order: int = 3
    sample_documents: int = 2000
    sample_chars: int = 8_000_000
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix: ``sizes`` holds the number of ``features`` and ``values`` in each row."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        entry_indices = concat_ranges(
            get_run_offsets(self.sizes)[row_indices], self.sizes[row_indices]
        )
        return SparseRows(
            self.sizes[row_indices],
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights``, which has one row per class."""
        columns = [
            sum_runs(class_weights.take(self.features) * self.values, self.sizes)
            for class_weights in weights
        ]
        return np.stack(columns, axis=1).astype(np.float64)


def count_ngrams(texts: list[str], order: int) -> SparseRows:
    """Count the hashed character n-grams in each text, after lower-casing and padding both ends with a space."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for n in range(order):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[n:]
        ) * _HASH_MULTIPLIER
        keys.append(
            (row_prefixes[n:] | hashes >> (32 - FEATURE_BITS))[
                row_prefixes[n:] == row_prefixes[: len(hashes)]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    unique_keys = keys[run_starts].astype(np.intp)
    sizes = np.bincount(unique_keys >> FEATURE_BITS, minlength=len(texts))
    return SparseRows(
        sizes, unique_keys & (N_FEATURES - 1), np.diff(run_starts, append=len(keys))
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequency."""
    values = (1 + np.log(counts.values.astype(np.float32))) * idf.take(counts.features)
    values /= np.repeat(np.sqrt(sum_runs(values * values, counts.sizes)), counts.sizes)
    return SparseRows(counts.sizes, counts.features, values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    for chunk in iter_chunks([to_record_batch(text=texts)], _CHUNK_BYTES):
        yield chunk["text"].fill_null("").to_pylist()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier for up to `MAX_LANGUAGES` languages. ``weights`` takes 512 KiB per language."""

    languages: tuple[str, ...]
    order: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def _identify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            feature_batches = (
                tf_idf(count_ngrams(chunk, self.order), self.idf)
                for chunk in _iter_text_chunks(texts)
            )
            logits = np.concatenate(
                [batch.times(self.weights) for batch in feature_batches]
            )[has_letter]
            labels[has_letter] = np.array(self.languages, object)[logits.argmax(axis=1)]
            scores[has_letter] = softmax(logits / self.temperature).max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def predict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, the most likely language of the full text, and its probability ``score``.

        Ties resolve to the language that sorts first. Text that is null or has no letters is `UNDETERMINED`
        with score 0, as is all text if the model was fitted without labelled data.
        """
        broadcast_params = spark.sparkContext.broadcast((self.idf, self.weights))
        languages = self.languages
        order = self.order
        temperature = self.temperature

        def identify(texts: pa.Array) -> pa.Array:
            return LanguageModel(
                languages, order, *broadcast_params.value, temperature
            )._identify(texts)

        return arrow_udf(identify, "lang_pred string, score double")(text)


def _compute_idf(labelled_df: DataFrame, n_documents: int, order: int) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency. Each task emits one partial count per feature."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for texts in _iter_text_chunks(batch["text"]):
                np.add.at(doc_counts, count_ngrams(texts, order).features, 1)
        yield to_record_batch(
            feature=np.flatnonzero(doc_counts), documents=doc_counts[doc_counts > 0]
        )

    partial_counts = labelled_df.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _sample_by_language(
    labelled_df: DataFrame, languages: list[Row], settings: TrainingSettings
) -> pa.Table:
    """Return a stratified sample of full texts, at least one per language, ordered by language and ``draw``."""
    doc_quota = max(1, settings.sample_documents // len(languages))
    char_budget = settings.sample_chars // len(languages)
    # Downsample first to avoid shuffling every text of a high-volume language.
    thresholds = {
        stats.lang: max((2 * doc_quota + 30) / stats.size, stats.lowest_draw)
        for stats in languages
    }
    threshold = create_map(*[lit(x) for pair in thresholds.items() for x in pair])[
        col("lang")
    ]
    downsampled_df = labelled_df.where(col("draw") <= threshold).distinct()
    window = Window.partitionBy("lang").orderBy("draw")
    ranked_df = downsampled_df.withColumns(
        {
            "place": row_number().over(window),
            "before": F.sum(length("text")).over(window) - length("text"),
        }
    )
    sample_df = ranked_df.where(
        (col("place") <= doc_quota) & (col("before") <= char_budget)
    )
    return (
        sample_df.select("lang", "place", "text")
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def _augment_with_excerpts(texts: list[str], rng: np.random.Generator) -> pa.Array:
    """Return each text followed by short random excerpts, so the model learns its uncertainty on short inputs."""
    examples = []
    for text in texts:
        starts = [rng.integers(max(len(text) - size, 0) + 1) for size in _EXCERPT_CHARS]
        examples += [
            text,
            *(
                text[start : start + size]
                for start, size in zip(starts, _EXCERPT_CHARS, strict=True)
            ),
        ]
    return pa.array(examples, pa.large_string())


def fit_ftrl(
    examples: SparseRows, labels: np.ndarray, n_classes: int, settings: TrainingSettings
) -> np.ndarray:
    """Fit one row of weights per class with FTRL-Proximal, minimising cross-entropy plus the elastic-net penalty."""
    linear_acc = np.zeros((n_classes, N_FEATURES), np.float32)
    grad_sq_sum = np.zeros_like(linear_acc)

    def compute_weights(linear_acc: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        quadratic_coef = (
            settings.beta + np.sqrt(grad_sq_sum)
        ) / settings.alpha + settings.l2
        return (
            np.clip(linear_acc, -settings.l1, settings.l1) - linear_acc
        ) / quadratic_coef

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for row_indices in np.array_split(
            rng.permutation(len(labels)), -(-len(labels) // _BATCH_EXAMPLES)
        ):
            batch = examples.take(row_indices)
            local_ids, active_features = pd.factorize(batch.features)
            prev_linear_acc = linear_acc[:, active_features]
            prev_grad_sq_sum = grad_sq_sum[:, active_features]
            weights = compute_weights(prev_linear_acc, prev_grad_sq_sum)
            errors = softmax(
                SparseRows(batch.sizes, local_ids, batch.values).times(weights)
            )
            errors[np.arange(len(row_indices)), labels[row_indices]] -= 1
            gradient = np.stack(
                [
                    np.bincount(
                        local_ids, np.repeat(class_errors, batch.sizes) * batch.values
                    )
                    for class_errors in errors.T
                ]
            )
            grad_sq_sum[:, active_features] = new_grad_sq_sum = (
                prev_grad_sq_sum + gradient**2
            )
            linear_acc[:, active_features] = (
                prev_linear_acc
                + gradient
                - (np.sqrt(new_grad_sq_sum) - np.sqrt(prev_grad_sq_sum))
                / settings.alpha
                * weights
            )
    return compute_weights(linear_acc, grad_sq_sum)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximises the likelihood of the labels, or 1 if there are no examples.

    Label smoothing by one pseudo-example keeps the temperature from going to 0 when every prediction is correct.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (n_examples * np.eye(n_classes)[labels] + 1 / n_classes) / (
        n_examples + 1
    )
    low, high = 1e-3, 1e3
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def train(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Fit a classifier on the rows of ``docs`` with a non-null ``lang`` and at least one letter in ``text``.

    If no rows qualify, the model has no languages. ``doc_id`` is only used for sampling and may be null
    or duplicated. Raises ``ValueError`` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled_df = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.select(
        "lang", "text", uniform(settings.seed, "doc_id", "text").alias("draw")
    )
    stats_df = labelled_df.groupBy("lang").agg(
        count("*").alias("size"), F.min("draw").alias("lowest_draw")
    )
    language_stats = stats_df.orderBy("lang").head(MAX_LANGUAGES + 1)
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not language_stats:
        return LanguageModel((), settings.order, np.empty(0), np.empty(0), 1.0)

    idf = _compute_idf(
        labelled_df, sum(stats.size for stats in language_stats), settings.order
    )
    sample = _sample_by_language(labelled_df, language_stats, settings)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = _augment_with_excerpts(
        sample["text"].to_pylist(), np.random.default_rng(settings.seed)
    )
    chunk_arrays = [
        vars(tf_idf(count_ngrams(chunk, settings.order), idf)).values()
        for chunk in _iter_text_chunks(texts)
    ]
    examples = SparseRows(*map(np.concatenate, zip(*chunk_arrays, strict=True)))

    labels = np.repeat(labels, 1 + len(_EXCERPT_CHARS))
    held_out = np.repeat(
        sample["place"].to_numpy() % _CALIBRATION_PERIOD == 0, 1 + len(_EXCERPT_CHARS)
    )
    weights = fit_ftrl(
        examples.take(np.flatnonzero(~held_out)),
        labels[~held_out],
        len(languages),
        settings,
    )
    temperature = fit_temperature(
        examples.take(np.flatnonzero(held_out)).times(weights), labels[held_out]
    )
    return LanguageModel(tuple(languages), settings.order, idf, weights, temperature)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages the model was trained on.
    """
    allowed_languages = lit(
        list(model.languages if languages is None else languages)
    ).cast("array<string>")
    prediction = model.predict(docs.sparkSession)
    return docs.where(
        array_contains(allowed_languages, prediction["lang_pred"])
        & (prediction["score"] >= min_score)
    )
