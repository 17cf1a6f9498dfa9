"""Language identification with averaged subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). A text's features are
the hashed character n-grams of its lower-cased words. Their embeddings are averaged, and a linear layer turns
the average into a score for each language. Held-out documents are used to calibrate the scores and set the
rejection thresholds.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from deskledger.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
)
from deskledger.llm.documents import make_text_udf, with_struct_fields
from deskledger.llm.texts import code_points, map_characters, flatten_text_bytes

UNDETERMINED = "und"
MAX_NGRAM = 4

# Label noise can make the target precision unreachable, so cap the score threshold at odds of three to one.
ALWAYS_ACCEPT_SCORE = 0.75

_WORD_BOUNDARY = 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The first three limit the sample size, and thus the data collected to the driver.

    At most `max_documents` labelled documents are sampled, split evenly across languages. Each contributes
    `fragments` substrings of up to `max_fragment_chars` characters from anywhere in its text. Their lengths
    vary, so the model is also trained on short texts and its confidence can be calibrated by length.
    """

    max_documents: int = 4000
    fragments: int = 6
    max_fragment_chars: int = 192
    max_languages: int = 500
    hash_bits: int = 18
    dimensions: int = 16
    epochs: int = 2
    min_steps: int = 1000
    batch_size: int = 16
    learning_rate: float = 0.5
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with its calibration parameters and rejection thresholds.

    Bucket 0 of `embeddings` is padding (no n-gram) and stays zero. `known` marks the buckets seen in training.

    Logits are multiplied by `sharpness * n ** length_power` for a text of n n-grams. A prediction is rejected if its
    probability is below `min_score`, or its fraction of known n-grams is below `min_known`, as with an unseen script.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.5
    min_known: float = 0.0

    def bucket_table(self) -> np.ndarray:
        """Build the lookup table for mean pooling: one column per bucket, with its embedding and then its `known` flag.

        The linear layer commutes with the average, so it is applied here if that makes the table smaller.
        """
        vectors = (
            self.embeddings @ self.weights if self._is_narrowed() else self.embeddings
        )
        return np.ascontiguousarray(
            np.column_stack([vectors, self.known]).T, np.float32
        )

    def logits(self, averages: np.ndarray) -> np.ndarray:
        """Compute logits from the per-text averages of `bucket_table`."""
        return (
            averages[:, :-1] if self._is_narrowed() else averages[:, :-1] @ self.weights
        )

    def _is_narrowed(self) -> bool:
        return len(self.languages) < len(self.weights)

    def probabilities(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * np.maximum(ngram_counts, 1) ** self.length_power)[
                :, None
            ]
        )


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded sample of `text` and `lang` rows. No other columns are read.

    Rows with a null label or no letters are ignored. If none remain, the model has no languages. Sampling uses
    a hash of the text, so the model doesn't depend on row order and duplicate texts never leak across the
    80/20 training/calibration split.
    """
    sample = _sample_fragments(labelled_docs, config)
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    labels = pc.index_in(sample["lang"], pa.array(languages, pa.string())).to_numpy()
    texts = sample["fragment"].combine_chunks()
    held_out = sample["draw"].to_numpy() % 5 == 0
    held_out &= np.isin(labels, labels[~held_out])
    model = _train_sgd(texts.filter(~held_out), labels[~held_out], languages, config)
    return (
        _calibrate(model, texts.filter(held_out), labels[held_out], config.precision)
        if held_out.any()
        else model
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected`, based only on each document's full text.

    A rejected text still gets the most likely language, with ties broken alphabetically. A text that is null or
    has no letters is labelled `und` with score 0 and rejected, as is every text if the model has no languages.
    Rows are scored independently, with no shuffle.
    """
    without_embeddings = replace(
        model, embeddings=model.embeddings[:0], known=model.known[:0]
    )
    predict = partial(_predict, without_embeddings, model.bucket_table())
    fields = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs, make_text_udf(predict, fields)(make_valid_utf8("text"))
    )


def _sample_fragments(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect a stratified sample of `lang`, `draw` (the document's hash) and `fragment`, in deterministic order."""
    docs = labelled_docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = dict(
        docs.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(lang_counts) > min(config.max_languages, config.max_documents):
        raise ValueError(
            "There are more labels than the plan's max_languages or max_documents"
        )
    quota = config.max_documents // max(len(lang_counts), 1)
    fractions = create_map(
        *(
            lit(value)
            for lang, count in lang_counts.items()
            for value in (lang, 2 * quota / count)
        )
    )

    def extract_fragment(index: int) -> Column:
        size = max(
            8, config.max_fragment_chars * (index + 1) ** 2 // config.fragments**2
        )
        start = pmod(
            xxhash64("draw", lit(index)), greatest(length("text") - size, lit(0)) + 1
        )
        return substr(make_valid_utf8("text"), (start + 1).cast("int"), lit(size))

    sampled_docs = (
        docs.withColumn(
            "draw", shiftrightunsigned(xxhash64(lit(config.seed), "text"), 1)
        )
        .filter(
            col("draw") / 2.0**63 <= fractions.cast("map<string, double>")[col("lang")]
        )
        .filter(col("text").rlike(r"\p{L}"))
        .select(
            "lang",
            "draw",
            array(*map(extract_fragment, range(config.fragments))).alias("fragments"),
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
    )
    fragments = sampled_docs.filter(col("place") <= quota).select(
        "lang", "draw", explode("fragments").alias("fragment")
    )
    sample = fragments.filter(col("fragment").rlike(r"\p{L}")).toArrow()
    return sample.sort_by([(name, "ascending") for name in sample.column_names])


def _normalize_character(character: str) -> int:
    """Return the code point of a lower-cased letter or unchanged combining mark, or `_WORD_BOUNDARY` otherwise."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_BOUNDARY
    )


class _CharNgrams:
    """Character n-grams for a batch of texts. An n-gram may start or end with a word boundary but never crosses one."""

    def __init__(self, texts: pa.Array, n_buckets: int):
        padded = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), "", " "
        )
        char_codes = code_points(flatten_text_bytes(padded)[0])
        self.offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        self.has_letter = row_sums(
            map_characters(char_codes, str.isalpha, bool), self.offsets
        )
        self._characters = map_characters(char_codes, _normalize_character, np.uint32)
        self._shift = 33 - n_buckets.bit_length()

    def buckets(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket of the n-gram starting at each character, or 0 if none does."""
        size = len(self._characters)
        padded = np.append(
            self._characters, np.full(MAX_NGRAM, _WORD_BOUNDARY, np.uint32)
        )
        in_word = padded != _WORD_BOUNDARY
        hashes = np.zeros(size, np.uint32)
        is_valid = in_word[:size]
        for offset in range(MAX_NGRAM):
            hashes = (
                hashes ^ (hashes >> 15) ^ padded[offset : offset + size]
            ) * _HASH_MULTIPLIER
            if offset == 1:
                is_valid = is_valid | in_word[1 : size + 1]
            elif offset > 1:
                is_valid = is_valid & in_word[offset - 1 : offset - 1 + size]
            yield (np.maximum(hashes >> self._shift, 1) * is_valid).astype(np.intp)

    def averages(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Average `table` (one column per bucket) over each text's n-grams. Return the means and n-gram counts."""
        sums = np.zeros((len(table), len(self.has_letter)))
        counts = np.zeros(len(self.has_letter), np.int64)
        for buckets in self.buckets():
            counts += row_sums(buckets > 0, self.offsets, np.int32)
            for total, values in zip(sums, table):
                total += row_sums(values.take(buckets), self.offsets)
        return (sums / np.maximum(counts, 1)).T, counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _train_sgd(
    texts: pa.Array,
    labels: np.ndarray,
    languages: tuple[str, ...],
    config: TrainingConfig,
) -> LanguageModel:
    """Minimize cross-entropy using mini-batch SGD with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(config.seed)
    ngrams = _CharNgrams(texts, 1 << config.hash_bits)
    buckets_by_char = np.column_stack(list(ngrams.buckets()))
    features = buckets_by_char[buckets_by_char > 0]
    counts = row_sums((buckets_by_char > 0).sum(axis=1), ngrams.offsets)
    starts = sizes_to_offsets(counts)[:-1]
    valid_indices = np.flatnonzero(counts)

    embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
    weights = rng.normal(size=(config.dimensions, len(languages))).astype(np.float32)
    steps = (
        max(config.min_steps, config.epochs * len(valid_indices) // config.batch_size)
        if len(valid_indices)
        else 0
    )
    for step in range(steps):
        batch = rng.choice(valid_indices, config.batch_size)
        sizes = counts[batch]
        buckets = features[concat_ranges(starts[batch], sizes)]
        hidden = row_sums(embeddings[buckets], sizes_to_offsets(sizes)) / sizes[:, None]
        error = _softmax(hidden @ weights)
        error[np.arange(len(batch)), labels[batch]] -= 1
        learning_rate = config.learning_rate * (1 - step / steps)
        updates = (learning_rate * (error @ weights.T) / sizes[:, None]).astype(
            np.float32
        )
        flat_indices = buckets[:, None] * config.dimensions + np.arange(
            config.dimensions
        )
        np.subtract.at(
            embeddings.reshape(-1),
            flat_indices.reshape(-1),
            updates[parent_indices(sizes)].reshape(-1),
        )
        weights -= learning_rate * hidden.T @ error / len(batch)
    return LanguageModel(
        languages,
        embeddings,
        weights,
        np.bincount(features, minlength=len(embeddings)) > 0,
    )


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then set the lowest score threshold that meets the expected `precision`.

    The likelihood accounts for label noise, such as a passage in another language, which would otherwise make the
    model underconfident on every text. Among near-equal fits, the lowest `length_power` and then `sharpness` is
    chosen. `min_known` is the midpoint between the known n-gram fraction expected from hash collisions alone and
    the 1st percentile of that fraction across the calibration texts.
    """
    averages, ngram_counts = _CharNgrams(texts, len(model.known)).averages(
        model.bucket_table()
    )
    logits = model.logits(averages)
    known_fractions = averages[:, -1]
    noise_rates = np.geomspace(1e-4, 0.2, 16)[:, None]

    def compute_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, ngram_counts)[
            np.arange(len(labels)), labels
        ]
        return (
            -np.log(
                (1 - noise_rates) * label_probs + noise_rates / len(model.languages)
            )
            .sum(axis=1)
            .max()
        )

    grid = product(np.linspace(0, 1, 6).tolist(), np.geomspace(0.008, 8, 31).tolist())
    candidates = [
        replace(model, sharpness=sharpness, length_power=power)
        for power, sharpness in grid
    ]
    losses = np.array([compute_loss(candidate) for candidate in candidates])
    model = candidates[np.argmax(losses <= losses.min() + 0.5)]

    scores = np.sort(model.probabilities(logits, ngram_counts).max(axis=1))[::-1]
    rejected_scores = scores[
        np.cumsum(scores) < precision * np.arange(1, len(scores) + 1)
    ]
    return replace(
        model,
        min_score=min(
            float(rejected_scores.max(initial=model.min_score)), ALWAYS_ACCEPT_SCORE
        ),
        min_known=float(model.known.mean() + np.quantile(known_fractions, 0.01)) / 2,
    )


def _predict(
    model: LanguageModel, table: np.ndarray, texts: pa.Array
) -> dict[str, object]:
    ngrams = _CharNgrams(texts, table.shape[1])
    averages, ngram_counts = ngrams.averages(table)
    logits = model.logits(averages)
    probabilities = (
        model.probabilities(logits, ngram_counts)
        if model.languages
        else np.zeros((len(texts), 1))
    )
    lang_indices = np.where(
        ngrams.has_letter, probabilities.argmax(axis=1), len(model.languages)
    )
    score = np.round(probabilities.max(axis=1), 6) * ngrams.has_letter
    return {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(lang_indices),
        "score": score,
        "rejected": (score < model.min_score) | (averages[:, -1] < model.min_known),
    }
