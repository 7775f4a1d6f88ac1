"""Two-stage language identification: predict the language family, then the language within that family.

Each classifier is a linear SVM over hashed byte n-grams. Families use one-vs-rest classification, and languages within
a family use one-vs-one classification. Training on a single pair of languages concentrates the weights on the few
n-grams that distinguish closely related languages.

The SVMs only select the closest known language. To detect texts in unknown languages, the score also accounts for the
fraction of a text's n-grams found in the predicted language's profile (its most frequent n-grams).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, broadcast, col, desc, xxhash64

from martloom.llm.frames import pack_rows, unpack_rows
from martloom.llm.tasks import apply_text_udf
from martloom.operators.ranking import get_top_n

UNDETERMINED = "und"
SAMPLE_SIZE = 2000

# ISO 639-1 codes of easily confused languages, grouped by family. An unlisted language forms its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_EXCERPT_WORDS = (4, 16)
# Converts an SVM margin to log-odds: a margin of 1 corresponds to 98% confidence.
_CONFIDENCE_SCALE = 4.0
# At most 1/8 of an unrelated text's n-grams match a profile by chance. Coverage of 1/2 is treated as a full match.
_PROFILE_FEATURES = 2**_FEATURE_BITS // 8
_PROFILE_COVERAGE_THRESHOLD = 0.5
# A label with fewer sampled texts than the threshold is treated as a labelling error if their mean coverage by a more
# common language's profile reaches _MISLABELLED_SHARE.
_RARE_LABEL_THRESHOLD = 10
_MISLABELLED_SHARE = 0.75
_LETTER_BYTES = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

Features = tuple[np.ndarray, np.ndarray]


def _split_words(data: bytes) -> list[bytes]:
    """Split text into lowercase words, dropping ASCII digits and punctuation. Return [] if it has no letters."""
    text = data.decode(errors="replace")
    return (
        text.lower().encode().translate(_LETTER_BYTES).split()
        if any(map(str.isalpha, text))
        else []
    )


def _extract_features(words: list[bytes]) -> Features:
    """Return a sparse unit vector (indices, values) holding the square roots of the relative n-gram frequencies."""
    codes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    ngrams = [codes]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | codes[length:])
    hashes = np.concatenate(ngrams[1:]) * np.uint32(2654435761) >> (32 - _FEATURE_BITS)
    indices, counts = np.unique(hashes, return_counts=True)
    return indices.astype(np.int32), np.sqrt(counts / len(hashes), dtype=np.float32)


def _build_training_examples(data: bytes) -> list[Features]:
    """Extract features for the full text, plus excerpts from its middle to improve accuracy on short texts."""
    words = _split_words(data)
    middle = len(words) // 2
    excerpts = [
        words[middle : middle + length]
        for length in _EXCERPT_WORDS
        if length < len(words)
    ]
    return [_extract_features(part) for part in (words, *excerpts) if part]


def fit_svm(
    positive: Sequence[Features], negative: Sequence[Features], cost: float = 1.0
) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).

    There is no intercept, so a text with only unseen n-grams lies on the decision boundary. The dual is strongly
    convex, which guarantees convergence.
    """
    examples = [(1, *features) for features in positive] + [
        (-1, *features) for features in negative
    ]
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    damping = 0.5 / cost
    rng, max_step = np.random.default_rng(0), math.inf
    while max_step > 0.05:
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            sign, indices, values = examples[i]
            gradient = (
                sign * float(weights.take(indices) @ values) - 1 + damping * duals[i]
            )
            if step := max(-gradient / (1 + damping), -duals[i]):
                duals[i] += step
                weights[indices] += sign * step * values
                max_step = max(max_step, abs(step))
    return weights


def _build_profile(vectors: Sequence[Features]) -> np.ndarray:
    """Return a boolean mask of the most frequent features in the given vectors."""
    frequencies = np.zeros(2**_FEATURE_BITS)
    for indices, values in vectors:
        frequencies[indices] += values**2
    return frequencies > np.sort(frequencies)[-_PROFILE_FEATURES - 1]


def _profile_coverage(
    profile: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> float:
    return float(values**2 @ profile.take(indices))


def _stack_weights(weight_vectors: Sequence[np.ndarray]) -> np.ndarray:
    return (
        np.column_stack(weight_vectors)
        if weight_vectors
        else np.zeros((2**_FEATURE_BITS, 0), np.float32)
    )


@dataclass(frozen=True)
class LanguageFamily:
    """One-vs-one classifier for a group of related languages.

    ``profiles`` has one row per language. ``duels`` has one column of SVM weights per language pair, where a positive
    margin favours the first language of the pair.
    """

    name: str
    languages: tuple[str, ...]
    duels: np.ndarray
    profiles: np.ndarray

    def choose(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the language with the most pairwise votes and a confidence based on its smallest margin.

        Ties are broken by the largest sum of margins.
        """
        margins = {language: [] for language in self.languages}
        pairwise_margins = (values @ self.duels.take(indices, axis=0)).tolist()
        for (first, second), margin in zip(
            combinations(self.languages, 2), pairwise_margins, strict=True
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        predicted = max(
            margins,
            key=lambda name: (
                sum(margin > 0 for margin in margins[name]),
                sum(margins[name]),
            ),
        )
        return predicted, 1 / (
            1 + math.exp(-_CONFIDENCE_SCALE * min(margins[predicted], default=math.inf))
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Two-stage language classifier. ``weights`` has one column of one-vs-rest SVM weights per family."""

    families: tuple[LanguageFamily, ...]
    weights: np.ndarray

    def predict(self, data: bytes) -> tuple[str, str | None, float]:
        words = _split_words(data)
        if not words or not self.families:
            return UNDETERMINED, None, 0.0
        indices, values = _extract_features(words)
        margins = (values @ self.weights.take(indices, axis=0)).tolist()
        max_margin = max(margins)
        family = self.families[margins.index(max_margin)]
        language, confidence = family.choose(indices, values)
        confidence /= sum(
            math.exp(_CONFIDENCE_SCALE * (margin - max_margin)) for margin in margins
        )
        coverage = _profile_coverage(
            family.profiles[family.languages.index(language)], indices, values
        )
        return (
            language,
            family.name,
            confidence * min(coverage / _PROFILE_COVERAGE_THRESHOLD, 1.0),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory with one row per family."""
        if not self.families:
            raise ValueError("this identifier has learned nothing")
        rows = [
            {
                "place": index,
                "name": family.name,
                "languages": family.languages,
                "weights": weights.tobytes(),
            }
            | {"duels": family.duels.tobytes(), "profiles": family.profiles.tobytes()}
            for index, (family, weights) in enumerate(
                zip(self.families, self.weights.T, strict=True)
            )
        ]
        spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        families = []
        family_weights = []
        num_features = 2**_FEATURE_BITS
        for row in spark.read.parquet(path).orderBy("place").collect():
            pair_weights = np.frombuffer(row.duels, np.float32).reshape(
                num_features, math.comb(len(row.languages), 2)
            )
            profiles = np.frombuffer(row.profiles, bool).reshape(-1, num_features)
            families.append(
                LanguageFamily(row.name, tuple(row.languages), pair_weights, profiles)
            )
            family_weights.append(np.frombuffer(row.weights, np.float32))
        return cls(tuple(families), _stack_weights(family_weights))


def _allocate_sample_quotas(
    label_counts: Mapping[str, int], sample_size: int
) -> dict[str, int]:
    """Allocate half of the sample in proportion to label counts and the rest round-robin, largest label first."""
    total = sum(label_counts.values())
    quotas = {
        label: min(count, sample_size // 2 * count // total)
        for label, count in label_counts.items()
    }
    while remaining := min(sample_size, total) - sum(quotas.values()):
        for label in [
            label for label in label_counts if quotas[label] < label_counts[label]
        ][:remaining]:
            quotas[label] += 1
    return quotas


def _sample_examples_by_label(
    labelled_df: DataFrame, sample_size: int
) -> dict[str, list[list[Features]]]:
    """Draw a hash-based stratified sample of the whole table and return each text's examples, grouped by label."""
    valid_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.withColumn("lot", xxhash64("text") / 2.0**64 + 0.5)
    counts_df = hashed_df.groupBy("lang").agg(
        approx_count_distinct("lot").alias("size")
    )
    # The sample cannot contain more than sample_size labels, so collect at most that many.
    if not (
        label_counts := dict(counts_df.orderBy(desc("size"), "lang").take(sample_size))
    ):
        return {}
    quotas = _allocate_sample_quotas(label_counts, sample_size)
    plan = pa.table(
        {
            "lang": list(label_counts),
            "size": list(label_counts.values()),
            "quota": list(quotas.values()),
        }
    )
    joined_df = hashed_df.join(
        broadcast(labelled_df.sparkSession.createDataFrame(plan)), "lang"
    )
    # Downsample each language to about twice its quota first, so the shuffle scales with the sample size.
    candidates_df = joined_df.filter("lot <= (2 * quota + 20) / size").distinct()
    examples = apply_text_udf(
        candidates_df,
        _build_training_examples,
        "array<struct<indices array<int>, values array<float>>>",
    )
    sampled_df = get_top_n(
        candidates_df, ["lot", "text"], sample_size, within=["lang"]
    ).filter("place <= quota")

    sample = sampled_df.select("lang", "place", examples.alias("examples")).toArrow()
    by_label = {}
    order = sorted(
        zip(
            sample["lang"].to_pylist(),
            sample["place"].to_pylist(),
            range(len(sample)),
            strict=True,
        )
    )
    for label, _, row_index in order:
        vectors = (
            (example["indices"].values, example["values"].values)
            for example in sample["examples"][row_index]
        )
        by_label.setdefault(label, []).append(
            [(indices.to_numpy(), values.to_numpy()) for indices, values in vectors]
        )
    return {
        label: valid_df
        for label, texts in by_label.items()
        if (valid_df := list(filter(None, texts)))
    }


def _build_language_profiles(
    sample: Mapping[str, list[list[Features]]],
) -> dict[str, np.ndarray]:
    """Build a profile for each label, excluding rare labels whose texts match a more common language."""
    full_texts = {
        label: [examples[0] for examples in texts] for label, texts in sample.items()
    }
    common_profiles = {
        label: _build_profile(texts)
        for label, texts in full_texts.items()
        if len(texts) >= _RARE_LABEL_THRESHOLD
    }

    def is_mislabelled(label: str) -> bool:
        coverages = (
            max(
                (
                    _profile_coverage(profile, *text)
                    for profile in common_profiles.values()
                ),
                default=0,
            )
            for text in full_texts[label]
        )
        return (
            label not in common_profiles
            and np.mean(list(coverages)) >= _MISLABELLED_SHARE
        )

    return {
        label: _build_profile(texts)
        for label, texts in full_texts.items()
        if not is_mislabelled(label)
    }


def train_identifier(
    labelled_df: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang`` from at most ``sample_size`` rows, sampling rare languages at a higher rate.

    Any number of labels is supported. A rare label is kept unless its texts clearly match a more common language. Rows
    with a null label or no letters are skipped, and duplicates count once. The model does not depend on how the input
    is partitioned. Only the sample's n-gram vectors are collected to the driver, not its texts.
    """
    sample = _sample_examples_by_label(labelled_df, sample_size)
    profiles = _build_language_profiles(sample)
    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    languages_by_family = {}
    for language in profiles:
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    def fit_classifier(*groups: Sequence[str]) -> np.ndarray:
        return fit_svm(
            *(
                [
                    example
                    for label in group
                    for text in sample[label]
                    for example in text
                ]
                for group in groups
            )
        )

    fitted_families, family_weights = [], []
    for name, languages in languages_by_family.items():
        pair_weights = [
            fit_classifier([first], [second])
            for first, second in combinations(languages, 2)
        ]
        family_profiles = np.array([profiles[language] for language in languages])
        fitted_families.append(
            LanguageFamily(
                name, tuple(languages), _stack_weights(pair_weights), family_profiles
            )
        )
        family_weights.append(
            fit_classifier(
                languages, [other for other in profiles if other not in languages]
            )
        )
    return LanguageIdentifier(tuple(fitted_families), _stack_weights(family_weights))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``family`` and ``score`` to every row, based only on its full ``text``.

    The score ranges from 0 to 1 and is the family confidence times the predicted language's lowest pairwise confidence.
    It is scaled towards 0 for texts that match that language's profile poorly, such as those in an unknown script.
    Null texts and texts without letters get ``und``, a null family and a score of 0, as do all texts if the identifier
    had no training data. Exact ties are broken by language name. Rows are scored independently, without a shuffle, so
    duplicate rows get the same result. Other columns pass through, and empty input gives empty output.
    """
    prediction = apply_text_udf(
        docs, identifier.predict, "lang_pred string, family string, score double"
    )
    output_columns = {
        name: col("verdict")[name] for name in ("lang_pred", "family", "score")
    }
    return unpack_rows(pack_rows(docs, verdict=prediction), **output_columns)
