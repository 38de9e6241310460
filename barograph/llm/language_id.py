"""Language identification using hyperdimensional profiles of letter n-grams.

Follows Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016): each letter is a random
vector of +1 and -1; an n-gram binds its letter vectors, each rotated by its position; a text profile bundles (sums)
its n-grams; and a language prototype bundles its text profiles. N-grams are deduplicated per text so that a
frequently repeated line cannot dominate the profile.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from barograph.functions.columns import column
from barograph.llm.batches import distinct, text_udf
from barograph.llm.frames import (
    hash_uniform,
    unique_column_name,
    valid_text,
    with_fields,
)

UNDETERMINED = "und"

_MAX_LANGUAGES = 2000
_CODE_POINT_BITS = 21
# Bits are unpacked to one per byte and summed as uint64, so up to 255 can be added without a carry between bytes.
_NGRAMS_PER_BATCH = 255
# Profiles are converted to fixed point at this scale so that their sum does not depend on order.
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class HypervectorConfig:
    """Hypervector dimensionality and n-gram length in letters."""

    dimensions: int = 2048
    ngram_letters: int = 3

    def __post_init__(self):
        if (
            self.dimensions % 64
            or self.dimensions < 256
            or not 1 <= self.ngram_letters <= 63 // _CODE_POINT_BITS
        ):
            raise ValueError(
                "Dimensions must be a multiple of 64 from 256 up, and an n-gram has 1 to 3 letters."
            )

    @property
    def noise(self) -> float:
        """The standard deviation of the cosine similarity between two independent random vectors."""
        return 1 / math.sqrt(self.dimensions)

    def letter_vector(self, letter: str) -> np.ndarray:
        """Return a letter's vector as packed bits (1 encodes -1). It is hash-derived, so needs no shared table."""
        return np.frombuffer(
            hashlib.shake_128(letter.encode()).digest(self.dimensions // 8), np.uint64
        )


class TextProfiler:
    """Computes text profiles, caching the rotated vectors of each letter seen."""

    def __init__(self, config: HypervectorConfig):
        self.space = config
        self._numbers = np.full(1 << _CODE_POINT_BITS, -1, np.int32)
        self._vectors = self._rotated([" "])

    def _rotated(self, letters: list[str]) -> np.ndarray:
        vectors = np.array([self.space.letter_vector(letter) for letter in letters])
        return np.stack(
            [np.roll(vectors, pos, axis=1) for pos in range(self.space.ngram_letters)]
        )

    def _letter_numbers(self, text: str) -> np.ndarray:
        """Encode the lowercased text as letter ids, with a single 0 between words and at both ends."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.int32)
        if (letter_ids := self._numbers.take(code_points)).min() < 0:
            unseen = distinct(code_points[letter_ids < 0])
            self._numbers[unseen] = 0
            if letters := [code for code in unseen.tolist() if chr(code).isalpha()]:
                self._numbers[letters] = self._vectors.shape[1] + np.arange(
                    len(letters)
                )
                self._vectors = np.concatenate(
                    [self._vectors, self._rotated(list(map(chr, letters)))], axis=1
                )
            letter_ids = self._numbers.take(code_points)
        return np.append(0, letter_ids[1:][(letter_ids[1:] | letter_ids[:-1]) > 0])

    def __call__(self, text: str) -> np.ndarray | None:
        """Return the L2-normalised sum of the text's distinct n-gram vectors, or ``None`` if it has no letters."""
        letter_ids = self._letter_numbers(text)
        positions = range(self.space.ngram_letters)
        if len(letter_ids) == 1:
            return None
        n_ngrams = len(letter_ids) - len(positions) + 1
        ngrams = distinct(
            sum(
                letter_ids[pos : pos + n_ngrams] << _CODE_POINT_BITS * pos
                for pos in positions
            )
        )
        ids_by_position = [
            ngrams >> _CODE_POINT_BITS * pos & (1 << _CODE_POINT_BITS) - 1
            for pos in positions
        ]
        n_negative = np.zeros(self.space.dimensions, np.int32)
        for offset in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            ngram_vectors = np.uint64(0)
            for vectors, ids in zip(self._vectors, ids_by_position):
                ngram_vectors = ngram_vectors ^ vectors.take(
                    ids[offset : offset + _NGRAMS_PER_BATCH], axis=0
                )
            bits = (
                np.unpackbits(ngram_vectors.view(np.uint8))
                .view(np.uint64)
                .reshape(len(ngram_vectors), -1)
            )
            n_negative += bits.sum(axis=0).view(np.uint8)
        profile = len(ngrams) - 2.0 * n_negative
        return profile / (math.sqrt(profile @ profile) or 1)


@dataclass(frozen=True)
class Prototypes:
    """One unit vector per language, aligned with the sorted ``languages``."""

    space: HypervectorConfig
    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_prototypes(
    examples: DataFrame,
    config: HypervectorConfig = HypervectorConfig(),
    examples_per_language: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> Prototypes:
    """Fit one prototype per language on a stratified sample of about ``examples_per_language`` full texts each.

    Languages at or below that size use all their examples. The id is only used for sampling. Examples with a null
    language or no letters are ignored, and empty input yields no prototypes.
    """
    labelled = examples.select(
        column(language_column).cast("string").alias("language"),
        valid_text(text_column).alias("text"),
        hash_uniform(id_column, text_column).alias("lot"),
    ).where(col("language") != UNDETERMINED)
    counts = labelled.groupBy("language").count().take(_MAX_LANGUAGES + 1)
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has over {_MAX_LANGUAGES} values, too many to be languages."
        )
    fractions = [
        lit(value)
        for language, n in counts
        for value in (language, examples_per_language / n)
    ]
    sample = (
        labelled.where(col("lot") < create_map(*fractions)[col("language")])
        if counts
        else labelled
    )

    def sum_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, totals = TextProfiler(config), {}
        for batch in batches:
            for language, text in zip(batch["language"].to_pylist(), batch["text"]):
                if (profile := profiler(text.as_py())) is not None:
                    totals[language] = totals.get(language, 0) + np.rint(
                        profile * _FIXED_POINT_SCALE
                    ).astype(np.int64)
        for language, total in totals.items():
            yield pa.record_batch(
                {
                    "language": [language] * len(total),
                    "axis": np.arange(len(total)),
                    "part": total,
                }
            )

    partial_sums = sample.select("language", "text").mapInArrow(
        sum_profiles, "language string, axis long, part long"
    )
    sums = (
        partial_sums.groupBy("language", "axis")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    sums = sums.sort_by([("language", "ascending"), ("axis", "ascending")])
    vectors = sums["total"].to_numpy().reshape(-1, config.dimensions).astype(float)
    languages = tuple(sums["language"].unique().to_pylist())
    return Prototypes(
        config, languages, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )


def _predict_language(prototypes: Prototypes, text_column: str) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        profiler = TextProfiler(prototypes.space)
        results = []
        for text in texts:
            if prototypes.languages and (profile := profiler(text.as_py())) is not None:
                similarities = prototypes.vectors @ profile
                best_idx = similarities.argmax()
                results.append(
                    (
                        prototypes.languages[best_idx],
                        min(max(similarities[best_idx], 0.0), 1.0),
                    )
                )
            else:
                results.append((UNDETERMINED, 0.0))
        return pa.array(
            results, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return text_udf(predict, "lang_pred string, score double", slice_bytes=64 << 20)(
        valid_text(text_column)
    )


def identify_languages(
    documents: DataFrame, prototypes: Prototypes, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the nearest prototype's language) and ``score`` (its cosine similarity, clipped at 0).

    Requires no shuffle. Predictions depend only on the text, so duplicates get the same result. Ties go to the
    first language. The result is ``und`` with score 0 if the text is null or has no letters, or if there are no
    prototypes.
    """
    return with_fields(
        documents, _predict_language(prototypes, text_column), ["lang_pred", "score"]
    )


def keep_known_languages(
    documents: DataFrame,
    prototypes: Prototypes,
    min_score: float | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Filter to documents in a known language, keeping the input columns. Texts with no letters are always dropped.

    ``min_score`` defaults to three times the noise level, which text in an unknown script rarely reaches. If there
    are no prototypes to compare against, every text containing a letter is kept.
    """
    if not prototypes.languages:
        return documents.where(valid_text(text_column).rlike(r"\p{L}"))
    temp_column = unique_column_name(documents, "_language")
    threshold = 3 * prototypes.space.noise if min_score is None else min_score
    is_known = (col(temp_column)["lang_pred"] != UNDETERMINED) & (
        col(temp_column)["score"] >= threshold
    )
    return (
        documents.withColumn(temp_column, _predict_language(prototypes, text_column))
        .where(is_known)
        .drop(temp_column)
    )
