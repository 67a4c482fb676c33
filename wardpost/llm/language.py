"""Language identification with a nearest-centroid classifier over character n-gram TF-IDF vectors.

Each language has several centroids, fitted with spherical k-means, so that prose, lists and
boilerplate can form separate clusters. A text is rejected as an unknown language if it is much
further from the nearest centroid than that language's training texts of similar length.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    greatest,
    lit,
    row_number,
    stddev,
    struct,
    when,
    xxhash64,
)

from wardpost.functions.columns import nested_literal
from wardpost.llm.batches import Batches, each_value
from wardpost.llm.frames import text_bytes

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = 0x9E3779B1
_ASCII_TO_SPACES = bytes(
    code if code > 0x7F or chr(code).isalpha() else ord(" ") for code in range(256)
)
_CHARACTER_BATCH_SIZE = 1 << 20
# Caps the model size at 256 MB, since every task holds a copy.
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 8
_MIN_TEXTS_PER_RADIUS = 5
_MIN_DEVIATION = 0.03

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid model. Column `i` of `centroids` is a unit vector for `languages[owners[i]]`.

    `radii[language, size]` is the cosine distance above which a text is rejected, where `size` is
    the bit length of the text's distinct feature count.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    radii: np.ndarray

    def nearest(self, text: bytes) -> dict:
        """Return the nearest centroid's `lang`, the cosine similarity `score`, the `size` bucket and a `rejected` flag."""
        if not self.languages:
            return {"lang": UNDETERMINED, "score": 0.0, "size": 0, "rejected": True}
        features, weights = _compute_tfidf_vector(text, self.idf)
        similarities = weights @ self.centroids.take(features, axis=0)
        best_idx = similarities.argmax()
        size_bucket = len(features).bit_length()
        lang_idx = self.owners[best_idx]
        score = min(float(similarities[best_idx]), 1.0)
        rejected = bool(1 - score > self.radii[lang_idx, size_bucket])
        return {
            "lang": self.languages[lang_idx],
            "score": score,
            "size": size_bucket,
            "rejected": rejected,
        }


def fit_language_model(
    documents: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 500,
    tolerance: float = 4.0,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`. Other columns are ignored.

    Document frequencies and rejection radii are computed from all such rows. Only clustering uses a
    sample: at most `sample_per_language` distinct texts per language, selected by hash. Each radius
    is the mean distance plus `tolerance` standard deviations.
    """
    labelled_df = documents.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", text_bytes().alias("text")
    )
    max_languages = _MAX_CENTROIDS // centroids_per_language
    counts_df = labelled_df.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(counts_df.orderBy("lang").limit(max_languages + 1).collect())
    if len(text_counts) > max_languages:
        raise ValueError(
            f"with {centroids_per_language} centroids each, at most {max_languages} languages fit"
        )
    if not text_counts:
        return LanguageModel([], *(np.zeros(0) for _ in range(4)))

    languages = list(text_counts)
    idf = _compute_idf(labelled_df)
    centroid_rows = _fit_centroids(
        _sample_by_language(labelled_df, text_counts, sample_per_language),
        idf,
        centroids_per_language,
    )
    centroids = np.ascontiguousarray(
        np.stack([np.frombuffer(row.centroid, np.float32) for row in centroid_rows]).T
    )
    lang_indices = np.array([languages.index(row.lang) for row in centroid_rows])
    model = LanguageModel(
        languages,
        idf,
        centroids,
        lang_indices,
        np.ones((len(languages), _FEATURE_BITS + 2)),
    )
    return replace(model, radii=_fit_rejection_radii(labelled_df, model, tolerance))


def identify_language(model: LanguageModel) -> Column:
    """Classify each full `text` value and return a struct of `lang`, `score` (0 to 1) and `rejected`.

    Rejected texts still report their nearest language, with ties broken by language name. The result
    is 'und' with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    undetermined = struct(
        lit(UNDETERMINED).alias("lang"),
        lit(0.0).alias("score"),
        lit(True).alias("rejected"),
    )
    nearest = _make_nearest_centroid_udf(model)(text_bytes())
    prediction = struct(
        *(nearest[name].alias(name) for name in ("lang", "score", "rejected"))
    )
    return when(_has_letter(), prediction).otherwise(undetermined)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _make_nearest_centroid_udf(model: LanguageModel) -> Callable[[Column], Column]:
    result_type = pa.struct(
        {
            "lang": pa.string(),
            "score": pa.float64(),
            "size": pa.int32(),
            "rejected": pa.bool_(),
        }
    )

    @arrow_udf("lang string, score double, size int, rejected boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.nearest(text) for text in each_value(texts)], result_type
        )

    return predict_language


def _count_ngrams(text: bytes) -> SparseVector:
    """Return the distinct hashed n-grams of the lowercased text and their counts."""
    normalized = (
        f" {text.translate(_ASCII_TO_SPACES).decode(errors='replace').lower()} "
    )
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    is_letter = code_points != ord(" ")
    code_points = code_points[is_letter | np.concatenate([[True], is_letter[:-1]])]
    if len(code_points) <= _CHARACTER_BATCH_SIZE:
        return np.unique(
            _hash_ngrams(code_points, len(code_points)), return_counts=True
        )
    starts = range(0, len(code_points), _CHARACTER_BATCH_SIZE)
    counts = sum(
        np.bincount(
            _hash_ngrams(code_points[start:], _CHARACTER_BATCH_SIZE),
            minlength=_NUM_FEATURES,
        )
        for start in starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(code_points: np.ndarray, num_starts: int) -> np.ndarray:
    """Return the feature indices of the n-grams that start within the first `num_starts` code points."""
    hashes = [code_points[:num_starts] * _HASH_MULTIPLIER]
    for shift in range(1, _MAX_NGRAM_LENGTH):
        shifted = code_points[shift : shift + num_starts]
        hashes.append((hashes[-1][: len(shifted)] ^ shifted) * _HASH_MULTIPLIER)
    return np.concatenate(hashes) >> (32 - _FEATURE_BITS)


def _compute_tfidf_vector(text: bytes, idf: np.ndarray) -> SparseVector:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    def count_document_frequencies(batches: Batches) -> Batches:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in each_value(batch["text"]):
                doc_counts[_count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "seen": doc_counts[doc_counts > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_document_frequencies, "feature long, seen long"
    )
    totals = (
        partial_counts_df.groupBy("feature").agg(F.sum("seen").alias("seen")).toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["seen"].to_numpy()
    # Every text contains the space unigram, so the maximum document frequency equals the number of texts.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _sample_by_language(
    labelled_df: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the `limit` distinct texts with the lowest hashes per language, filtering out most others before the shuffle."""
    oversample_size = 2 * limit + 100
    fractions = nested_literal(
        {lang: oversample_size / max(count, 1) for lang, count in text_counts.items()},
        "map<string,double>",
    )
    uniform_hash = xxhash64("lang", "text") / 2.0**64 + 0.5
    rank = row_number().over(Window.partitionBy("lang").orderBy(uniform_hash, "text"))
    ranked_df = (
        labelled_df.filter(uniform_hash <= fractions[col("lang")])
        .distinct()
        .withColumn("rank", rank)
    )
    return ranked_df.filter(col("rank") <= limit)


def _fit_centroids(sample_df: DataFrame, idf: np.ndarray, num_clusters: int) -> list:
    def cluster_texts(texts: pa.Table) -> pa.Table:
        vectors = [
            _compute_tfidf_vector(text, idf)
            for text in each_value(texts.sort_by("rank")["text"])
        ]
        centroids = [
            centroid.tobytes()
            for centroid in _fit_spherical_kmeans(vectors, num_clusters)
        ]
        return pa.table(
            {"lang": [texts["lang"][0].as_py()] * len(centroids), "centroid": centroids}
        )

    return sorted(
        sample_df.groupBy("lang")
        .applyInArrow(cluster_texts, "lang string, centroid binary")
        .collect()
    )


def _fit_spherical_kmeans(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Fit up to `num_clusters` unit centroids from a round-robin initial assignment. Empty clusters are dropped."""
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((num_clusters, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster][features] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = np.array(
            [
                (centroids.take(features, axis=1) @ weights).argmax()
                for features, weights in vectors
            ]
        )
    return centroids


def _fit_rejection_radii(
    labelled_df: DataFrame, model: LanguageModel, tolerance: float
) -> np.ndarray:
    """Fit a radius per language and size bucket. Buckets with too few texts are interpolated, with radius 1 at size 0."""
    distance = 1 - col("found.score")
    radius = avg(distance) + tolerance * greatest(stddev(distance), lit(_MIN_DEVIATION))
    radius_rows = (
        labelled_df.select(
            "lang", _make_nearest_centroid_udf(model)(col("text")).alias("found")
        )
        .groupBy(
            "lang", "found.size", (col("lang") == col("found.lang")).alias("is_right")
        )
        .agg(
            when(F.count("*") >= _MIN_TEXTS_PER_RADIUS, F.round(radius, 6)).alias(
                "radius"
            )
        )
        .collect()
    )
    radii = np.empty_like(model.radii)
    for lang_radii, lang in zip(radii, model.languages):
        observed = sorted(
            (row.size, row.radius)
            for row in radius_rows
            if row.lang == lang and row.is_right and row.radius
        )
        lang_radii[:] = np.interp(np.arange(len(lang_radii)), *zip((0, 1.0), *observed))
    return radii
