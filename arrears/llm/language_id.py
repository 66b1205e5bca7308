"""Language identification with a mixture model.

Each document is modelled as a mixture of languages, each a distribution over byte n-grams (Lui, Lau
and Baldwin, "Automatic detection and language identification of multilingual documents", 2014).
Expectation-maximisation estimates the proportions. A language is selected for a document only
if it improves the likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from arrears.errors import InputError
from arrears.llm.arrays import (
    to_bytes_and_offsets,
    counts_to_offsets,
    to_struct_array,
    text_blocks,
    expand_run_lengths,
)
from arrears.llm.frames import (
    column,
    apply_text_kernel,
    select_aliased,
    limit_arrow_batch_size,
    with_struct_fields,
)
from arrears.operators.parallel import repartition_across_cores

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 18
# All n-grams within a segment of this size are assumed to come from one language.
SEGMENT_BYTES = 32

_CELLS_PER_BLOCK = 1 << 20
_LANGUAGES_PER_BATCH = 128
_BACKGROUND_SHARE = 0.02
_MAX_EVIDENCE = 12.0
_LANGUAGE_PENALTY = 8.0
_EM_STEPS = 12
# Text is recognised only if its per-byte log-likelihood in some language is this far above chance.
_KNOWN_BYTE_THRESHOLD = 4.0
# Bytes that never occur in UTF-8, repeated so that no n-gram spans two texts.
_TEXT_SEPARATOR = b"\xff" * (max(ORDERS) - 1)
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)
_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, proportions: map<string, double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model. ``log_likelihood[bucket, language]`` is relative to an unseen n-gram."""

    languages: Sequence[str]
    log_likelihood: np.ndarray

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, its ``score`` and the ``proportions`` of the selected languages.

        The prediction is the language with the largest proportion, with ties broken by name.
        The score is the product of that proportion, the confidence that the text attributed to it
        is not in another language, and the fraction of the text in a recognised script. Texts are
        not truncated, and rows are scored independently. The result is 'und' with score 0 if the
        text is null or has no letters, or if the model has no languages. Input columns are
        preserved unless they share a name with an output column.
        """
        return with_struct_fields(
            repartition_across_cores(docs), self._inference(docs, text_col)
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float, text_col: str = "text"
    ) -> DataFrame:
        """Keep rows whose predicted language scores at least ``min_score``, adding no columns.

        A model with no languages cannot predict, so it drops only texts that have no letters.
        """
        if not self.languages:
            return docs.filter(column(text_col).rlike(r"\p{L}"))
        predictions = self.identify(
            select_aliased(docs, text=text_col, row=struct("*"))
        )
        is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return predictions.filter(is_identified).select("row.*")

    def _inference(self, docs: DataFrame, text_col: str) -> Column:
        languages = list(self.languages) or [UNDETERMINED]
        log_likelihood_bc = docs.sparkSession.sparkContext.broadcast(
            self.log_likelihood
        )

        def make_kernel():
            return lambda texts: _identify_languages(
                texts, languages, log_likelihood_bc.value
            )

        return apply_text_kernel(
            text_col, make_kernel, _RESULT_SCHEMA, _CELLS_PER_BLOCK // len(languages)
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the n-gram counts of all rows with a non-null text and label.

    The model is broadcast and takes 1 MB per language. If there are more than ``max_languages``
    distinct labels, raise ``InputError`` instead of dropping any.
    """
    limit_arrow_batch_size()
    labelled = select_aliased(
        docs, language=column(label_col).cast("string"), text=text_col
    ).dropna()
    partial_counts = repartition_across_cores(labelled).mapInArrow(
        _count_ngrams, "language string, bucket long, n long"
    )
    rows = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("language")
        .agg(collect_list(struct("bucket", "n")).alias("counts"))
        .selectExpr("language", "counts.bucket", "counts.n")
        .orderBy("language")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(rows) > max_languages:
        raise InputError(
            f"{label_col} holds more than {max_languages} languages; raise max_languages"
        )
    frequencies = np.zeros((1 << BUCKET_BITS, max(len(rows), 1)), np.float32)
    for lang_idx, (buckets, counts) in enumerate(
        zip(rows["bucket"], rows["n"], strict=True)
    ):
        counts = counts.values.to_numpy()
        frequencies[buckets.values.to_numpy(), lang_idx] = counts / counts.sum()
    # Smooth with a shared background distribution so that unseen n-grams favour no language.
    smoothed = frequencies / _BACKGROUND_SHARE + frequencies.mean(axis=1, keepdims=True)
    return LanguageModel(
        rows["language"].to_pylist(), np.log1p(smoothed * len(frequencies))
    )


def select_languages(log_likelihood: np.ndarray, n_segments: np.ndarray) -> np.ndarray:
    """Estimate each document's language proportions from its per-segment log-likelihoods.

    Rank the languages by their proportions in the full mixture, then select the top k, choosing
    k to maximise the penalised likelihood.
    """
    likelihood = np.exp(np.maximum(log_likelihood, -_MAX_EVIDENCE))
    all_languages = np.ones((len(n_segments), log_likelihood.shape[1]), bool)
    full_mixture, _ = _fit_mixture(likelihood, n_segments, all_languages)
    rank = np.argsort(-full_mixture, axis=1, kind="stable").argsort(axis=1)
    best_mixture, best_score = _fit_mixture(likelihood, n_segments, rank == 0, steps=0)
    for k in range(2, log_likelihood.shape[1] + 1):
        # A language that explains less than half a segment cannot offset its penalty.
        is_candidate = full_mixture[rank == k - 1] * n_segments >= 0.5
        if not is_candidate.any():
            break
        doc_idx = np.flatnonzero(is_candidate)
        candidate_likelihood = likelihood[np.repeat(is_candidate, n_segments)]
        mixture, score = _fit_mixture(
            candidate_likelihood, n_segments[doc_idx], rank[doc_idx] < k
        )
        score -= (k - 1) * (_LANGUAGE_PENALTY + np.log(n_segments[doc_idx]) / 2)
        improved = score > best_score[doc_idx]
        best_mixture[doc_idx[improved]], best_score[doc_idx[improved]] = (
            mixture[improved],
            score[improved],
        )
    return best_mixture


def _fit_mixture(
    likelihood: np.ndarray,
    n_segments: np.ndarray,
    lang_mask: np.ndarray,
    steps: int = _EM_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all documents at once and return their proportions and log-likelihoods."""
    starts = counts_to_offsets(n_segments)[:-1]
    by_language = np.ascontiguousarray(likelihood.T)
    proportions = lang_mask.T / lang_mask.sum(axis=1)
    joint = by_language * np.repeat(proportions, n_segments, axis=1)
    for _ in range(steps):
        responsibility = joint / joint.sum(axis=0)
        proportions = np.add.reduceat(responsibility, starts, axis=1) / n_segments
        joint = by_language * np.repeat(proportions, n_segments, axis=1)
    return proportions.T, np.add.reduceat(np.log(joint.sum(axis=0)), starts)


def _identify_languages(
    texts: pa.Array, languages: list[str], log_likelihood: np.ndarray
) -> pa.Array:
    buckets, offsets = _ngram_buckets(texts)
    n_segments = np.maximum(np.diff(offsets) // SEGMENT_BYTES, 1)
    segment_doc, segment_pos = expand_run_lengths(n_segments)
    byte_scores = sum(
        log_likelihood.take(order_buckets, axis=0) for order_buckets in buckets
    )
    starts = offsets[segment_doc] + segment_pos * SEGMENT_BYTES
    # Average over the n-gram orders, since each byte is counted once per order.
    segment_scores = np.add.reduceat(byte_scores, starts).astype(np.float64) / len(
        ORDERS
    )
    max_scores = segment_scores.max(axis=1)
    is_recognised = max_scores >= _KNOWN_BYTE_THRESHOLD * np.diff(
        starts, append=offsets[-1]
    )
    segment_scores -= max_scores[:, None]
    proportions = select_languages(segment_scores, n_segments)

    top_lang = proportions.argmax(axis=1)
    doc_idx = np.arange(len(texts))
    joint = (
        np.exp(np.maximum(segment_scores, -_MAX_EVIDENCE)) * proportions[segment_doc]
    )
    top_posterior = joint[
        np.arange(len(segment_doc)), top_lang[segment_doc]
    ] / joint.sum(axis=1)
    lang_scores = np.add.reduceat(
        segment_scores * top_posterior[:, None], counts_to_offsets(n_segments)[:-1]
    )
    confidence = np.exp(
        lang_scores[doc_idx, top_lang] - np.logaddexp.reduce(lang_scores, axis=1)
    )

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    is_identified = has_letter & (languages != [UNDETERMINED])
    proportions = np.clip(proportions, 0, 1) * is_identified[:, None]
    selected = proportions > 0
    languages = pa.array(languages)
    return to_struct_array(
        lang_pred=pc.if_else(is_identified, languages.take(top_lang), UNDETERMINED),
        score=proportions[doc_idx, top_lang]
        * confidence
        * np.bincount(segment_doc, is_recognised)
        / n_segments,
        proportions=pa.MapArray.from_arrays(
            counts_to_offsets(selected.sum(axis=1)).astype(np.int32),
            languages.take(selected.nonzero()[1]),
            proportions[selected],
        ),
    )


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram hash bucket at each byte position for each order, and the text offsets.

    Texts are lowercased first, and runs of non-letter ASCII characters collapse to one space.
    """
    lower = pc.utf8_lower(texts).cast(pa.binary())
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(_TEXT_SEPARATOR, lower, b"", b" ")
    )
    data = _LETTERS_ONLY.take(data)
    extra_spaces = np.flatnonzero((data[1:] == 32) & (data[:-1] == 32))
    offsets = offsets - np.searchsorted(extra_spaces, offsets)
    padded = np.delete(data, extra_spaces).tobytes() + _TEXT_SEPARATOR
    windows = np.ndarray(offsets[-1], "<u4", padded, strides=1).copy()
    ngrams = ((windows << 8 * (4 - order)) >> 8 * (4 - order) for order in ORDERS)
    return [
        ngram * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS) for ngram in ngrams
    ], offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for block in text_blocks(texts, _CELLS_PER_BLOCK):
                for buckets in _ngram_buckets(block)[0]:
                    counts[language] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            if len(counts) == _LANGUAGES_PER_BATCH:
                yield from _flush_counts(counts)
    yield from _flush_counts(counts)


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts:
        language, bucket_counts = counts.popitem()
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "language": [language] * len(buckets),
                "bucket": buckets,
                "n": bucket_counts[buckets],
            }
        )
