"""Train a toxicity lexicon, with exception phrases and score calibration, on labelled texts."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    exp,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    sqrt,
    struct,
    xxhash64,
)

from arrears.errors import InputError
from arrears.functions.hashing import SEED
from arrears.llm.folding import folded_words
from arrears.llm.frames import (
    broadcast_if_small,
    column,
    apply_text_kernel,
    select_aliased,
    with_struct_fields,
)
from arrears.llm.logistic import fit_logistic
from arrears.llm.near_dedup import LshForest
from arrears.llm.toxicity import BLOCK_BYTES, Lexicon, Matcher
from arrears.operators.parallel import repartition_across_cores
from arrears.sources.scratch import Scratch

_STEM_LENGTHS = (4, 5, 6, 7, 8)
# A stem must be a whole word or a prefix of several, which excludes prefixes of a single long word.
_STANDALONE_EXPR = (
    "bool_or(trim(pattern) = word) OR count_if(toxic > 0) >= 3 AS stands_alone"
)
# Assumed minimum fraction of an offensive term's occurrences that are in toxic texts.
_TOXIC_SHARE = 0.8
# Prior odds that a term is offensive.
_PRIOR_ODDS = 1e-5
_MIN_EXCEPTION_COUNT = 3
_NEAR_DEDUP_FOREST = LshForest(trees=8)


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Per-class sample size, size limit and calibration settings for lexicon training.

    The lexicon is broadcast, so its size is limited. Training fails instead of truncating if it
    finds more than ``max_entries`` patterns or exception phrases.

    ``even_odds_score`` is the score of a text with a 50% probability of being toxic. Set it to the
    decision threshold so that false negatives and false positives have equal cost.
    """

    examples_per_class: int = 20_000
    max_entries: int = 100_000
    even_odds_score: float = 0.5
    seed: int = SEED


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon({}),
    training: LexiconTrainingConfig = LexiconTrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend ``base`` with words and stems that predict toxicity, and calibrate its scores.

    Any non-zero label is toxic; rows with a null key, text or label are ignored. Exact and near
    duplicates count as one example, since all their words would otherwise appear offensive.
    ``base`` is returned unchanged unless both classes are present.
    """
    labelled = select_aliased(
        labels, id=key_col, toxic=column(label_col).cast("double") != 0
    ).dropna()
    with Scratch(docs.sparkSession) as scratch:
        examples = _sample_examples(
            scratch, select_aliased(docs, id=key_col, text=text_col), labelled, training
        )
        sample_counts = dict(examples.groupBy("toxic").count().collect())
        if len(sample_counts) < 2:
            return base
        learned_patterns = _learn_patterns(scratch, examples, training.max_entries)
        lexicon = replace(base, patterns={**learned_patterns, **base.patterns})
        learned_exceptions = _learn_exceptions(examples, lexicon, training.max_entries)
        lexicon = replace(lexicon, exceptions=[*base.exceptions, *learned_exceptions])
        totals = dict(labelled.groupBy("toxic").count().collect())
        class_weights = {
            toxic: totals[toxic] / sample_counts[toxic] for toxic in sample_counts
        }
        intercept, slope = _fit_calibration(examples, lexicon, class_weights)
    intercept += math.log(training.even_odds_score / (1 - training.even_odds_score))
    return replace(lexicon, calibration=(intercept, slope))


def _sample_examples(
    scratch: Scratch,
    texts: DataFrame,
    labelled: DataFrame,
    training: LexiconTrainingConfig,
) -> DataFrame:
    """Sample normalised (toxic, text) rows, keeping the first of each near-duplicate group."""
    random_order = [xxhash64(lit(f"lexicon {training.seed}"), "id"), "id"]
    toxic, clean = (
        labelled.filter(class_filter)
        .orderBy(*random_order)
        .limit(training.examples_per_class)
        for class_filter in ("toxic", "NOT toxic")
    )
    sampled_labels = broadcast_if_small(scratch.stage(toxic.union(clean)))

    def normalise(block: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(folded_words(text)) for text in block.to_pylist()], pa.string()
        )

    df = repartition_across_cores(texts.dropna()).join(sampled_labels, "id")
    df = df.withColumn(
        "text", apply_text_kernel("text", lambda: normalise, "string", BLOCK_BYTES)
    )
    df = df.withColumn("example", struct("id", monotonically_increasing_id()))
    sample = scratch.stage(with_struct_fields(df, _NEAR_DEDUP_FOREST.sketch("text")))
    representatives = (
        sample.selectExpr("example", "toxic", "posexplode(labels) AS (tree, label)")
        .groupBy("toxic", "tree", shiftright("label", 24))
        .agg(F.min("example").alias("example"))
        .groupBy("example")
        .count()
        .filter(col("count") == _NEAR_DEDUP_FOREST.trees)
    )
    return repartition_across_cores(
        scratch.stage(sample.join(representatives, "example").select("toxic", "text"))
    )


def _learn_patterns(
    scratch: Scratch, examples: DataFrame, limit: int
) -> dict[str, float]:
    """Return weights for words and stems that are significantly overrepresented in toxic texts."""
    word_counts = scratch.stage(
        examples.selectExpr(
            "toxic", "explode(array_distinct(split(text, ' '))) AS word"
        )
        .filter("word != ''")
        .groupBy("word")
        .agg(expr("count_if(toxic) AS toxic"), expr("count_if(NOT toxic) AS clean"))
    )
    n_toxic, n_clean = word_counts.selectExpr(
        "1 + nvl(sum(toxic), 0)", "1 + nvl(sum(clean), 0)"
    ).first()
    base_rate = n_toxic / (n_toxic + n_clean)
    offensive_rate = max(_TOXIC_SHARE, (1 + base_rate) / 2)
    stems = (
        f"if(length(word) >= {n}, ' ' || left(word, {n}), NULL)" for n in _STEM_LENGTHS
    )
    log_odds = (
        col("toxic") * math.log(offensive_rate / base_rate)
        + col("clean") * math.log((1 - offensive_rate) / (1 - base_rate))
        + math.log(_PRIOR_ODDS)
    )
    # Fraction of occurrences not explained by chance. This downweights stems of harmless words.
    purity = 1 - (col("clean") + 0.5) / (col("toxic") + col("clean") + 1) / (
        1 - base_rate
    )
    pattern_weights = (
        word_counts.selectExpr(
            "*", f"explode(array(' ' || word || ' ', {', '.join(stems)})) AS pattern"
        )
        .filter("pattern IS NOT NULL")
        .groupBy("pattern")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            expr(_STANDALONE_EXPR),
        )
        .filter(col("stands_alone") & (log_odds > 0) & (purity > 0))
        .select("pattern", purity / (1 + exp(-log_odds)))
    )
    return dict(_collect_within_limit(pattern_weights, limit))


def _learn_exceptions(examples: DataFrame, lexicon: Lexicon, limit: int) -> list[str]:
    """Find words and bigrams at lexicon matches that occur in several clean but no toxic texts."""
    phrases = lexicon.matching(examples, "text", _phrases_at_hits, "array<string>")
    clean_phrases = (
        select_aliased(examples, toxic="toxic", phrases=phrases)
        .selectExpr("toxic", "explode(phrases) AS phrase")
        .groupBy("phrase")
        .agg(F.count("*").alias("uses"), bool_or("toxic").alias("toxic"))
        .filter(f"uses >= {_MIN_EXCEPTION_COUNT} AND NOT toxic")
    )
    candidates = (row.phrase for row in _collect_within_limit(clean_phrases, limit))
    return [phrase for phrase in candidates if phrase not in lexicon.patterns]


def _collect_within_limit(entries: DataFrame, limit: int) -> list[Row]:
    rows = entries.orderBy(entries.columns[0]).take(limit + 1)
    if len(rows) > limit:
        raise InputError(
            f"the lexicon would have over {limit} entries; raise max_entries"
        )
    return rows


def _phrases_at_hits(matcher: Matcher, texts: pa.Array) -> pa.Array:
    def extract_phrases(padded: str) -> list[str]:
        phrases = set()
        for start in matcher.hits(padded):
            end = padded.index(" ", start + 1) + 1
            prev_start = max(padded.rfind(" ", 0, start), 0)
            next_end = max(padded.find(" ", end) + 1, end)
            phrases |= {
                padded[start:end],
                padded[prev_start:end],
                padded[start:next_end],
            }
        return sorted(phrases)

    return pa.array(
        [extract_phrases(f" {text} ") for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _fit_calibration(
    examples: DataFrame, lexicon: Lexicon, class_weights: dict[bool, float]
) -> tuple[float, float]:
    sqrt_density = F.round(sqrt("density"), 2)
    histogram = sorted(
        lexicon.score(examples).groupBy(sqrt_density, "toxic").count().collect()
    )
    features = np.array([(1, value) for value, _, _ in histogram])
    labels = np.array([toxic for _, toxic, _ in histogram], float)
    counts = np.array([count * class_weights[toxic] for _, toxic, count in histogram])
    intercept, slope = fit_logistic(
        features, labels, counts, lexicon.calibration, pull=0.5
    )
    return float(intercept), max(float(slope), 0.0)
