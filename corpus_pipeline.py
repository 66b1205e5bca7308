"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the next stage's input. All but the last keep the
``documents`` schema. Each result is written to Parquet, so a failure loses at most one stage.

Every stage reads texts of any length without truncation and returns an empty table for empty
input. Extra columns, whatever their names, pass through to the last stage, which ignores them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arrears.llm.exact_dedup import drop_exact_duplicates
from arrears.llm.jobs import packing_manifest, training_mixture
from arrears.llm.language_id import fit_language_model
from arrears.llm.near_dedup import drop_near_duplicates
from arrears.sources.scratch import Scratch, releasing, stage
from arrears.sources.tables import read_table

# Low enough to keep a text that mixes several known languages in equal parts.
MIN_LANGUAGE_SCORE = 0.2


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the corpus's languages.

    The model is fitted on labelled rows and applied to all rows, including those with null labels.
    Filtering depends only on the text, so duplicate rows are kept or dropped together. A tie
    between languages does not cause a text to be dropped.
    """
    return fit_language_model(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest ID.

    Null and empty texts are equal, null IDs sort last, and fully duplicated rows are kept once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Null, empty and blank texts form one component. Null IDs sort last, and all rows that share
    their component's smallest ID are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its word budget; repeated documents keep their IDs.

    The document that exhausts a budget is truncated and its ``n_chars`` updated. A null source is
    treated as a separate source, and null and empty texts have zero words. Rows in a source that
    share an ID, including null, all count toward the budget and are sampled equally often.
    """
    return training_mixture(docs).documents()


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 4,096-token sequences.

    A null or empty text yields only an end-of-document token, and only texts longer than a
    sequence are split. Null IDs are preserved. The order of equal-length chunks is unspecified.
    """
    return packing_manifest(docs, output=output)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    If ``output`` is set, the training ``sequences`` and their ``manifest`` are written there.
    Each stage's intermediate data is released as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang", "source"])
    *upstream_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with Scratch(spark) as scratch:
        for stage_fn in (*upstream_stages, partial(final_stage, output=output)):
            with releasing(spark):
                docs = scratch.stage(stage_fn(spark, docs, sf_dir))
            scratch.release(keep_last=1)
        return stage(docs)
