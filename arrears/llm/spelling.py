"""Group spelling variants in a corpus using sorted permuterm rotations.

Each word gets a terminator and is rotated to every position: "form" gives form$, orm$f, rm$fo,
m$for and $form. One rotation moves the edited letter to the end, so the preceding prefix, the
*stem*, is the same for both words: "farm" and "form" share rm$f, which is also a full rotation of
"frm". Sorting by stem produces runs of at most one word per letter of the alphabet, plus one. A
single scan of the runs finds every word's neighbours without materialising word pairs.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    split,
    translate,
)

from arrears.errors import InputError
from arrears.llm.frames import column, look_up, select_aliased, limit_arrow_batch_size
from arrears.operators.parallel import get_shuffle_partitions, repartition_across_cores
from arrears.operators.running import with_row_numbers
from arrears.sources.scratch import Scratch, stage

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
# Maximum letters stored verbatim on each side of a stem's terminator. A longer side is replaced by
# its 128-bit digest; otherwise the total size of a word's stems would be quadratic in its length.
MAX_UNHASHED_LETTERS = 64

# Bytes that never occur in UTF-8.
_TERMINATOR, _DIGEST_MARK = b"\xff", b"\xfe"
# Stem roles: full rotation, last letter dropped, or dropped letter equal to the preceding one.
_WHOLE, _SKIPS, _SKIPS_REPEAT = range(3)
_STEMS_SCHEMA = "stem binary, role long, rank long"
_STEMS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class VariantConfig:
    """Word length and count thresholds, and the minimum form-to-variant frequency ratio."""

    min_length: int = 5
    min_count: int = 3
    form_ratio: float = 2


def word_occurrences(
    docs: DataFrame,
    letters: str = LATIN_LETTERS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key and ``word`` for each maximal run of ``letters``, with A-Z lowercased.

    Texts are never truncated; null and empty texts produce no words. All rows are processed,
    including those with null or duplicate keys. Other columns are ignored.
    """
    texts_df = repartition_across_cores(
        select_aliased(docs, id=key, text=column(text).cast("string"))
    )
    lower_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = texts_df.select(
        "id", explode(split(lower_text, f"[^{letters}]+")).alias("word")
    )
    return words.filter("word != ''").select(col("id").alias(key), "word")


def group_spellings(
    occurrences: DataFrame, config: VariantConfig = VariantConfig(), word: str = "word"
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each word that meets the thresholds.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point.
    ``n_near`` counts a word's neighbours and ``n`` its occurrences. ``form`` is its most frequent
    neighbour, with ties broken by code point order, provided ``form_n`` meets the frequency ratio;
    otherwise both are null. ``root`` is the end of the chain of forms. There is no maximum word
    length. Null words are dropped, duplicate rows are counted and other columns are ignored.
    Empty input gives an empty result.
    """
    if config.form_ratio <= 1:
        raise InputError(
            "a form must be more frequent than its variant, or forms could circle"
        )
    all_words = select_aliased(occurrences, word=column(word).cast("string"))
    word_counts = (
        all_words.filter(length("word") >= config.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= config.min_count)
    )
    with Scratch(occurrences.sparkSession) as scratch:
        # Ranking lets min(rank) pick the best word and avoids shuffling words with their stems.
        rank_order = [desc("n"), "word"]
        words = scratch.stage(
            with_row_numbers(scratch.stage(word_counts), [], rank_order, "rank")
        )
        neighbours = scratch.stage(
            _scan_runs(_generate_stems(repartition_across_cores(words)))
        )
        forms = words.selectExpr("rank AS best", "word AS form", "n AS form_n")
        candidates = neighbours.join(words, "rank").join(forms, "best")
        links = scratch.stage(
            candidates.filter(col("form_n") >= config.form_ratio * col("n"))
        )
        roots = _resolve_roots(
            scratch, links.selectExpr("rank", "best AS above", "form AS root")
        )
        grouped = (
            words.join(neighbours.drop("best"), "rank", "left")
            .join(links.select("rank", "form", "form_n"), "rank", "left")
            .join(roots, "rank", "left")
        )
        defaults = {
            "root": coalesce("root", "word"),
            "n_near": coalesce("n_near", lit(0)),
        }
        result = grouped.withColumns(defaults).select(
            "word", "form", "root", "n", "n_near", "form_n"
        )
        return stage(result)


def _generate_stems(words: DataFrame) -> DataFrame:
    """Return (stem, role, rank) for every rotation, both with and without its last letter."""
    limit_arrow_batch_size()
    rotations = words.filter(f"length(word) <= {MAX_UNHASHED_LETTERS}").selectExpr(
        "rank", "word", "explode(sequence(0, length(word))) AS turn"
    )
    stem_prefix = f"binary(substr(word, turn + 1)) || X'{_TERMINATOR.hex()}'"
    is_repeat = "turn > 1 AND substr(word, turn, 1) = substr(word, turn - 1, 1)"
    unhashed_stems = (
        rotations.selectExpr("*", "explode(array(0, 1)) AS skipped")
        .filter("skipped <= turn")
        .selectExpr(
            f"{stem_prefix} || binary(left(word, turn - skipped)) AS stem",
            f"bigint(if(skipped = 0, {_WHOLE}, if({is_repeat}, {_SKIPS_REPEAT}, {_SKIPS}))) AS role",
            "rank",
        )
    )
    long_words = words.filter(f"length(word) > {MAX_UNHASHED_LETTERS}").select(
        "word", "rank"
    )
    return unhashed_stems.union(long_words.mapInArrow(_hash_stems, _STEMS_SCHEMA))


def _scan_runs(stems: DataFrame) -> DataFrame:
    """Return ``n_near`` and the ``best`` higher-ranked neighbour for each word with neighbours.

    All words sharing a stem are neighbours. A pair shares only one stem, unless one word omits a
    letter that is doubled in the other; that pair is counted only at the first of those letters.
    """
    partitioned = stems.repartitionByRange(
        get_shuffle_partitions(stems.sparkSession), "stem"
    )
    stem_window = Window.partitionBy("stem")
    stem_stats = partitioned.withColumns(
        {
            "members": count("*").over(stem_window),
            "whole": count_if(col("role") == _WHOLE).over(stem_window),
            "longer": count_if(col("role") == _SKIPS).over(stem_window),
            "first": F.min("rank").over(stem_window),
        }
    )
    count_cases = f"CASE role WHEN {_WHOLE} THEN longer WHEN {_SKIPS} THEN members - 1"
    return (
        stem_stats.filter("members > 1")
        .groupBy("rank")
        .agg(
            expr(f"sum({count_cases} ELSE members - 1 - whole END) AS n_near"),
            expr("min(nullif(first, rank)) AS best"),
        )
    )


def _resolve_roots(scratch: Scratch, pointers: DataFrame) -> DataFrame:
    """Resolve (rank, above, root) to (rank, root) by pointer doubling.

    Counts grow by the frequency ratio along a chain, so a ratio of 2 needs at most six passes.
    """
    while True:
        parents = pointers.selectExpr(
            "rank AS above", "above AS further", "root AS further_root"
        )
        joined = scratch.stage(look_up(pointers, parents, ["above"], "rank"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return joined.select("rank", "root")
        pointers = joined.selectExpr(
            "rank",
            "coalesce(further, above) AS above",
            "coalesce(further_root, root) AS root",
        )


def _hash_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stems = (
        (*stem, row["rank"])
        for batch in batches
        for row in batch.to_pylist()
        for stem in _long_word_stems(row["word"])
    )
    for chunk in batched(stems, _STEMS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), ["stem", "role", "rank"])


def _long_word_stems(word: str) -> Iterator[tuple[bytes, int]]:
    """Yield (stem, role) for a word longer than ``MAX_UNHASHED_LETTERS``, in linear time."""
    unhashed_sizes = range(MAX_UNHASHED_LETTERS + 1)
    prefixes = [
        *(word[:size].encode() for size in unhashed_sizes),
        *_prefix_digests(word),
    ]
    suffixes = [
        *(word[len(word) - size :].encode() for size in unhashed_sizes),
        *_prefix_digests(reversed(word)),
    ]
    for shift, suffix in enumerate(reversed(suffixes)):
        yield suffix + _TERMINATOR + prefixes[shift], _WHOLE
        if shift:
            is_repeat = shift > 1 and word[shift - 1] == word[shift - 2]
            yield suffix + _TERMINATOR + prefixes[shift - 1], (
                _SKIPS_REPEAT if is_repeat else _SKIPS
            )


def _prefix_digests(letters: Iterable[str]) -> Iterator[bytes]:
    """Yield a digest of each prefix longer than ``MAX_UNHASHED_LETTERS``."""
    hasher = xxhash.xxh3_128()
    for size, letter in enumerate(letters, start=1):
        hasher.update(letter.encode())
        if size > MAX_UNHASHED_LETTERS:
            yield _DIGEST_MARK + hasher.digest()
