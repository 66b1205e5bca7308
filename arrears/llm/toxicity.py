"""Score toxicity by matching a weighted lexicon against folded text with Aho-Corasick."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from arrears.llm.arrays import to_struct_array
from arrears.llm.folding import (
    AMBIGUITY_MARKERS,
    AMBIGUOUS_SYMBOLS,
    markers_to_letters,
    folded_words,
    spans_without_trailing_markers,
    skeleton,
)
from arrears.llm.frames import apply_text_kernel, with_struct_fields
from arrears.llm.logistic import sigmoid
from arrears.operators.parallel import repartition_across_cores

# Added to every word count so that a single hit does not inflate a very short text's score.
SMOOTHING_WORDS = 100
BLOCK_BYTES = 4 << 20

_EXCEPTION_WEIGHT = -1.0
_BOUNDARY_CHARS = f" {AMBIGUITY_MARKERS}"
_RESULT_SCHEMA = "struct<score: double, density: double, n_hits: long>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted patterns, and exception phrases that suppress the matches inside them.

    All entries are folded text with a leading space. Whole words and phrases also have a trailing
    space; stems do not. ``calibration`` holds the intercept and slope that map the square root of
    a text's hit density to log-odds.
    """

    patterns: Mapping[str, float]
    exceptions: Sequence[str] = ()
    calibration: tuple[float, float] = (-4.0, 6.0)

    @classmethod
    def of(cls, terms: Mapping[str, float], exceptions: Iterable[str] = ()) -> Self:
        """Build a lexicon from raw words and phrases; a trailing * marks a stem."""

        def to_pattern(term: str) -> str:
            return f" {' '.join(folded_words(term))}{'' if term.endswith('*') else ' '}"

        patterns = {
            to_pattern(term): weight
            for term, weight in terms.items()
            if folded_words(term)
        }
        return cls(patterns, [to_pattern(phrase) for phrase in exceptions])

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1), the underlying ``density``, and ``n_hits``.

        Density is the total hit weight per 100 words of the full text. Symbols such as ! and $ are
        interpreted both as letters and as punctuation. Among patterns starting at the same word,
        under any interpretation, only the highest weight counts. Null and empty texts have no hits
        and get the minimum score. Rows are scored independently, so duplicates get the same score.
        Other columns pass through unless their names collide with the new columns.
        """
        intercept, slope = self.calibration

        def score_texts(matcher: Matcher, texts: pa.Array) -> pa.Array:
            hit_stats = [matcher.weigh(skeleton(text)) for text in texts.to_pylist()]
            density, n_hits = map(np.array, zip(*hit_stats, strict=True))
            score = sigmoid(intercept + slope * np.sqrt(density))
            return to_struct_array(score=score, density=density, n_hits=n_hits)

        return with_struct_fields(
            repartition_across_cores(docs),
            self.matching(docs, text, score_texts, _RESULT_SCHEMA),
        )

    def matching(self, docs: DataFrame, text: str, kernel, result_type: str) -> Column:
        """Apply ``kernel(matcher, texts)``, with one automaton per task."""
        entries = {**self.patterns, **dict.fromkeys(self.exceptions, _EXCEPTION_WEIGHT)}
        entries_bc = docs.sparkSession.sparkContext.broadcast(entries)

        def create_kernel():
            matcher = Matcher(entries_bc.value)
            return lambda texts: kernel(matcher, texts)

        return apply_text_kernel(text, create_kernel, result_type, BLOCK_BYTES)


class Matcher:
    """Finds all patterns and exception phrases in a text's skeleton using a single automaton."""

    def __init__(self, entries: Mapping[str, float]):
        self._automaton = ahocorasick.Automaton()
        for pattern, weight in entries.items():
            term = pattern.strip()
            entry = len(term), pattern.endswith(" "), weight
            self._automaton.add_word(term, [*self._automaton.get(term, []), entry])
        self._automaton.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Return each hit's weight, keyed by the position before its first letter."""
        matches, exception_ends = [], {}
        for start, end, weight in self._in_all_readings(folded):
            if weight != _EXCEPTION_WEIGHT:
                length = len(folded[start + 1 : end].lstrip(AMBIGUITY_MARKERS))
                matches.append((weight, start, end, end - length - 1))
                continue
            for position in range(start, end):
                exception_ends[position] = max(end, exception_ends.get(position, 0))
        matches.sort()
        return {
            hit_pos: weight
            for weight, start, end, hit_pos in matches
            if exception_ends.get(start, 0) < end
        }

    def weigh(self, folded: str) -> tuple[float, int]:
        """Return the hit density and hit count."""
        hits = self.hits(folded)
        n_words = (
            sum(
                folded.count(" ", *span)
                for span in spans_without_trailing_markers(folded)
            )
            - 1
        )
        return 100 * sum(hits.values()) / (n_words + SMOOTHING_WORDS), len(hits)

    def _in_all_readings(self, folded: str) -> Iterator[tuple[int, int, float]]:
        """Yield matches, then rescan without word-final markers to find phrases they split."""
        yield from self._matches(folded)
        if len(spans := spans_without_trailing_markers(folded)) == 1:
            return
        ends = list(accumulate(end - start for start, end in spans))

        def to_original_position(position: int) -> int:
            span_idx = bisect_right(ends, position)
            return position + spans[span_idx][1] - ends[span_idx]

        for start, end, weight in self._matches("".join(folded[a:b] for a, b in spans)):
            yield to_original_position(start), to_original_position(end - 1) + 1, weight

    def _matches(self, folded: str) -> Iterator[tuple[int, int, float]]:
        """Yield each match's exclusive bounds and weight. Markers act as letters or boundaries."""
        for last_idx, entries in (
            self._automaton.iter(markers_to_letters(folded)) if self._automaton else ()
        ):
            for length, whole_word, weight in entries:
                start, end = last_idx - length, last_idx + 1
                on_boundary = folded[start] in _BOUNDARY_CHARS and (
                    not whole_word or folded[end] in _BOUNDARY_CHARS
                )
                # Ignore matches that consist only of exclamation marks.
                if on_boundary and folded[start + 1 : end].strip(
                    AMBIGUOUS_SYMBOLS["!"]
                ):
                    yield start, end, weight
