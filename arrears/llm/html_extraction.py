"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A logistic classifier gives each block log-odds of being content, which become the capacity of its
edge from the source or to the sink. Edges between blocks that are adjacent or close in the DOM
penalise labelling them differently. The maximum flow then yields the minimum-cost labelling.

Pages are unlabelled, so the classifier is trained on blocks whose markup implies a label. Markup
cues have bounded weight: enough prose, a headline or neighbouring blocks can override them.
"""

import math
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from arrears.functions.hashing import SEED
from arrears.llm.arrays import to_struct_array
from arrears.llm.frames import (
    broadcast_if_small,
    apply_text_kernel,
    select_aliased,
    with_struct_fields,
)
from arrears.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    common_ancestor,
    is_block,
    parse_page,
)
from arrears.llm.logistic import fit_logistic
from arrears.llm.min_cut import solve_min_cut
from arrears.operators.parallel import repartition_across_cores
from arrears.sources.scratch import Scratch

# Log-odds offset for each kind of region. FURNITURE is the offset for boilerplate.
ARTICLE = 3.0
UNMARKED = 0.0
BESIDE_ARTICLE = -4.0
FURNITURE = -6.0

# Elements scoring at least this are treated as boilerplate, separate from the surrounding prose.
_BOILERPLATE_THRESHOLD = 0.5
# Scoring terms for selecting a page's main container, on a log2 scale of text length.
_AMPLE_PROSE = 10
_TITLE = 4
_HEADING = 2
_ARTICLE_CUE = 3
_FURNITURE_CUE = -4
_MIN_MAIN_CONTAINER_SIZE = 5

_SMOOTHNESS = 1.5
_UNITS_PER_LOG_ODDS = 100
# Total sample weight relative to the prior, regardless of the number of training blocks.
_EVIDENCE = 50
_BLOCK_BYTES = 4 << 20


class BlockFeatures(NamedTuple):
    """A block's feature vector, or the classifier's weight for each feature."""

    constant: float
    length: float
    link_share: float
    ends_sentence: float
    heading: float
    in_densest_container: float


PRIOR_WEIGHTS = BlockFeatures(-3.0, 0.5, -5.0, 0.8, 1.5, 4.0)


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic regression classifier over block features."""

    weights: BlockFeatures = PRIOR_WEIGHTS

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Extract the main content of each full page into ``text`` and ``n_chars`` columns.

        Content blocks are joined with a blank line, with character references decoded and
        whitespace collapsed to single spaces. One line break counts as whitespace; two in a row
        end a block. Blocks with tied costs are dropped. Null or empty pages, and pages without
        content, produce an empty string. Rows are processed independently. Other columns pass
        through, except that existing columns with the output names are replaced.
        """
        weights = self.weights

        def kernel(batch: pa.Array) -> pa.Array:
            texts = [extract_main_text(page, weights) for page in batch.to_pylist()]
            return to_struct_array(
                text=pa.array(texts), n_chars=np.array([len(text) for text in texts])
            )

        result_type = "struct<text: string, n_chars: long>"
        return with_struct_fields(
            repartition_across_cores(pages),
            apply_text_kernel(html, lambda: kernel, result_type, _BLOCK_BYTES),
        )


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 5_000,
    key: str = "page_id",
    html: str = "html",
    seed: int = SEED,
) -> BlockClassifier:
    """Fit a classifier on the markup-labelled blocks in a seeded sample of ``max_pages`` keys.

    If there are no labelled blocks, e.g. for empty input, the weights stay at their prior.
    """
    df = select_aliased(pages, id=key, html=html)
    shuffled_ids = df.select("id").orderBy(xxhash64(lit(f"blocks {seed}"), "id"), "id")
    with Scratch(pages.sparkSession) as scratch:
        sampled_ids = broadcast_if_small(scratch.stage(shuffled_ids.limit(max_pages)))
        sample = (
            repartition_across_cores(df)
            .join(sampled_ids, "id", "left_semi")
            .filter("html IS NOT NULL")
        )
        examples = sample.mapInArrow(
            _count_labelled_features, "shape array<double>, content boolean, n long"
        )
        example_counts = sorted(
            examples.groupBy("shape", "content").agg(F.sum("n").alias("n")).collect()
        )
    features, labels, counts = (
        np.array([row[i] for row in example_counts], float) for i in range(3)
    )
    weights = fit_logistic(
        features,
        labels,
        counts * _EVIDENCE / max(counts.sum(), 1),
        PRIOR_WEIGHTS,
        pull=1,
    )
    return BlockClassifier(BlockFeatures(*weights.tolist()))


def extract_main_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Return the text of the blocks that the minimum cut labels as content."""
    page = _Page(html)
    log_odds = (
        math.sumprod(weights, page.shape(b)) + page.region(b) for b in page.blocks
    )
    labels = solve_min_cut(
        [round(x * _UNITS_PER_LOG_ODDS) for x in log_odds], page.smoothness()
    )
    return "\n\n".join(
        block.text
        for block, is_content in zip(page.blocks, labels, strict=True)
        if is_content
    )


class _Page:
    """A parsed page, with each element's region and the most text-dense container."""

    def __init__(self, html: str):
        elements, self.blocks = parse_page(html)
        self._box: dict[Element, Element] = {}
        for element in elements:
            self._box[element] = (
                element if is_block(element) else self._box[element.parent]
            )
        self._titles = _totals(elements, {e: 1 for e in elements if e.tag == "h1"})
        self._all_prose = _totals(elements, _count_non_link_chars(self.blocks))
        self._doubt = self._weigh_cues(elements)
        self._furniture = {
            element
            for element in elements
            if self._doubt[element] >= _BOILERPLATE_THRESHOLD
        }
        direct_chars = _count_non_link_chars(
            block for block in self.blocks if block.element not in self._furniture
        )
        subtree_chars = _totals(elements, direct_chars)
        self._densest = _subtrees(
            elements, self._find_densest(direct_chars, subtree_chars)
        )
        densest_chars = Counter(
            {
                element: direct_chars[element]
                for element in direct_chars
                if element in self._densest
            }
        )
        self._article = _subtrees(
            elements, self._find_article(elements, densest_chars, subtree_chars)
        )
        if not self._article:
            self._densest -= _deeply_nested_elements(elements, densest_chars)
        if not any(element.tag == "h1" for element in self._densest):
            self._densest |= self._leading_title()

    def region(self, block: Block) -> float:
        """Return the log-odds offset implied by the block's enclosing markup."""
        boilerplate_score = self._doubt[block.element]
        is_title = self._box[block.element].tag == "h1"
        non_article_offset = (
            BESIDE_ARTICLE if self._article and not is_title else UNMARKED
        )
        offset = ARTICLE if block.element in self._article else non_article_offset
        return (1 - boilerplate_score) * offset + boilerplate_score * FURNITURE

    def shape(self, block: Block) -> BlockFeatures:
        """Return the block's features, quantised to limit the number of distinct vectors."""
        boilerplate_score = self._doubt[block.element]
        return BlockFeatures(
            constant=1.0,
            length=min(max(len(block.text).bit_length() - 6.0, -2.0), 3.0),
            link_share=round(4 * block.link_share) / 4,
            ends_sentence=float(block.text[-1] in '.!?:…。"”»'),
            heading=float(self._box[block.element].tag in HEADING_TAGS),
            in_densest_container=(block.element in self._densest)
            * (1 - boilerplate_score),
        )

    def smoothness(self) -> Iterator[tuple[int, int, int]]:
        """Yield edges to the previous block and previous sibling, decaying with DOM distance."""
        containers = [self._box[block.element] for block in self.blocks]
        last_child: dict[Element | None, int] = {}
        for index, container in enumerate(containers):
            for prev_index in {index - 1, last_child.get(container.parent, -1)} - {-1}:
                neighbour = containers[prev_index]
                distance = (
                    container.depth
                    + neighbour.depth
                    - 2 * common_ancestor(container, neighbour).depth
                )
                proximity = 2 / max(distance, 2) / math.sqrt(index - prev_index)
                yield prev_index, index, round(
                    _SMOOTHNESS * proximity * _UNITS_PER_LOG_ODDS
                )
            last_child[container.parent] = index

    def _weigh_cues(self, elements: Sequence[Element]) -> dict[Element | None, float]:
        """Score each element from 0 to 1 by the strongest boilerplate cue on it or an ancestor.

        Cues on the main container and its ancestors are ignored. The article's own header gets
        half weight, which does not apply to its headings.
        """
        subtree_chars = self._all_prose
        exempt = _totals(elements, {self._find_heart(elements): 1})
        exempt.update(_totals(elements, {e: 1 for e in elements if e.tag == "main"}))
        headings = {element for element in elements if element.tag in HEADING_TAGS}
        heading_counts = _totals(elements, dict.fromkeys(headings, 1))
        in_article = _subtrees(
            elements, {e for e in elements if e.tag in ("article", "main")}
        )
        scores, article_headers = {None: 0.0}, set()
        for e in elements:
            is_page_wrapper = (
                self._titles[e]
                and e.tag in ("div", "form")
                and 2 * subtree_chars[e] > subtree_chars[None]
            )
            cue = 0.0 if is_page_wrapper or e in exempt else e.furniture
            if (
                cue
                and e in in_article
                and (self._titles[e] or e.tag == "header" and heading_counts[e])
            ):
                article_headers.add(e)
            scores[e] = max(scores[e.parent], 0.0 if e in article_headers else cue)
        for element in _subtrees(elements, article_headers) - _subtrees(
            elements, headings
        ):
            scores[element] = max(scores[element], _BOILERPLATE_THRESHOLD)
        return scores

    def _find_heart(self, elements: Sequence[Element]) -> Element | None:
        """Find the main container by scoring text length, headings and enclosing markup cues."""
        boilerplate_cues = {None: 0.0}
        in_article = {None: False}
        for e in elements:
            boilerplate_cues[e], in_article[e] = (
                boilerplate_cues[e.parent] + e.furniture,
                in_article[e.parent] or e.article,
            )
        char_counts, heading_scores = Counter(), Counter()
        for element, n_chars in _count_non_link_chars(self.blocks).items():
            element = self._box[element]
            heading_score = (
                _TITLE
                if element.tag == "h1"
                else _HEADING * (element.tag in HEADING_TAGS)
            )
            for _ in range(3):
                char_counts[element] += n_chars
                heading_scores[element] = max(heading_scores[element], heading_score)
                is_article_header = element.tag == "header" and in_article[element]
                if (
                    not element.parent
                    or element.furniture >= _BOILERPLATE_THRESHOLD
                    and not is_article_header
                ):
                    break
                element = element.parent
        scores = {None: _MIN_MAIN_CONTAINER_SIZE} | {
            e: min(math.log2(1 + n_chars), _AMPLE_PROSE)
            + heading_scores[e]
            + _ARTICLE_CUE * in_article[e]
            + _FURNITURE_CUE * boilerplate_cues[e]
            for e, n_chars in char_counts.items()
        }
        return max(scores, key=scores.get)

    def _find_densest(
        self, direct_chars: Counter, subtree_chars: Counter
    ) -> set[Element]:
        """Find the most text-dense element, or its ancestor that also includes the headline."""
        scores = Counter()
        for element, n_chars in direct_chars.items():
            element = self._box[element]
            for weight in (0.9, 1.0, 0.6, 0.3):
                has_title_bonus = (
                    self._titles[element]
                    and self._all_prose[element] < self._all_prose[None]
                )
                scores[element] += weight * n_chars * (2 if has_title_bonus else 1)
                if not (element := element.parent):
                    break
        if not scores:
            return set()
        best = ancestor = max(scores, key=scores.get)
        while ancestor and not self._titles[ancestor]:
            ancestor = ancestor.parent
        use_ancestor = (
            ancestor
            and ancestor.tag != "body"
            and subtree_chars[ancestor] < 1.5 * subtree_chars[best]
        )
        return {ancestor if use_ancestor else best}

    def _find_article(
        self, elements: list[Element], densest_chars: Counter, subtree_chars: Counter
    ) -> set[Element]:
        """Find article markup on or most closely enclosing the main text, ignoring teasers."""
        densest_totals = _totals(elements, densest_chars)
        candidates = [
            e
            for e in elements
            if e.article and (densest_totals[e] or subtree_chars[e] and self._titles[e])
        ]
        if articles := {element for element in candidates if element.tag == "article"}:
            return articles
        enclosing = [
            element
            for element in candidates
            if densest_totals[element] == densest_totals[None]
        ]
        contained = self._densest.intersection(candidates)
        if not enclosing or _subtrees(elements, contained).issuperset(densest_chars):
            return contained
        # An article is often split across sibling elements, each with its own article markup.
        return {e for e in elements if e.article and e.parent is enclosing[-1].parent}

    def _leading_title(self) -> set[Element]:
        """Find headlines in the two blocks immediately before the densest container."""
        preceding_blocks = takewhile(
            lambda block: block.element not in self._densest, self.blocks
        )
        return {
            b.element
            for b in deque(preceding_blocks, maxlen=2)
            if self._box[b.element].tag == "h1"
        }


def _count_non_link_chars(blocks: Iterable[Block]) -> Counter:
    """Count the non-link characters in the blocks that belong directly to each element."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += round(len(block.text) * (1 - block.link_share))
    return char_counts


def _deeply_nested_elements(
    elements: Sequence[Element], char_counts: Counter
) -> set[Element]:
    """Find elements nested in more divs than most of the main text: asides, on unmarked pages."""
    div_depths, chars_by_depth = {None: 0}, Counter()
    for element in elements:
        div_depths[element] = div_depths[element.parent] + (element.tag == "div")
        chars_by_depth[div_depths[element]] += char_counts[element]
    main_depth = max(chars_by_depth, key=chars_by_depth.get)
    return {e for e in elements if div_depths[e] > main_depth and e.tag != "h1"}


def _totals(elements: Sequence[Element], values: dict[Element, float]) -> Counter:
    """Sum the values over each element's subtree. The None key holds the page total."""
    totals = Counter(values)
    for element in reversed(elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _subtrees(elements: Sequence[Element], roots: set[Element]) -> set[Element]:
    members = set(roots)
    if members:
        members.update(element for element in elements if element.parent in members)
    return members


def _count_labelled_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = Counter(
        (page.shape(block), page.region(block) == ARTICLE)
        for batch in batches
        for page in map(_Page, batch["html"].to_pylist())
        for block in page.blocks
        if page.region(block) in (ARTICLE, FURNITURE)
    )
    if counts:
        rows = [
            {"shape": [*features], "content": label, "n": n}
            for (features, label), n in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows)
