"""Article text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A page is a sequence of word and tag tokens. Words get positive scores and tags negative ones, based on how often each
token type occurs within the article on labeled pages. The article is the contiguous region with the highest total.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.batches import make_text_udf, iter_text_chunks
from wardbook.llm.frames import PassthroughFrame, text_or_empty
from wardbook.llm.markup import TEXT_BLOCK_TAGS, Block, parse_blocks

# A token feature is a (zone, name) pair. The zone indicates whether the page has article markup and, if so, whether
# the token is inside or outside it. The name is a tag name or a key of _WORD_KIND_PRIORS.
Feature = tuple[str, str]
Weights = Mapping[Feature, float]

INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Prior probability that each kind of word belongs to the article, and the prior's strength as a pseudo-count.
# A "stray word" is one whose containers differ from those of the page's body text.
_WORD_KIND_PRIORS = {
    "prose word": 0.95,
    "stray word": 0.55,
    "link word": 0.2,
    "furniture word": 0.0,
}
_PRIOR_TOKENS = 20

# Penalty for a tag that never occurs within articles, relative to a score of 1 for a word that always does.
_TAG_COST = 6.0
_MIN_WEIGHT = 1e-4


def learn_weights(
    pages: DataFrame, label_column: str | None = None, html_column: str = "html"
) -> Weights:
    """Learn a weight for each feature from token counts over all labeled pages.

    A page's label is the ground-truth article in ``label_column`` (blocks joined by two newlines), falling back to its
    ``article`` or ``main`` element. Pages with neither are skipped. Each page is also counted with its article markup
    masked, to learn weights for pages without any. There are only a few hundred features, regardless of input size.
    """
    label = F.col(label_column) if label_column else F.lit(None).cast("string")
    labeled_df = pages.select(
        F.make_valid_utf8(text_or_empty(html_column)), F.make_valid_utf8(label)
    ).toDF("text", "known")
    counts_df = labeled_df.mapInArrow(
        _count_features, "zone string, name string, within long, total long"
    )
    totals = (
        counts_df.groupBy("zone", "name").agg(F.sum("within"), F.sum("total")).collect()
    )
    return {
        (zone, name): _compute_weight((zone, name), in_article, total)
        for zone, name, in_article, total in totals
    }


def extract_main_text(
    pages: DataFrame, weights: Weights, html_column: str = "html"
) -> DataFrame:
    """Add each page's article as ``text`` and its length in code points as ``n_chars``.

    The highest-scoring region is found in a single pass. Scripts, styles and markup are stripped, as is boilerplate
    within the region, such as menus, ads, forms and comments. Character references are decoded, whitespace within a
    block is collapsed to a single space, and blocks are trimmed and joined in page order by two newlines.

    Null, empty and boilerplate-only pages yield an empty string. Long or malformed pages are parsed in full. Ties go to
    the first region, and duplicate rows yield the same text. An empty input yields an empty result. Other columns pass
    through unless an output has the same name.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    passthrough = PassthroughFrame(
        pages,
        text=make_text_udf(extract_batch, "string")(
            F.make_valid_utf8(text_or_empty(html_column))
        ),
    )
    return passthrough.deliver(
        passthrough.rows, "text", n_chars=F.length("text").cast("long")
    )


def extract_page_text(html: str, weights: Weights) -> str:
    """Extract the article text of one page. Features missing from ``weights`` fall back to their prior weight."""
    blocks = parse_blocks(html)
    scores = (
        sum(
            count * (weights.get(feature) or _compute_weight(feature, 0, 0))
            for feature, count in segment
        )
        for segment in _iter_token_segments(blocks, _flag_article_blocks(blocks))
    )
    start, end = find_best_region(scores)
    return "\n\n".join(
        block.text for block in blocks[start // 2 : end // 2] if _is_content(block)
    )


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray (Kadane's algorithm), empty if no score is positive."""
    best_sum = 0.0
    best_region = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_sum, best_region = running_sum, (start, end)
        elif running_sum < 0:
            running_sum, start = 0.0, end
    return best_region


def _compute_weight(feature: Feature, article_count: int, total_count: int) -> float:
    zone, name = feature
    if zone == UNMARKED:
        prior = _WORD_KIND_PRIORS.get(
            name,
            0.97 if name == "inline" or name.lstrip("/") in TEXT_BLOCK_TAGS else 0.3,
        )
    else:
        prior = zone == INSIDE
    article_prob = (article_count + prior * _PRIOR_TOKENS) / (
        total_count + _PRIOR_TOKENS
    )
    if name in _WORD_KIND_PRIORS:
        return max(2 * article_prob - 1, _MIN_WEIGHT)
    return -max(_TAG_COST * (1 - article_prob), _MIN_WEIGHT)


def _is_content(block: Block) -> bool:
    return not (block.is_furniture or block.is_menu)


def _flag_article_blocks(blocks: list[Block]) -> list[bool]:
    """Flag the blocks in the page's ``article`` element, falling back to ``main``. Return [] if neither qualifies.

    Teasers also use ``article``, so an element only qualifies if it contains the title or a quarter of the content.
    """
    content_blocks = [block for block in blocks if _is_content(block)]
    min_words = sum(block.words for block in content_blocks) / 4
    for tag_idx in (0, 1):
        word_counts = Counter()
        for block in content_blocks:
            if block.marks[tag_idx]:
                word_counts[block.marks[tag_idx]] += block.words + min_words * (
                    "h1" in block.before
                )
        for element_id, word_count in word_counts.most_common(1):
            if word_count >= min_words:
                return [block.marks[tag_idx] == element_id for block in blocks]
    return []


def _classify_block_words(blocks: list[Block]) -> list[str]:
    """Return the word kind of each block.

    The body text is the first lineage after the title with at least a fifth as many words as the largest lineage,
    falling back to the largest. If it is a single block with less than half of the words, the containers are
    uninformative and nothing is classified as "stray word".
    """
    text_blocks = [
        block for block in blocks if not (block.is_furniture or block.is_link)
    ]
    word_counts = Counter()
    title_idx = next(
        (i for i, block in enumerate(text_blocks) if "h1" in block.before),
        len(text_blocks),
    )
    for block in text_blocks:
        word_counts[block.lineage] += block.words
    largest = max(word_counts, key=word_counts.get, default=0)
    after_title = (block.lineage for block in text_blocks[title_idx + 1 :])
    body_lineage = next(
        (
            lineage
            for lineage in after_title
            if 5 * word_counts[lineage] >= word_counts[largest]
        ),
        largest,
    )
    is_fragmented = (
        sum(block.lineage == body_lineage for block in text_blocks) == 1
        and 2 * word_counts[body_lineage] < word_counts.total()
    )

    def classify(block: Block) -> str:
        if block.is_furniture or block.is_link:
            return "furniture word" if block.is_furniture else "link word"
        return (
            "prose word"
            if is_fragmented or block.lineage == body_lineage or "h1" in block.before
            else "stray word"
        )

    return [classify(block) for block in blocks]


def _iter_token_segments(
    blocks: list[Block], article_flags: list[bool]
) -> Iterator[list[tuple[Feature, int]]]:
    """Yield two lists of (feature, count) pairs per block: its preceding tags, then its own words and inline tags."""
    zones = [INSIDE if inside else OUTSIDE for inside in article_flags] or [
        UNMARKED
    ] * len(blocks)
    for block, kind, zone, prev_zone in zip(
        blocks, _classify_block_words(blocks), zones, [OUTSIDE, *zones]
    ):
        yield [
            ((prev_zone if zone == INSIDE else zone, tag), 1) for tag in block.before
        ]
        yield [
            ((zone, kind), block.words),
            ((zone, "inline"), block.inline_tags * (kind == "prose word")),
        ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each feature's total and in-article occurrences over the labeled pages of one partition."""
    article_counts = Counter()
    total_counts = Counter()
    for chunk in iter_text_chunks(batches):
        for html, label_text in zip(
            chunk["text"].to_pylist(), chunk["known"].to_pylist()
        ):
            blocks = parse_blocks(html)
            article_flags = _flag_article_blocks(blocks)
            label_blocks = set(label_text.split("\n\n")) if label_text else ()
            labels = (
                [block.text in label_blocks for block in blocks]
                if label_text
                else article_flags
            )
            content_indices = [
                i for i, label in enumerate(labels) if label and _is_content(blocks[i])
            ]
            for flags in {(), tuple(article_flags)} if content_indices else ():
                for i, segment in enumerate(_iter_token_segments(blocks, flags)):
                    in_article = (
                        2 * content_indices[0] < i <= 2 * content_indices[-1] + 1
                    )
                    for feature, count in segment:
                        total_counts[feature] += count
                        article_counts[feature] += count * in_article
    if total_counts:
        zones, names = zip(*total_counts)
        counts = {
            "within": [article_counts[feature] for feature in total_counts],
            "total": list(total_counts.values()),
        }
        yield pa.record_batch({"zone": zones, "name": names, **counts})
