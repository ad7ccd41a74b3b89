"""Extract the main text of web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Each
container's score is discounted by its link density. The highest-scoring container is selected, along
with any siblings that appear to continue the article.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from recenso.llm.batches import map_texts
from recenso.llm.page_tree import PARAGRAPH_TAGS, Block, Element, Page

# Tags, ARIA roles and class name keywords that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# A class such as `has-sidebar` or `tag-cookies` describes the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMAS = ",،、，"

FULL_PARAGRAPH_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_MARKUP_BOOST = 2
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5
MIN_WRAPPED_CHARS = 500


@dataclass(slots=True)
class _ElementStats:
    """Aggregated statistics for an element's subtree."""

    chars: int = 0
    linked_chars: int = 0
    links: int = 0
    points: float = 0.0
    has_landmark: bool = False

    @property
    def link_density(self) -> float:
        return self.linked_chars / max(self.chars, 1)


def _extract_name_words(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = " ".join(
        element.attributes.get(attribute, "")
        for attribute in ("class", "id", "itemprop")
    )
    return {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }


def _compute_element_stats(
    elements: list[Element], blocks: list[Block]
) -> list[_ElementStats]:
    all_stats = [
        _ElementStats(has_landmark=element.tag in ("article", "main", "h1"))
        for element in elements
    ]
    for block in blocks:
        stats = all_stats[block.owner]
        stats.chars += len(block.text)
        stats.linked_chars += block.linked_chars
        stats.links += block.links
    for element, stats in zip(elements[:0:-1], all_stats[:0:-1]):
        parent_stats = all_stats[element.parent]
        parent_stats.chars += stats.chars
        parent_stats.linked_chars += stats.linked_chars
        parent_stats.links += stats.links
        parent_stats.has_landmark |= stats.has_landmark
    return all_stats


def _wraps_article(stats: _ElementStats, page_stats: _ElementStats) -> bool:
    """Check whether an element contains a landmark and most of the prose, or nearly all prose if there are no landmarks."""
    prose_chars = stats.chars - stats.linked_chars
    page_prose_chars = page_stats.chars - page_stats.linked_chars
    if page_stats.has_landmark:
        return stats.has_landmark and prose_chars > page_prose_chars / 2
    return prose_chars >= max(0.9 * page_prose_chars, MIN_WRAPPED_CHARS)


def _remove_boilerplate(page: Page) -> list[Block]:
    """Filter out blocks in comment sections, and in menus, notices and other boilerplate that doesn't wrap the article."""
    all_stats = _compute_element_stats(page.elements, page.blocks)
    boilerplate_indices = set()
    for index, (element, stats) in enumerate(zip(page.elements, all_stats)):
        if element.parent in boilerplate_indices:
            boilerplate_indices.add(index)
            continue
        words = _extract_name_words(element)
        role = element.attributes.get("role")
        if (
            element.tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or words & BOILERPLATE_WORDS
        ):
            if words & COMMENT_WORDS or not _wraps_article(stats, all_stats[0]):
                boilerplate_indices.add(index)
    return [block for block in page.blocks if block.owner not in boilerplate_indices]


def _score_elements(
    elements: list[Element], blocks: list[Block]
) -> list[_ElementStats]:
    all_stats = _compute_element_stats(elements, blocks)
    for block in blocks:
        length = len(block.text)
        score = (1 + sum(map(block.text.count, _COMMAS)) + min(length / 100, 3)) * min(
            length / FULL_PARAGRAPH_CHARS, 1
        )
        index, owner = block.owner, elements[block.owner]
        # A div containing only this block also counts as a paragraph, so scoring starts at its parent.
        if index and (
            owner.tag in PARAGRAPH_TAGS
            or (all_stats[index].chars == length and owner.tag == "div")
        ):
            index = owner.parent
        for weight in ANCESTOR_WEIGHTS:
            all_stats[index].points += weight * score
            if (index := elements[index].parent) < 0:
                break
    for element, stats in zip(elements, all_stats):
        if stats.points:
            has_content_markup = (
                element.tag in ("article", "main")
                or _extract_name_words(element) & CONTENT_WORDS
            )
            stats.points *= (1 - stats.link_density) * (
                CONTENT_MARKUP_BOOST if has_content_markup else 1
            )
    return all_stats


def _find_best_container(
    elements: list[Element], all_stats: list[_ElementStats]
) -> int:
    """Return the top-scoring element's index, expanded to its enclosing article or else to wrappers that add no text."""
    best_index = index = max(range(len(elements)), key=lambda i: all_stats[i].points)
    while index > 0 and elements[index].tag != "article":
        index = elements[index].parent
    if index:
        return index
    while (
        best_index
        and all_stats[elements[best_index].parent].chars == all_stats[best_index].chars
        and elements[best_index].tag != "main"
    ):
        best_index = elements[best_index].parent
    return best_index


def _is_article_continuation(
    sibling: Element, stats: _ElementStats, container: Element, best_score: float
) -> bool:
    """Check whether a sibling of the best container continues the article."""
    if stats.link_density > MAX_LINK_DENSITY:
        return False
    same_markup = (sibling.tag, sibling.attributes.get("class")) == (
        container.tag,
        container.attributes.get("class"),
    )
    meets_threshold = stats.points >= SIBLING_SCORE_RATIO * best_score
    if container.tag in ("article", "main"):
        return same_markup and meets_threshold
    is_prose = sibling.tag in PARAGRAPH_TAGS or sibling.tag in (
        "blockquote",
        "dl",
        "ol",
        "ul",
    )
    return (
        meets_threshold
        or is_prose
        or (same_markup and (sibling.tag == "section" or "class" in sibling.attributes))
    )


def extract_article_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line. Score ties go to the first container."""
    page = Page(html)
    elements = page.elements
    blocks = _remove_boilerplate(page)
    all_stats = _score_elements(elements, blocks)
    best_index = _find_best_container(elements, all_stats)
    best_score = max(stats.points for stats in all_stats)
    content_indices = {best_index}
    for index, (element, stats) in enumerate(zip(elements, all_stats)):
        if element.parent == elements[best_index].parent and _is_article_continuation(
            element, stats, elements[best_index], best_score
        ):
            content_indices.add(index)
        elif element.parent in content_indices:
            is_menu = (
                stats.links > 1
                and stats.link_density > MAX_LINK_DENSITY
                and element.tag not in PARAGRAPH_TAGS
            )
            if not is_menu or stats.points == best_score:
                content_indices.add(index)
    return (
        "\n".join(block.text for block in blocks if block.owner in content_indices)
        if best_score
        else ""
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with the extracted main `text`, overwriting any existing `text` column.

    Character references are decoded, and whitespace within a block is collapsed. Pages that are null,
    empty or contain only boilerplate and links yield an empty string. Markup may be malformed or
    nested to any depth; an unterminated tag or comment extends to the end of the page. Rows are
    processed independently, so there is no shuffle and duplicates are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(extract_article_text, html_batch.to_pylist())), pa.string()
        )

    return pages.withColumn("text", map_texts(extract_batch, "string", "html")).drop(
        "html"
    )
