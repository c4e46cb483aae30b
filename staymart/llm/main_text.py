"""Extract a page's main content blocks using its site's template.

Entropy cannot detect boilerplate on single-page hosts, or ads and comments that differ on every
page. Elements that the markup identifies as boilerplate therefore get importance 0, and link text
does not count towards the content score.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from staymart.llm.markup import ARTICLE, FURNITURE, HEADER, MAIN, Page

# Minimum weight for template text, so a site of duplicate pages still yields main text.
_MIN_WEIGHT = 0.01


class Importance(NamedTuple):
    """Scores in [0, 1] for an element's subtree (`branch`) and its own text (`content`)."""

    branch: float = 1
    content: float = 1


def extract_main_blocks(
    page: Page, template: Mapping[int, Importance], threshold: float
) -> list[str]:
    """Return the article's texts, pruning subtrees below `threshold` times the main text's score."""
    n_elements = len(page.elements)
    importances = [template.get(element.key, Importance()) for element in page.elements]
    char_counts = [0] * n_elements
    non_link_chars = [0] * n_elements
    title_counts = [0] * n_elements
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
        non_link_chars[block.element] += len(block.text) - (
            0 if block.is_title else block.link_chars
        )
        title_counts[block.element] += block.is_title
    is_content = _non_boilerplate_mask(
        page, _sum_subtrees(page, char_counts), _sum_subtrees(page, title_counts)
    )
    scores = [
        importances[i].content * non_link_chars[i] / max(char_counts[i], 1)
        for i in range(n_elements)
    ]
    weights = [
        is_content[i] * char_counts[i] * (scores[i] + _MIN_WEIGHT)
        for i in range(n_elements)
    ]
    in_article = _article_mask(
        page, weights, [is_content[i] * title_counts[i] for i in range(n_elements)]
    )
    main_index = max(range(n_elements), key=lambda i: in_article[i] * weights[i])
    contains_main = _sum_subtrees(page, [i == main_index for i in range(n_elements)])
    min_score = threshold * scores[main_index] - 1e-9
    is_pruned = _propagate_flags(
        page,
        [
            importances[i].branch < min_score and not contains_main[i]
            for i in range(n_elements)
        ],
    )
    return [
        text
        for i, text, _, is_title in page.blocks
        if is_content[i]
        and in_article[i]
        and (is_title or not is_pruned[i])
        and scores[i] >= min_score
    ]


def _non_boilerplate_mask(
    page: Page, char_counts: Sequence[int], title_counts: Sequence[int]
) -> list[bool]:
    """Return a mask of the elements outside all subtrees marked as boilerplate.

    An article's own header is kept if it contains a title. A wrapper containing the title and most
    of the page's text is also kept, even if its name suggests boilerplate.
    """
    in_landmark = _propagate_flags(
        page, [element.role in (ARTICLE, MAIN) for element in page.elements]
    )
    is_boilerplate = [
        element.role in (FURNITURE, HEADER)
        and not (title_counts[i] and element.role == HEADER and in_landmark[i])
        and not (
            title_counts[i]
            and element.role == FURNITURE
            and 2 * char_counts[i] > char_counts[0]
        )
        for i, element in enumerate(page.elements)
    ]
    return [
        not in_boilerplate for in_boilerplate in _propagate_flags(page, is_boilerplate)
    ]


def _article_mask(
    page: Page, weights: Sequence[float], title_counts: Sequence[int]
) -> list[bool]:
    """Return a mask of the elements inside the article.

    Roots are chosen in priority order: article elements (preferring those with a title), main
    elements, the innermost element with a title, body text and at least a third of the page's
    weight, and finally the page root.
    """
    weights, title_counts = _sum_subtrees(page, weights), _sum_subtrees(
        page, title_counts
    )
    candidates = [i for i, weight in enumerate(weights) if weight > 0]
    articles = [i for i in candidates if page.elements[i].role == ARTICLE]
    if 3 * sum(weights[i] for i in articles) < weights[0]:
        articles = [i for i in articles if title_counts[i]]
    body_counts = [0] * len(weights)
    for block in page.blocks:
        body_counts[block.element] += not block.is_title
    body_counts = _sum_subtrees(page, body_counts)
    roots = set(
        [i for i in articles if title_counts[i]]
        or articles
        or [i for i in candidates if page.elements[i].role == MAIN]
        or [
            i
            for i in candidates
            if title_counts[i] and body_counts[i] and 3 * weights[i] >= weights[0]
        ][-1:]
        or [0]
    )
    return _propagate_flags(page, [i in roots for i in range(len(weights))])


def _sum_subtrees(page: Page, values: Sequence[float]) -> list[float]:
    """Return each element's value summed with those of its descendants."""
    totals = list(values)
    for i in range(len(totals) - 1, 0, -1):
        totals[page.elements[i].parent] += totals[i]
    return totals


def _propagate_flags(page: Page, flags: list[bool]) -> list[bool]:
    """Propagate each element's flag to its descendants in place, and return the flags."""
    for i in range(1, len(flags)):
        flags[i] = flags[i] or flags[page.elements[i].parent]
    return flags
