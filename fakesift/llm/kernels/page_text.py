"""Extract the main text of an HTML page using text-to-tag ratios (Weninger, Hsu and Han, 2010)."""

from collections import Counter
from itertools import compress, pairwise

import numpy as np

from fakesift.llm.kernels.page_lines import (
    CONTAINERS,
    HEADINGS,
    Element,
    Line,
    read_lines,
)

# Lines above this link density are treated as navigation, unless they are paragraphs or headings.
LINK_SHARE = 0.6
# Character count multipliers for text under the headline, in an article, in the main element, in a form, and in an
# element with a boilerplate label such as advert or comment.
HEADLINE_WEIGHT = 4
ARTICLE_WEIGHT = 4
MAIN_WEIGHT = 2
FORM_WEIGHT = 0.25
LABEL_WEIGHT = 0.01
# Maximum number of consecutive non-content lines that a run can skip outside an enclosing content container.
MAX_GAP = 3

_ROOT_TAGS = ("html", "body")


def extract_main_text(html: str, sigma: float) -> str:
    """Return the page's article text. ``sigma`` is the standard deviation, in lines, used to smooth the ratios."""
    lines = read_lines(html)
    containers = [_find_container(line.block) for line in lines]
    weights = _line_weights(lines, containers)
    if not weights.any():
        return ""
    weighted_chars = weights * [
        max(len(line.text) - line.link_chars, 1) for line in lines
    ]
    # The square root keeps one very long paragraph from becoming a cluster of its own.
    ratios = np.sqrt(weighted_chars / [max(line.n_tags, 1) for line in lines])
    smoothed = smooth(ratios, sigma)
    threshold = two_means_threshold(smoothed)
    dense_chars = weighted_chars * (smoothed >= threshold)
    if not dense_chars.any():
        return ""
    is_content = _find_main_content_run(
        lines, containers, dense_chars, ratios >= threshold, weights > 0
    )
    return "\n".join(line.text for line in compress(lines, is_content))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the 2-means split with the lowest squared error."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return sorted_values[0]
    n_below = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_below * n_below[::-1]
    )
    return sorted_values[1 + separation.argmax()]


def _line_weights(lines: list[Line], containers: list[Element]) -> np.ndarray:
    weights = np.array([_base_line_weight(line) for line in lines], float)
    unlabelled = [
        i for i, line in enumerate(lines) if weights[i] and not line.block.labelled
    ]
    headline_containers = {
        containers[curr]
        for prev, curr in pairwise(unlabelled)
        if lines[prev].block.tag == "h1"
    }
    return weights * [
        HEADLINE_WEIGHT if container in headline_containers else 1
        for container in containers
    ]


def _base_line_weight(line: Line) -> float:
    """Return a line's weight before the headline boost, or 0 for structural boilerplate and navigation.

    Other tags and labels only scale the weight, because pages misuse both.
    """
    declared = line.block.declared
    labelled = line.block.labelled
    if line.block.is_furniture or (
        line.link_chars > LINK_SHARE * len(line.text) and not _is_paragraph(line)
    ):
        return 0
    weight = (
        1
        if not declared
        else ARTICLE_WEIGHT if declared.tag == "article" else MAIN_WEIGHT
    )
    if not labelled:
        return weight
    is_nested_content = declared and declared.depth > labelled.depth
    return weight * (FORM_WEIGHT if labelled.tag == "form" else LABEL_WEIGHT) ** (
        0.5 if is_nested_content else 1
    )


def _find_main_content_run(
    lines: list[Line],
    containers: list[Element],
    dense_chars: np.ndarray,
    is_high_ratio: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask selecting the run of main content lines.

    The run is seeded from the container with the most dense text, plus matching containers if the article is split
    across them. It includes sparse lines between the dense ones and lines that continue the text at either end.
    ``counts`` is a boolean mask of the lines with nonzero weight.
    """
    dense_indices = np.flatnonzero(dense_chars)
    scores = Counter()
    for i in dense_indices:
        scores[containers[i]] += dense_chars[i]
    primary = max(scores, key=scores.get)
    matching = {
        container
        for container in scores
        if _element_signature(container) == _element_signature(primary)
    }
    should_merge = (primary.tag == "div" and primary.names) or 2 * scores[
        primary
    ] < sum(map(scores.get, matching))
    content_containers = matching if should_merge else {primary}
    seeds = [i for i in dense_indices if containers[i] in content_containers]
    best_seed = max(seeds, key=dense_chars.__getitem__)
    seeds = [i for i in seeds if is_high_ratio[i] or i == best_seed]

    is_enclosed = np.zeros(len(lines), bool)
    for element in content_containers:
        is_enclosed[element.first : element.end] = element.tag not in _ROOT_TAGS
    seed_labelled = lines[best_seed].block.labelled
    signatures = {_element_signature(lines[i].block) for i in seeds}

    def is_candidate(i: int, line: Line) -> bool:
        block = line.block
        in_seed_range = seeds[0] <= i <= seeds[-1]
        if block.labelled not in (None, seed_labelled):
            return is_enclosed[i] and is_high_ratio[i] and block.labelled.tag != "form"
        if is_enclosed[i]:
            is_widget = (
                block.tag == "div" and block.names and block.end - block.first == 1
            )
            return (
                in_seed_range
                or not is_widget
                or primary.tag == "article"
                or _element_signature(block) in signatures
            )
        if containers[i] is primary:
            return in_seed_range or (
                _is_paragraph(line) and _find_container(block, 1) is primary
            )
        is_lead = (
            primary.tag != "article"
            and block.parent is primary.parent
            and containers[i].tag not in _ROOT_TAGS
        )
        return is_lead and _is_paragraph(line)

    candidates = np.flatnonzero(
        [counts[i] and is_candidate(i, line) for i, line in enumerate(lines)]
    )
    n_unenclosed = np.cumsum(~is_enclosed)[candidates]
    is_break = (np.diff(n_unenclosed) > MAX_GAP + 1) & (
        (candidates[1:] <= seeds[0]) | (candidates[1:] > seeds[-1])
    )
    run_ids = np.concatenate([[0], np.cumsum(is_break)])
    run = candidates[run_ids == run_ids[candidates.searchsorted(best_seed)]]

    is_content = np.isin(np.arange(len(lines)), run)
    headlines = [
        i
        for i in np.flatnonzero(counts)
        if lines[i].block.tag == "h1" and not lines[i].block.labelled
    ]
    if not is_content[headlines].any():
        is_content[[i for i in headlines if 0 < run[0] - i < MAX_GAP][-1:]] = True
    return is_content


def _find_container(block: Element, min_lines: int = 2) -> Element:
    """Return the block's enclosing ``article``, or else the nearest container with at least ``min_lines`` lines."""
    if block.declared and block.declared.tag == "article":
        return block.declared
    while block.parent is not None and (
        block.tag not in CONTAINERS or block.end - block.first < min_lines
    ):
        block = block.parent.block
    return block


def _element_signature(element: Element) -> tuple:
    return element.tag, element.names, element.depth


def _is_paragraph(line: Line) -> bool:
    return line.block.tag == "p" or line.block.tag in HEADINGS
