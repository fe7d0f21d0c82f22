"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each line's ratio is smoothed with its
neighbours', and a two-cluster threshold classifies lines as dense or sparse. The element that holds most of the dense
text is selected as the content region, which preserves headings and short paragraphs at the edges of an article.
Adjacent containers that continue the text are also included.

Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import sizes_to_offsets, iter_row_slices, prepare_workers
from quayside.llm.expressions import empty_if_null
from quayside.llm.page_lines import (
    HEADING_TAGS,
    Element,
    ElementSignature,
    Line,
    LineParser,
)

# Weight of user posts, and of text outside the article or main element on pages that mark one.
_UNMARKED_WEIGHT = 0.1
# Boost for the group containing the page title or the first paragraph after it, which is more likely to be the article.
_TITLE_WEIGHT = 3
# Maximum length, in characters, of a post's byline (author and date) and of an unlabelled advert.
_MAX_BYLINE_LENGTH = 80
_MAX_AD_LENGTH = 200
_ROOT_TAGS = ("", "html", "body")
_SECTION_TAGS = ("div", "section")
_POST_TAGS = ("article", "div", "li")
_SLICE_BYTES = 4 << 20


def extract_main_text(pages: DataFrame, *, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full ``html``, without boilerplate or markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. ``sigma`` is
    the smoothing width, in lines. Malformed markup is parsed on a best-effort basis. Null, empty and boilerplate-only
    pages produce an empty string. Ties between regions go to the first one.

    Returns one row per input row, including duplicates, so empty input gives empty output. An existing ``text``
    column is overwritten; all other columns are preserved, including nulls.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_row_slices(batch, _SLICE_BYTES):
                yield pa.array(
                    [
                        extract_page_text(html, sigma)
                        for html in batch[row_slice].to_pylist()
                    ],
                    pa.string(),
                )

    return pages.withColumn("text", extract(empty_if_null("html")))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Return the main text of a single HTML page."""
    parser = LineParser()
    parser.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.close()
    lines = parser.lines
    eligible = ~_boilerplate_mask(lines, parser.furniture)
    prose_lengths = _prose_lengths(lines, eligible)
    if not prose_lengths.any():
        return ""
    # Use a log scale so that one very long paragraph doesn't push all the others into the sparse cluster.
    ratios = np.log1p(prose_lengths / [max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = two_means_threshold(
        smoothed, np.array([len(line.text) for line in lines])
    )
    is_dense = smoothed >= min(threshold, smoothed[prose_lengths > 0].max())
    selected = eligible & _find_content_region(
        lines, eligible, prose_lengths, ratios * is_dense
    )
    return " ".join(
        line.text
        for line, keep in zip(lines, selected, strict=True)
        if keep and not _is_menu_item(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding the edges since there is no text beyond the ends of a page."""
    radius = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimises the weighted squared distance to the centroids.

    The lower centroid is fixed at 0, so a page that is all prose isn't split in half.
    """
    order = np.argsort(-values)
    return values[
        order[
            np.argmax(
                np.cumsum((weights * values)[order]) ** 2 / np.cumsum(weights[order])
            )
        ]
    ]


def _boilerplate_mask(lines: list[Line], boilerplate: list[Element]) -> np.ndarray:
    """Return a mask of the lines inside elements labelled as boilerplate (menus, adverts, comments, etc.).

    The label is ignored on a wrapper that contains the page's title or main element and most of its text, e.g. when
    the whole page is one form. It is also ignored for a title inside the article's own header.
    """
    text_offsets = sizes_to_offsets(np.array([len(line.text) for line in lines]))
    is_title = np.array([line.element.block.tag == "h1" for line in lines], bool)
    title_or_main_offsets = sizes_to_offsets(
        is_title | np.array([line.element.in_main for line in lines], bool)
    )

    def wraps_page(el: Element) -> bool:
        has_title_or_main = (
            not el.in_main
            and title_or_main_offsets[el.end_line]
            > title_or_main_offsets[el.first_line]
        )
        has_most_text = (
            2 * (text_offsets[el.end_line] - text_offsets[el.first_line])
            > text_offsets[-1]
        )
        return (
            el.tag in ("form", "div", "article") and has_title_or_main and has_most_text
        )

    line_mask = _element_line_mask(
        [el for el in boilerplate if not wraps_page(el)], len(lines)
    )
    title_mask = _element_line_mask(
        [el for el in boilerplate if el.article in (None, el) and not wraps_page(el)],
        len(lines),
    )
    return np.where(is_title, title_mask, line_mask)


def _prose_lengths(lines: list[Line], eligible: np.ndarray) -> np.ndarray:
    """Return each line's text length, excluding links and boilerplate and down-weighted outside main or article."""
    lengths = eligible * np.array(
        [len(line.text) - line.link_length for line in lines], float
    )
    for is_marked in (
        [line.element.in_main for line in lines],
        [bool(line.element.article) for line in lines],
    ):
        if (lengths * is_marked).any():
            lengths *= np.where(is_marked, 1, _UNMARKED_WEIGHT)
    return lengths


def _find_content_region(
    lines: list[Line],
    eligible: np.ndarray,
    prose_lengths: np.ndarray,
    density: np.ndarray,
) -> np.ndarray:
    """Return a line mask of the group with the most dense text, the siblings that continue it, and the title above.

    ``density`` is the unsmoothed ratio for dense lines and 0 for sparse ones. The region spans the first to the last
    content line, meaning the groups' own paragraphs and high-density lines. Nested containers and user posts outside
    that span are excluded, as are adverts within it.
    """
    title_indices = [
        i for i in np.flatnonzero(eligible) if lines[i].element.block.tag == "h1"
    ]
    lead_indices = _find_lead_paragraphs(lines, title_indices, density)
    wrapper_kinds = {
        lines[i].element.group.kind
        for i in lead_indices
        if _is_paragraph_wrapper(lines[i].element.group)
    }
    groups = [_get_line_container(line, wrapper_kinds) for line in lines]
    in_posts = _user_post_mask(lines)
    scores = prose_lengths * density * np.where(in_posts, _UNMARKED_WEIGHT, 1)
    best_group = _select_best_group(
        groups, scores, {groups[i] for i in (*title_indices, *lead_indices)}
    )
    selected_groups = {
        group
        for group in set(groups)
        if group is best_group or _is_continuation(group, best_group)
    }
    in_best_group = np.array([group is best_group for group in groups])
    is_high_density = 2 * density >= density[in_best_group].max()

    def is_content(i: int) -> bool:
        element = lines[i].element
        if groups[i] not in selected_groups:
            return is_high_density[i] and groups[i].tag == "section"
        is_paragraph = (
            element.block is not element.group or element.group.kind in wrapper_kinds
        )
        return bool(is_high_density[i] or element.article or is_paragraph)

    region = _element_line_mask(list(selected_groups), len(lines))
    content_indices = list(filter(is_content, np.flatnonzero(region & eligible)))
    if density[
        in_best_group
        & ~in_posts
        & [line.element.block.tag not in HEADING_TAGS for line in lines]
    ].any():
        content_indices = [
            i for i in content_indices if not in_posts[i]
        ] or content_indices
    if not best_group.article:
        sections = _find_adjacent_sections(
            lines, best_group, content_indices, eligible, in_posts, is_high_density
        )
        region |= _element_line_mask(list(sections), len(lines))
        content_indices = sorted(chain(content_indices, *sections.values()))
    # Headings and paragraphs may appear between the sections, directly under their shared parent.
    region |= [
        line.element.group is best_group.parent
        and line.element.block is not best_group.parent
        for line in lines
    ]
    region[: content_indices[0]] = region[content_indices[-1] + 1 :] = False
    preceding_titles = [i for i in title_indices if i < content_indices[0]]
    if preceding_titles and not best_group.article and not region[title_indices].any():
        region[preceding_titles[-1]] = lines[preceding_titles[-1]].link_length == 0
    prose_kinds = {
        lines[i].element.group.kind for i in np.flatnonzero(region & is_high_density)
    }
    return region & [not _is_advert(line, prose_kinds) for line in lines]


def _select_best_group(
    groups: list[Element], scores: np.ndarray, boosted_groups: set[Element]
) -> Element:
    """Return the group with the highest total line score. Ties go to the first group."""
    totals: Counter[Element] = Counter()
    for i in np.flatnonzero(scores):
        totals[groups[i]] += scores[i] * (
            _TITLE_WEIGHT if groups[i] in boosted_groups else 1
        )
    return max(totals, key=totals.get)


def _find_lead_paragraphs(
    lines: list[Line], title_indices: list[int], density: np.ndarray
) -> list[int]:
    """Return the line index of the first dense paragraph after each title."""

    def is_paragraph(element: Element) -> bool:
        return element.block is element.group or (
            element.block.tag == "p" and element.block.parent is element.group
        )

    paragraph_indices = [
        i
        for i in np.flatnonzero(2 * density >= density.max())
        if is_paragraph(lines[i].element)
    ]
    return [
        paragraph_indices[pos]
        for pos in np.searchsorted(paragraph_indices, title_indices)
        if pos < len(paragraph_indices)
    ]


def _is_paragraph_wrapper(group: Element) -> bool:
    """Return whether the group is a single-line div that has a class and is not a top-level element of the page."""
    return (
        group.tag == "div"
        and bool(group.classes)
        and group.line_count == 1
        and group.parent.tag not in _ROOT_TAGS
    )


def _get_line_container(line: Line, wrapper_kinds: set[ElementSignature]) -> Element:
    """Return the element that receives a line's score. Plain single-line divs and wrappers count as paragraphs."""
    if line.element.article:
        return line.element.article
    group = line.element.group
    is_plain_div = group is line.element.block and (
        group.tag,
        group.classes,
        group.line_count,
    ) == ("div", "", 1)
    return group.parent.group if is_plain_div or group.kind in wrapper_kinds else group


def _is_continuation(group: Element, best_group: Element) -> bool:
    """Return whether two groups belong to the same text: sibling sections, or siblings with the same class."""
    return (
        group.kind == best_group.kind
        and not best_group.article
        and (bool(best_group.classes) or best_group.tag == "section")
    )


def _find_adjacent_sections(
    lines: list[Line],
    best_group: Element,
    content_indices: list[int],
    eligible: np.ndarray,
    in_posts: np.ndarray,
    is_dense: np.ndarray,
) -> dict[Element, list[int]]:
    """Map each sibling container that continues ``best_group``, regardless of class, to its content line indices.

    A section qualifies if it has dense paragraphs with the same markup as those of ``best_group``; a single paragraph
    next to a menu is treated as a sidebar. Boilerplate and short lines may separate sections. The search stops at a
    menu, user posts, unrelated text or a title.
    """
    get_wrapper = cache(_get_outermost_wrapper)
    parent = get_wrapper(best_group).parent

    def get_container_and_markup(line: Line) -> tuple[Element, tuple[str, str]]:
        wrapper = get_wrapper(line.element.block)
        if wrapper.line_count > 1 or wrapper.parent in (parent, None):
            return wrapper, (line.element.block.tag, "")
        return get_wrapper(wrapper.parent), (
            line.element.block.tag,
            wrapper.classes if wrapper.tag == "div" else "",
        )

    containers, markups = zip(*map(get_container_and_markup, lines), strict=True)
    is_text = eligible & ~in_posts
    is_menu = eligible & [_is_menu_item(line) for line in lines]
    is_prose = (
        is_text
        & is_dense
        & ~is_menu
        & [line.element.block.tag not in HEADING_TAGS for line in lines]
    )
    content_markups = {markups[i] for i in content_indices if is_prose[i]}
    is_matching_prose = is_prose & [markup in content_markups for markup in markups]

    def get_content_indices(section: Element) -> list[int]:
        def is_content(i: int) -> bool:
            element = lines[i].element
            has_matching_wrapper = markups[i] in content_markups and bool(markups[i][1])
            is_paragraph = (
                element.block is not element.group
                and get_wrapper(element.group) is section
            )
            return is_text[i] and (
                is_paragraph
                or (
                    containers[i] is section
                    and (is_matching_prose[i] or has_matching_wrapper)
                )
            )

        return list(filter(is_content, range(section.first_line, section.end_line)))

    def is_candidate(el: Element, paragraph_count: int) -> bool:
        if (
            el.parent is not parent
            or el.tag not in _SECTION_TAGS
            or el is get_wrapper(best_group)
        ):
            return False
        is_advert = el.line_count == 1 and _is_advert(lines[el.first_line], set())
        return not is_advert and (
            paragraph_count > 1 or not is_menu[el.first_line : el.end_line].any()
        )

    paragraph_counts = Counter(containers[i] for i in np.flatnonzero(is_matching_prose))
    sections = {
        el: get_content_indices(el)
        for el, count in paragraph_counts.items()
        if is_candidate(el, count)
    }
    is_standalone_link = np.array([_is_advert(line, set()) for line in lines])
    is_parent_text = np.array(
        [
            line.element.group is parent and line.element.block is not parent
            for line in lines
        ]
    )
    is_other_text = ~is_parent_text & [
        len(line.text) > _MAX_AD_LENGTH for line in lines
    ]
    is_boundary = eligible & (
        in_posts | (is_menu & ~is_standalone_link) | is_other_text
    )
    title_offsets = sizes_to_offsets(
        eligible & [line.element.block.tag == "h1" for line in lines]
    )
    start, end = content_indices[0], content_indices[-1] + 1
    for indices in (
        candidate
        for candidate in sections.values()
        if candidate[0] > content_indices[-1]
    ):
        if (
            is_boundary[end : indices[0]].any()
            or title_offsets[indices[-1] + 1] > title_offsets[end]
        ):
            break
        end = indices[-1] + 1
    for indices in (
        candidate
        for candidate in reversed(sections.values())
        if candidate[-1] < content_indices[0]
    ):
        if (
            is_boundary[indices[-1] + 1 : start].any()
            or title_offsets[end] > title_offsets[indices[-1] + 1]
        ):
            break
        start = indices[0]
    return {
        el: indices
        for el, indices in sections.items()
        if start <= indices[0] and indices[-1] < end
    }


def _get_outermost_wrapper(element: Element) -> Element:
    """Return the outermost div or section that wraps the element and no other text, or the element itself if none."""
    while (
        element.parent
        and element.parent.tag in _SECTION_TAGS
        and element.parent.line_count == element.line_count
    ):
        element = element.parent
    return element


def _user_post_mask(lines: list[Line]) -> np.ndarray:
    """Return a mask of the lines in unlabelled user posts, including the heading directly above them.

    Posts are detected as two or more consecutive containers with the same signature. Each has no heading, starts with
    a short line, and has a link (such as the author's name or "Reply") in that line or in a short last line.
    """
    is_heading = np.array([line.element.block.tag in HEADING_TAGS for line in lines])
    heading_offsets = sizes_to_offsets(is_heading)
    candidates: dict[Element, None] = {}
    for i, line in enumerate(lines):
        if not line.link_length or len(line.text) > _MAX_BYLINE_LENGTH:
            continue
        container = line.element.block
        while container.parent and container.line_count <= 1:
            container = container.parent
        has_no_heading = (
            heading_offsets[container.first_line] == heading_offsets[container.end_line]
        )
        has_short_first_line = (
            len(lines[container.first_line].text) <= _MAX_BYLINE_LENGTH
        )
        if (
            container.tag in _POST_TAGS
            and i in (container.first_line, container.end_line - 1)
            and has_no_heading
            and has_short_first_line
        ):
            candidates[container] = None
    adjacent_pairs = [
        (a, b)
        for a, b in pairwise(candidates)
        if a.kind == b.kind and a.end_line == b.first_line
    ]
    in_posts = _element_line_mask(list(chain.from_iterable(adjacent_pairs)), len(lines))
    is_title = np.array([line.element.block.tag == "h1" for line in lines])
    return in_posts | (is_heading & ~is_title & np.append(in_posts[1:], False))


def _is_advert(line: Line, prose_kinds: set[ElementSignature]) -> bool:
    """Return whether a line is short, has a link, and is alone in a div whose signature is not in ``prose_kinds``."""
    group = line.element.group
    is_standalone = (
        group.tag == "div"
        and group.line_count == 1
        and line.element.block.tag in ("div", "p")
    )
    return (
        is_standalone
        and line.link_length > 0
        and len(line.text) <= _MAX_AD_LENGTH
        and group.kind not in prose_kinds
    )


def _element_line_mask(elements: list[Element], line_count: int) -> np.ndarray:
    depth_changes = np.zeros(line_count + 1, int)
    for element in elements:
        depth_changes[element.first_line] += 1
        depth_changes[element.end_line] -= 1
    return depth_changes.cumsum()[:-1] > 0


def _is_menu_item(line: Line) -> bool:
    """Return whether a line is mostly link text and is neither a paragraph nor a heading."""
    tag = line.element.block.tag
    return (
        line.link_length > 0.7 * len(line.text)
        and tag != "p"
        and tag not in HEADING_TAGS
    )
