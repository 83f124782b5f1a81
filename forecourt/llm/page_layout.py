"""DOM-based layout analysis that detects boilerplate lines and article boundaries.

Boilerplate (page furniture) is everything around an article: menus, adverts, notices, sidebars and
comments.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from itertools import islice

import numpy as np

from forecourt.llm.html_lines import HEADING_TAGS, ROOT_TAGS, Element, Line

# Tags that only ever form part of an article, tags for list items and table cells, and tags that
# may wrap a single comment.
_CONTENT_TAGS = frozenset(
    "blockquote dd dl figure li ol p pre section table tbody thead tr ul".split()
)
_ITEM_TAGS = frozenset("dd dt li td th".split())
_CONTAINER_TAGS = frozenset("article div dl li section table".split())
_BODY_TEXT_TAGS = HEADING_TAGS | _CONTENT_TAGS
_ARTICLE_TEXT_TAGS = _BODY_TEXT_TAGS | _ITEM_TAGS | {"caption", "figcaption"}
# Score multiplier that lets a region with a title or main-content markup outrank a larger one,
# such as a long comment.
_TITLE_WEIGHT = 4
_BOX_LINES = 5
_THREAD_BOXES = 3
_BYLINE_CHARS = 60


def _line_slice(element: Element) -> slice:
    return slice(element.first_line, element.end_line)


def _is_label(line: Line) -> bool:
    """Return whether a line is a short label outside the body text, such as an author and date."""
    is_outside_text = line.element.tag not in _ARTICLE_TEXT_TAGS
    return (
        is_outside_text
        and len(line.text) <= _BYLINE_CHARS
        and line.text[-1] not in ".!?"
    )


class Layout:
    """Per-line page features, including non-link length (`chars`) and a `may_be_content` mask."""

    def __init__(self, lines: list[Line], elements: list[Element]):
        self.lines, self.elements = lines, elements
        non_link_chars = np.array(
            [max(len(line.text) - line.n_linked, 0) for line in lines]
        )
        self.is_prose = non_link_chars >= [line.n_linked for line in lines]
        self.chars = non_link_chars * self.is_prose
        self.is_title, self.is_heading = self.tagged({"h1"}), self.tagged(HEADING_TAGS)
        self.is_plain = self._outside_furniture()
        self.may_be_content = self._without_threads(self._within_marks(self.is_plain))

    def tagged(self, tags: Collection[str]) -> np.ndarray:
        """Return a mask of lines whose immediate element has one of `tags`."""
        return np.array([line.element.tag in tags for line in self.lines])

    def _within(self, elements: Iterable[Element]) -> np.ndarray:
        mask = np.zeros(len(self.lines), bool)
        for element in elements:
            mask[_line_slice(element)] = True
        return mask

    def _outside_furniture(self) -> np.ndarray:
        """Return a mask of lines that are not marked up as boilerplate.

        Makes exceptions for layouts that wrap the article in a form or in an element named after
        its sidebar, or that put the article title in its own header.
        """
        boilerplate = [element for element in self.elements if element.is_furniture]
        is_outside = ~self._within(boilerplate)
        outside_score = (
            self.chars[is_outside].sum()
            * _TITLE_WEIGHT ** self.is_title[is_outside].any()
        )
        form_threshold = 0.9 * self.chars.sum()

        def wraps_article(element: Element) -> bool:
            n_chars = self.chars[_line_slice(element)].sum()
            if not self.is_title[_line_slice(element)].any():
                return element.tag == "form" and n_chars > form_threshold
            may_wrap = not element.is_header and element.tag != "aside"
            return element.is_main or (may_wrap and n_chars > outside_score)

        is_candidate = ~self._within(
            [element for element in boilerplate if not wraps_article(element)]
        )
        for header in (element for element in boilerplate if element.is_header):
            if self.is_heading[_line_slice(header)].any() and self._opens_article(
                header, is_candidate
            ):
                title_index = (
                    header.first_line + self.is_heading[_line_slice(header)].argmax()
                )
                is_candidate[title_index] = self.is_title[title_index] = True
        return is_candidate

    def _opens_article(self, header: Element, is_candidate: np.ndarray) -> bool:
        """Return whether a header belongs to an article rather than to the site or boilerplate."""
        following = slice(header.end_line, header.parent.end_line)
        if header.parent.tag in ROOT_TAGS or not is_candidate[following].any():
            return False
        if any(ancestor.is_main for ancestor in islice(header.lineage(), 4)):
            return True
        has_menu = np.count_nonzero(~self.is_prose[_line_slice(header)]) > 2
        return (
            not has_menu
            and not (is_candidate[following] & self.is_title[following]).any()
        )

    def _within_marks(self, is_candidate: np.ndarray) -> np.ndarray:
        """Restrict candidate lines to regions marked as main content, if there are any.

        Comments and teasers are also marked up as articles, so markup that would exclude the title
        is ignored.
        """
        in_main = is_candidate & self._within(
            [element for element in self.elements if element.is_main]
        )
        keeps_title = (
            self.is_title[in_main].any() or not self.is_title[is_candidate].any()
        )
        return in_main if keeps_title and self.chars[in_main].any() else is_candidate

    def _without_threads(self, is_candidate: np.ndarray) -> np.ndarray:
        """Exclude comment threads, unless no body text would remain.

        A thread is a group of similar sibling containers, each with a link or byline and a comment.
        Headings of containers that hold only threads or links are excluded too.
        """
        is_byline = is_candidate & (~self.is_prose | list(map(_is_label, self.lines)))
        is_comment = is_candidate & ~is_byline & ~self.is_heading
        sibling_groups = defaultdict(list)
        for element in self.elements:
            span = _line_slice(element)
            is_small_container = (
                element.tag in _CONTAINER_TAGS
                and 1 < span.stop - span.start <= _BOX_LINES
            )
            if is_small_container and is_byline[span].any() and is_comment[span].any():
                sibling_groups[element.parent, element.tag, element.classes].append(
                    element
                )
        comments = [
            element
            for group in sibling_groups.values()
            if len(group) >= _THREAD_BOXES
            for element in group
        ]
        is_content = is_candidate & ~self._within(comments)
        is_body = is_content & self.is_prose & ~self.is_heading
        if not is_body.any():
            return is_candidate
        is_required = (
            is_body | self.is_title | (np.arange(len(is_content)) < is_body.argmax())
        )
        for element in self.elements:
            span = _line_slice(element)
            if span.stop - span.start > 1 and self.is_heading[span.start]:
                is_content[span.start] &= (
                    is_required[span].any() or self.is_heading[span].all()
                )
        return is_content

    def among_prose_items(self) -> np.ndarray:
        """Return a mask of list items and table cells whose list or row is mostly prose."""
        is_item = self.tagged(_ITEM_TAGS)
        parents = {
            self.lines[index].element.parent for index in np.flatnonzero(is_item)
        }
        prose_parents = [
            parent
            for parent in parents
            if self.is_prose[_line_slice(parent)].mean() >= 0.5
        ]
        return is_item & self._within(prose_parents)

    def _holders(self) -> list[Element]:
        """Return each line's enclosing article, or else its nearest candidate container."""
        containers = {}
        for element in self.elements:
            enclosing = containers.get(element.parent, element)
            is_multiline_block = (
                element.tag not in _CONTENT_TAGS
                and element.end_line - element.first_line > 1
            )
            is_candidate = enclosing.tag != "article" and (
                element.is_main or is_multiline_block
            )
            is_container = (
                element.tag == "article" or is_candidate and not element.is_header
            )
            containers[element] = element if is_container else enclosing
        return [containers[line.element] for line in self.lines]

    def article_around(self, weights: np.ndarray) -> np.ndarray:
        """Return a line mask for the top-scoring container, its title and its related sections."""
        containers, scores = self._holders(), Counter()
        for index in np.flatnonzero(weights):
            scores[containers[index]] += weights[index]
        title_indices = np.flatnonzero(self.is_title & self.is_plain)
        boosted = {containers[index] for index in title_indices} | {
            element for element in scores if element.is_main
        }
        body = max(
            scores,
            key=lambda element: scores[element] * _TITLE_WEIGHT ** (element in boosted),
        )
        if body.tag in ROOT_TAGS:
            return self._within([body]) & ((weights > 0) | self.tagged(_BODY_TEXT_TAGS))

        sections = [
            element
            for element in scores
            if (element.parent, element.classes) == (body.parent, body.classes)
        ]
        sibling_mask = self._within(self._regions_beside(body, weights))
        return (
            self._with_title_and_twins(body, sections, containers, title_indices)
            | sibling_mask
        )

    def _with_title_and_twins(
        self,
        body: Element,
        sections: list[Element],
        containers: list[Element],
        title_indices: np.ndarray,
    ) -> np.ndarray:
        """Return a line mask for the body, its same-class siblings, and its title and lead-in."""
        if self.is_title[_line_slice(body)].any():
            return self._within(
                [body, *filter(self._resumes_text, sections if body.classes else [])]
            )
        mask = self._within(sections if body.classes else [body])
        start = int(mask.argmax())
        for ancestor in (
            element
            for element in islice(body.lineage(), 1, 3)
            if element.tag not in ROOT_TAGS
        ):
            titles = [
                i
                for i in title_indices
                if i < start and ancestor in (containers[i], containers[i].parent)
            ]
            if titles and (
                containers[titles[-1]] is ancestor
                or self.is_prose[_line_slice(containers[titles[-1]])].all()
            ):
                children = (
                    element for element in self.elements if element.parent is ancestor
                )
                mask[start:] |= self._within(filter(self._is_running_text, children))[
                    start:
                ]
                mask[titles[-1] : start] = True
                return mask
        if start > 0 and not self.is_heading[start]:
            mask[start - 1] = self.is_heading[start - 1]
        return mask

    def _regions_beside(self, body: Element, weights: np.ndarray) -> list[Element]:
        """Return the body's related siblings whose weight comes mostly from article text."""
        if body.tag == "article" and self.is_title[_line_slice(body)].any():
            return []
        signed_weights = np.where(self.tagged(_ARTICLE_TEXT_TAGS), weights, -weights)
        siblings = (
            element
            for element in self.elements
            if element.parent is body.parent and element is not body
        )
        text_siblings = (
            sibling
            for sibling in siblings
            if signed_weights[_line_slice(sibling)].sum() > 0
        )
        return [
            sibling
            for sibling in text_siblings
            if not self._stands_apart(sibling, body)
        ]

    def _stands_apart(self, sibling: Element, body: Element) -> bool:
        """Return whether a sibling is separate from the article body.

        This covers other columns and articles, smaller containers that start with a minor heading,
        and top-level containers with no wrapper or CSS class to associate them with the body.
        """
        is_container = sibling.tag not in _BODY_TEXT_TAGS
        is_unrelated = body.parent.tag in ROOT_TAGS and not (
            body.classes or sibling.classes
        )
        if sibling.tag in _ITEM_TAGS or (is_container and is_unrelated):
            return True
        if sibling.tag == "article":
            return self.is_heading[sibling.first_line]
        has_minor_heading = self.lines[
            sibling.first_line
        ].element.tag in HEADING_TAGS - {"h1", "h2"}
        is_smaller = (
            self.chars[_line_slice(sibling)].sum() < self.chars[_line_slice(body)].sum()
        )
        return is_container and has_minor_heading and is_smaller

    def _is_running_text(self, element: Element) -> bool:
        """Return whether every non-boilerplate line in the element is article prose."""
        return all(
            self.is_prose[index] and self.lines[index].element.tag in _ARTICLE_TEXT_TAGS
            for index in range(element.first_line, element.end_line)
            if self.is_plain[index]
        )

    def _resumes_text(self, element: Element) -> bool:
        """Return whether the element continues the article after an advert or other boilerplate."""
        start = element.first_line
        follows_boilerplate = (
            start > 0 and not self.is_plain[start - 1] and not self.is_heading[start]
        )
        has_wrapper = element.parent.tag not in ROOT_TAGS
        return follows_boilerplate and has_wrapper and self._is_running_text(element)
