"""Score the container elements of an HTML page and extract the main text from the selected ones."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence, Set

from corretaje.llm.markup import HEADING_TAGS, PROSE_TAGS, Element, Page, ElementRole

# Fraction of a container's score propagated to its parent, so that the innermost container of the text ranks highest.
_SCORE_DECAY = 0.5
_ARTICLE_BONUS, _CONTENT_BONUS = 3.0, 1.5
# A container with multiple links is treated as a menu if its link density exceeds this ratio.
_MENU_RATIO = 0.8
# Lower link density threshold for containers whose name suggests boilerplate.
_SUSPECT_RATIO = 1 / 3


class ScoredPage:
    def __init__(self, html: str):
        page = Page(html)
        self._elements = page.elements
        self._blocks = page.blocks
        self._size = defaultdict(int)
        self._linked = defaultdict(int)
        self._links = defaultdict(int)
        for block in self._blocks:
            self._size[block.element] += len(block.text)
            self._linked[block.element] += block.linked
        for element in self._elements[:0:-1]:
            self._links[element] += element.links
            for totals in (self._size, self._linked, self._links):
                totals[element.parent] += totals[element]
        self._suspects = self._boilerplate()
        self._cleared = self._accused_by_name_alone()
        self._dropped = self._left_out_of_scoring()
        self._scores = self._container_scores()

    def _boilerplate(self) -> set[Element]:
        """Return the elements that look like boilerplate rather than main text."""
        text_len = self._size
        link_len = self._linked
        link_count = self._links
        article_ancestors = set()
        title_ancestors = set()
        main_ancestors = set()
        for element in self._elements[:0:-1]:
            if element.role is ElementRole.CONTENT or element in article_ancestors:
                article_ancestors.add(element.parent)
            if element.tag == "h1" or element in title_ancestors:
                title_ancestors.add(element.parent)
            if element.tag == "main" or element in main_ancestors:
                main_ancestors.add(element.parent)

        root = self._elements[0]
        candidates = set()
        in_content = set()
        content_ancestors = article_ancestors | title_ancestors
        for element in self._elements[1:]:
            if element.role is ElementRole.CONTENT or element.parent in in_content:
                in_content.add(element)
            has_most_text = (
                2 * (text_len[element] - link_len[element])
                > text_len[root] - link_len[root]
            )
            if element.role is ElementRole.FRAME:
                is_boilerplate = not (has_most_text and element in content_ancestors)
            elif element.role is ElementRole.HEADER:
                is_boilerplate = element not in in_content
            elif (
                element.role is ElementRole.PLAIN
                and element.tag != "p"
                and element not in content_ancestors
            ):
                is_boilerplate = (
                    link_count[element] > 1
                    and link_len[element] > _MENU_RATIO * text_len[element]
                )
            else:
                # A name such as "comments-open" may appear on the article itself or on one of its wrappers.
                is_article = element in title_ancestors and (
                    element.tag == "article" or element in article_ancestors
                )
                is_boilerplate = element.role is ElementRole.NOISE and not (
                    has_most_text and is_article
                )
            if is_boilerplate and element not in main_ancestors:
                candidates.add(element)
        return candidates

    def _accused_by_name_alone(self) -> set[Element]:
        """Return the boilerplate candidates flagged only by an ambiguous name, which are kept inside main content.

        Other boilerplate signals are high link density, a form, or text that is mostly in nested boilerplate or in a
        list of similar posts.
        """
        flagged = {
            element
            for element in self._suspects
            if element.role in (ElementRole.NOISE, ElementRole.FRAME)
        }
        in_code = self._below(
            {element for element in self._elements if element.tag == "pre"}
        )
        exempt = {element for element in flagged & in_code if not element.is_unseen}
        if all(element.subject is None for element in flagged):
            return exempt
        headings = {
            block.element.parent: block.text
            for block in self._blocks[::-1]
            if block.element.tag in HEADING_TAGS
        }
        ambiguous = {
            element
            for element in flagged
            if element.may_be_named_for_its_subject(headings.get(element, ""))
        }
        items = (
            element
            for element in self._elements
            if element.classes and element.tag in ("div", "li")
        )
        sibling_counts = Counter((item.parent, item.step) for item in items)
        noise_len = defaultdict(int)
        form_ancestors = set()
        for element in self._elements[:0:-1]:
            text_len = self._size[element]
            is_prose = (
                self._linked[element] <= _SUSPECT_RATIO * text_len
                and 2 * noise_len[element] <= text_len
            )
            if element in ambiguous and is_prose and element not in form_ancestors:
                exempt.add(element)
            is_post = (
                element.tag == "article"
                or sibling_counts[element.parent, element.step] > 1
            )
            is_noise = is_post or element in self._suspects and element not in exempt
            noise_len[element.parent] += text_len if is_noise else noise_len[element]
            if element.tag == "form" or element in form_ancestors:
                form_ancestors.add(element.parent)
        return exempt

    def _below(
        self, elements: Iterable[Element], but: Set[Element] = frozenset()
    ) -> set[Element]:
        """Return the elements and their descendants, skipping the subtree of any descendant in `but`."""
        selected = set(elements)
        if selected:
            selected.update(
                element
                for element in self._elements
                if element.parent in selected and element not in but
            )
        return selected

    def _left_out_of_scoring(self) -> set[Element]:
        in_article = self._cleared and self._below(
            element for element in self._elements if element.tag == "article"
        )
        return self._below(self._suspects - (self._cleared & in_article))

    def _container_scores(self) -> dict[Element, float]:
        """Score containers by non-link text length. Own paragraphs and sections count fully; deeper text decays."""
        weights = {
            element: 0.0 for element in self._elements if element not in self._dropped
        }
        for block in self._blocks:
            if block.element in weights:
                weights[block.element] += len(block.text) - block.linked
        parents = {element.parent for element in weights}
        sibling_counts = Counter((element.parent, element.step) for element in weights)
        scores = {}
        for element in reversed(weights):
            is_generic = (
                element.step == element.tag
                or sibling_counts[element.parent, element.step] > 1
            )
            is_fragment = (
                element.tag in PROSE_TAGS
                or is_generic
                and (element.tag == "section" or element not in parents)
            )
            if element.parent:
                weights[element.parent] += weights[element] * (
                    1 if is_fragment else _SCORE_DECAY
                )
            if element.role is ElementRole.CONTENT and element.tag not in PROSE_TAGS:
                bonus = _ARTICLE_BONUS if element.tag == "article" else _CONTENT_BONUS
                scores[element] = (weights[element] + 1) * bonus
            elif not (is_fragment and element.parent):
                scores[element] = weights[element]
        return scores

    def best_container(self) -> Element:
        """Return the top-scoring container, expanded to its enclosing article or else to include a sibling heading."""
        best = max(self._scores, key=self._scores.get)
        if article := next(
            (
                element
                for element in self_and_ancestors(best)
                if element.tag == "article"
            ),
            None,
        ):
            return article
        if best.parent:
            surrounding = self._within([best.parent]) - self._within([best])
            tags = {
                block.element.tag
                for block in self._blocks
                if block.element in surrounding
            }
            if tags and tags <= HEADING_TAGS:
                return best.parent
        return best

    def containers_at(self, path: Sequence[str]) -> list[Element]:
        """Return the top-scoring container at `path`, plus any others at that path with identical class names."""
        depths = {None: 0}
        for element in self._elements:
            depth = depths.get(element.parent, len(path))
            if (
                depth < len(path)
                and element.step == path[depth]
                and element not in self._dropped
            ):
                depths[element] = depth + 1
        matches = [
            element
            for element, depth in depths.items()
            if element and depth == len(path)
        ]
        best = max(
            matches, key=lambda element: self._scores.get(element, 0), default=None
        )
        return [
            element
            for element in matches
            if element is best or best.classes and element.classes == best.classes
        ]

    def _within(self, containers: Sequence[Element]) -> set[Element]:
        """Return the main-text elements of the containers.

        Selecting the whole page is no evidence that a boilerplate candidate is main text, so the stricter filter used
        for scoring applies in that case.
        """
        is_whole_page = self._elements[0] in containers
        return self._below(
            containers,
            but=self._dropped if is_whole_page else self._suspects - self._cleared,
        )

    def text_of(self, containers: Sequence[Element]) -> str:
        content_elements = self._within(containers)
        return "\n".join(
            block.text for block in self._blocks if block.element in content_elements
        )


def self_and_ancestors(element: Element) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    chain = [element]
    while chain[-1].parent:
        chain.append(chain[-1].parent)
    return chain
