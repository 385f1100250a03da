"""A lenient HTML parser that finds a page's content containers and extracts their text with boilerplate removed."""

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is not parsed as markup and is never part of an article.
RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Words in a class, id or itemprop attribute that indicate boilerplate such as menus, ads, notices and comments.
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply respond share sharing sidebar sidenav signup "
    "social sponsor sponsored submenu subnav subscribe toolbar topbar topnav widget".split()
)
# Headings that identify a container as boilerplate when its attributes do not.
BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |no |reader |user )?comments?(?: \(\d+\))?|\d+ (?:responses?|reply|replies)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement",
    re.IGNORECASE,
)
MAX_BOILERPLATE_HEADING_RUNS = 16
# Outside articles, these elements are treated as menus if they have at least MIN_MENU_LINKS links and no other words.
MENU_TAGS = frozenset("div ol table ul".split())
MIN_MENU_LINKS = 3
# Classes with these affixes describe a state or topic, such as "has-sidebar", "tag-cookies" and "comments-open".
MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
MODIFIER_SUFFIXES = ("-open", "-closed", "-enabled", "-disabled", "-free")
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
MAX_PATH_DEPTH = 6
# A parent receives this fraction of its children's scores, so it outranks them only if the text spans several children.
SCORE_PROPAGATION_FACTOR = 0.6
TAG_BONUSES = {"article": 3, "main": 1.8}
TITLE_BONUS = 1.8

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SEPARATORS = re.compile(r"(?:&#?\w+;|\W)*")
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element:
    """An HTML element spanning text runs ``start`` to ``end``. ``block_tag`` is the nearest block-level tag."""

    def __init__(
        self,
        tag: str,
        block_tag: str,
        attributes: str,
        parent: "Element | None",
        start: int,
    ):
        self.tag = tag
        self.block_tag = block_tag
        self.parent = parent
        self.start = start
        self.end = None
        self.step = tag
        self.is_furniture = tag in BOILERPLATE_TAGS
        self.holds_title = tag in ("h1", "main")
        enclosing_article = parent and parent.article
        self.article = self if tag == "article" else enclosing_article
        self.heading = self if tag in HEADING_TAGS else None
        self.links = int(tag == "a")
        self.has_paragraph = False
        if tag == "p" and enclosing_article:
            enclosing_article.has_paragraph = True
        # The HTML standard marks up user comments as nested articles in a section after the main article's text.
        is_comment = (
            tag == "article"
            and enclosing_article not in (None, parent)
            and enclosing_article.has_paragraph
        )
        self.is_suspect = tag == "form" or is_comment
        if attributes and (tag != "a" or "class" in attributes):
            self._read(attributes)

    def take_in(self, child: "Element") -> None:
        self.holds_title |= child.holds_title
        self.heading = self.heading or child.heading
        self.links += child.links

    def _read(self, attributes: str) -> None:
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        classes = [
            name
            for name in values.get("class", "").split()
            if not name.startswith(MODIFIER_PREFIXES)
            and not name.endswith(MODIFIER_SUFFIXES)
        ]
        # Ignore heading ids: they are link anchors derived from the heading text and do not indicate its role.
        labels = [
            *classes,
            values.get("itemprop", ""),
            "" if self.tag in HEADING_TAGS else values.get("id", ""),
        ]
        words = {word.lower() for word in _WORD.findall(" ".join(labels))}
        self.is_suspect |= not words.isdisjoint(BOILERPLATE_WORDS)
        self.is_furniture |= (
            values.get("role") in BOILERPLATE_ROLES
            or "hidden" in values
            or values.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(values.get("style", "")))
        )
        normalized_names = {
            re.sub(r"\d+", "#", name.lower())
            for name in classes or values.get("id", "").split()
        }
        self.step = ".".join([self.tag, *sorted(normalized_names)])

    def path(self) -> str:
        """Return the tag and class path through the nearest containers, with numbers masked to match across pages."""
        segments, element = [], self
        while element is not None and len(segments) < MAX_PATH_DEPTH:
            segments.append(element.step)
            element = element.parent
        return ">".join(reversed(segments))


@dataclass
class Candidate:
    score: float = 0.0
    containers: list[Element] = field(default_factory=list)


def _tokenize_html(markup: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag. Comments have an empty tag name."""
    position = 0
    while match := _MARKUP.search(markup, position):
        text = markup[position : match.start()]
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_ENDS:
            if not closing_slash and not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(markup, position).end()
            tag = ""
        yield text, bool(closing_slash), tag, attributes
    yield markup[position:], False, "", ""


class ParsedPage:
    """A page's text runs in document order, with spaces at block boundaries and boilerplate removed."""

    def __init__(self, markup: str):
        self._root = Element("body", "body", "", None, 0)
        self._elements, self._runs = [self._root], []
        self._prose: dict[int, Element] = {}
        self._read(markup)
        self._blank_furniture()

    def _read(self, markup: str) -> None:
        """Parse the markup, ignoring unmatched end tags. An element's ``parent`` is its nearest enclosing container."""
        runs, stack, open_tag_counts, container = (
            self._runs,
            [self._root],
            {},
            self._root,
        )

        def close_element() -> Element:
            nonlocal container
            element = stack.pop()
            element.end, container = len(runs), element.parent
            stack[-1].take_in(element)
            open_tag_counts[element.tag] -= 1
            return element

        for text, is_end_tag, tag, attributes in _tokenize_html(markup):
            if text:
                if not open_tag_counts.get("a"):
                    self._prose[len(runs)] = container
                runs.append(text)
            if tag in ("", "html", "head", "body"):
                continue
            if is_end_tag or tag == "a":
                while open_tag_counts.get(tag) and close_element().tag != tag:
                    pass
            elif tag not in INLINE_TAGS and tag not in VOID_TAGS:
                while stack[-1].block_tag == "p" or stack[
                    -1
                ].block_tag in IMPLIED_END_TAGS.get(tag, ()):
                    close_element()
            if tag not in INLINE_TAGS:
                runs.append(" ")
            if (
                not is_end_tag
                and tag not in VOID_TAGS
                and not (tag == "svg" and attributes.endswith("/"))
            ):
                block_tag = stack[-1].block_tag if tag in INLINE_TAGS else tag
                # In code blocks, classes such as "comment" are only used for syntax highlighting.
                in_code_block = open_tag_counts.get("pre") or (
                    open_tag_counts.get("code") and tag in INLINE_TAGS
                )
                stack.append(
                    Element(
                        tag,
                        block_tag,
                        "" if in_code_block else attributes,
                        container,
                        len(runs),
                    )
                )
                self._elements.append(stack[-1])
                open_tag_counts[tag] = open_tag_counts.get(tag, 0) + 1
                container = stack[-1] if tag in CONTAINER_TAGS else container
        while len(stack) > 1:
            close_element()
        self._root.end = len(runs)

    def _blank_furniture(self) -> None:
        """Clear boilerplate. Keep suspected boilerplate if it wraps an article title, or the title and most text."""
        offsets = list(accumulate((len(run.strip()) for run in self._runs), initial=0))
        cleared_end = 0
        prose_flags = (
            index in self._prose and not _SEPARATORS.fullmatch(run)
            for index, run in enumerate(self._runs)
        )
        cumulative_prose_runs = list(accumulate(prose_flags, initial=0))
        boilerplate_headings = {
            element for element in self._elements if self._announces_furniture(element)
        }

        def is_likely_boilerplate(element: Element) -> bool:
            if element.is_suspect or (
                element.tag == "header" and not (element.article and element.heading)
            ):
                return True
            if (
                element.tag in MENU_TAGS
                and element.links >= MIN_MENU_LINKS
                and not element.article
            ):
                if (
                    cumulative_prose_runs[element.start]
                    == cumulative_prose_runs[element.end]
                ):
                    return True
            heading_matches = (
                element.tag in ("div", "section")
                and element.heading in boilerplate_headings
            )
            return (
                heading_matches
                and offsets[element.heading.start] == offsets[element.start]
                and not element.holds_title
            )

        for element in self._elements:
            if element.end > cleared_end and (
                element.is_furniture or is_likely_boilerplate(element)
            ):
                contains_most_text = (
                    2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]
                )
                if element.is_furniture or not (
                    element.holds_title and (contains_most_text or element.article)
                ):
                    self._runs[element.start : element.end] = [""] * (
                        element.end - element.start
                    )
                    cleared_end = element.end

    def _announces_furniture(self, element: Element) -> bool:
        if (
            element.tag not in HEADING_TAGS
            or element.end - element.start > MAX_BOILERPLATE_HEADING_RUNS
        ):
            return False
        return bool(
            BOILERPLATE_HEADING.fullmatch(
                " ".join("".join(self._runs[element.start : element.end]).split())
            )
        )

    def _scores(self) -> dict[Element, float]:
        """Score containers by non-link text length, in document order. Parents outside articles inherit a fraction."""
        scores = {
            element: 0.0
            for element in self._elements
            if element.tag in CONTAINER_TAGS or element is self._root
        }
        for index, container in self._prose.items():
            scores[container] += len(self._runs[index].strip())
        for container in reversed(scores):
            if container.parent is not None:
                scores[container.parent] += scores[container] * (
                    1 if container.parent.article else SCORE_PROPAGATION_FACTOR
                )
        title_containers = {
            element.parent for element in self._elements if element.tag == "h1"
        } - {self._root}
        return {
            container: score
            * TAG_BONUSES.get(
                container.tag, TITLE_BONUS if container in title_containers else 1
            )
            for container, score in scores.items()
            if score
        }

    def candidates(self) -> dict[str, Candidate]:
        """Group containers with text by path and sum their scores. For a bare div or td, keep only the top scorer."""
        candidates_by_path: dict[str, Candidate] = {}
        for container, score in self._scores().items():
            candidate = candidates_by_path.setdefault(container.path(), Candidate())
            if container.step not in ("div", "td"):
                candidate.score += score
                candidate.containers.append(container)
            elif score > candidate.score:
                candidate.score, candidate.containers = score, [container]
        return candidates_by_path

    def text(self, containers: Iterable[Element]) -> str:
        """Return container text in document order, each run once, with entities decoded and whitespace collapsed."""
        runs, last_end = [], 0
        for container in containers:
            runs += [" ", *self._runs[max(container.start, last_end) : container.end]]
            last_end = max(last_end, container.end)
        decoded = (
            html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", run)) if "&" in run else run
            for run in runs
        )
        return " ".join("".join(decoded).split())
