"""Parse a web page into a flat list of text blocks. Malformed HTML never raises an error."""

import html
import itertools
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Elements that start a new text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LANDMARK_TAGS = ("article", "main")
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Elements that only structure the text of their enclosing container.
_GROUPING_TAGS = frozenset(
    "blockquote dl figure header hgroup li ol p table tbody thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HINT_TAGS = _BOILERPLATE_TAGS | _NON_TEXT_TAGS | {"form", "header"}
_BOILERPLATE_PATTERN = re.compile(
    r"(?:top|main|side|sub)?(?:nav|navbar|navigation|menu|menubar)|breadcrumbs?|pagination|pager"
    r"|toolbar|topbar|masthead|banner|foot|footer|contentinfo|copyright|legal|disclaimer"
    r"|side|sidebar|aside|rail|complementary|widgets?|related|recommended|popular|trending|teasers?"
    r"|ads?|advert\w*|adsbygoogle|sponsor\w*|promo\w*|newsletter|subscri\w+|signup|login|search"
    r"|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|dialog|share|sharing|social|tags"
    r"|comments?|commentlist|reply|replies|respond|responses|discussion|byline|meta"
)
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes like "has-sidebar" or "tag-social" and hashes like "3ad4f" don't indicate an element's role.
_IGNORED_NAME_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\b[^\W_]*\d[^\W\d_]\w*"
)
_PAGE_TITLE_PATTERN = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{64,};?")
# Container score boost (factor, then offset): applied once for a landmark, twice for following the title.
_BONUS_FACTOR = 4
_BONUS_WORDS = 25
_SENTENCE_WORDS = 12
_SIGNATURE_WORDS = 7
_POST_BLOCKS = 4


class TextBlock(NamedTuple):
    """A run of text between block tags, with features derived from the surrounding markup.

    The body is the element most likely to contain the article; a flat page has no distinct body.
    ``divisions`` is the ``div`` nesting depth relative to the body's lead paragraph.
    Posts are small sibling elements that each start with a short line, such as a byline.
    ``in_furniture`` marks boilerplate, and ``page_names_its_parts`` is true if the page has
    explicit article or boilerplate markup.
    """

    text: str
    words: int
    link_density: float
    is_heading: bool
    is_paragraph: bool
    in_furniture: bool
    in_header: bool
    in_post: bool
    in_body: bool
    in_flat_page: bool
    divisions: int
    page_names_its_parts: bool


@dataclass(eq=False, slots=True)
class _Box:
    """A block-level element, with totals aggregated over its subtree."""

    tag: str
    parent: "_Box | None" = None
    number: int = 0
    classes: str = ""
    is_furniture: bool = False
    is_header: bool = False
    blocks: int = 0
    words: float = 0
    has_title: bool = False
    has_main: bool = False
    opens_with_title: bool = False
    group: "_Box | None" = None
    container: "_Box | None" = None
    article: "_Box | None" = None
    in_body: bool = False
    divisions: int = 0


class _OpenElement(NamedTuple):
    tag: str
    box: _Box
    is_link: bool
    is_mute: bool


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    box: _Box

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


def text_blocks(page: str | None) -> list[TextBlock]:
    """Return the visible text blocks in document order. One ``<br>`` is a space; two end a block."""
    boxes, runs = _parse(page or "")
    has_semantic_markup = any(
        b.tag == "article" or b.is_furniture and b.tag != "form" for b in boxes
    )
    _propagate_features(boxes, runs)
    content_runs = [run for run in runs if not run.box.is_furniture]
    title_idx = _find_title_index(content_runs, _extract_page_title(page or ""))
    body = _find_body(boxes, content_runs, title_idx)
    _mark_body(boxes, body, None if title_idx is None else content_runs[title_idx].box)

    body_runs = [
        run
        for run in content_runs[title_idx:]
        if run.box.in_body and run.box.tag not in _HEADING_TAGS
    ]
    lead_run = max(
        body_runs, key=lambda run: min(run.plain_words, _SENTENCE_WORDS), default=None
    )
    is_flat = body.blocks == len(runs) and body.tag not in _LANDMARK_TAGS
    posts = _find_posts(runs) - {body}
    return [
        TextBlock(
            text,
            words,
            link_density,
            is_heading=box.tag in _HEADING_TAGS,
            is_paragraph=box.tag == "p",
            in_furniture=box.is_furniture,
            in_header=box.is_header,
            in_post=box.group in posts,
            in_body=box.in_body and not is_flat,
            in_flat_page=box.in_body and is_flat,
            divisions=(
                box.divisions - lead_run.box.divisions
                if lead_run and box.in_body
                else 0
            ),
            page_names_its_parts=has_semantic_markup,
        )
        for text, words, link_density, box in runs
    ]


def _parse(page: str) -> tuple[list[_Box], list[_TextRun]]:
    boxes, runs, text_buffer, link_buffer = [_Box("")], [], [], []
    stack = [_OpenElement("", boxes[0], False, False)]
    open_tags = Counter()

    def flush_run() -> None:
        if words := "".join(text_buffer).split():
            link_density = min(len(" ".join(link_buffer).split()) / len(words), 1.0)
            runs.append(
                _TextRun(" ".join(words), len(words), link_density, stack[-1].box)
            )
        text_buffer.clear()
        link_buffer.clear()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            if stack[-1].tag in _BLOCK_TAGS:
                flush_run()
            popped_tag = stack.pop().tag
            open_tags[popped_tag] -= 1
            if popped_tag == tag:
                break

    parts = (
        _MARKUP_PATTERN.split(page.lstrip("\ufeff")) + [None] * _MARKUP_PATTERN.groups
    )
    after_break = False
    for text, _, is_end_tag, tag, attributes in zip(
        *[iter(parts)] * (_MARKUP_PATTERN.groups + 1)
    ):
        if text and not stack[-1].is_mute:
            text_buffer.append(_unescape_html(text))
            link_buffer += text_buffer[-1:] * stack[-1].is_link
            after_break = after_break and text.isspace()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text_buffer.append(" ")
            if after_break:
                flush_run()
            after_break = True
        elif is_end_tag:
            close_tag(tag)
        else:
            if tag in _BLOCK_TAGS:
                flush_run()
                while stack[-1].box.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                    close_tag(stack[-1].box.tag)
            if tag not in _VOID_TAGS and not (
                tag in _NON_TEXT_TAGS and attributes.endswith("/")
            ):
                (_, box, is_link, is_parent_hidden), (is_hidden, *hints) = stack[
                    -1
                ], _extract_hints(tag, attributes)
                if tag in _BLOCK_TAGS:
                    boxes.append(box := _Box(tag, box, len(boxes), *hints))
                stack.append(
                    _OpenElement(
                        tag, box, is_link or tag == "a", is_parent_hidden or is_hidden
                    )
                )
                open_tags[tag] += 1
    flush_run()
    return boxes, runs


def _extract_hints(tag: str, attributes: str) -> tuple[bool, str, bool, bool]:
    """Return ``(is_hidden, classes, is_boilerplate, is_header)`` for an element."""
    if tag in ("html", "body") or not attributes and tag not in _HINT_TAGS:
        return False, "", False, False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    tokens = {
        tag,
        *map(
            str.lower, _NAME_TOKEN_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", names))
        ),
    }
    style = values.get("style", "").lower().replace(" ", "")
    is_hidden = tag in _NON_TEXT_TAGS or "hidden" in values or "display:none" in style
    is_boilerplate = tag == "form" or any(map(_BOILERPLATE_PATTERN.fullmatch, tokens))
    return (
        is_hidden,
        values.get("class", ""),
        is_boilerplate,
        bool(tokens & {"header", "head", "hdr"}),
    )


def _propagate_features(boxes: list[_Box], runs: list[_TextRun]) -> None:
    """Aggregate totals bottom-up, then propagate markup hints top-down."""
    for run in runs:
        run.box.blocks += 1
        run.box.words += run.plain_words
    for box in reversed(boxes[1:]):
        box.parent.blocks += box.blocks
        box.parent.words += box.words
        box.parent.has_title |= box.has_title or box.tag == "h1"
        box.parent.has_main |= box.has_main or box.tag == "main"

    root = boxes[0].group = boxes[0]
    for box in boxes[1:]:
        # A form or sidebar-named element can wrap the whole page, and is then not boilerplate.
        has_most_words = box.words > root.words / 2
        is_wrapper = (
            box.has_main
            or box.has_title
            and has_most_words
            or box.blocks == root.blocks > 2
        )
        is_boilerplate = box.is_furniture and (
            box.tag in _BOILERPLATE_TAGS or not is_wrapper
        )
        box.is_furniture = box.parent.is_furniture or is_boilerplate
        box.is_header = box.parent.is_header or box.is_header and not is_wrapper
        box.divisions = box.parent.divisions + (box.tag == "div")
        box.group = (
            box
            if box.blocks > 1 and box.tag not in _GROUPING_TAGS
            else box.parent.group
        )


def _assign_containers(boxes: list[_Box]) -> None:
    """Set each box's container to its enclosing article, or else the nearest multi-block element."""
    boxes[0].container = boxes[0]
    for box in boxes[1:]:
        is_article = box.tag == "article" or box.opens_with_title
        box.article = box.parent.article or (box if is_article else None)
        is_grouping = box.tag in _GROUPING_TAGS or box.is_header
        is_container = box.blocks > 1 and not is_grouping or box.tag == "main"
        box.container = box.article or (box if is_container else box.parent.container)


def _extract_page_title(page: str) -> str:
    match = _PAGE_TITLE_PATTERN.search(page)
    return " ".join(_unescape_html(match[1]).split()) if match else ""


def _unescape_html(text: str) -> str:
    return html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))


def _find_title_index(runs: list[_TextRun], page_title: str) -> int | None:
    """Return the article title's index: a heading matching the page title, or else the last h1."""

    def score_title(idx: int) -> tuple[int, bool]:
        text = runs[idx].text
        matches_page_title = 3 * len(text) >= len(page_title) and text in page_title
        return len(text) * matches_page_title, runs[idx].box.tag == "h1"

    candidates = [
        idx
        for idx, (run, next_run) in enumerate(itertools.pairwise(runs))
        if run.box.tag in _HEADING_TAGS
        and next_run.link_density < 1
        and any(score_title(idx))
    ]
    return max(reversed(candidates), key=score_title, default=None)


def _find_body(boxes: list[_Box], runs: list[_TextRun], title_idx: int | None) -> _Box:
    """Return the container most likely to hold the article, scored by non-link word count.

    An element that starts with the title is treated as an article, unless it spans the whole page.
    """
    _assign_containers(boxes)
    if title_idx is not None:
        title_container = runs[title_idx].box.container
        is_first = (
            title_idx == 0 or runs[title_idx - 1].box.number < title_container.number
        )
        title_container.opens_with_title = (
            is_first and title_container.blocks < boxes[0].blocks
        )
        _assign_containers(boxes)

    scores = Counter()
    for run in runs:
        scores[run.box.container] += run.plain_words
    boosted = [container for container in scores if container.tag in _LANDMARK_TAGS]
    if title_idx is not None:
        boosted += [runs[title_idx + 1].box.container] * 2
    for container in boosted:
        scores[container] = _BONUS_FACTOR * scores[container] + _BONUS_WORDS
    return max(scores, key=scores.get, default=boxes[0])


def _mark_body(boxes: list[_Box], body: _Box, title: _Box | None) -> None:
    """Set ``in_body`` on the title, body, matching siblings and descendants, except boilerplate."""
    is_section = bool(body.classes) or body.tag == "section"
    for box in boxes:
        is_matching_sibling = (box.parent, box.tag, box.classes) == (
            body.parent,
            body.tag,
            body.classes,
        )
        parent_in_body = box.parent is not None and box.parent.in_body
        is_candidate = (
            box in (body, title) or is_section and is_matching_sibling or parent_in_body
        )
        box.in_body = is_candidate and not box.is_furniture


def _find_posts(runs: list[_TextRun]) -> set[_Box]:
    first_runs = {run.box.group: run for run in reversed(runs)}
    candidates = [
        group
        for group, run in first_runs.items()
        if group.blocks <= _POST_BLOCKS
        if run.words <= _SIGNATURE_WORDS and run.box.tag not in _HEADING_TAGS
    ]
    counts_by_parent = Counter(group.parent for group in candidates)
    return {group for group in candidates if counts_by_parent[group.parent] > 1}
