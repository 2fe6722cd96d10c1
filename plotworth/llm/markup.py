"""Tokenize an HTML page into tags and text runs, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

# HTML elements by role: void (no end tag), inline, and boilerplate (never part of an article).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike
    strong sub sup time tt u var wbr""".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form header menu nav object select svg template".split()
)
# Keywords in a class, id or role that indicate boilerplate, and those that indicate the article body.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe
    widget""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = frozenset("content main".split())
# Landmark ranks, in order of increasing confidence that the element contains the main text.
NO_LANDMARK, MAIN, NAMED_ARTICLE, ARTICLE = range(4)

# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_PARAGRAPH_CLOSING_TAGS = frozenset(
    """address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main
    menu nav ol p pre section table ul""".split()
)
_CONTAINER_TAGS = frozenset("div main section td".split())
_KEYWORD_EXEMPT_TAGS = frozenset("html body main h1 h2 h3 h4 h5 h6".split())
_MARKUP = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe) (?=[\s/>]) (?: [^<>]*/> | .*? (?:</\1\s*>|\Z) )
        | (/?) ([a-z][^\s/>]*+) ((?: =\s*"[^"]*+" | =\s*'[^']*+' | [^>=]++ | = )*+) >?
        | [!?/] [^>]*+ >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LANDMARK_TAG = re.compile("<main|<article", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as has-sidebar or tag-social describe an element's content, not its own role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A decimal character reference outside the Unicode range; Python rejects very long integer strings.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{64,};?")


class Token(NamedTuple):
    """A tag, or a text run of `n_words` words.

    `kind` is the tag name in angle brackets; for text, it is the enclosing block's name, or `a` inside a link.
    `style` is the nearest class. `landmark` is the (rank, position) of the highest-ranked enclosing landmark.
    Block-level tags have a single space as their `text`.
    """

    kind: str
    style: str
    landmark: tuple[int, int]
    n_words: int
    text: str

    @property
    def amount(self) -> int:
        """Return 1 for a tag, or the word count for a text run."""
        return 1 if self.kind.startswith("<") else self.n_words


@dataclass(slots=True)
class _Element:
    name: str = ""
    block: str = "body"
    style: str = ""
    landmark: tuple[int, int] = (NO_LANDMARK, 0)
    is_furniture: bool = False


def tokenize_page(page: str | None) -> list[Token]:
    """Tokenize a page, collapsing each boilerplate element, such as a menu or advert, to one tag without text.

    Some pages wrap their content in a form, or never close their menu. A main or article element nested in
    boilerplate is therefore kept if the page has no other landmark and it has over twice as many words as the
    text outside the boilerplate.
    """
    tokens = _tokenize(page or "", False)
    word_counts = count_words_by_landmark(tokens)
    if any(rank != NO_LANDMARK for rank, _ in word_counts) or not _LANDMARK_TAG.search(
        page or ""
    ):
        return tokens
    unwrapped = _tokenize(page, True)
    return (
        unwrapped
        if max(count_words_by_landmark(unwrapped).values(), default=0)
        > 2 * word_counts.total()
        else tokens
    )


def count_words_by_landmark(tokens: Iterable[Token]) -> Counter:
    """Count the non-link words per landmark, omitting landmarks that have none."""
    word_counts = Counter()
    for token in tokens:
        if token.n_words and token.kind != "a":
            word_counts[token.landmark] += token.n_words
    return word_counts


def _tokenize(page: str, unwrap: bool) -> list[Token]:
    tokens, stack, open_counts, position = [], [_Element()], Counter(), 0

    def add_text(end: int) -> None:
        if position < end and not (parent := stack[-1]).is_furniture:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("�", page[position:end]))
            tokens.append(
                Token(
                    parent.block, parent.style, parent.landmark, len(text.split()), text
                )
            )

    def close_element() -> _Element:
        open_counts[stack[-1].name] -= 1
        return stack.pop()

    for match in _MARKUP.finditer(page):
        add_text(match.start())
        position = match.end()
        _, is_end, name, attributes = match.groups()
        if name is None:
            continue
        name, element = name.lower(), stack[-1]
        if is_end:
            while open_counts[name] and (element := close_element()).name != name:
                pass
        else:
            while (open_counts["p"] and name in _PARAGRAPH_CLOSING_TAGS) or stack[
                -1
            ].name in _IMPLIED_END_TAGS.get(name, ()):
                close_element()
            element = _open_element(stack[-1], name, attributes, position, unwrap)
        if not stack[-1].is_furniture and not (is_end and element.is_furniture):
            tokens.append(
                Token(
                    f"<{name}>",
                    element.style,
                    stack[-1].landmark,
                    0,
                    "" if name in INLINE_TAGS else " ",
                )
            )
        if (
            not is_end
            and name not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            stack.append(element)
            open_counts[name] += 1
    add_text(len(page))
    return tokens


def _open_element(
    parent: _Element, name: str, attributes: str, position: int, unwrap: bool
) -> _Element:
    # Inside a code block, classes such as "comment" are only syntax highlighting.
    style, rank, is_boilerplate = _classify_element(
        name, "" if parent.block == "pre" else attributes
    )
    return _Element(
        name,
        (
            parent.block
            if parent.block == "a" or (name in INLINE_TAGS and name != "a")
            else name
        ),
        style or parent.style,
        (rank, position) if rank > parent.landmark[0] else parent.landmark,
        is_boilerplate
        or (parent.is_furniture and not (unwrap and name in ("main", "article"))),
    )


def _classify_element(name: str, attributes: str) -> tuple[str, int, bool]:
    """Return an element's style, its landmark rank, and whether it is boilerplate."""
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", identifiers))
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    # Headings and root elements are exempt: a heading's id repeats its text, and root classes list the page's contents.
    has_boilerplate_word = (
        name not in _KEYWORD_EXEMPT_TAGS and not BOILERPLATE_WORDS.isdisjoint(words)
    )
    rank = NO_LANDMARK
    if name == "article":
        rank = ARTICLE
    elif name in _CONTAINER_TAGS and not ARTICLE_WORDS.isdisjoint(words):
        rank = NAMED_ARTICLE
    elif name == "main" or (
        name in _CONTAINER_TAGS and not MAIN_WORDS.isdisjoint(words)
    ):
        rank = MAIN
    return (
        " ".join(words[:3]),
        rank,
        bool(is_hidden or has_boilerplate_word or name in BOILERPLATE_TAGS),
    )
