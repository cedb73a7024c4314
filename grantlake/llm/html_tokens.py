"""Tokenize HTML into tags and text runs, each annotated with its context in the page."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML phrasing elements, which do not end a text block, and void elements, which have no end tag.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav noscript object select svg template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe topbar widget".split()
)
MAIN_TAGS = frozenset(["article", "main"])

# Keywords on these tags are ignored because they describe the whole page or a heading's subject.
NON_BOILERPLATE_TAGS = frozenset("html body main h1 h2 h3 h4 h5 h6".split())

# Used to estimate word counts in writing systems without spaces.
CHARS_PER_WORD = 12

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Token:
    """Either a ``tag`` such as "p" or "/p", or a ``text`` run with its word count in ``words``.

    ``block`` is the nearest enclosing non-inline element. ``furniture`` flags tokens inside a
    boilerplate element, and ``main`` flags tokens of the element marked up as the article.
    """

    tag: str = ""
    text: str = ""
    words: int = 0
    block: str = "body"
    link: bool = False
    main: bool = False
    furniture: bool = False


class Element(NamedTuple):
    """An open element, with the index of the first token inside it."""

    name: str
    block: str
    start: int
    is_suspect: bool


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML and skipping comments, scripts and styles."""
    tokens: list[Token] = []
    stack = [Element("", "body", 0, False)]
    open_counts: Counter[str] = Counter()
    boilerplate_candidates: list[range] = []
    article_spans: list[range] = []

    def close_element(name: str) -> None:
        while open_counts[name]:
            element = stack.pop()
            open_counts[element.name] -= 1
            if element.is_suspect:
                boilerplate_candidates.append(range(element.start, len(tokens)))
            if element.name in MAIN_TAGS:
                article_spans.append(range(element.start - 1, len(tokens)))
            if element.name == name:
                return

    for name, is_end, content in _scan_markup(html):
        block = stack[-1].block
        if not name:
            word_count = len(content.split())
            word_count = word_count and max(
                word_count, len(content.strip()) // CHARS_PER_WORD
            )
            tokens.append(Token("", content, word_count, block, open_counts["a"] > 0))
            continue
        if is_end or name == "a":
            close_element(name)
        elif name not in INLINE_TAGS and (block == "p" or block == name == "li"):
            close_element(block)
        tokens.append(Token("/" * is_end + name))
        if not (is_end or name in VOID_TAGS or name == "svg" and content.endswith("/")):
            block = stack[-1].block if name in INLINE_TAGS else name
            stack.append(
                Element(name, block, len(tokens), _is_boilerplate(name, content))
            )
            open_counts[name] += 1
    while len(stack) > 1:
        close_element(stack[-1].name)
    _mark_boilerplate(tokens, boilerplate_candidates)
    _mark_main_content(tokens, article_spans)
    return tokens


def blocks(tokens: list[Token]) -> Iterator[tuple[range, str]]:
    """Yield each block's token span and text, with boilerplate removed and whitespace collapsed."""
    start, parts = 0, []
    for i, token in enumerate([*tokens, Token("/body")]):
        if token.tag and token.tag.lstrip("/") not in INLINE_TAGS:
            if text := " ".join("".join(parts).split()):
                yield range(start, i), text
            start, parts = i + 1, []
        elif not token.furniture:
            parts.append(" " if token.tag == "br" else token.text)


def _scan_markup(html: str) -> Iterator[tuple[str, bool, str]]:
    """Yield ``(name, is_end, attributes)`` for tags and ``("", False, decoded_text)`` for text."""
    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            yield "", False, _decode_entities(html[position : markup.start()])
        if markup["name"]:
            yield markup["name"].lower(), bool(markup["slash"]), markup["attributes"]
        position = markup.end()
    if position < len(html):
        yield "", False, _decode_entities(html[position:])


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating very long numeric ones that would make ``int`` raise."""
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _is_boilerplate(name: str, attributes: str) -> bool:
    if name in BOILERPLATE_TAGS or name in NON_BOILERPLATE_TAGS or not attributes:
        return name in BOILERPLATE_TAGS
    attr_values = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(attr_values.get(key, "") for key in ("class", "id", "role"))
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE.search(
        attr_values.get("style", "")
    )
    return bool(
        is_hidden
        or BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_WORD.findall(identifiers))
        )
    )


def _mark_boilerplate(tokens: list[Token], candidate_spans: list[range]) -> None:
    """Flag candidate spans as boilerplate, except for content wrappers.

    A wrapper contains the headline, paragraphs and most of the page's words.
    """
    count_words = _make_range_sum(token.words for token in tokens)
    count_headlines = _make_range_sum(token.tag in ("h1", "main") for token in tokens)
    count_paragraphs = _make_range_sum(token.tag == "p" for token in tokens)
    total_words = count_words(range(len(tokens)))
    marked_end = 0
    for span in sorted(candidate_spans, key=lambda span: span.start):
        is_wrapper = (
            count_headlines(span)
            and count_paragraphs(span)
            and 2 * count_words(span) > total_words
        )
        if span.start >= marked_end and not is_wrapper:
            marked_end = span.stop
            for i in span:
                tokens[i].furniture = True


def _mark_main_content(tokens: list[Token], article_spans: list[range]) -> None:
    """Flag the best article or main element, skipping teasers with too few of the page's words."""
    count_words = _make_range_sum(
        token.words * (not token.furniture) for token in tokens
    )
    count_headlines = _make_range_sum(token.tag == "h1" for token in tokens)
    total_words = max(count_words(range(len(tokens))), 1)

    def rank_key(span: range) -> tuple:
        return (
            count_headlines(span) > 0,
            tokens[span.start].tag == "article",
            count_words(span),
        )

    candidate_spans = (
        span
        for span in article_spans
        if count_words(span) >= total_words / (10 if count_headlines(span) else 3)
    )
    for i in max(candidate_spans, key=rank_key, default=()):
        tokens[i].main = True


def _make_range_sum(values: Iterable[int]) -> Callable[[range], int]:
    prefix_sums = [0, *accumulate(values)]
    return lambda span: prefix_sums[span.stop] - prefix_sums[span.start]
