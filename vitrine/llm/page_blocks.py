"""Web pages as a sequence of text blocks, each with the elements it stands in."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that begin and end a line of text of their own.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td textarea tfoot th thead tr ul".split()
)
_NEVER_OPEN = frozenset(["hr"])
# A new one of these ends an open one of the same list, and everything inside it.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_HOLDS = frozenset("ul ol dl table select body".split())

# Elements that hold no readable text if they are closed.
_UNREAD = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in ("template", "noscript", "svg", "object")}

# Comments and plain-text elements as a whole, to the end of the page when they aren't closed;
# otherwise one tag. As in browsers, a quote opens a value only after an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")


class Block(NamedTuple):
    path: tuple[tuple[str, ...], ...]  # from the outermost element in: its tag and the words in its class, id and role
    text: str
    linked: int  # characters inside links


def _element(tag: str, attributes: str) -> tuple[str, ...]:
    if not attributes or attributes.isspace():
        return (tag,)
    return (tag, *(part for names in _NAMES.findall(attributes) for part in _PART.findall(names.lower())))


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space collapsed.

    Tags may be missing: a paragraph ends where another block begins, and an end tag also
    closes what is open inside its element.
    """
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, ...]] = []
    pieces: list[str] = []
    linked, in_link, at, look = 0, False, 0, 0
    last_end, unclosed = html.rfind(">"), set()

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            blocks.append(Block(tuple(stack), text, linked))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            raw = unescape(raw) if "&" in raw else raw
            pieces.append(raw)
            linked += len(raw) * in_link

    def close(tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in tags:
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    # Every search goes on from where the last one ended or is never repeated, so broken
    # pages take no longer than others.
    while (start := html.find("<", look)) >= 0:
        if start > last_end and not html.startswith("<!--", start):
            break
        if not (m := _MARKUP.match(html, start)):
            look = start + 1
            continue
        add(html[at:start])
        at = look = m.end()
        if not (tag := m[3]):
            continue
        tag = tag.lower()
        if tag in _UNREAD and not m[2] and not m[4].endswith("/") and tag not in unclosed:
            if end := _UNREAD[tag].search(html, at):
                at = look = end.end()
            else:
                unclosed.add(tag)
            continue
        if tag in BLOCK_TAGS:
            end_block()
            in_link = False
            if m[2]:
                close((tag,))
                continue
            if stack and stack[-1][0] == "p":
                stack.pop()
            if tag in _ENDS:
                close(_ENDS[tag], _HOLDS)
            if tag not in _NEVER_OPEN:
                stack.append(_element(tag, m[4]))
        elif tag == "a":
            in_link = not m[2]
        elif tag == "br":
            pieces.append(" ")
    add(html[at:])
    end_block()
    return blocks
