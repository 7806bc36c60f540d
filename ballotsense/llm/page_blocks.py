"""HTML pages as sequences of text blocks with their place in the markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

#: An attribute's value may hold ``>`` in quotes, which count only right after the equals sign.
REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+(?:>|\Z)"""
#: Comments, declarations, tags. What is never closed reaches to the page's end, so that every
#: character is passed over once.
MARKUP = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)({REST_OF_TAG})|<[!?/][^>]*+(?:>|\Z)", re.S)
#: Elements whose content is not text of the page, with what ends each.
UNREAD = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)", re.I)
          for name in "script style noscript template svg title iframe object textarea select".split()}
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br img".split())
#: Elements that hold no block. ``head`` is one of them: its end tag may be missing, and the first text ends it.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())

#: Elements of a path, innermost last; of deeper ones the outer are left out.
DEPTH = 512


def text_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, float]]:
    """(path, text, linked) of every block: its open elements, its text and the share of it inside links.

    An element in the path is its tag, followed by its classes, id and role. Character
    references are decoded and white space is single. A block-level element closes an
    open paragraph; end tags without a start are passed over.
    """
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, links, at = 0, 0, 0
    still_open: Counter = Counter()

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        return (tuple(e for _, e in path[-DEPTH:]), text, linked / max(1, sum(map(len, parts)))) if text else None

    while tag := MARKUP.search(page, at):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * (links > 0)
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in UNREAD and not tag[1]:
            if not (name == "svg" and tag[3].endswith("/>")):
                end = UNREAD[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                links = 0 if tag[1] else 1
            continue
        if found := block():
            yield found
        parts, linked, links = [], 0, 0
        if tag[1]:
            while still_open[name]:
                closed = path.pop()[0]
                still_open[closed] -= 1
                if closed == name:
                    break
        elif name not in VOID:
            if path and path[-1][0] == "p" or path and path[-1][0] == name == "li":
                still_open[path.pop()[0]] -= 1
            names = " ".join(filter(None, (x for m in NAMES.findall(tag[3]) for x in m))) if "=" in tag[3] else ""
            path.append((name, f"{name} {names.lower()}" if names else name))
            still_open[name] += 1
    parts.append(page[at:])
    if found := block():
        yield found
