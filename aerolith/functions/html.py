"""Extracting classed ``div`` blocks from stored web pages.

A small per-page helper on the standard library's HTML parser, run by
``mapInPandas`` so Spark spreads pages over tasks in Arrow batches. Script
and style contents are raw text to the parser, so markup inside them never
opens a block.
"""

from __future__ import annotations

from html.parser import HTMLParser

_RAW_TEXT = {"script", "style"}


class _BlockParser(HTMLParser):
    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.blocks: list[str] = []
        self.current: list[str] | None = None
        self.raw_depth = 0

    def _close(self) -> None:
        if self.current is not None:
            self.blocks.append("".join(self.current))
            self.current = None

    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT:
            self.raw_depth += 1
        elif tag == "div":
            # Any div start ends an open block (unclosed blocks end here).
            self._close()
            classes = (dict(attrs).get("class") or "").split()
            if self.css_class in classes:
                self.current = []

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT:
            self.raw_depth = max(0, self.raw_depth - 1)
        elif tag in ("div", "body", "html"):
            self._close()

    def handle_data(self, data):
        if self.current is not None and not self.raw_depth:
            self.current.append(data)

    def close(self):
        super().close()
        self._close()


def extract_blocks(html: str, css_class: str) -> list[str]:
    """Text of every ``div`` with ``css_class``, in document order.

    Tags are removed, entities decoded and no-break spaces made plain
    spaces; other white space is kept as is.
    """
    parser = _BlockParser(css_class)
    parser.feed(html or "")
    parser.close()
    return [b.replace("\u00a0", " ") for b in parser.blocks]
