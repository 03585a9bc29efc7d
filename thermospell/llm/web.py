"""Column functions for parsing URLs and extracting visible text from HTML."""

import html
import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

from thermospell.llm.batches import make_rowwise_arrow_udf, to_utf8_bytes

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"

# HTML elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table td th title tr ul".split()
)
# As in a browser, an unclosed comment or script extends to the end of the page. This also keeps matching linear-time.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?![\w-]).*?(?:</\1\s*>|\Z)|/?([a-z][\w-]*+)[^<>]*+>|[!?][^<>]*+>)",
    re.DOTALL | re.IGNORECASE,
)


def url_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return nullif(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))


def url_section(url: Column | str) -> Column:
    """Return the first directory of the URL path, or an empty string for a page at the site root."""
    return regexp_extract(url, _URL_PATTERN, 2)


def extract_visible_text(page: Column | str) -> Column:
    """Strip a page's markup, leaving one line of text per block element. A null page yields an empty string."""
    return make_rowwise_arrow_udf(_html_to_text, "string")(to_utf8_bytes(page))


def _html_to_text(page: bytes) -> str:
    source = page.decode(errors="replace").replace("\n", " ")
    text = _MARKUP_PATTERN.sub(
        lambda match: "\n" if (match[2] or "").lower() in _BLOCK_TAGS else "", source
    )
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(filter(None, lines))
