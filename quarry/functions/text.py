"""Text normalisation as Catalyst regular-expression expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at which masked mail text is cut into tokens.
TOKEN_DELIMITERS = " @$/#.-:&*+=[]?!(){},'\">_<;%\n\r"


def _char_class(chars: str) -> str:
    special = set("\\]^-[")
    return "[" + "".join("\\" + c if c in special else c for c in chars).replace("\n", "\\n").replace(
        "\r", "\\r") + "]"


def mask_entities(text: Column) -> Column:
    """Lowercase, drop tags, and replace numbers, links, addresses and dollar signs by fixed words, in order."""
    t = F.lower(F.coalesce(text, F.lit("")))
    t = F.regexp_replace(t, r"<[^<>]+>", " ")
    t = F.regexp_replace(t, r"[0-9]+", "number")
    t = F.regexp_replace(t, r"(http|https)://[^\s]*", "httpaddr")
    t = F.regexp_replace(t, r"[^\s]+@[^\s]+", "emailaddr")
    t = F.regexp_replace(t, r"[$]+", "dollar")
    return t


def split_tokens(masked: Column) -> Column:
    """Pieces between delimiter characters, reduced to ASCII letters and digits, empty pieces dropped."""
    pieces = F.split(masked, _char_class(TOKEN_DELIMITERS), -1)
    cleaned = F.transform(pieces, lambda p: F.regexp_replace(p, r"[^a-zA-Z0-9]", ""))
    return F.filter(cleaned, lambda p: F.length(p) > 0)


def clean_document_text(text: Column) -> Column:
    """Lowercase, keep only letters and white space, collapse white space runs, trim."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"(?U)[^\p{L}\s]", "")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.regexp_replace(t, r"^ | $", "")


def html_to_text(html: Column) -> Column:
    """Drop script/style blocks and comments, replace tags by spaces, decode common entities, squeeze spaces."""
    t = F.regexp_replace(html, r"(?is)<script.*?</script>", "")
    t = F.regexp_replace(t, r"(?is)<style.*?</style>", "")
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"<[^>]*>", " ")
    for entity, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
                       ("&amp;", "&")]:
        t = F.replace(t, F.lit(entity), F.lit(ch))
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.regexp_replace(t, r"^ | $", "")
