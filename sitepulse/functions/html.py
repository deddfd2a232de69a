"""Reading page metadata out of stored HTML with built-in Spark expressions.

Pages are parsed with non-greedy, case-insensitive patterns rather than a DOM
parser, which keeps the work inside the JVM and vectorised over whole
columns: the title of the document head, the ``<script>`` bodies, and the
schema.org (JSON-LD) block that describes the page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.functions.text import col_of

# A comment or a script, whichever begins first: neither is looked for inside the other.
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?-->|<script\b[^>]*>(.*?)</script\s*>"
_HEAD = r"(?is)<head\b[^>]*>(.*?)(?:</head\s*>|<body\b|$)"
_TITLE = r"(?is)<title\b[^>]*>(.*?)</title\s*>"

# One token per entity, numeric reference, lone ampersand or run of plain text.
_ENTITY_TOKENS = r"(?s)(&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[A-Za-z][A-Za-z0-9]*;|&|[^&]+)"

# Named entities decoded in titles (entity -> text).
NAMED_ENTITIES: tuple[tuple[str, str], ...] = (
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
)


def _code_point_text(code_point: Column) -> Column:
    """The character of a Unicode code point (via its UTF-32 encoding)."""
    hex8 = F.lpad(F.hex(code_point), 8, "0")
    return F.when(code_point.between(1, 0x10FFFF), F.decode(F.unhex(hex8), "UTF-32")).otherwise(
        F.lit("�")
    )


def decode_entities(c: Column | str) -> Column:
    """Decode the five common named entities and numeric references, in one pass.

    The text is split into tokens and each token decoded on its own, so an
    encoded ampersand (``&amp;lt;``) never decodes twice.
    """
    tokens = F.regexp_extract_all(col_of(c), F.lit(_ENTITY_TOKENS), 1)

    def decode_token(tok: Column) -> Column:
        expr = None
        for entity, text in NAMED_ENTITIES:
            expr = (F.when(tok == entity, F.lit(text)) if expr is None
                    else expr.when(tok == entity, F.lit(text)))
        # Leading zeros do not count; a number too long for a code point is none.
        digits = F.regexp_extract(tok, r"^&#0*([0-9]+);$", 1)
        hexdigits = F.regexp_extract(tok, r"^&#[xX]0*([0-9a-fA-F]+);$", 1)
        expr = expr.when(digits != "", _code_point_text(F.substring(digits, 1, 9).cast("long")))
        expr = expr.when(hexdigits != "", _code_point_text(F.conv(F.substring(hexdigits, 1, 8), 16, 10).cast("long")))
        return expr.otherwise(tok)

    return F.when(col_of(c).isNotNull(), F.array_join(F.transform(tokens, decode_token), ""))


def head_title(html: Column | str) -> Column:
    """Text of the first ``<title>`` in the document head, entities decoded.

    Titles inside comments or scripts do not count. NULL when the HTML is NULL
    or its head has no title element.
    """
    visible = F.regexp_replace(col_of(html), _COMMENT_OR_SCRIPT, "")
    head = F.regexp_extract(visible, _HEAD, 1)
    has_head = visible.rlike(r"(?is)<head\b")
    has_title = head.rlike(_TITLE)
    raw = F.regexp_extract(head, _TITLE, 1)
    return F.when(has_head & has_title, decode_entities(raw))


def script_bodies(html: Column | str) -> Column:
    """Bodies of all ``<script>`` elements in document order, as written; each comment between them gives ``''``."""
    return F.regexp_extract_all(col_of(html), F.lit(_COMMENT_OR_SCRIPT), 1)


def schema_org_blocks(html: Column | str) -> Column:
    """Script bodies whose text mentions schema.org (a dot matching any char)."""
    return F.filter(script_bodies(html), lambda s: s.rlike("schema.org"))


def jsonld_block(html: Column | str, index: int = 2) -> Column:
    """The ``index``-th schema.org script body, NULL when there are fewer."""
    return F.try_element_at(schema_org_blocks(html), F.lit(index))


def jsonld_block_count(html: Column | str) -> Column:
    return F.coalesce(F.size(schema_org_blocks(html)), F.lit(0)).cast("int")


def article_section(block: Column | str) -> Column:
    """First string value of ``articleSection``; NULL for an array or none."""
    value = F.regexp_extract(col_of(block), r'articleSection":"([^"]+)"', 1)
    return F.when(value != "", value)


def keywords_text(block: Column | str) -> Column:
    """Raw text of the ``keywords`` array, quotes kept (``"Report","Grid"``).

    Removes everything through the last ``keywords":[`` and then everything
    from the first remaining ``]``. Without a keywords array this leaves the
    block up to its first ``]``.
    """
    tail = F.regexp_replace(col_of(block), r'(?s)^.*keywords":\[', "")
    return F.regexp_replace(tail, r"(?s)\].*$", "")


def page_type_of(metadata: Column | str) -> Column:
    low = F.lower(col_of(metadata))
    return (F.when(F.coalesce(low.contains("article"), F.lit(False)), F.lit("Article"))
            .when(F.coalesce(low.contains("report"), F.lit(False)), F.lit("Report"))
            .otherwise(F.lit("")))


def icon_of(metadata: Column | str) -> Column:
    low = F.lower(col_of(metadata))
    return (F.when(F.coalesce(low.contains("article"), F.lit(False)), F.lit(4))
            .when(F.coalesce(low.contains("report"), F.lit(False)), F.lit(1))
            .otherwise(F.lit(5))).cast("int")
