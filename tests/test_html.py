"""Titles and structured-data blocks agree with a standard-library HTML parser."""

from html.parser import HTMLParser

from sitepulse.functions import html as H
from sitepulse.sources.tables import read_table
from tests.conftest import sf_dir


class _Reader(HTMLParser):
    """Expected reading: first <title> inside <head>; bodies of all <script> elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.in_head = self.in_title = self.in_script = False
        self.title, self.scripts, self._buf = None, [], []
        self.title_done = False

    def handle_starttag(self, tag, attrs):
        if tag == "head":
            self.in_head = True
        elif tag == "body":
            self.in_head = False
        elif tag == "title" and self.in_head and not self.title_done and not self.in_script:
            self.in_title, self._buf = True, []
        elif tag == "script":
            self.in_script, self._sbuf = True, []

    def handle_endtag(self, tag):
        if tag == "head":
            self.in_head = False
        elif tag == "title" and self.in_title:
            self.in_title, self.title_done, self.title = False, True, "".join(self._buf)
        elif tag == "script" and self.in_script:
            self.in_script = False
            self.scripts.append("".join(self._sbuf))

    def handle_data(self, data):
        if self.in_script:
            self._sbuf.append(data)
        elif self.in_title:
            self._buf.append(data)


def _read(doc):
    r = _Reader()
    r.feed(doc)
    r.close()
    return r


# Made-up documents for the test, with the awkward cases the extractor must handle.
DOCS = [
    "<html><head><title>Plain - Acme</title></head><body></body></html>",
    "<html><HEAD><TITLE>Upper &amp; Case</TITLE></HEAD></html>",
    "<html><head><!-- <title>Hidden</title> --><title>Shown</title></head></html>",
    "<html><head><script>var t='<title>In script</title>';</script><title>Real</title></head></html>",
    "<html><head><meta charset='utf-8'></head><body><title>Body title</title></body></html>",
    "<html><head><title>&amp;lt; stays &lt; and caf&#233; &#x1F600; it&#39;s &quot;q&quot;</title></head></html>",
    "<html><head><title>  spaced\n  title </title></head></html>",
    "<html><head><title></title></head></html>",
    "<html><body>no head at all</body></html>",
]


def test_head_title_on_made_up_documents(spark):
    df = spark.createDataFrame([(d,) for d in DOCS], "html string")
    got = [r[0] for r in df.select(H.head_title("html")).collect()]
    want = [_read(d).title for d in DOCS]
    assert got == want


def test_titles_and_blocks_on_stored_pages(spark):
    rows = (read_table(spark, sf_dir("odd"), "page_html")
            .select("html", H.head_title("html").alias("t"), H.jsonld_block("html").alias("b"),
                    H.jsonld_block_count("html").alias("n"))
            .collect())
    for r in rows:
        if r.html is None:
            assert r.t is None and r.b is None and r.n == 0
            continue
        ref = _read(r.html)
        kept = [s for s in ref.scripts if "schema" in s and "org" in s]
        assert r.t == ref.title
        assert r.n == len(kept)
        assert r.b == (kept[1] if len(kept) > 1 else None)


def test_keywords_program_and_type(spark):
    blocks = [
        '{"@context":"https://schema.org","articleSection":"Energy","keywords":["Article","Grid"]}',
        '{"@context":"https://schema.org","articleSection":"Buildings","keywords":["Report"]}',
        '{"@context":"https://schema.org","articleSection":["Energy"],"keywords":["Report","Article"]}',
        '{"@context":"https://schema.org","keywords":["Video"]}',
        '{"@context":"https://schema.org","@type":"Article"}',
        None,
    ]
    df = spark.createDataFrame([(b,) for b in blocks], "block string")
    out = df.select(H.article_section("block").alias("p"), H.keywords_text("block").alias("m")).select(
        "p", "m", H.page_type_of("m").alias("t"), H.icon_of("m").alias("i")).collect()
    assert [tuple(r) for r in out] == [
        ("Energy", '"Article","Grid"', "Article", 4),
        ("Buildings", '"Report"', "Report", 1),
        (None, '"Report","Article"', "Article", 4),
        (None, '"Video"', "", 5),
        (None, blocks[4], "Article", 4),
        (None, None, "", 5),
    ]
