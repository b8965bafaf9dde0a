"""Tests for regex-based HTML parsing, using Python's HTMLParser as the reference."""

from html.parser import HTMLParser

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, transform

from scentboard.functions import markup
from tests.support.comparison import assert_column_results, evaluate

TEXTS = st.lists(
    st.sampled_from(
        ["a", "Ö", " ", "\n", "& ", "< ", ">", "'", '"', "=", *markup.ENTITIES, "lt;"]
    ),
    max_size=4,
).map("".join)
ATTRIBUTES = st.lists(
    st.sampled_from(
        [
            ' href="?a=1&amp;b"',
            " HREF = 'it\"s>'",
            "\nhref=/bare",
            ' href=""',
            ' data-href="no"',
            " title=\" href='no'\"",
            " alt=it's",
            " hidden",
            ' data-x="<a href=no><!--"',
        ]
    ),
    max_size=3,
).map("".join)
HIDDEN_MARKUP = st.sampled_from(
    [
        '<!-- <a href="c">c</a> <script> -->',
        '<script type="x">"<a href=s>s</a> <!--"</script>',
        "<STYLE>a > b {}</STYLE>",
    ]
)
INLINE_MARKUP = st.lists(
    TEXTS
    | HIDDEN_MARKUP
    | st.just("<br/>")
    | st.builds("<abbr{}>{}</abbr>".format, ATTRIBUTES, TEXTS),
    max_size=4,
).map("".join)
ANCHORS = st.builds(
    "<{0}{1}>{2}</{0}>".format, st.sampled_from("aA"), ATTRIBUTES, INLINE_MARKUP
)
DOCUMENTS = st.lists(ANCHORS | INLINE_MARKUP, min_size=1, max_size=4).map("".join)


class AnchorParser(HTMLParser):
    """Extract the href and text of each anchor in a document."""

    def __init__(self, document):
        super().__init__()
        self.found, self.open_tags = [], []
        self.feed(document)

    def handle_starttag(self, tag, attrs):
        self.open_tags.append(tag)
        if tag == "a":
            self.found.append([dict(reversed(attrs)).get("href"), ""])

    def handle_endtag(self, tag):
        self.open_tags.pop()

    def handle_data(self, data):
        if "a" in self.open_tags and self.open_tags[-1] not in ("script", "style"):
            self.found[-1][1] += data


def anchors_of(html):
    return transform(
        markup.find_elements(html, "a"),
        lambda anchor: array(
            markup.get_attribute(anchor, "href"), markup.text_of(anchor)
        ),
    )


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(DOCUMENTS, min_size=25, max_size=25))
def test_elements_attributes_and_text_match_html_parser(spark, documents):
    assert_column_results(
        spark,
        anchors_of,
        {document: AnchorParser(document).found for document in documents},
    )


def test_spaced_text_trims_nodes_and_preserves_inner_whitespace(spark):
    link = "<a> 2025-01-15 <b>Ort</b>\n<i>&nbsp;TEM  &amp; x</i> </a>"
    assert_column_results(
        spark, markup.spaced_text_of, {link: "2025-01-15 Ort TEM  & x", "<a></a>": ""}
    )


def test_sole_text_requires_single_text_node(spark):
    expected = {
        "<p>a &lt; b < c</p>": "a < b < c",
        "<p class='x'><b><i>deep</i></b></p>": "deep",
        "<p><b>label</b> name</p>": None,
        "<p> <b>name</b></p>": None,
        "<p><br>name</p>": None,
        "<p>name<br></p>": None,
        "<p></p>": None,
    }
    assert_column_results(
        spark,
        lambda html: markup.sole_text_of(markup.find_elements(html, "p")[0]),
        expected,
    )


def test_very_long_elements_are_not_truncated(spark):
    repeats = 200_000
    document = f"<!--{'-' * repeats}--><a {'x=1 ' * repeats}href='end'>{'<b>y</b>' * repeats}</a>"
    assert evaluate(spark, anchors_of, [document]) == [[["end", "y" * repeats]]]


def test_find_elements_in_first_returns_items_from_first_list_only(spark):
    expected = {
        "<li>0</li><UL><li>1</li><!-- </ul> --><Li a='</ul>'>2</li></ul><ul><li>3</li></ul>": [
            "<li>1",
            "<Li a='</ul>'>2",
        ],
        "<script><ul><li>0</li></ul></script><ul></ul><li>1</li>": [],
        "<ul><link><li>cut": ["<li>cut"],
        "<li>0</li>": None,
        None: None,
    }
    assert_column_results(
        spark, lambda html: markup.find_elements_in_first(html, "ul", "li"), expected
    )


def test_find_elements_stops_at_first_until_text_match(spark):
    expected = {
        "<p>a</p><!-- <p>end</p> --><P id=1>end</P><p>b</p>": ["<p>a", "<P id=1>end"],
        "<p>END</p><p>end<br></p><p>ends</p>": ["<p>END", "<p>end<br>", "<p>ends"],
    }
    assert_column_results(
        spark, lambda html: markup.find_elements(html, "p", until_text="end"), expected
    )
