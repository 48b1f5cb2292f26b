"""Test that inferred wrappers match their pages and separate articles from boilerplate. All pages are synthetic."""

import html
import random
import re
import time
from functools import reduce

import pytest

from newslens.llm import extraction, queries
from newslens.llm.article import find_article_blocks
from newslens.llm.html_tokens import END, TEXT, read_page
from newslens.llm.wrappers import GROUP, Pattern, generalise, infer_page_pattern
from tests.llm.corpus import generate_text, read_table_rows, add_conflicting_columns
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

PAGES_SCHEMA = queries.SCHEMAS["pages"]


def induce_wrapper(pages: list[str]) -> Pattern:
    return Pattern.from_json(
        reduce(
            generalise, [infer_page_pattern(read_page(page)) for page in pages]
        ).to_json()
    )


def extract_article_blocks(pages: list[str]) -> list[list[str]]:
    wrapper = induce_wrapper(pages)
    parsed_pages = [read_page(page) for page in pages]
    return [
        [
            page.blocks[n]
            for n in find_article_blocks(generalise(wrapper, infer_page_pattern(page)))
        ]
        for page in parsed_pages
    ]


def find_match_ends(pattern: Pattern, tokens: list[str], starts: set[int]) -> set[int]:
    """Return the possible end positions in ``tokens`` of a match from any of ``starts``, using naive matching."""

    def match_once(positions: set[int]) -> set[int]:
        for step in {GROUP: pattern.parts, TEXT: [TEXT]}.get(
            pattern.label, [pattern.label, *pattern.parts, END]
        ):
            if isinstance(step, str):
                positions = {
                    pos + 1 for pos in positions if tokens[pos : pos + 1] == [step]
                }
            else:
                positions = positions and find_match_ends(step, tokens, positions)
        return positions

    ends = match_once(starts)
    while pattern.repeated and (new_ends := match_once(ends) - ends):
        ends |= new_ends
    return ends | starts if pattern.optional else ends


def test_mismatches_become_optional_and_repeated_parts():
    item = "<div class=item><h3>a</h3></div>"
    pages = [
        f"<h1>x</h1>{item}<div>y</div>",
        f"<h1>z</h1><div class=tip>t</div>{item * 3}<div>y</div>",
    ]
    expected = "<html><h1>#text</>(<div.tip>#text</>)?(<div.item><h3>#text</></>)+<div>#text</></>"
    assert (
        induce_wrapper(pages).expression()
        == induce_wrapper(pages[::-1]).expression()
        == expected
    )


@pytest.mark.parametrize("seed", range(60))
def test_wrapper_matches_all_source_pages_and_maps_each_block_to_one_slot(seed):
    rng = random.Random(seed)
    fragments = [
        "<div>",
        "<div>",
        "</div>",
        "</div>",
        "<div class=a>",
        "<p>",
        "</p>",
        "<h2>",
        "<ul><li>",
        "</ul>",
        "x",
        "y",
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(8)]
    wrapper = induce_wrapper(pages)

    def collect_blocks(pattern: Pattern) -> list[int]:
        return [
            *pattern.blocks,
            *[block for part in pattern.parts for block in collect_blocks(part)],
        ]

    for page in map(read_page, pages):
        tokens = ["html", *page.tokens, END]
        assert len(tokens) in find_match_ends(wrapper, tokens, {0})
        assert sorted(
            collect_blocks(generalise(wrapper, infer_page_pattern(page)))
        ) == list(range(len(page.blocks)))


def test_read_page_strips_markup_and_decodes_entities():
    page = (
        "<title>t</title><script>a='<p>'</script><!-- <p>c --><P title='a>b'> A&amp;B&nbsp;\n <b>bo</b>ld<br>line"
        " &#233;<p>1 < 2 <button>Share</button><span class=ad>Buy <span>it</span> now</span>ok<br> <br>next<style>p{}"
    )
    assert read_page(page).blocks == ["A&B bold line é", "1 < 2 ok", "next"]


def test_read_page_preserves_highlighted_comments_in_code_blocks():
    assert read_page(
        "<pre>x = 1 <span class=comment># one</span><button>Copy</button></pre>"
    ).blocks == ["x = 1 # one"]


LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1>{menu}</header><div class=cookie-notice>{fixed}</div><main><article><header>"
        "<h1>{title}</h1></header>{first}<div class=ad>{rotating}</div>{rest}<footer>{menu}</footer></article>"
        "<section id=comments><article>{other}</article></section></main><aside>{other}</aside>"
        "<form><p>{fixed}</p></form>"
    ),
    "named": (
        "<div class='page has-sidebar'><div id=mainNav>{menu}</div><div class=post><h1>{title}</h1>{first}{rest}</div>"
        "<div class=sidebar>{other}</div><div class=comment-list>{other}{other}</div></div>"
        "<div class=footer>{fixed}</div>"
    ),
    "meaningless names": (
        "<div class=x1>{menu}</div>{notice}<div class=k><h1>{title}</h1><div class=q>{first}"
        "<div class=z>{rotating}</div>{rest}</div><div class=r><h3>More</h3>{menu}</div></div>"
        "<div class=w>{other}</div><div class=y>{fixed}</div>"
    ),
    "bare": "<div>{menu}</div>{notice}<div><h1>{title}</h1>{first}{rest}</div><div>{other}</div><div><p>{fixed}</div>",
    "table": (
        "<form><table><tr><td>{fixed}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{rotating}"
        "<tr><td>{fixed}</table>"
    ),
    "headline apart": "<div>{menu}</div><h1>{title}</h1><div class=a>{first}{rest}</div><div class=b>{fixed}</div>",
    "unnamed comments": "<div class=a><h1>{title}</h1>{first}{rest}<div class=b><h3>Talk</h3>{comments}</div></div>",
    "unnamed comments apart": "<h1>{title}</h1><div class=a>{first}{rest}</div>{comments}<div class=b>{other}</div>",
    "flat": "<p class=top>{fixed}</p>{menu}<h1>{title}</h1>{first}{rest}<p class=bottom>{rotating}</p>",
    "notice among the paragraphs": "<nav>{menu}</nav><div><h1>{title}</h1>{first}<p>{fixed}</p>{rest}</div>",
    "modifier class": "<div>{menu}</div><h1>{title}</h1><div class='entry has-ads'>{first}{rest}</div>",
    "topic classes": (
        "<article class='post category-social tag-advertising comments-open'><h2>{title}</h2>{first}{rest}</article>"
        "<aside>{other}</aside>"
    ),
    "layout class": (
        "<div class=content-sidebar-wrap><div><h2>{title}</h2>{first}{rest}</div><div class=sidebar>{other}</div></div>"
    ),
    "form around the page": "<form><div>{menu}</div><div><h2>{title}</h2>{first}{rest}</div><div>{fixed}</div></form>",
    "lesser headline in a header": "<article><header><h2>{title}</h2></header>{first}{rest}</article>",
    "lesser headline apart": "<div>{menu}</div><div><h2>{title}</h2><div class=a>{first}{rest}</div></div>",
    "heading named header": "<nav>{menu}</nav><div><h2 class=section-header>{title}</h2>{first}{rest}</div>",
    "comments in the article": "<article><h1>{title}</h1>{first}{rest}<section><h3>Talk</h3>{comments}</article>",
    "comments as articles": (
        "<article><h1>{title}</h1>{first}{rest}<section><article>{other}</article><article>{other}</article></section>"
    ),
    "names in German": "<div><h1>{title}</h1>{first}<div class=werbung>{other}</div>{rest}<div id=kommentare>{other}",
    "joined names": "<div><h1>{title}</h1>{first}<div class=adslot>{other}</div>{rest}<ol class=commentlist>{other}",
    "accessibility marks": (
        "<div><h1>{title}</h1>{first}<div aria-label=Advertisement>{other}</div>{rest}<div aria-hidden=true>{other}"
    ),
    "body split by an advert": (
        "<div><div class=a><h1>{title}</h1>{first}</div><div class=ad>{rotating}</div><div class=b>{rest}</div></div>"
    ),
    "sections": "<main><h1>{title}</h1><section>{first}</section><section>{rest}</section></main><div>{fixed}</div>",
    "lead in a box": "<div><h1>{title}</h1><div class=a>{first}</div><div class=b>{rest}</div></div><div>{fixed}</div>",
    "lead beside the headline": "<div>{menu}</div><main><h1>{title}</h1>{first}<div class=b>{rest}</div></main>",
}


def generate_page(layout: str, seed: int) -> tuple[str, list[str]]:
    rng = random.Random(seed)
    title, *paragraphs = [
        generate_text(100 * seed + i, 40 if i else 6) for i in range(rng.randint(4, 8))
    ]
    extras = [("<h2>{}</h2>", f"Part {seed}"), ("<ul><li>{}</ul>", f"Item {seed}")][
        : seed % 3
    ]
    page = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>"
        + "".join(template.format(text) for template, text in extras),
        rest="".join(
            f"<p><a href=/x>{text[:5]}</a>{text[5:]}" for text in paragraphs[1:]
        ),
        menu="<ul>"
        + "".join(
            f"<li><a href=/{n}>{generate_text(seed + n, 2)}</a>"
            for n in range(rng.randint(3, 7))
        )
        + "</ul>",
        comments="".join(
            f"<div class=c><b>{n}</b><p>{generate_text(seed * n + 999, 60)}</div>"
            for n in range(1, seed % 6)
        ),
        fixed=generate_text(-1, 15),
        notice=f"<div><p>{generate_text(-2, 15)}</p></div>" * (seed % 2),
        rotating=generate_text(-3 - seed % 2, 12),
        other="".join(
            f"<p>{generate_text(-100 * seed - n - 10, 25)}</p>" for n in range(2)
        ),
    )
    return page, [title, paragraphs[0], *[text for _, text in extras], *paragraphs[1:]]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages, expected = zip(*[generate_page(layout, seed) for seed in range(12)])
    assert extract_article_blocks(pages) == list(expected)


def test_removes_inline_notice_even_if_one_article_is_long():
    pages, articles = map(
        list,
        zip(
            *[generate_page("notice among the paragraphs", seed) for seed in range(13)]
        ),
    )
    extra_paragraphs = [
        generate_text(5000 + n, 20) for n in range(201 - len(articles[-1]))
    ]
    pages[-1] = (
        pages[-1].removesuffix("</div>")
        + "".join(f"<p>{text}" for text in extra_paragraphs)
        + "</div>"
    )
    articles[-1] += extra_paragraphs
    num_mismatches = sum(
        actual != expected
        for actual, expected in zip(extract_article_blocks(pages), articles)
    )
    assert not num_mismatches, f"{num_mismatches} of {len(pages)} pages are wrong"


@pytest.mark.parametrize("unclosed", [60, 2000])
@pytest.mark.parametrize(
    "layout", ["semantic", "meaningless names", "bare", "comments in the article"]
)
def test_extracts_article_nested_in_unclosed_elements(layout, unclosed):
    pages, articles = zip(*[generate_page(layout, seed) for seed in range(12)])
    extracted = extract_article_blocks(["<div>" * unclosed + page for page in pages])
    num_mismatches = sum(
        actual != expected for actual, expected in zip(extracted, articles)
    )
    assert not num_mismatches, f"{num_mismatches} of {len(pages)} pages are wrong"


def test_separates_article_from_menu_in_deeply_nested_markup():
    nested_divs = "<div>" * 200
    title = generate_text(1, 6)
    body = generate_text(2, 40)
    page = f"{nested_divs}<ul><li>{nested_divs}<a href=/>Home</a></ul><article><h1>{title}</h1>{nested_divs}<p>{body}</article>Imprint"
    assert extract_article_blocks([page]) == [[title, body]]


def test_aligns_deeply_nested_pages_that_differ_at_every_level():
    wrapper = induce_wrapper(
        [
            f"<div><p>x</p><{tag}>y</{tag}>" * 500 + "<p>z</p></div>" * 500
            for tag in ("h2", "h3")
        ]
    )
    assert sum(slot.usage.chars for slot in wrapper.slots()) == 3000


def test_duplicate_pages_are_not_treated_as_boilerplate():
    page, expected = generate_page("named", 1)
    assert extract_article_blocks([page] * 9) == [expected] * 9


def test_preserves_paragraphs_shared_by_article_versions():
    versions = [
        [
            f"Update {n}",
            generate_text(n, 90),
            *[generate_text(-seed, 20) for seed in (21, 22, 23)],
        ]
        for n in range(12)
    ]
    assert (
        extract_article_blocks(
            [
                f"<div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</div>"
                for title, *paragraphs in versions
            ]
        )
        == versions
    )


@pytest.mark.parametrize(
    "unit",
    ["<p>x</b>", "<div>x", "<a b='", "<!--", "</i>y", "<script>", "&#" + "9" * 5000],
)
def test_pathological_markup_takes_linear_time(unit):
    start_time = time.process_time()
    extract_article_blocks([unit * (200_000 // len(unit))])
    assert time.process_time() - start_time < 10


def test_handles_edge_cases_and_host_skew_regardless_of_partitioning(
    spark, as_if_large
):
    rows, expected = [], []
    for page_id in range(60):
        layout = list(LAYOUTS)[page_id % 3 if page_id < 36 else 3]
        page, blocks = generate_page(layout, page_id)
        rows.append((page_id, f"https://{layout[:4]}.example/{page_id}", page))
        expected.append((*rows[-1][:2], "\n".join(blocks)))
    long_article = [generate_text(seed, 30) for seed in range(3000)]
    edge_cases = {
        None: "",
        "": "",
        "<nav>only a menu": "",
        "plain &lt;text": "plain <text",
        "<p>".join(long_article): "\n".join(long_article),
    }
    rows += [rows[0], *[(None, None, page) for page in edge_cases], (99, "::", None)]
    expected += [
        expected[0],
        *[(None, None, text) for text in edge_cases.values()],
        (99, "::", ""),
    ]
    pages_df = add_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, rows), "host", "wrapper", "text", "shape"
    )
    assert_rows_equal(extraction.extract_main_text(pages_df), expected)
    assert_rows_equal(
        extraction.infer_wrappers(pages_df.repartition(5)),
        extraction.infer_wrappers(pages_df.coalesce(1)),
    )


def test_extracts_full_text_when_page_pattern_does_not_fit_stored_wrapper(spark):
    digits_to_letters = str.maketrans("0123456789", "qwzxkjvbcf")
    page = "".join(
        f"<div class={str(n).translate(digits_to_letters)}>{n}</div>"
        for n in range(2500)
    )
    [(_, _, text)] = collect_sorted_rows(
        extraction.extract_main_text(
            make_dataframe(spark, PAGES_SCHEMA, [(1, "a.example", page)])
        )
    )
    assert text.split() == [str(n) for n in range(2500)]


def assert_articles_extracted(
    spark, pages: list[str], articles: list[list[str]]
) -> None:
    pages_df = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, "https://a.example/", page) for n, page in enumerate(pages)],
    ).repartition(3)
    texts = dict(
        collect_sorted_rows(
            extraction.extract_main_text(pages_df).select("page_id", "text")
        )
    )
    num_mismatches = sum(
        texts[n] != "\n".join(blocks) for n, blocks in enumerate(articles)
    )
    assert not num_mismatches, f"{num_mismatches} of {len(pages)} pages are wrong"


@pytest.mark.parametrize(
    "adverts, is_template", [(60, True), (100, True), (101, False)]
)
def test_counts_rotating_ads_across_all_pages_of_a_host(spark, adverts, is_template):
    pages, articles = [], []
    for n in range(300):
        title = generate_text(n, 6)
        first = generate_text(1000 + n, 40)
        last = generate_text(2000 + n, 40)
        advert = f"Offer {n % adverts}"
        menus = "<nav>Home</nav>" * (n % 7)
        pages.append(
            f"{menus}<div><h1>{title}</h1><p>{first}</p><div class=z>{advert}</div><p>{last}</p></div>"
        )
        articles.append(
            [title, first, last] if is_template else [title, first, advert, last]
        )
    assert_articles_extracted(spark, pages + pages[:30], articles + articles[:30])
    assert extract_article_blocks(pages) == articles


def test_removes_boilerplate_from_all_layouts_when_host_exceeds_wrapper_size_limit(
    spark,
):
    rows, expected = [], []
    # The first layout exceeds the wrapper size limit on its own; the others exceed it when combined.
    for layout, num_divs in enumerate([2100, *[350] * 7]):
        class_names = [
            f"{layout}a{n}".translate(str.maketrans("0123456789", "qwzxkjvbcf"))
            for n in range(num_divs)
        ]
        menu = "".join(f"<div class={name}>{name}</div>" for name in class_names)
        for n in range(9 * layout, 9 * layout + 9):
            title = generate_text(n, 6)
            first = generate_text(1000 + n, 40)
            last = generate_text(2000 + n, 40)
            tag = f"h{2 + n % 3}"
            page = (
                f"<nav>{menu}</nav><div class={class_names[0]}><header><h1>{title}</h1></header><p>{first}<p>{generate_text(-1, 15)}"
                f"<div class=z>{generate_text(-2, 12)}</div><{tag}>Part {n}</{tag}><p>{last}</div>"
            )
            rows.append((n, "https://a.example/", page))
            expected.append(f"{title}\n{first}\nPart {n}\n{last}")
    for page, blocks in [generate_page("meaningless names", n) for n in range(12)]:
        rows.append((len(rows), "https://b.example/", page))
        expected.append("\n".join(blocks))
    rows += [(len(rows), "https://a.example/", None), (len(rows) + 1, None, "no host")]
    expected += ["", "no host"]
    texts = (
        extraction.extract_main_text(
            make_dataframe(spark, PAGES_SCHEMA, rows).repartition(3)
        )
        .select("page_id", "text")
        .collect()
    )
    num_mismatches = sum(text != expected[n] for n, text in texts)
    assert sorted(n for n, _ in texts) == list(range(len(rows)))
    assert not num_mismatches, f"{num_mismatches} of {len(rows)} pages are wrong"


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        extraction.extract_main_text(make_dataframe(spark, PAGES_SCHEMA, [])), []
    )


def test_sample_page_texts_match_article_elements(spark, tables):
    expected = []
    for page_id, url, page in read_table_rows(
        tables, "pages", "page_id", "url", "html"
    ):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, tables), expected)
