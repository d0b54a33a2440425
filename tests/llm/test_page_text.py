"""Articles of pages whose markup hides them: wrappers, headers inside, broken tags."""

import time

import pytest

from sentimill.llm.page_text import extract_main_text, main_blocks, parse_page

BODY = "<p>" + "Running text of the article goes on. " * 8 + "</p>"
TEXT = BODY[3:-4].strip()


@pytest.mark.parametrize("page, expected", [
    ("<header><h1>Site</h1></header><article><header class='entry-header'><h1>Head</h1></header>{}</article><footer>End</footer>", ["Head", TEXT]),
    ("<form id='aspnet'><nav>Menu</nav><div><h1>Head</h1>{}</div><div class='comments'><p>Nice.</p></div></form>", ["Head", TEXT]),
    ("<form><div class='content'>{}</div></form>", [TEXT]),
    ("<div class='layout right-sidebar'><article><h1>Head</h1>{}</article><div class='sidebar'>Links</div></div>", ["Head", TEXT]),
    ("<article>{}<p title=\"a>Last words</article>", [TEXT, "Last words"]),
    ("<table><tr><td class='menu'>Menu<td>{}<table><tr><td>Cell<td>Other</table></table>", [TEXT, "Cell", "Other"]),
])
def test_whole_articles(page, expected):
    assert main_blocks(parse_page(f"<html><body>{page.format(BODY)}</body></html>"), None) == expected


def test_many_unclosed_cells():
    begin = time.perf_counter()
    page = parse_page("<table><tr>" + "<td>cell" * 20_000)
    assert len(main_blocks(page, None)) == 20_000 and time.perf_counter() - begin < 1


def test_odd_pages(spark):
    # Two layouts with as many votes: the first by name counts for the host.
    pages = [(k, "http://a.example.com/", f"<body><div class='{'ab'[k % 2]}'>{BODY}</div></body>", "x") for k in range(4)]
    pages += [(1, "http://a.example.com/", pages[1][2], "x"), (9, None, "<p>" + "word " * 300_000, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, path string")
    found = sorted((r["page_id"], r["n_chars"]) for r in extract_main_text(frame).collect())
    assert found == sorted([(k, len(TEXT)) for k in (0, 1, 1, 2, 3)] + [(9, 5 * 300_000 - 1)])
    assert extract_main_text(frame.limit(0)).collect() == []
