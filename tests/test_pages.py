"""Page extraction rules on small hand-made pages (all content below is made up for the tests)."""

import tracemalloc

import pyarrow as pa

from sentimill.sources import pages
from sentimill.sources.pages import extract_page

BLOCK = """<li class="review aok-relative">
  <span class="a-profile-name"> Sam </span>
  <a data-hook="review-title"><span>5 stars</span><span> Works well </span></a>
  <span class="review-date">Reviewed on May 1, 2024</span>
  <div class="a-expander-content reviewText review-text-content a-expander-partial-collapse-content">
    <span>Fast &amp; small. <br> No lag.</span>
  </div>
</li>"""
PAGE = '<input id="ASIN" name="ASIN" value="B000000001"><ul>' + BLOCK + "</ul>"


def test_worked_example():
    page = extract_page(PAGE)
    assert page["asin"] == "B000000001"
    assert page["reviews"] == [{"customer_name": "Sam", "review_date": "Reviewed on May 1, 2024",
                                "review_text": "Fast & small.No lag.", "review_title": "Works well"}]


def test_missing_id_and_value():
    assert extract_page("<ul>" + BLOCK + "</ul>")["asin"] == ""
    assert extract_page('<input id="ASIN" name="ASIN"><ul>' + BLOCK + "</ul>")["asin"] == ""
    # Only the first matching input counts, tag and attribute names in any case.
    assert extract_page('<INPUT ID="ASIN" NAME="ASIN" VALUE="B1"><input id="ASIN" name="ASIN" value="B2">')["asin"] == "B1"


def test_missing_field_is_null():
    page = extract_page(PAGE.replace('<span class="a-profile-name"> Sam </span>', ""))
    assert page["reviews"][0]["customer_name"] is None


def test_block_class_must_match_exactly():
    assert extract_page(PAGE.replace("review aok-relative", "review aok-relative extra"))["reviews"] == []
    assert extract_page(PAGE.replace("review aok-relative", "aok-relative review"))["reviews"] == []


def test_text_div_without_span_ends_the_page():
    broken = BLOCK.replace("<span>Fast &amp; small. <br> No lag.</span>", "plain text")
    page = extract_page("<ul>" + BLOCK + broken + BLOCK + "</ul>")
    assert len(page["reviews"]) == 1


def test_title_link_without_span_ends_the_page():
    broken = BLOCK.replace("<span>5 stars</span><span> Works well </span>", "no spans")
    assert extract_page("<ul>" + broken + BLOCK + "</ul>")["reviews"] == []


def test_no_blocks_and_empty_html():
    assert extract_page('<input id="ASIN" name="ASIN" value="B1">')["reviews"] == []
    assert extract_page("") is None


def test_unclosed_tags_still_extract():
    sloppy = BLOCK.replace("</span>\n  <a", "\n  <a").replace("</li>", "")
    page = extract_page("<ul>" + sloppy + "</ul>")
    assert len(page["reviews"]) == 1
    assert page["reviews"][0]["review_title"] == "Works well"


def test_page_jobs_agree(spark, sf001):
    from sentimill.plans import page_jobs
    flat = page_jobs.flatten_reviews(spark, sf001)
    published = page_jobs.publish_page_reviews(spark, sf001)
    assert flat.count() == published.count()
    for row in published.collect():
        assert row.key == (row.asin if row.asin else "unknown")
    scored = page_jobs.score_page_reviews(spark, sf001).collect()
    assert all(r.asin and r.reviewText for r in scored)


def test_few_pages_at_a_time_are_python_objects():
    html = pa.array(["<p>" + "x" * 20_000] * 500)
    tracemalloc.start()
    found = pages._extract_pages.func(html)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found.to_pylist() == [{"asin": "", "reviews": []}] * 500
    assert most < 3_000_000
