from tallyhouse.plans.publishing import read_page_files
from tests.helpers import assert_same_rows, write_files


def test_lists_pages_on_executors_and_skips_drafts(spark, tmp_path):
    pages = {
        "book_id=1/2011-06-01.html": "<p>é</p>\r\n",
        "book_id=-2/2011-07-01.html": "<p>b</p>",
    }
    ignored_files = {
        "book_id=1/.draft.html": "x",
        "book_id=1/notes.txt": "x",
        "_old/a.html": "x",
        "book_id=3/a.html": "",
    }
    pages_df = read_page_files(
        spark, write_files(tmp_path / "_my site", pages | ignored_files)
    )
    assert pages_df.inputFiles() == []
    assert_same_rows(
        pages_df,
        [(1, "2011-06-01.html", "<p>é</p>\r\n"), (-2, "2011-07-01.html", "<p>b</p>")],
    )
