"""CSV files with headers of their own. All file contents are made up for the test."""

import pytest

from tributary.sources.csv_feeds import CsvFeeds, scan_csv


@pytest.fixture()
def landing(tmp_path):
    (tmp_path / "b1").mkdir()
    (tmp_path / "b1" / "videos-0.csv").write_text('Id, Title ,Views\nv1,"One, ""two""\r\nlines",NA\nv2,,\n')
    (tmp_path / "b1" / "videos-1.csv").write_text('\ufeffViews,Extra,Id\n 7 ,x,v3\nnull,"",v4\n', encoding="utf-8")
    (tmp_path / "b1" / "comments-0.csv").write_text("Id\n")
    return str(tmp_path)


def test_columns_bind_by_each_files_header(spark, landing):
    rows = {tuple(r) for r in scan_csv(spark, f"{landing}/*/videos*.csv", ["Id", "Title", "Views"]).collect()}
    assert rows == {
        ("b1/videos-0.csv", 1, "v1", 'One, "two"\nlines', "NA"), ("b1/videos-0.csv", 2, "v2", "", ""),
        ("b1/videos-1.csv", 1, "v3", None, " 7 "), ("b1/videos-1.csv", 2, "v4", None, "null")}


def test_missing_files_and_header_only_files_have_no_rows(spark, landing):
    feeds = CsvFeeds(spark, {"b1": f"{landing}/b1/", "b2": f"{landing}/b2"})
    assert feeds.rows("comments", "", ["Id", "Text"], "b1").collect() == []
    assert feeds.rows("channels", "", ["Id"], "b1").collect() == feeds.rows("videos", "", ["Id"], "b2").collect() == []
    assert feeds.files("videos", "b1") == ["videos-0.csv", "videos-1.csv"] and feeds.files("videos", "b2") == []


def test_a_file_wider_than_the_limit_fails(spark, landing):
    with pytest.raises(Exception, match="more than 2 columns"):
        scan_csv(spark, f"{landing}/b1/videos-0.csv", ["Id"], max_columns=2).collect()
