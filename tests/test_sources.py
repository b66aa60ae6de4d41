"""Reading text files and telling good lines from bad. All damaged lines are damaged on purpose."""

import gzip

import pytest

from reelmark.sources import rating_lines
from reelmark.sources.catalog_lines import build_title_lookup
from reelmark.sources.lines import list_file_names, read_lines
from tests.tables import write_text

# Each line's expected rejection reason from the strict, loose and whitespace parsers (None if accepted).
REJECTION_REASONS = {
    "1\t10\t5\t100": (None, None, None),
    "1\t10\t5": ("field_count", None, None),
    "1\t10\t5\t100\tx": ("field_count", None, None),
    "x\t10\t5\t100": ("not_integer", None, None),
    "1\tx\t5\t100": ("not_integer", "not_integer", "not_number"),
    "1\t10\t3.5\t100": ("not_integer", "not_integer", None),
    " 1  10 5   100 ": ("field_count", "field_count", None),
    "1,10,5,100": ("field_count", "field_count", "field_count"),
    "": ("blank", "blank", "blank"),
    "\t \t\t": ("blank", "blank", "blank"),
}
PARSERS = [
    rating_lines.parse_strict,
    rating_lines.parse_loose,
    rating_lines.parse_spaced,
]


@pytest.mark.parametrize("parse", PARSERS)
def test_parser_reports_expected_rejection_reasons(spark, tmp_path, parse):
    parsed = parse(
        read_lines(spark, write_text(tmp_path / "ratings.txt", REJECTION_REASONS))
    )
    expected = {
        line: reasons[PARSERS.index(parse)]
        for line, reasons in REJECTION_REASONS.items()
    }
    assert dict(parsed.select("line", "reason").collect()) == expected


def test_whitespace_parser_validates_rating_range_without_rounding(spark, tmp_path):
    in_range = ["1", "+05.000", "4.99"]
    out_of_range = ["0.99999999999999999999", "5.00000000000000000001", "-1", "6"]
    lines = read_lines(
        spark,
        write_text(
            tmp_path / "r.txt", [f"1 2 {text}" for text in in_range + out_of_range]
        ),
    )
    reasons = [
        row.reason for row in rating_lines.parse_whitespace_valid(lines).collect()
    ]
    assert reasons == [None] * 3 + ["out_of_range"] * 4


def test_reads_compressed_files_and_file_names_with_special_characters(spark, tmp_path):
    write_text(tmp_path / "a 1+é%20.txt", ["first"])
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress("sécond\r\n".encode()))
    lines = read_lines(spark, tmp_path.as_uri()).select("file_name", "line")
    assert dict(lines.collect()) == {"a 1+é%20.txt": "first", "b.txt.gz": "sécond"}
    assert {
        row.file_name for row in list_file_names(spark, str(tmp_path)).collect()
    } == {"a 1+é%20.txt", "b.txt.gz"}


def test_title_lookup_keeps_last_line_per_movie_across_partitions(spark, tmp_path):
    catalog_path = write_text(
        tmp_path / "movies.txt",
        (f"{version % 7}|Version {version}" for version in range(700)),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    lines = read_lines(session, catalog_path)
    assert lines.rdd.getNumPartitions() > 5
    titles = dict(build_title_lookup(lines).select("movie_id", "title").collect())
    assert titles == {version % 7: f"Version {version}" for version in range(693, 700)}
