"""Test reading text folders and word lists. The malformed byte sequences are synthetic."""

from __future__ import annotations

import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError

from lexitally import WordList
from lexitally.functions.patterns import InvalidPatternError
from lexitally.sources.tables import spread
from lexitally.sources.text_folder import (
    scan_numbered_lines,
    scan_text_lines,
    scan_with_filename,
)
from lexitally.sources.word_lists import (
    load_skip_patterns,
    load_stopwords,
    read_skip_pattern_steps,
    read_stop_word_entries,
)
from tests.support import assert_same_rows, naive_decode_lines

BOM = b"\xef\xbb\xbf"
# Plain-text files with names that Spark would skip or decompress, plus similar names it would not.
CODEC_LIKE_FILENAMES = (
    "x._COPYING_ plain.bz2 notes.deflate U.GZ a:b.Zst c.zstd d.gzip e.lz4 f.snappy "
    "z gz bz2 a.bz a.bz22 agz a.gz.txt x._copying_"
).split()
FILES = {
    **dict.fromkeys(CODEC_LIKE_FILENAMES, BOM + b"one\r\n\rbad \xff"),
    "zero.bz2": b"",
    "_hidden.bz2": b"hidden",
    "a b+c.txt": b"one\ntwo\n\ntwo\n",
    "50%20off, (it's) x=y.TXT": b"crlf\r\ncr\rno final end",
    "act 1: [é].txt": b"one",
    "marked.txt": BOM + b"first\n" + BOM + b"second",
    "only-mark.txt": BOM,
    "blank.txt": b"\n",
    "zero.txt": b"",
    "zero.gz": b"",
    "packed.txt.gz": gzip.compress(BOM + b"inside\r\n"),
    "other-breaks.txt": "a\vb\fc\x85d\u2028e".encode(),
    "broken.txt": b"\xffa\nfine\ncaf\xe9 \xe2\x82\n",
    "_hidden.txt": b"hidden",
    "_hidden=too.txt": b"hidden",
    ".hidden": b"hidden",
}


def _write_input_files(folder, files):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(naive_decode_lines(name, content), 1)
    ]


def test_scans_folder_of_edge_case_files(spark, tmp_path):
    expected = _write_input_files(tmp_path, FILES)
    assert_same_rows(scan_numbered_lines(spark, tmp_path), expected)
    assert_same_rows(
        scan_with_filename(spark, tmp_path), [row[::2] for row in expected]
    )
    assert_same_rows(
        scan_text_lines(spark, tmp_path), [(line,) for *_, line in expected]
    )


def test_random_bytes_decode_per_unicode_standard(spark, tmp_path):
    alphabet = b"a \n\r\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    expected = _write_input_files(
        tmp_path, {"noise.txt": bytes(random.Random(4).choices(alphabet, k=20_000))}
    )
    assert_same_rows(scan_numbered_lines(spark, tmp_path), expected)


def test_line_numbers_are_continuous_across_file_splits(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    text = (
        "".join(f"line {number}\r\n" for number in range(2_000))
        + "x" * 5_000
        + "\nlast"
    )
    expected = _write_input_files(
        tmp_path, {"large.txt": text.encode(), "small.txt": b"a\nb"}
    )
    assert scan_text_lines(spark, tmp_path).rdd.getNumPartitions() > 20
    assert_same_rows(scan_numbered_lines(spark, tmp_path), expected)


def test_subfolders_are_read_without_partition_discovery(spark, tmp_path):
    (tmp_path / "year=1800").mkdir()
    _write_input_files(tmp_path, {"a.txt": b"one\ntwo", "year=1800/a.txt": b"three"})
    expected = [("a.txt", 1, "one"), ("a.txt", 2, "two"), ("a.txt", 3, "three")]
    assert_same_rows(scan_numbered_lines(spark, tmp_path), expected)


def test_empty_folder_has_no_lines(spark, tmp_path):
    assert scan_numbered_lines(spark, tmp_path).collect() == []


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_text_lines(spark, tmp_path / "missing")


def test_corrupt_file_raises_despite_ignore_corrupt_files(spark, tmp_path, configure):
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    (tmp_path / "bad.gz").write_bytes(b"not gzip")
    with pytest.raises(Py4JJavaError, match="bad.gz"):
        scan_text_lines(spark, tmp_path).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_loads_stop_word_file(spark, tmp_path, line_end):
    path = tmp_path / "stop.txt"
    path.write_bytes(line_end.join(["the", "And ", "the", "yourselves", ""]).encode())
    assert load_stopwords(spark, path).words == ("And ", "the", "yourselves")
    assert load_stopwords(spark, path, drop_last=True).words == ("And ", "the")


def test_empty_list_files_load_no_entries(spark, tmp_path):
    path = tmp_path / "empty.txt"
    path.touch()
    assert load_stopwords(spark, path, drop_last=True).words == ()
    assert load_skip_patterns(spark, path) == load_skip_patterns(spark) == ()


@pytest.mark.parametrize("load", [load_stopwords, load_skip_patterns])
def test_missing_or_hidden_list_file_raises(spark, tmp_path, load):
    with pytest.raises(FileNotFoundError):
        load(spark, tmp_path / "missing.txt")
    (tmp_path / "_list.txt").write_text("the\n")
    with pytest.raises(ValueError, match="skips"):
        load(spark, tmp_path / "_list.txt")


def test_skip_files_are_merged_deduplicated_and_sorted_by_bytes(spark, tmp_path):
    _write_input_files(
        tmp_path, {"one.txt": "bc\n\n…\n\\,\n".encode(), "two.txt": b"ab\r\nbc"}
    )
    patterns = load_skip_patterns(spark, tmp_path / "two.txt", tmp_path / "one.txt")
    assert patterns == ("\\,", "ab", "bc", "…")


def test_invalid_pattern_in_skip_file_raises(spark, tmp_path):
    (tmp_path / "skip.txt").write_text("[a-\n")
    with pytest.raises(InvalidPatternError):
        load_skip_patterns(spark, tmp_path / "skip.txt")


def test_only_a_table_with_too_few_row_groups_is_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(1_000, numPartitions=1).write.parquet(str(tmp_path / "one"))
    assert (
        spread(spark.read.parquet(str(tmp_path / "one")), "id").rdd.getNumPartitions()
        == cores
    )
    partitioned_df = spark.range(1_000, numPartitions=cores)
    assert spread(partitioned_df, "id") is partitioned_df


def test_subfolder_with_copying_suffix_is_read(spark, tmp_path):
    (tmp_path / "sub._COPYING_").mkdir()
    (tmp_path / "sub._COPYING_/a.gz").write_bytes(gzip.compress(b"one"))
    assert_same_rows(scan_with_filename(spark, tmp_path), [("a.gz", "one")])


def test_stop_word_entries_flag_words_missing_from_legacy_runs(spark, tmp_path):
    _write_input_files(
        tmp_path,
        {"a.txt": BOM + b"the\n\r\nAnd \rthe\nlast\n", "b.bz2": b"the\nand\nthe"},
    )
    expected = [("the", True), ("", True), ("And ", True), ("last", False)]
    assert_same_rows(read_stop_word_entries(spark, tmp_path / "a.txt"), expected)
    assert_same_rows(
        read_stop_word_entries(spark, tmp_path / "b.bz2"),
        [("the", True), ("and", True)],
    )


def test_skip_pattern_steps_support_any_line_count(spark, tmp_path):
    mixed_content = "😀\n\n \n\uffee\r,\nZ".encode()
    files = {"a.txt": BOM + b",\n" * 10_001, "b.txt": mixed_content, "c.txt": b""}
    _write_input_files(tmp_path, files)
    steps_df = read_skip_pattern_steps(spark, *(tmp_path / name for name in files))
    assert_same_rows(steps_df, [(" ", 1), (",", 2), ("Z", 3), ("\uffee", 4), ("😀", 5)])


def test_skip_pattern_steps_are_numbered_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    patterns = [f"p{number}+" for number in range(3_000)]
    files = {
        "a.txt": "\n".join(patterns).encode(),
        "b.txt": "\n".join(patterns[::7]).encode(),
    }
    _write_input_files(tmp_path, files)
    df_class, collected = type(spark.range(0)), []
    collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collected.extend(result := collect(df)) or result,
    )
    steps_df = read_skip_pattern_steps(spark, *(tmp_path / name for name in files))
    assert len(collected) < 10
    assert_same_rows(
        steps_df, [(pattern, n) for n, pattern in enumerate(sorted(patterns), 1)]
    )


def test_skip_pattern_steps_with_empty_or_invalid_input(spark, tmp_path):
    _write_input_files(tmp_path, {"empty.txt": b"", "bad.txt": b"fine\n[a-\n"})
    assert read_skip_pattern_steps(spark).isEmpty()
    assert read_skip_pattern_steps(spark, tmp_path / "empty.txt").isEmpty()
    with pytest.raises(InvalidPatternError, match=r"\[a-"):
        read_skip_pattern_steps(spark, tmp_path / "bad.txt")


def test_word_list_fingerprint_ignores_duplicates_and_representation(frame):
    words = [f"wörd{number}" for number in range(600)]
    duplicated_df = frame([(word,) for word in words * 2], "word string")
    word_lists = [
        WordList.of(words),
        WordList.from_table(duplicated_df),
        WordList.from_table(duplicated_df, 10),
    ]
    assert [stop_list.is_inline for stop_list in word_lists] == [True, True, False]
    assert len({stop_list.fingerprint() for stop_list in word_lists}) == 1
    assert WordList.of(words[1:]).fingerprint() != word_lists[0].fingerprint()
