"""Tests that reruns overwrite previous output but never unrelated files."""

import pytest

from reviewsift.frames import create_small_df, store
from reviewsift.sources.csv_files import write_csv
from reviewsift.sources.dumps import write_dump


@pytest.mark.parametrize("write", [store, write_csv, write_dump])
def test_overwrites_only_previous_output(spark, tmp_path, write):
    df = create_small_df(spark, [("{}",)], "item_json string").coalesce(1)
    output_dir = tmp_path / "result"
    for _ in range(2):
        write(df, str(output_dir))
    assert len(list(output_dir.glob("part-*"))) == 1

    unrelated_file = output_dir / "notes.txt"
    unrelated_file.write_text("mine")
    for path in (output_dir, unrelated_file, tmp_path):
        with pytest.raises(FileExistsError, match="not part of an earlier result"):
            write(df, str(path))
    assert unrelated_file.read_text() == "mine"
