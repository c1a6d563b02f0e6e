"""Large CSV files read in parallel give what one task reading the whole file gives."""

from __future__ import annotations

import csv
import random

import pytest

from scorekit.sources.csv import csv_records, read_csv_export


@pytest.fixture
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _table(rows: int, seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    cells = ["plain", "a,b", 'say "hi"', "two\nlines", "\n\n", "", '"', "ends with\n", " spaces ", "é,ü\n日本", "x" * 300, "a\nb\n" * 200, "\r\n"]
    weights = [30, 3, 3, 3, 1, 9, 1, 1, 3, 1, 1, seed % 2, 1]
    return [[str(k), *rng.choices(cells, weights, k=2)] for k in range(rows)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("seed", [1, 2])
def test_blocks_give_the_same_rows_as_a_whole_file(spark, tmp_path, small_blocks, ending, seed):
    path = tmp_path / "export.csv"
    rows = _table(800, seed)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows([["customer_id", "note, first", "second"], *rows])
    got = read_csv_export(spark, str(path))
    assert csv_records(spark, str(path)).rdd.getNumPartitions() > 10
    want = [(int(k), a or None, b or None) for k, a, b in rows]
    assert sorted(map(tuple, got.collect())) == want


def test_folder_of_files_without_a_last_line_break(spark, tmp_path, small_blocks):
    for k in range(3):
        (tmp_path / f"part-{k}.csv").write_text(f'customer_id,note\n{k}.0,"one\ntwo"\n\n{k + 10},last', encoding="utf-8")
    (tmp_path / "part-3.csv").write_text("customer_id,note\n", encoding="utf-8")
    got = sorted(map(tuple, read_csv_export(spark, str(tmp_path)).collect()))
    assert got == [(0, "one\ntwo"), (1, "one\ntwo"), (2, "one\ntwo"), (10, "last"), (11, "last"), (12, "last")]


def test_cell_left_open_at_the_end_is_kept(spark, tmp_path):
    path = tmp_path / "cut.csv"
    path.write_text('customer_id,note\n1,fine\n2,"cut off\nhere', encoding="utf-8")
    assert [r.customer_id for r in read_csv_export(spark, str(path)).orderBy("customer_id").collect()] == [1, 2]


def test_records_are_parsed_once_however_often_cells_are_used(spark, tmp_path, capsys):
    path = tmp_path / "export.csv"
    path.write_text('customer_id,note\n1,fine\n', encoding="utf-8")
    read_csv_export(spark, str(path)).selectExpr("note", "upper(note) AS up", "CASE WHEN note > 'a' THEN lower(note) END AS low").explain()
    assert capsys.readouterr().out.count("from_csv") == 1
