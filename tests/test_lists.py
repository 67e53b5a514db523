"""Lists as users keep them, read in file order with every entry."""

import csv

import pytest

from pricewatch.sources.lists import read_input_lists, read_list

VALUES = ["plain", "", " spaces ", 'a "quoted" word', "a, comma", "two\nlines", "\n\nblank lines inside\r\n", "ünï 中", "", '"', "last"]


def entries(df):
    rows = sorted(df.collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    return rows


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_a_list_of_one_column_keeps_blank_lines(spark, tmp_path, newline):
    (tmp_path / "urls.csv").write_bytes(newline.join(["url", "http://a", "", "http://b", '""', "http://a", ""]).encode())
    assert [r.url for r in entries(read_list(spark, f"{tmp_path}/urls.csv"))] == ["http://a", None, "http://b", None, "http://a"]


def test_values_come_back_unchanged_from_split_files(spark, tmp_path):
    with open(tmp_path / "list.csv", "w", encoding="utf-8-sig", newline="") as f:
        writer = csv.writer(f)
        writer.writerows([["n", "product"], *[[i, v] for i, v in enumerate(VALUES * 200)]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_list(spark, f"{tmp_path}/list.csv")
        rows = entries(df)
        assert spark.read.text(f"{tmp_path}/list.csv").rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [(r.n, r["product"]) for r in rows] == [(str(i), v or None) for i, v in enumerate(VALUES * 200)]


def test_lists_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("own_price,product,listing_url,note\n12.5,Kettle,http://k,x\nNaN,,,\n,,,\n")
    (tmp_path / "a.csv").write_text("comment,url\nx,http://p\n")
    got = read_input_lists(spark, f"{tmp_path}/catalog.csv", {"shop_a": f"{tmp_path}/a.csv"}).collect()
    assert {tuple(r) for r in got} == {("catalog", 1, "Kettle", "http://k", 12.5), ("catalog", 2, None, None, None),
                                       ("catalog", 3, None, None, None), ("shop_a", 1, None, "http://p", None)}
