"""CSV sources and sinks, and gapless numbering."""

import datetime as dt

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators.numbering import number_rows, number_run_offers, seq_bucket
from pricewatch.sources import read_catalog, read_csv_offers, read_url_list, write_csv_offers

# Awkward text values made up for the test: quotes, commas, semicolons, line
# breaks, surrounding and no-break spaces, other scripts.
ODD_TEXT = ['say "hi"', "a,b;c", "line1\nline2", "  padded  ", " nbsp ", "Ærø Küche 東京", "N/A", ""]


def test_csv_round_trip_keeps_every_value_but_empty_strings(spark, scratch):
    rows = [
        (i + 1, dt.date(2026, 1, 1 + i % 3), t, t, t if i % 2 else None, t, i % 3, 10 * i, i % 2)
        for i, t in enumerate(ODD_TEXT)
    ]
    df = spark.createDataFrame(rows, schemas.RAW_OFFERS)
    write_csv_offers(df, f"{scratch}/x")
    write_csv_offers(df, f"{scratch}/x")
    back = read_csv_offers(spark, f"{scratch}/x")
    expect = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert sorted(tuple(r) for r in back.collect()) == expect


def test_catalog_and_url_csv_bind_columns_by_name(spark, scratch):
    cat = spark.createDataFrame(
        [("x", "Mug", 3.5, 1, "u1"), ("y", None, 2.0, 2, "u2")],
        "extra string, product string, own_price double, input_seq long, listing_url string",
    )
    cat.write.option("header", True).csv(f"{scratch}/cat")
    got = read_catalog(spark, f"{scratch}/cat", "csv")
    assert got.columns == ["input_seq", "product", "listing_url", "own_price", "brand"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, "Mug", "u1", 3.5, None), (2, None, "u2", 2.0, None)]
    urls = spark.createDataFrame([("https://a.example/1", 5), ("https://a.example/1", 6)], "urls string, input_seq long")
    urls.write.option("header", True).csv(f"{scratch}/urls")
    got = read_url_list(spark, f"{scratch}/urls", "urls", "shop_a").collect()
    assert sorted(tuple(r) for r in got) == [(5, "shop_a", "https://a.example/1"), (6, "shop_a", "https://a.example/1")]


def test_number_rows_is_gapless_and_ordered_under_any_split(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"),
        (F.col("id") % 4).cast("int").alias("source_order"),
        ((F.col("id") * 7919) % 100003).alias("input_seq"),
        (F.col("id") % 2).cast("int").alias("row_order"),
        F.col("id").alias("offer_id"),
    )
    order = ["source_order", "input_seq", "row_order", "offer_id"]
    want = df.withColumn("n", F.row_number().over(W.partitionBy("g").orderBy(*order)))
    want = sorted(tuple(r) for r in want.collect())
    for parts in (1, 5, 13):
        got = number_rows(df.repartition(parts), ["g"], order, seq_bucket(width=64), "n")
        assert sorted(tuple(r) for r in got.select(*df.columns, "n").collect()) == want


def test_number_run_offers_dedups_copies(spark):
    rows = [(3, dt.date(2026, 1, 1), None, None, None, None, 2, 5, 1),
            (3, dt.date(2026, 1, 1), None, None, None, None, 2, 5, 1),
            (9, dt.date(2026, 1, 1), None, None, None, None, 0, 7, 0),
            (4, dt.date(2026, 1, 2), None, None, None, None, 1, 1, 0)]
    got = sorted(tuple(r) for r in number_run_offers(spark.createDataFrame(rows, schemas.RAW_OFFERS)).collect())
    assert got == [(dt.date(2026, 1, 1), 3, 2), (dt.date(2026, 1, 1), 9, 1), (dt.date(2026, 1, 2), 4, 1)]


def test_landed_json_and_catalog_table(spark, scratch):
    from pricewatch.operators.reports import preview
    from pricewatch.sources import read_landed, save_offers_table

    rows = ['{"response_id": 1, "site": "search", "request_key": "k", "fetch_date": "2026-01-05", '
            '"fetched_at": "2026-01-05T10:00:00", "status": 200, "body": "{}", "error": null, "extra": 1}']
    path = f"{scratch}/landed.json"
    with open(path, "w") as f:
        f.write("\n".join(rows) + "\n")
    got = read_landed(spark, path, "responses", "json").first()
    assert (got.response_id, got.fetch_date, got.status, got.body) == (1, dt.date(2026, 1, 5), 200, "{}")

    offers = spark.createDataFrame([(i, dt.date(2026, 1, 1 + i), None, None, None, None, 2, i, 1) for i in range(7)],
                                   schemas.RAW_OFFERS)
    save_offers_table(offers, "offers_under_test", f"{scratch}/table")
    save_offers_table(offers, "offers_under_test", f"{scratch}/table")
    assert spark.table("offers_under_test").count() == 7
    last = [r.offer_id for r in preview(offers, ("run_date",), 3, tail=True).collect()]
    assert last == [4, 5, 6]


def test_csv_extract_binds_reordered_columns_by_name(spark, scratch):
    from pricewatch import schemas

    names = [f.name for f in schemas.RAW_OFFERS.fields]
    df = spark.range(1).selectExpr(*[
        f"cast({'date\'2026-01-02\'' if f.dataType.simpleString() == 'date' else i + 1} as {f.dataType.simpleString()}) {f.name}"
        for i, f in enumerate(schemas.RAW_OFFERS.fields)])
    write_csv_offers(df.select(*reversed(names)), f"{scratch}/reordered")
    assert read_csv_offers(spark, f"{scratch}/reordered").collect() == df.select(*names).collect()


def test_lists_without_row_ids_are_numbered_in_file_order(spark, scratch):
    from pricewatch.sources import read_catalog, read_url_list

    with open(f"{scratch}/urls.csv", "w") as f:
        f.write("link\nhttps://a.example/1\nhttps://a.example/2\nhttps://a.example/1\n")
    urls = read_url_list(spark, f"{scratch}/urls.csv", "link", "shop_a")
    assert [tuple(r) for r in urls.collect()] == [
        (1, "shop_a", "https://a.example/1"), (2, "shop_a", "https://a.example/2"), (3, "shop_a", "https://a.example/1")]
    with open(f"{scratch}/catalog.csv", "w") as f:
        f.write("own_price,product\n12.5,Kettle\n,Toaster\n")
    rows = read_catalog(spark, f"{scratch}/catalog.csv", "csv").collect()
    assert [(r.input_seq, r.product, r.own_price) for r in rows] == [(1, "Kettle", 12.5), (2, "Toaster", None)]
