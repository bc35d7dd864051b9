"""Tests for the text dump format, round-tripping, and restore validation."""

from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    count_rows_read,
    write_data_dir,
)
from tillworks.plans import backups
from tillworks.sources.dumps import DumpError, dump_table, read_dump
from tillworks.sources.schemas import ORDER_ITEMS, PRODUCTS
from tillworks.sources.tables import read_table

PRODUCT_LINE = b"1\tPen\t\\N\t1.50\t\\N\t\\N\t\\N\t2025-01-02 03:04:05.000000\t\\N\n"


def test_dump_writes_each_row_as_one_line_of_escaped_fields(spark, tmp_path):
    row = (
        7,
        ' a\\b\t"é"\r\n',
        "",
        "-0.5",
        None,
        r"\N",
        None,
        "2025-03-09 02:30:00",
        "0001-01-01 00:00:00.25",
    )
    for _ in range(2):
        dump_table(create_df(spark, PRODUCTS, [row]), str(tmp_path), PRODUCTS)
    fields = [
        "7",
        r' a\\b\t"é"\r\n',
        "",
        "-0.50",
        r"\N",
        r"\\N",
        r"\N",
        f"{row[7]}.000000",
        f"{row[8]}0000",
    ]
    assert (
        b"".join(map(Path.read_bytes, tmp_path.glob("products/*.txt"))).decode()
        == "\t".join(fields) + "\n"
    )


def test_dump_round_trips_special_characters(spark, tmp_path):
    parts = ["", "\\", "\n", "n", "N", "\t", "\r", "\x00", "\ufeff😀"]
    texts = [None, *(a + b + c for a in parts for b in parts for c in parts)]
    products_df = create_df(
        spark,
        PRODUCTS,
        [(product_id, "", text, 0) for product_id, text in enumerate(texts)],
    )
    dump_table(products_df, str(tmp_path), PRODUCTS)
    assert_same_rows(
        collect_rows(read_dump(spark, str(tmp_path), PRODUCTS)),
        collect_rows(products_df),
    )


# Synthetic, intentionally malformed lines.
@pytest.mark.parametrize(
    "good, bad",
    [
        (b"\n", b"\textra\n"),
        (b"\t\\N\n", b"\n"),
        (b"\n", b""),
        (b"Pen", b"\\N"),
        (b"Pen", b"P\\en"),
        (b"Pen", b"P\xffn"),
        (b"1.50", b"1.505"),
        (b"1.50", b"100000000.00"),
        (b"01-02", b"02-30"),
    ],
)
def test_read_dump_rejects_malformed_lines(spark, tmp_path, good, bad):
    (tmp_path / "products").mkdir()
    (tmp_path / "products" / "good.txt").write_bytes(PRODUCT_LINE)
    assert read_dump(spark, str(tmp_path), PRODUCTS).count() == 1
    (tmp_path / "products" / "bad.txt").write_bytes(PRODUCT_LINE.replace(good, bad))
    with pytest.raises(DumpError, match="products"):
        read_dump(spark, str(tmp_path), PRODUCTS)
    with pytest.raises(DumpError, match="products"):
        read_dump(spark, str(tmp_path), PRODUCTS, staging_dir=str(tmp_path / "staged"))


def test_restore_writes_nothing_for_corrupt_dump_and_comparison_detects_changed_value(
    spark, tmp_path
):
    source_dir = write_data_dir(
        tmp_path / "source", {ORDER_ITEMS: [(1, 1, 1, 2, 3), (2, 1, 1, 2, 4)]}
    )
    dump_dir = str(tmp_path / "dump")
    restore_dir = str(tmp_path / "restored")
    backups.dump_database(spark, source_dir, dump_dir)
    (dump_file,) = Path(dump_dir).glob("order_items/*.txt")
    dump_file.write_text(dump_file.read_text().replace("4.00", "four"))
    with pytest.raises(DumpError):
        backups.restore_database(spark, dump_dir, restore_dir)
    assert not Path(restore_dir).exists()

    dump_file.write_text(dump_file.read_text().replace("four", "5.00"))
    backups.restore_database(spark, dump_dir, restore_dir)
    diff_df = backups.compare_restored(spark, source_dir, dump_dir, restore_dir).filter(
        "differing_rows > 0"
    )
    assert collect_rows(diff_df, "table_name", "row_count", "differing_rows") == [
        ("order_items", 2, 2)
    ]


def test_initial_restore_parses_lines_once_and_overwrite_requires_valid_dump(
    spark, tmp_path
):
    products = [(i // 2, "", None, 0) for i in range(1000)]
    source_dir = write_data_dir(tmp_path / "source", {PRODUCTS: products})
    dump_dir = str(tmp_path / "dump")
    restore_dir = str(tmp_path / "new" / "restored")
    backups.dump_database(spark, source_dir, dump_dir)
    assert count_rows_read(
        spark, lambda: backups.restore_database(spark, dump_dir, restore_dir)
    ) < 1.5 * len(products)

    # Intentionally corrupt the dump with a synthetic, truncated line.
    (dump_file,) = Path(dump_dir).glob("products/*.txt")
    dump_file.write_bytes(PRODUCT_LINE[:-1])
    with pytest.raises(DumpError, match="whole line"):
        backups.restore_database(spark, dump_dir, restore_dir)
    assert_same_rows(
        collect_rows(read_table(spark, restore_dir, PRODUCTS)),
        collect_rows(read_table(spark, source_dir, PRODUCTS)),
    )

    dump_file.write_bytes(PRODUCT_LINE)
    assert backups.restore_database(spark, dump_dir, restore_dir)[PRODUCTS] == len(
        PRODUCT_LINE
    )
    assert collect_rows(read_table(spark, restore_dir, PRODUCTS), "product_name") == [
        ("Pen",)
    ]
