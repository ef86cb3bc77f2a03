"""Landed exports in CSV and JSON read back to the same rows as Parquet."""

import os
import tempfile

import pytest

from hourwise.sources.tables import CSV_NULL, read_landed, read_table

from compare import assert_same


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_exports_round_trip(spark, data_dir, fmt):
    src = os.path.join(data_dir, "odd")
    rows = read_table(spark, src, "load_readings")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(folder, f"load_readings.{fmt}")
    writer = rows.write
    if fmt == "csv":
        writer = (writer.option("header", "true").option("nullValue", CSV_NULL)
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").format(fmt).save(out)
    back = read_landed(spark, out, "load_readings", fmt)
    assert_same(back.toPandas(), rows.toPandas())


def test_unknown_format_rejected(spark):
    with pytest.raises(ValueError):
        read_landed(spark, "/nonexistent", "load_readings", "xml")
