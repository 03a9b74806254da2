"""Edge values must read as numbers: anything else stops the job before it writes."""

import math

import pytest
from repograph.sources.graph import read_graph


WEIGHTS = {
    "5": 5.0, "+.5": 0.5, "5.": 5.0, "-1e3": -1000.0, "1.5E-2": 0.015, "1.5d": 1.5, "2F": 2.0, "1e2D": 100.0, "3f": 3.0,
    " 1.5 ": 1.5, "1.5\n": 1.5, "\r\n\t\x007\x1f": 7.0, "NaN": math.nan, "-NaN": math.nan, "Infinity": math.inf,
    "-Infinity": -math.inf, "0x1.8p1": 3.0, "0X.8P+1d": 1.0, "0x1.p-1": 0.5, "1e999": math.inf, "0.1": 0.1,
}
BAD_WEIGHTS = ["", " ", "nan", "inf", "infinity", "INFINITY", "NaNd", "1.5dd", "1 5", "\u00a01", "0x1", "0x1.8", "0xp1", "1e", ".", "--1", "1,5", "\u0661"]


def text_edges(spark, *rows):
    return spark.createDataFrame(list(rows), "src string, dst string, weight string")


def test_a_table_with_other_columns_is_refused(spark, tmp_path):
    for name in ("repos", "actors", "relationships"):
        spark.createDataFrame([(1,)], "other long").write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(Exception, match="other|column|schema"):
        read_graph(spark, str(tmp_path)).repos.collect()
