"""Small test cases with hand-computed expected results."""

import pytest
from pyspark.sql.functions import col

from shelfwise.functions.genres import top_genre, max_votes, votes_type
from shelfwise.functions.text import strict_integer
from shelfwise.sources.interaction_csv import read_interaction_csv
from tests.hostile_tables import HEADER


def test_top_genre_treats_missing_votes_as_zero_and_breaks_ties_by_name(spark):
    cases = [
        ({"fiction": 5, "poetry": 2}, ("fiction", 5)),
        ({"poetry": 3, "history": 3}, ("history", 3)),
        ({"poetry": 0}, ("adventure", 0)),
        ({"adventure": -4}, ("biography", 0)),
        ({}, ("none", None)),
        (None, ("none", None)),
    ]
    df = spark.createDataFrame(
        [(counts,) for counts, _ in cases], f"genres {votes_type()}"
    )
    assert df.select(top_genre(df.genres), max_votes(df.genres)).collect() == [
        expected for _, expected in cases
    ]


def test_strict_integer_parses_only_well_formed_in_range_values(spark):
    cases = {"7": 7, "-007": -7, "+7": 7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(["2147483648", " 7", "7\n", "7.0", "7e0", "", "-", "７"])
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(df.select("text", strict_integer(col("text"), "int")).collect()) == cases
    )


def test_malformed_csv_field_does_not_affect_other_fields(spark, tmp_path):
    # The malformed lines are synthetic test data.
    cases = {
        "0,2,1,bad,0": (0, 2, 1, None, 0),
        "0,3,1": (0, 3, 1, None, None),
        "0,4,1,4,0,9": (0, 4, 1, 4, 0),
        '"0",5,"a ""b"", c",4,"1"': (0, 5, None, 4, 1),
        '0,"6,7",1,"",0': (0, None, 1, None, 0),
        HEADER: (None,) * 5,
    }
    (tmp_path / "log.csv").write_text("\n".join([HEADER, "  ", *cases]))
    assert read_interaction_csv(spark, str(tmp_path)).collect() == list(cases.values())
