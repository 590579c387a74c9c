"""Helpers for inspecting the shuffles in a Spark physical plan."""

import re

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_columns(df, capsys):
    """Return the set of input column names for each shuffle in the DataFrame's physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    return [
        set(re.findall(r"(\w+)#\d+", exchange_input))
        for exchange_input in exchange_inputs
    ]


def count_shuffles(df, capsys, *columns):
    """Count the shuffles in the DataFrame's physical plan whose input includes all the given columns."""
    return sum(
        shuffle_columns.issuperset(columns)
        for shuffle_columns in get_shuffle_columns(df, capsys)
    )
