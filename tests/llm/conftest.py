import pytest


@pytest.fixture
def join_sizes(spark, monkeypatch) -> list[int]:
    """Record the output row count of every join built during the test."""
    dataframe_cls = type(spark.range(0))
    original_join, row_counts = dataframe_cls.join, []

    def join_and_count(*args):
        joined_df = original_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", join_and_count)
    return row_counts
