"""Check that inference stays efficient when the model is too large to broadcast."""

from clickworth.learning import intent_model
from clickworth.operators import skew
from clickworth.queries import learning
from tests.comparing import assert_tables_equal, executed_plan


def test_query_text_is_not_shuffled_with_each_token(
    spark, small_exports, as_if_large, monkeypatch
):
    broadcast_result = learning.learn_intent_classifier(spark, small_exports)
    joined_dfs = []

    def spy_join_lookup(*args):
        joined_dfs.append(skew.join_lookup(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(intent_model, "join_lookup", spy_join_lookup)
    assert_tables_equal(
        learning.learn_intent_classifier(spark, small_exports), broadcast_result
    )
    (joined_df,) = joined_dfs
    assert "Broadcast" not in executed_plan(joined_df)
    assert [name for name, dtype in joined_df.dtypes if dtype == "string"] == ["cue"]
