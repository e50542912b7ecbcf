from pyspark.sql.functions import col, when

from quadmart import open_market
from quadmart.operators.gate import add_purchase_rejection_reason
from quadmart.runtime.scratch import Scratch
from quadmart.runtime.session import session_settings
from tests.support import assert_same_rows


def test_purchase_validation_avoids_shuffle_when_few_rows_are_rejected(
    spark, medium_data, capsys
):
    market = open_market(spark, medium_data)
    null_intervals = {"buyer_id": 7, "listing_id": 11}
    purchases_df = market["purchases"].withColumns(
        {
            name: when(col("purchase_id") % interval > 0, col(name))
            for name, interval in null_intervals.items()
        }
    )
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "32k"}
    with Scratch(spark) as scratch, session_settings(spark, low_broadcast_threshold):
        validated_df = add_purchase_rejection_reason(
            market, purchases_df, purchases_df, scratch=scratch
        )
        validated_df.explain()

        assert "hashpartitioning" not in capsys.readouterr().out
        assert_same_rows(
            validated_df,
            add_purchase_rejection_reason(market, purchases_df, purchases_df),
        )
