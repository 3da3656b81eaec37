import numpy as np
from pyspark.sql.functions import col

from fakesift.models import pretrained
from fakesift.sources.frames import create_small_df


def test_limits_tokens_per_transformer_batch(spark):
    class StubEncoder:
        def run(self, input_ids, **_):
            return np.stack(
                [input_ids[:, 0], np.full(len(input_ids), input_ids.size)], axis=1
            )[:, None]

    ids_df = create_small_df(
        spark, [([n] * (512 - n),) for n in range(70)], "ids array<bigint>"
    ).coalesce(1)
    states = [
        row[0]
        for row in ids_df.select(
            pretrained.first_token_state(StubEncoder(), col("ids"), 0)
        ).collect()
    ]
    assert [first_id for first_id, _ in states] == list(range(70))
    assert max(n_tokens for _, n_tokens in states) <= 2_048
