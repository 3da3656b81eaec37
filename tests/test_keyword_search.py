from fakesift.functions import signals
from fakesift.sources.frames import create_small_df


def test_keyword_must_match_from_first_byte(spark):
    # Synthetic data: "º" and "к" differ only in the first of their two UTF-8 bytes.
    texts_df = create_small_df(
        spark, [("фотокопия",), ("ºопия",), ("",), (None,), ("x",)], "text string"
    )
    flags = signals.keyword_flags("text", {"copy": "копия", "letter": "x"})
    assert texts_df.select(*flags.values()).collect() == [
        (1, 0),
        (0, 0),
        (0, 0),
        (None, None),
        (0, 1),
    ]
