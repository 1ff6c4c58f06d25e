import pytest

from askalike.runtime.settings import overriding

CONFIG_KEY = "spark.askalike.example"


def test_overlapping_overrides_keep_value_until_last_context_exits(spark):
    first_override = overriding(spark, CONFIG_KEY, "on")
    second_override = overriding(spark, CONFIG_KEY, "on")
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(CONFIG_KEY) == "on"
        with pytest.raises(ValueError, match="held at on"), overriding(
            spark, CONFIG_KEY, "off"
        ):
            pass
    assert spark.conf.get(CONFIG_KEY, None) is None
