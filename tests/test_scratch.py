import pytest

from salesmart.scratch import SHUFFLE_CLEANUP_SETTING, short_lived_shuffles
from tests.support import SimulatedCrash, configured


def test_shuffle_cleanup_setting_is_unset_after_exception(spark):
    with pytest.raises(SimulatedCrash), short_lived_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        raise SimulatedCrash
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_explicit_shuffle_cleanup_setting_is_not_overridden(spark):
    with configured(spark, {SHUFFLE_CLEANUP_SETTING: "false"}):
        with short_lived_shuffles(spark):
            assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == "false"
