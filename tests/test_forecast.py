import pytest

from civicpulse.plans.forecast import forecast_inflation
from civicpulse.plans.themes import combined_from_raw
from civicpulse.sources import store
from civicpulse.sources.tables import Tables


@pytest.fixture(scope="module")
def combined(spark, data_dir):
    made = combined_from_raw(Tables(spark, f"{data_dir}/sf0.01"))
    return store.write_and_read(made, f"{store.fresh_root(spark, 'test')}/combined")


@pytest.mark.parametrize("cut", [None, "2022-01-01", "2022-10-01", "2023-07-01", "2024-04-01"])
def test_error_is_near_persistence(spark, combined, scratch, cut):
    forecast_inflation(combined, cut, report_dir=f"{scratch}/error").count()
    error = store.read_current(spark, f"{scratch}/error").first()
    assert error.n_test > 0
    assert error.mae_model <= 1.1 * error.mae_persistence
