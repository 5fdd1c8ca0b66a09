"""Order, cycles and results of models that read each other."""

import itertools

import pytest

from tests.conftest import tables_dir
from tests.oracle import assert_same
from tidemark.plans import ticks_models


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_venue_models_match_sql(spark, scale):
    d = tables_dir(scale)
    assert_same(ticks_models.build_venue_models(spark, d), ticks_models.VENUE_MODELS_SQL, d)
