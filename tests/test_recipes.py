import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from fakesift.operators.recipes import Recipe

PIXELS = np.arange(24, dtype=np.uint8).reshape(2, 4, 3)


@pytest.mark.parametrize(
    "mistake",
    [
        {"chances": {"flip": 0.5}},
        {"chances": {"crop": 1.5}},
        {"tone_weights": {"gamma": 0}},
        {"ranges": {"crop_area": (0.5, 1.5)}},
        {"ranges": {"contrast": (0.2, 0.1)}},
        {"deviations": (1, 0, 1)},
        {"side": 0},
    ],
)
def test_recipe_rejects_invalid_parameters(mistake):
    with pytest.raises(ValueError):
        Recipe(**mistake)
