"""Series state is emitted from Python in rows of bounded size, regardless of series length."""

from unittest.mock import Mock

import numpy as np
import pandas as pd

from macroframe.streaming.current_values import _CELL_DTYPE, _merge_state


def test_long_series_is_fully_emitted_in_bounded_chunks():
    cells = np.zeros(5000, _CELL_DTYPE)
    cells["obs_date"] = np.arange(5000)
    input_batches = [pd.DataFrame({"cells": [cells.tobytes()]})]

    (changed_pdf,) = _merge_state((0,), iter(input_batches), Mock(exists=False))
    assert (
        b"".join(changed_pdf["cells"]) == cells.tobytes()
        and max(map(len, changed_pdf["cells"])) < 1000
    )

    (unchanged_pdf,) = _merge_state(
        (0,), iter(input_batches), Mock(exists=True, get=(cells.tobytes(),))
    )
    assert list(unchanged_pdf["cells"]) == [b""] * len(changed_pdf)
