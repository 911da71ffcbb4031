"""Tests for edge cases and persistence of fitted feature steps."""

import numpy as np
import pytest
from loanloom.operators.steps import load_step, restore_step


def test_restore_step_rejects_unknown_step_types():
    for name in ("subprocess.Popen", "loanloom.operators.steps.load_step"):
        with pytest.raises(ValueError, match="Unknown step"):
            restore_step({"step": name, "state": {}})
