"""A worker must reuse its memory across consecutive forest fits."""

import subprocess
import sys
from pathlib import Path

WORKER_SCRIPT = """
import resource
import numpy as np
from tickerloom.kernels.forests import Setting, predict_unseen

values, asked = np.random.default_rng(0).normal(size=(500, 8)), np.arange(500) % 5 == np.arange(5)[:, None]
for _ in range(13):
    predict_unseen(values[:, :7], values[:, 7], ~asked, asked, [Setting(20, 6)])
    print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
"""


def test_forest_fits_cause_few_page_faults_after_warmup():
    stdout = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=Path(__file__).parents[1]
    )
    page_faults = [int(line) for line in stdout.split()]
    assert page_faults[-1] - page_faults[2] < 1_000
