"""Python UDFs must run on workers that do not have this package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from keyedjobs.functions import text
from keyedjobs.operators import models


@pytest.mark.parametrize("udf", [text._fold_udf, models._sparse], ids=["fold", "sparse_vector"])
def test_udf_unpickles_without_the_package(udf, scratch):
    payload = cloudpickle.dumps(udf.func)
    code = "import pickle, sys; f = pickle.loads(sys.stdin.buffer.read()); print(callable(f))"
    done = subprocess.run(
        [sys.executable, "-I", "-c", code], input=payload, capture_output=True, cwd=scratch, timeout=120
    )
    assert done.returncode == 0, done.stderr.decode()[-2000:]
    assert done.stdout.strip() == b"True"
