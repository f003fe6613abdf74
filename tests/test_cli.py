"""The command line lists jobs and runs one end to end."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def _run(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    return subprocess.run(
        [sys.executable, "-m", "ripplet", *args], capture_output=True, text=True, env=env,
        timeout=600, cwd=tempfile.gettempdir(),
    )


def test_list():
    out = _run("list")
    assert out.returncode == 0
    assert "tumbling_trade_totals" in out.stdout


def test_run_writes_result(spark, data_root):
    target = Path(tempfile.mkdtemp(prefix="ripplet-cli-")) / "rewards"
    out = _run(
        "run", "customer_rewards", "--data", str(data_root / "sf0.001"), "--out", str(target),
        "--conf", "spark.ui.enabled=false", "--conf", "spark.sql.shuffle.partitions=4",
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert spark.read.parquet(str(target)).columns == ["CustomerCardNo", "TotalPurchase", "AggregatedRewards"]
