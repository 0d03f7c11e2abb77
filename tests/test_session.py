"""The library runs in a session that has only default settings."""

import os
import subprocess
import sys
import tempfile

REPOSITORY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_command_line_with_default_settings(small):
    out, settings = tempfile.mkdtemp(prefix="cli-"), tempfile.mkdtemp(prefix="no-settings-")
    env = os.environ | {"SPARK_CONF_DIR": settings, "PYTHONPATH": REPOSITORY}
    command = [sys.executable, "-m", "shopstar", small, f"{out}/warehouse", "--master", "local[4]"]
    run = subprocess.run(command, env=env, cwd=out, capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
    assert "revenue_by_location" in run.stdout and "sales_inserted" in run.stdout
