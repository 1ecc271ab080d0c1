"""The library imports on its own: nothing in it loads the entry module or the check scripts."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import importlib, pkgutil, sys
import murmuration
for info in pkgutil.walk_packages(murmuration.__path__, "murmuration."):
    if info.name != "murmuration.__main__":
        importlib.import_module(info.name)
loaded = [m for m in sys.modules if m == "__spark_entry__" or m.startswith("_checks")]
assert not loaded, loaded
print("ok")
"""


def test_library_imports_without_entry_or_checks():
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=REPO, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().endswith("ok")
