"""Helpers that reduce Python worker overhead for short tasks."""

from __future__ import annotations

import gc
import os
import sys

# Each task unpickles its own copy of this module, so per-worker state lives in the environment.
GC_FREEZE_ENV_VAR = "REELRANK_SPARED_MODULES"


def freeze_loaded_modules() -> None:
    """Exclude this process's imported modules from garbage collection.

    Workers run the garbage collector after every task, and traversing NumPy, pandas and Arrow takes
    longer than many training steps. Objects are still freed by reference counting.
    """
    module_count = str(len(sys.modules))
    if os.environ.get(GC_FREEZE_ENV_VAR) != module_count:
        os.environ[GC_FREEZE_ENV_VAR] = module_count
        gc.collect()
        gc.freeze()
