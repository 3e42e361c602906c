"""Allocator tuning that lets a Python worker reuse memory across blocks.

By default, both the C library and Arrow release large arrays to the OS as soon as they are freed.
A task that works block by block then has every page mapped and zeroed again for each block, which
on a virtual machine can take longer than the computation itself.
"""

import ctypes
import platform
from functools import cache

import pyarrow as pa

# Maximum free memory that a worker retains at the top of its heap.
TRIM_THRESHOLD_BYTES = 2**28
# Larger allocations still use mmap and are released when freed. glibc accepts no higher threshold.
MMAP_THRESHOLD_BYTES = 2**25

# ``mallopt`` parameter ids from glibc's malloc.h.
M_TRIM_THRESHOLD = -1
M_MMAP_THRESHOLD = -3


@cache
def reuse_freed_memory() -> None:
    """Make NumPy and Arrow share one heap that retains freed memory for the rest of this process.

    This affects performance only, and is a no-op on platforms without glibc.
    """
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(M_TRIM_THRESHOLD, TRIM_THRESHOLD_BYTES)
        mallopt(M_MMAP_THRESHOLD, MMAP_THRESHOLD_BYTES)
        pa.set_memory_pool(pa.system_memory_pool())
