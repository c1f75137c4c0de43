"""Round trips of the document splitter and the path glob, against plain-Python references."""

import glob
import gzip
import json
import re
import tracemalloc

import pyarrow as pa
from hypothesis import strategies as st
from hazewatch.sources.files import _GzippedWriter

JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner, max_size=3),
    max_leaves=8,
)


def _glob_matches(pattern: str, path: str) -> bool:
    """Brute-force matcher: '**' any run, '*' any run without '/', '?' one non-'/' character."""
    if not pattern:
        return not path
    if pattern.startswith("**"):
        return any(_glob_matches(pattern[2:], path[i:]) for i in range(len(path) + 1))
    if pattern[0] == "*":
        return any(_glob_matches(pattern[1:], path[i:]) for i in range(len(path) + 1) if "/" not in path[:i])
    if not path:
        return False
    if pattern[0] == "?":
        return path[0] != "/" and _glob_matches(pattern[1:], path[1:])
    return pattern[0] == path[0] and _glob_matches(pattern[1:], path[1:])


def _peak_mb(reset=False):
    """Largest memory that any Python worker has held since the last reset."""
    peaks = [0]
    for folder in glob.glob("/proc/[0-9]*"):
        try:
            with open(f"{folder}/cmdline", "rb") as command:
                if b"pyspark.daemon" not in command.read():
                    continue
            if reset:
                with open(f"{folder}/clear_refs", "w") as clear:
                    clear.write("5")
            with open(f"{folder}/status") as status:
                peaks += [int(line.split()[1]) // 1000 for line in status if line.startswith("VmHWM")]
        except OSError:  # the worker has ended
            continue
    return max(peaks)


def test_files_are_written_without_copies_of_all_their_texts(scratch):
    # Made-up texts, 20 MB in one batch.
    texts = [f"{i} é " + "x" * 200_000 for i in range(100)]
    batch = pa.RecordBatch.from_pydict({"path": [f"day/{i}.json.gz" for i in range(100)], "body": texts})
    writer = _GzippedWriter(f"file://{scratch}")
    tracemalloc.start()
    written = writer.write(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    writer.commit([written])
    assert peak < 5_000_000
    for i, text in enumerate(texts):
        with gzip.open(f"{scratch}/day/{i}.json.gz", "rt", encoding="utf-8") as stored:
            assert stored.read() == text
