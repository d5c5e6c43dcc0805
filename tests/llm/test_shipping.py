"""Tests that objects serialized for executors work in a Python process that cannot import this library."""

import pickle
import subprocess
import sys

import numpy as np

from issuerbook.llm.cgk import Walks
from issuerbook.llm.hash_filter import BloomFilter
from issuerbook.llm.shipping import _CloudpickleWrapper

UNPICKLE_SCRIPT = """
import pickle, sys
sys.modules["issuerbook"] = None
known, walks, words = pickle.load(sys.stdin.buffer)
keys = walks.keys(words)
print(*keys[known.may_hold(keys)])
"""


def test_broadcast_objects_are_pickled_by_value(tmp_path):
    match_all_filter = BloomFilter(~np.zeros(1, np.uint64))
    walks = Walks.drawn(4, 3, seed=0)
    words = np.array([[1, 2, 3, 4]], np.uint64)
    payload = pickle.dumps(_CloudpickleWrapper((match_all_filter, walks, words)))
    stdout = subprocess.check_output(
        [sys.executable, "-c", UNPICKLE_SCRIPT], input=payload, cwd=tmp_path
    )
    assert list(map(int, stdout.split())) == walks.keys(words)[0].tolist()
