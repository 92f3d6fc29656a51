"""The decoder of disguised words against a search over all paths."""

import itertools
import math

import numpy as np
import pytest

from flipline.llm import toxicity


def all_paths(restorer, written):
    """Every reading of the signs with its score: a sign is one of its letters, a repeated letter may be one too many."""
    paths = [(0.0, "")]
    for sign in written:
        ahead = []
        for score, text in paths:
            if sign.isalpha():
                readings = [(sign, 0.0)]
                if text.endswith(sign):
                    ahead.append((score + toxicity.REPEAT, text))
            else:
                readings = [(c, toxicity.DISGUISE) for c in toxicity.LOOK_ALIKES.get(sign, "")]
                if not readings:
                    ahead.append((score, text))
            for c, cost in readings:
                a, b = ([0, 0] + [toxicity.symbol(x) for x in text])[-2:]
                ahead.append((score + cost + restorer.chances[a][b][toxicity.symbol(c)], text + c))
        paths = ahead
    ends = [([0, 0] + [toxicity.symbol(x) for x in text])[-2:] for _, text in paths]
    return {text: score + restorer.chances[a][b][0] for (score, text), (a, b) in sorted(zip(paths, ends))}


@pytest.mark.parametrize("seed", range(3))
def test_best_of_all_paths(seed):
    counts = np.random.default_rng(seed).gamma(0.3, size=(toxicity.SYMBOLS,) * 3) + 1e-6
    restorer = toxicity.Restorer(np.log(counts / counts.sum(axis=2, keepdims=True)))
    for written in map("".join, itertools.product("il1|*é", repeat=5)):
        readings = all_paths(restorer, written)
        found = restorer.decoded(written)
        assert math.isclose(readings[found], max(readings.values())), written
