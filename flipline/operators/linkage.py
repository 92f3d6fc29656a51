"""Record linkage: how probable it is that two records describe the same product.

Each attribute of a pair agrees to some level or is missing.  How much a level says
is learned without labels: expectation-maximisation splits the pairs into matches
and others so that attributes are independent within both.  The pairs enter it only
as counts of equal agreement patterns, of which there are a few hundred at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipline.operators.matching import words

#: Levels of agreement between two texts: the part of the shorter one's words that the other has too,
#: in tenths.  -1 stands for a missing text.
MISSING, LEVELS = -1, 10
ROUNDS = 200


def agreement(ours: Column, theirs: Column) -> Column:
    """Level of agreement of two texts; case, outer spaces, punctuation and word order don't matter."""
    a, b = words(ours), words(theirs)
    shorter = F.least(F.size(a), F.size(b))
    return F.when(shorter > 0, F.floor(F.size(F.array_intersect(a, b)) * LEVELS / shorter).cast("int")).otherwise(MISSING)


def learn_weights(patterns: dict[tuple[int, ...], int]) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a match before seeing anything, and what each attribute's level adds to them.

    ``patterns`` counts the pairs of each combination of levels.  The search starts from the
    view that matches agree in most.  A level that no pair has adds nothing.
    """
    total = sum(patterns.values())
    size = len(next(iter(patterns), ()))
    share = {p: 0.99 if (seen := [v for v in p if v != MISSING]) and sum(seen) >= 0.8 * LEVELS * len(seen) else 0.01 for p in patterns}
    prior, weights = 0.0, [{} for _ in range(size)]
    for _ in range(ROUNDS):
        matched = sum(share[p] * n for p, n in patterns.items())
        # One imagined pair on either side keeps the odds finite.
        prior = math.log((matched + 1) / (total - matched + 1))
        for k in range(size):
            yes, no = dict.fromkeys(range(LEVELS + 1), 0.1), dict.fromkeys(range(LEVELS + 1), 0.1)
            for p, n in patterns.items():
                if p[k] != MISSING:
                    yes[p[k]] += share[p] * n
                    no[p[k]] += (1 - share[p]) * n
            yes_all, no_all = sum(yes.values()), sum(no.values())
            weights[k] = {v: math.log(yes[v] / yes_all) - math.log(no[v] / no_all) for v in yes}
        last, share = share, {p: probability(prior + sum(weights[k].get(v, 0.0) for k, v in enumerate(p))) for p in patterns}
        if max(abs(share[p] - last[p]) for p in patterns) < 1e-9:
            break
    return prior, weights


def probability(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def link_probability(pairs: DataFrame) -> DataFrame:
    """Add ``probability`` to pairs of records and drop their attributes.

    Every struct column with the fields ``ours`` and ``theirs`` is an attribute; the
    other columns stay.  Without any attribute a pair has the probability of all pairs.
    """
    names = [f.name for f in pairs.schema.fields if getattr(f.dataType, "names", None) == ["ours", "theirs"]]
    kept = [c for c in pairs.columns if c not in names]
    levels = pairs.select(*kept, *[agreement(F.col(f"{n}.ours"), F.col(f"{n}.theirs")).alias(f"__{n}") for n in names])
    counts = levels.groupBy(*[f"__{n}" for n in names]).count().collect()
    if not counts:
        return levels.select(*kept, F.lit(0.0).alias("probability"))
    prior, weights = learn_weights({tuple(r)[:-1]: r["count"] for r in counts})
    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        table = F.create_map(*[F.lit(x) for pair in weight.items() for x in pair])
        odds += F.coalesce(F.try_element_at(table, F.col(f"__{name}")), F.lit(0.0))
    return levels.select(*kept, (1 / (1 + F.exp(-odds))).alias("probability"))
