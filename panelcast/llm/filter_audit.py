"""Audit of quality filters that overlap: what each one removes in every order, and its fair share.

Documents are first counted by the set of filters that they fail. These counts give the removals of every coalition
of filters, that is, the documents that fail any of its members. All else follows from the few coalitions: a step of
an order removes the difference of two of them. A filter's Shapley value is its coefficient in the weighted least-squares
fit of an additive model to all coalitions, constrained so that the coefficients add up to what all filters remove.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of n filters the weight of every coalition (a bit set) in its Shapley value.

    Solves the normal equations of the constrained fit exactly, with one right-hand side for each coalition.
    """
    every = (1 << n) - 1
    system = [[Fraction(0)] * (n + 1 + every + 1) for _ in range(n + 1)]
    for s in range(1, every):
        size = s.bit_count()
        kernel = Fraction(n - 1, math.comb(n, size) * size * (n - size))
        members = [i for i in range(n) if s >> i & 1]
        for i in members:
            system[i][n + 1 + s] += kernel
            for j in members:
                system[i][j] += kernel
    for i in range(n):
        system[i][n] = system[n][i] = Fraction(1)
    system[n][n + 1 + every] = Fraction(1)
    for c in range(n + 1):  # Gauss-Jordan elimination
        pivot = next(r for r in range(c, n + 1) if system[r][c])
        system[c], system[pivot] = system[pivot], system[c]
        system[c] = [x / system[c][c] for x in system[c]]
        for r in range(n + 1):
            if r != c and system[r][c]:
                system[r] = [x - system[r][c] * y for x, y in zip(system[r], system[c])]
    return [row[n + 1 :] for row in system[:n]]


def audit(rows: DataFrame, filters: Mapping[str, Column], part: Column, losses: Mapping[str, Column]) -> DataFrame:
    """What every filter removes at every step of every order, in each part of the rows.

    `filters` maps one-letter names to failure conditions, `losses` names further counts of removed rows, such as good
    ones. Returns for each `part`, `filter_order` and `step`: `kept` after the step; `removed` by it; `redundant`, rows
    that fail its filter but went before; `unique_fails`, rows that fail no other filter; the losses; and `shapley`,
    what its filter removes summed over all orders. A condition that is null counts as not met; a null part as the empty
    string; without rows the result is empty.
    """
    names, every = list(filters), (1 << len(filters)) - 1
    fails = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    counted = {"rows": F.lit(True), **losses}
    sets = rows.select(F.coalesce(part, F.lit("")).alias("part"), fails.alias("fails"), *[F.when(c, 1).otherwise(0).alias(n) for n, c in counted.items()])
    sets = sets.groupBy("part", "fails").agg(*[F.sum(n).alias(n) for n in counted])

    def gone(of: str, coalition: int) -> Column:
        return F.sum(F.when(F.col("fails").bitwiseAND(F.lit(coalition)) != 0, F.col(of)).otherwise(0))

    coalitions = sets.groupBy("part").agg(F.sum("rows").alias("all"), *[F.array(*[gone(n, s) for s in range(every + 1)]).alias(n) for n in counted])
    orders = math.factorial(len(names))
    share = []
    for weights in shapley_weights(len(names)):
        whole = [int(w * orders) for w in weights]
        share.append(sum((F.lit(w) * F.col("rows")[s] for s, w in enumerate(whole) if w), F.lit(0).cast("long")))
    steps = [
        {"filter_order": "".join(names[i] for i in order), "step": k + 1, "filter": f, "own": 1 << f, "before": sum(1 << i for i in order[:k])}
        for order in permutations(range(len(names))) for k, f in enumerate(order)
    ]
    menu = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: int, own: int, before: int>>")
    told = coalitions.select("*", F.array(*share).alias("shares"), F.inline(menu))
    own = F.col("own")
    after = F.col("before").bitwiseOR(own)

    def step(of: str) -> Column:
        return F.col(of)[after] - F.col(of)[F.col("before")]

    return told.select(
        "part", "filter_order", "step", (F.col("all") - F.col("rows")[after]).alias("kept"), step("rows").alias("removed"),
        (F.col("rows")[own] - step("rows")).alias("redundant"),
        (F.col("rows")[F.lit(every)] - F.col("rows")[F.lit(every) - own]).alias("unique_fails"),
        *[step(n).alias(n) for n in losses], F.col("shares")[F.col("filter")].alias("shapley"),
    )


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Judge every whole text by five filters: `short`, `repetitive`, `shouting`, `symbols` and `copy`.

    They fail texts under 50 words; with less than 65 % distinct words; with over 5 % capitals A-Z; with any of
    `#$%&*|`; and equal to a text with a smaller identifier. Null counts as empty. A row without an identifier is never
    a copy. Returns the identifier, the columns `keep` and the five flags; repeated rows stay, other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    judged = docs.select(F.col(id_col).alias("id"), *keep, text.alias("text"), F.sha2(text, 256).alias("digest"), words.alias("words")).select(
        "id", *keep, "digest", (F.size("words") < 50).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("shouting"),
        F.col("text").rlike(r"[#$%&*|]").alias("symbols"),
    )
    # The first identifier of each text meets its own rows only, so a text with very many copies is no hot key.
    first = docs.groupBy(F.sha2(text, 256).alias("digest")).agg(F.min(id_col).alias("id")).where("id is not null").withColumn("first", F.lit(True))
    told = judged.join(first, ["digest", "id"], "left")
    return told.select(F.col("id").alias(id_col), *keep, "short", "repetitive", "shouting", "symbols", (F.col("first").isNull() & F.col("id").isNotNull()).alias("copy"))
