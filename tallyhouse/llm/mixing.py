"""Sample a corpus to target shares with iterative proportional fitting (raking) on DataFrames.

Tokens are summed per cell: one combination of values of the target columns, such as source,
language and topic. Cell weights are rescaled to each column's targets in turn until all margins
converge (Deming and Stephan, 1940). A cell's weight, capped at 1, is the sampling probability of
its documents. Sampling is without replacement.
"""

import warnings
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import any_of, named
from tallyhouse.operators.joins import lookup
from tallyhouse.runtime import materialize

# Maps a column value and its corpus token count to a relative weight.
Target = Callable[[Column, Column], Column]
# Adds a ``total`` column: the sum of an amount over all cells with the same margin value.
_TotalsFn = Callable[[DataFrame, str, Column], DataFrame]

_SWEEPS_PER_PASS = 5
_SAMPLING_RESOLUTION = 1 << 53
_KEYWORD_LETTERS = 8


def fixed_shares(shares: Mapping[str | None, float]) -> Target:
    """Build a target from relative shares per value. Unlisted values are excluded from the mix."""
    if any(share < 0 for share in shares.values()):
        raise ValueError("Shares cannot be negative.")

    def target(value: Column, _tokens: Column) -> Column:
        cases = (
            when(value.eqNullSafe(key), float(share)) for key, share in shares.items()
        )
        return coalesce(*cases, lit(0.0))

    return target


def temperature_shares(exponent: float) -> Target:
    """Build a target proportional to ``tokens ** exponent``: 1 keeps the mix, 0 is uniform."""
    return lambda _value, tokens: F.pow(tokens, exponent)


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``lang``, plus ``topic`` and ``n_tokens`` from the text.

    Text is tokenized on whitespace and ASCII punctuation. A document's keyword is its most
    frequent word of at least eight characters, and is hashed into one of ``topics`` buckets to
    give the topic. The topic is null if there is no such word, as in null or empty text.
    """
    words = regexp_extract_all(coalesce("text", lit("")), lit(r"[^\s\p{Punct}]++"), 0)
    long_words = F.filter("words", lambda word: length(word) >= _KEYWORD_LETTERS)
    hashes = sort_array(transform(long_words, lambda word: xxhash64(lower(word))))

    def make_state(
        word_hash: Column, count: Column, mode: Column, mode_count: Column
    ) -> Column:
        return array(word_hash, count, mode, mode_count).cast("array<long>")

    def update_state(acc: Column, word_hash: Column) -> Column:
        count = when(word_hash == acc[0], acc[1] + 1).otherwise(1)
        mode = when(count > acc[3], word_hash).otherwise(acc[2])
        return make_state(word_hash, count, mode, greatest(count, acc[3]))

    keyword = aggregate(
        hashes, make_state(*map(lit, (None, 0, None, 0))), update_state
    )[2]
    return docs.select("doc_id", "source", "lang", words.alias("words")).select(
        "doc_id",
        "source",
        "lang",
        concat(lit("topic"), pmod(keyword, lit(topics))).alias("topic"),
        size("words").cast("long").alias("n_tokens"),
    )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
    cells_per_task: int = 1_000_000,
) -> DataFrame:
    """Return each row's ``doc_id``, target columns, ``n_tokens``, ``probability`` and ``sampled``.

    In expectation, the sample contains ``token_share`` of the tokens, distributed over each column
    according to ``targets``. A value with too few tokens is sampled in full, and its shortfall is
    redistributed proportionally. If the targets conflict, a warning is issued after ``max_sweeps``
    and the result is closest to the first column's targets. Above ``cells_per_task`` cells, raking
    uses partial aggregation and joins, which gives the same result and avoids skew on hot keys.

    Null is a regular value in a target column, and null token counts are treated as zero. The
    random draw depends only on ``doc_id`` and ``seed``, so reruns select the same documents, and
    rows with the same id (including null) share a draw. Extra columns are ignored. Empty input
    returns no rows.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Give at least one target, and a token_share above 0 and at most 1."
        )
    margins = {
        f"margin_{index}": target for index, target in enumerate(targets.values())
    }
    tokens = greatest(col("n_tokens").cast("long"), lit(0))
    rows = docs.select("doc_id", *map(named, targets), tokens).toDF(
        "doc_id", *margins, "n_tokens"
    )
    rows = materialize(rows)
    cells = rows.groupBy(*margins).agg(F.sum("n_tokens").cast("double").alias("tokens"))
    cells = materialize(cells)
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    totals_fn = (
        _totals_in_single_partition if n_cells <= cells_per_task else _totals_by_join
    )
    cells = _with_target_tokens(
        cells, margins, token_share * (total_tokens or 0), totals_fn
    )
    cells = materialize(cells.withColumn("weight", lit(float(token_share))))
    raked = _rake(cells, list(margins), tolerance, max_sweeps, totals_fn)

    draw = (
        pmod(xxhash64(lit("mix"), lit(seed), "doc_id"), lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    weighted = lookup(rows, raked, list(margins), nulls_match=True).fillna(
        {"probability": 0.0}
    )
    decisions = weighted.withColumn("sampled", draw < col("probability"))
    return decisions.toDF("doc_id", *targets, "n_tokens", "probability", "sampled")


def _totals_in_single_partition(
    cells: DataFrame, margin: str, amount: Column
) -> DataFrame:
    """Add margin totals to a small table in one partition, so chained calls need no shuffle."""
    return cells.coalesce(1).withColumn(
        "total", F.sum(amount).over(Window.partitionBy(margin))
    )


def _totals_by_join(cells: DataFrame, margin: str, amount: Column) -> DataFrame:
    """Add margin totals to a table of any size, using map-side aggregation and a join."""
    cells = materialize(cells.drop("total"))
    totals = cells.groupBy(margin).agg(F.sum(amount).alias("total"))
    return lookup(cells, totals, [margin], nulls_match=True)


def _rake(
    cells: DataFrame,
    margins: list[str],
    tolerance: float,
    max_sweeps: int,
    totals_fn: _TotalsFn,
) -> DataFrame:
    """Fit each cell's ``weight`` to the margin targets and return its sampling ``probability``."""
    probability = when(col("exhausted"), 1.0).otherwise(least("weight", lit(1.0)))
    expected_tokens = col("tokens") * probability

    def scale_factor(margin: str) -> Column:
        return coalesce(try_divide(f"{margin}_goal", "total"), lit(1.0))

    for _ in range(0, max_sweeps, _SWEEPS_PER_PASS):
        for margin in margins[::-1] * _SWEEPS_PER_PASS:
            weight = col("weight") * scale_factor(margin)
            cells = totals_fn(cells, margin, expected_tokens).withColumn(
                "weight", weight
            )
        cells = cells.withColumn("error", lit(0.0))
        for margin in margins:
            error = greatest("error", F.abs(scale_factor(margin) - 1))
            cells = totals_fn(cells, margin, expected_tokens).withColumn("error", error)
        cells = materialize(cells)
        if cells.where(col("error") > tolerance).isEmpty():
            break
    else:
        warnings.warn(
            f"The targets do not all hold after {max_sweeps} sweeps.", stacklevel=3
        )
    return cells.select(*margins, probability.alias("probability"))


def _with_target_tokens(
    cells: DataFrame, margins: Mapping[str, Target], budget: float, totals_fn: _TotalsFn
) -> DataFrame:
    """Drop cells excluded by any target and add the target token count for each margin.

    A cell is ``exhausted`` if any of its margin values must be sampled in full.
    """
    for name, target in margins.items():
        share = target(col(name), col("total"))
        cells = totals_fn(cells, name, col("tokens")).withColumn(f"{name}_share", share)
    eligible = cells.where(~any_of(col(f"{name}_share") <= 0 for name in margins))
    for name in margins:
        eligible = totals_fn(eligible, name, col("tokens")).withColumnRenamed(
            "total", f"{name}_supply"
        )
    eligible = materialize(eligible)

    target_tokens = {}
    for name in margins:
        values = eligible.select(name, f"{name}_share", f"{name}_supply").distinct()
        level = _water_filling_level(values.toDF("value", "share", "supply"), budget)
        target_tokens[f"{name}_goal"] = least(
            f"{name}_supply", level * col(f"{name}_share")
        )
    exhausted = any_of(col(f"{name}_goal") >= col(f"{name}_supply") for name in margins)
    return eligible.withColumns(target_tokens).withColumn("exhausted", exhausted)


def _water_filling_level(values: DataFrame, budget: float) -> float:
    """Find the tokens per unit of share that meet the budget, capping each value at its supply."""
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("supply") <= level * col("share")
        n_capped, capped_tokens, uncapped_shares = values.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("supply")).otherwise(0.0)),
            F.sum(when(~is_capped, col("share"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_shares:
            return level
        level = (budget - capped_tokens) / uncapped_shares
        prev_n_capped = n_capped
