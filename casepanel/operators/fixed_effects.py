"""Least squares with an effect for every unit and every day, and errors clustered by unit.

Effects of units are removed by taking each unit's own means away.  The effects of days are solved for: one
pass adds up the cross products of day markers, target and terms over all units.  The result is as wide as
the calendar, however many units there are, and is solved in one place.  A second pass over the units gives
the clustered errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.session import work_dir

#: Variation of a term, as a share of its size, or of its own part in it, below which it counts as none.
TOLERANCE = 1e-9


def _units(batches: Iterator[pa.RecordBatch], first_day: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per unit the days it has, from 0, and its values less their means."""
    for batch in batches:
        lists = batch.column("rows")
        bounds, rows = lists.offsets.to_numpy(), lists.flatten()
        day = rows.field("day").to_numpy() - first_day
        values = np.stack([rows.field(f"v{i}").to_numpy() for i in range(width)], axis=1)
        for a, b in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0], strict=True):
            yield day[a:b], values[a:b] - values[a:b].mean(axis=0)


def _cross_products(first_day: int, days: int, width: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((days + width, days + width))
        for day, values in _units(batches, first_day, width):
            total[np.ix_(day, day)] -= 1 / len(day)
            total[day, day] += 1
            total[day, days:] += values
            total[days:, days:] += values.T @ values
        for i in np.flatnonzero(total.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([int(i)], pa.int32()), pa.array([total[i]])], names=["i", "products"])
    return add_up


def _scores(first_day: int, width: int, day_effects, slopes: np.ndarray):
    """The sum over units of the outer product of what each adds to the normal equations."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width - 1, width - 1))
        for day, values in _units(batches, first_day, width):
            effects = day_effects.value[day]
            left = values - (effects - effects.mean(axis=0))
            score = left[:, 1:].T @ (left[:, 0] - left[:, 1:] @ slopes)
            total += np.outer(score, score)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["scores"])
    return add_up


def two_way_regression(rows: DataFrame, unit: str, date: str, target: str, terms: list[str]) -> DataFrame:
    """(term, coefficient, std_error, n) of ``target`` on ``terms`` with effects of ``unit`` and ``date``.

    ``rows`` holds one row per unit and date, without NULLs.  Errors are clustered by unit, without a
    correction for small samples.  There are no rows when the coefficients are not unique.  The calendar's
    days squared, at 8 bytes each, must fit into a task and the driver (ten years: 107 MB).
    """
    spark = rows.sparkSession
    work_dir(spark)
    columns, width = [target, *terms], len(terms) + 1
    values = [F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)]
    units = (rows.groupBy(unit).agg(F.sort_array(F.collect_list(F.struct(F.unix_date(date).alias("day"), *values))).alias("rows"))
             .select("rows").checkpoint(eager=True))
    flat = units.select(F.inline("rows"))
    facts = flat.agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first"), F.max("day").alias("last"),
                     *[F.sum(F.col(f"v{i}") ** 2).alias(f"s{i}") for i in range(width)]).first()
    schema = "term string, coefficient double, std_error double, n bigint"
    nothing = spark.createDataFrame([], schema)
    if not facts["n"]:
        return nothing
    first_day, days = facts["first"], facts["last"] - facts["first"] + 1

    add = lambda x, y: F.zip_with(x, y, lambda a, b: a + b)
    products = (units.mapInArrow(_cross_products(first_day, days, width), "i int, products array<double>").groupBy("i")
                .agg(F.collect_list("products").alias("parts"))  # one part per task
                .select("i", F.reduce(F.slice("parts", 2, F.size("parts")), F.col("parts")[0], add).alias("products")).toArrow())
    total = np.zeros((days + width, days + width))
    total[products["i"].to_numpy()] = np.stack(products["products"].to_numpy())
    by_day, shared, own = total[:days, :days], total[:days, days:], total[days:, days:]
    effects = np.linalg.lstsq(by_day, shared, rcond=TOLERANCE)[0]
    left = own - shared.T @ effects
    spread = np.diag(left)[1:]
    if (spread <= TOLERANCE * np.array([facts[f"s{i}"] for i in range(1, width)])).any():
        return nothing
    scale = np.sqrt(spread)
    if np.linalg.eigvalsh(left[1:, 1:] / np.outer(scale, scale))[0] <= TOLERANCE:
        return nothing
    inverse = np.linalg.inv(left[1:, 1:])
    slopes = inverse @ left[1:, 0]

    shared_effects = spark.sparkContext.broadcast(effects)
    scores = units.mapInArrow(_scores(first_day, width, shared_effects, slopes), "scores array<double>")
    middle = scores.agg(*[F.sum(F.col("scores")[i]) for i in range((width - 1) ** 2)]).first()
    errors = np.sqrt(np.diag(inverse @ np.reshape(middle, (width - 1, width - 1)) @ inverse))
    return spark.createDataFrame([(t, float(b), float(e), facts["n"]) for t, b, e in zip(terms, slopes, errors, strict=True)],
                                 schema)
