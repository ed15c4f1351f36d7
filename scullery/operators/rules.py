"""Define row-level cleaning rules and apply them in order."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Columns = dict[str, Column]
Reader = Callable[[str], Column]
Step = Callable[[DataFrame], DataFrame]


class Stages(NamedTuple):
    """The input and output projections of one or more rules."""

    readings: Columns
    results: Columns

    def apply(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(self.readings).withColumns(self.results)


class Rule:
    """Derives columns from other columns of the same row, in two stages.

    ``reads`` maps each input column to a reader that preprocesses it, e.g. by trimming or parsing.
    ``derive`` takes the preprocessed values and returns the columns to add or replace. The stages are
    separate projections because Spark would otherwise re-evaluate an expensive reader at every reference.
    """

    def __init__(self, reads: Mapping[str, Reader], derive: Callable[..., Columns]):
        self.reads = reads
        self.derive = derive
        self.__doc__ = derive.__doc__
        self._built: WeakKeyDictionary[SparkSession, Stages] = WeakKeyDictionary()

    def stages(self, spark: SparkSession) -> Stages:
        """Return the rule's expressions, cached per session because building them takes many JVM calls."""
        if spark not in self._built:
            input_exprs = {name: reader(name) for name, reader in self.reads.items()}
            self._built[spark] = Stages(
                input_exprs, self.derive(**{name: F.col(name) for name in self.reads})
            )
        return self._built[spark]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.stages(rows.sparkSession).apply(rows)


def rule(**reads: Reader) -> Callable[[Callable[..., Columns]], Rule]:
    """Return a decorator that builds a ``Rule`` from a function with one parameter per input column."""
    return partial(Rule, reads)


def apply_rules(rows: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply rules, or any other DataFrame transformations, in order.

    Consecutive rules that do not read each other's columns are batched into the same projections.
    """
    pending = Stages({}, {})
    for step in steps:
        if isinstance(step, Rule) and (
            pending.readings | pending.results
        ).keys().isdisjoint(step.reads):
            input_exprs, output_exprs = step.stages(rows.sparkSession)
            pending = Stages(
                pending.readings | input_exprs, pending.results | output_exprs
            )
        else:
            rows = step(pending.apply(rows))
            pending = Stages({}, {})
    return pending.apply(rows)
