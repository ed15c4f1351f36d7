"""Streaming jobs over inspections and citations that arrive out of event-time order.

The first three jobs reduce each micro-batch to partial aggregates per key, merge them with the stored
aggregates and upsert only the affected keys. Merging is order-independent, so late rows update
earlier results and hot restaurant keys are pre-aggregated before the shuffle.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scullery.analytics.star import IS_DATED, filter_graded, roll_up
from scullery.operators.groups import top_per_key
from scullery.operators.skew import find_hot_keys, salt_count_column
from scullery.operators.structure import aggregate
from scullery.sources.store import Draft
from scullery.streaming.job import StreamJob
from scullery.streaming.keyed_table import KeyedTable


class WeeklyInspections(StreamJob):
    """Aggregates inspection count, closure count and mean score by week and borough."""

    answer = "weeks"
    table = KeyedTable(
        answer,
        ["week_start", "boro"],
        "SELECT week_start, boro, inspections, closures, try_divide(tenths, scored * 10) AS avg_score FROM newest",
    )

    def __init__(self, spark: SparkSession, folder: str, restaurants: DataFrame):
        super().__init__(spark, folder)
        self.boroughs = restaurants.select("camis", "boro")

    def plan(self, inspections: DataFrame) -> DataFrame:
        week_start = F.trunc("inspection_date", "week").alias("week_start")
        return inspections.filter(IS_DATED).select(
            "camis", week_start, "is_closed", "score"
        )

    def write(self, batch: DataFrame, draft: Draft) -> None:
        measures = {
            "inspections": F.count("*"),
            "closures": F.count_if("is_closed"),
            "scored": F.count("score"),
            "tenths": F.expr("sum(bigint(score * 10))"),
        }
        batch_totals = roll_up(
            batch, self.boroughs, ["week_start"], "left", **measures
        ).drop("restaurants")
        combined_df = self.table.with_stored(draft.base, batch_totals)
        self.table.upsert(
            draft,
            aggregate(
                combined_df, self.table.keys, **{name: F.sum(name) for name in measures}
            ),
        )


class GradeDrops(StreamJob):
    """Flags restaurants whose latest letter grade is worse than the previous one. Stores two grades per restaurant."""

    answer = "alerts"
    table = KeyedTable(
        answer,
        ["camis"],
        """SELECT camis, last.inspection_id, last.inspection_date, last.grade,
                  previous.inspection_date AS previous_date, previous.grade AS previous_grade
           FROM newest WHERE last.grade > previous.grade""",
    )

    def plan(self, inspections: DataFrame) -> DataFrame:
        return filter_graded(inspections).selectExpr(
            "camis", "struct(inspection_date, inspection_id, grade) AS visit"
        )

    def write(self, batch: DataFrame, draft: Draft) -> None:
        combined_df = self.table.with_stored(draft.base, self._last_two(batch))
        visits = combined_df.selectExpr(
            "camis", "explode(array_compact(array(last, previous))) AS visit"
        )
        self.table.upsert(draft, self._last_two(visits))

    @staticmethod
    def _last_two(visits: DataFrame) -> DataFrame:
        return aggregate(
            top_per_key(visits, ["camis"], [F.desc("visit")], 2, "recency"),
            ["camis"],
            last=F.max("visit"),
            previous=F.expr("max(visit) FILTER (WHERE recency = 2)"),
        )


class InspectionCycles(StreamJob):
    """Sessionizes each restaurant's inspections into cycles. A gap longer than ``gap_days`` starts a new cycle.

    All cycles of a restaurant are stored in one row. They are months apart, so the array stays small.
    """

    answer = "cycles"
    table = KeyedTable(answer, ["camis"], "SELECT camis, inline(cycles) FROM newest")

    def __init__(self, spark: SparkSession, folder: str, gap_days: int = 120):
        super().__init__(spark, folder)
        self.gap_days = gap_days

    def plan(self, inspections: DataFrame) -> DataFrame:
        return inspections.filter(IS_DATED).selectExpr(
            "camis",
            "inspection_date AS cycle_start",
            "inspection_date AS cycle_end",
            "1 AS inspections",
            "int(is_closed IS TRUE) AS closures",
            "score AS worst_score",
        )

    def write(self, batch: DataFrame, draft: Draft) -> None:
        daily_df = self._combine(batch.withColumn("cycle", F.col("cycle_start")))
        combined_df = self.table.with_stored(draft.base, self._cycles(daily_df))
        self.table.upsert(
            draft, self._cycles(combined_df.select("camis", F.inline("cycles")))
        )

    def _cycles(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are within ``gap_days``. The window has at most about one row per day."""
        window = Window.partitionBy("camis").orderBy("cycle_start")
        max_prior_end = F.max("cycle_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = intervals.withColumn(
            "is_new", F.datediff("cycle_start", max_prior_end) > self.gap_days
        )
        cycles = self._combine(
            flagged_df.withColumn("cycle", F.count_if("is_new").over(window))
        )
        return aggregate(
            cycles, ["camis"], cycles=F.collect_list(F.struct(*cycles.columns[1:]))
        )

    @staticmethod
    def _combine(intervals: DataFrame) -> DataFrame:
        return aggregate(
            intervals,
            ["camis", "cycle"],
            cycle_start=F.min("cycle_start"),
            cycle_end=F.max("cycle_end"),
            inspections=F.sum("inspections"),
            closures=F.sum("closures"),
            worst_score=F.max("worst_score"),
        ).drop("cycle")


class ClosureCitations(StreamJob):
    """Joins each closure to the restaurant's critical citations from the preceding ``lookback_days``.

    The join key is the restaurant, a time bucket the size of the lookback window, and a salt. Each
    citation has one key; closures are rare, so they are replicated to every key they could match. This
    spreads a hot key's state across buckets and salts, and only compares rows that are close in time.

    Every restaurant gets at least ``salts`` salts. Hot keys in ``expected_violations``, a static table
    representative of the stream, get one salt per ``citations_per_salt`` citations. Join keys are part of
    the state, so their layout is fixed on the first run, saved next to the checkpoint and reused on restart.
    """

    answer = "pairs"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        expected_violations: DataFrame | None = None,
        lookback_days: int = 90,
        salts: int = 8,
        citations_per_salt: int = 1000,
    ):
        super().__init__(spark, folder)
        layout_path = self.folder / "layout.json"
        camis_hash = F.xxhash64("camis")
        if not layout_path.exists():
            hot_keys = (
                {}
                if expected_violations is None
                else find_hot_keys(
                    expected_violations.filter("is_critical"),
                    camis_hash,
                    citations_per_salt,
                )
            )
            temp_path = self.folder / f"_layout-{uuid.uuid4().hex}.json"
            temp_path.write_text(
                json.dumps(
                    {"lookback_days": lookback_days, "salts": salts, "hot": hot_keys}
                )
            )
            temp_path.move_to(layout_path)
        layout = json.loads(layout_path.read_text())
        if layout["lookback_days"] != lookback_days:
            raise ValueError(
                f"this job was started with a lookback of {layout['lookback_days']} days"
            )
        self.lookback_days = lookback_days
        self.salts = F.greatest(
            F.lit(layout["salts"]), salt_count_column(layout["hot"], camis_hash)
        )

    def plan(self, inspections: DataFrame, violations: DataFrame) -> DataFrame:
        def period_sql(days_back: int) -> str:
            return f"floor((unix_date(inspection_date) - {days_back}) / {self.lookback_days + 1})"

        closures = (
            inspections.filter(f"is_closed AND {IS_DATED}")
            .withColumn(
                "period",
                F.expr(
                    f"explode(sequence({period_sql(self.lookback_days)}, {period_sql(0)}))"
                ),
            )
            .withColumn("salt", F.explode(F.sequence(F.lit(0), self.salts - 1)))
            .selectExpr(
                "camis",
                "period",
                "salt",
                "inspection_id",
                "inspection_date AS closed_on",
            )
        )
        citations = violations.filter(f"is_critical AND {IS_DATED}").select(
            "camis",
            F.expr(f"{period_sql(0)} AS period"),
            F.pmod(F.xxhash64("violation_id"), self.salts).alias("salt"),
            "violation_id",
            F.col("inspection_date").alias("cited_on"),
            "violation_code",
        )
        return (
            closures.join(citations, ["camis", "period", "salt"])
            .filter(f"datediff(closed_on, cited_on) BETWEEN 0 AND {self.lookback_days}")
            .select(
                "inspection_id",
                "violation_id",
                "camis",
                "closed_on",
                "cited_on",
                "violation_code",
            )
        )

    def write(self, batch: DataFrame, draft: Draft) -> None:
        draft.append(self.answer, batch)
