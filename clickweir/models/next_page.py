"""Next-page prediction for sessions."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.analytics.journeys import ordered_journeys
from clickweir.functions.pages import page_section
from clickweir.functions.times import EVENT_TIME, day_start
from clickweir.operators.ordering import Running, Shift
from clickweir.operators.ranking import top_per_group
from clickweir.storage import checkpoint_eagerly, stored

NUM_PREDICTIONS = 3
# A page transition observed only once is less informative than the section-level counts.
MIN_PAGE_TRANSITIONS = 2
BACKOFF_LEVELS = ("previous_page", "previous_section", "anywhere")


@dataclass(frozen=True)
class NextPageModel:
    """Backoff model of the most likely next `pages` for each `context`, at page, section and global level.

    The most specific level takes priority, and broader levels fill the remaining prediction slots.
    """

    favourites: DataFrame

    @classmethod
    def learn(cls, steps: DataFrame) -> Self:
        """Fit the model on the output of `journey_steps`."""
        transitions = _with_section(
            steps.groupBy("previous_page", "page_url").count()
        ).withColumn("anywhere", F.lit(""))
        counts = (
            transitions.unpivot(
                ["page_url", "count"], list(BACKOFF_LEVELS), "level", "context"
            )
            .where(F.col("context").isNotNull())
            .groupBy("level", "context", "page_url")
            .agg(F.sum("count").alias("count"))
            .where(
                (F.col("level") != "previous_page")
                | (F.col("count") >= MIN_PAGE_TRANSITIONS)
            )
        )
        top_pages = top_per_group(
            counts, ["level", "context"], [F.desc("count"), "page_url"], NUM_PREDICTIONS
        )
        pages = F.sort_array(F.collect_list(F.struct("rank", "page_url")))["page_url"]
        return cls(
            stored(top_pages.groupBy("level", "context").agg(pages.alias("pages")))
        )

    def guess(self, df: DataFrame) -> DataFrame:
        """Predict next pages from `previous_page` and add them as `guesses`, best first."""
        joined = _with_section(df)
        for level in ("previous_page", "previous_section"):
            joined = joined.join(
                self._at(level).toDF(level, f"after_{level}"), level, "left"
            )
        joined = joined.withColumn(
            "after_anywhere", self._at("anywhere").select("pages").scalar()
        )
        candidates = F.concat(
            *(F.coalesce(f"after_{level}", F.array()) for level in BACKOFF_LEVELS)
        )
        return joined.select(
            *df.columns,
            F.slice(F.array_distinct(candidates), 1, NUM_PREDICTIONS).alias("guesses"),
        )

    def _at(self, level: str) -> DataFrame:
        return self.favourites.where(F.col("level") == level).select("context", "pages")


def journey_steps(clicks: DataFrame) -> DataFrame:
    """Return each click of a journey with its `position`, `previous_page` and session start time (`started`)."""
    numbered = ordered_journeys(clicks).running(
        position=Running(F.sum, F.lit(1)), started=Running(F.min, EVENT_TIME)
    )
    return numbered.then_by("position").shifted(previous_page=Shift("page_url", -1))


def backtest(clicks: DataFrame, cutoff: date) -> DataFrame:
    """Train on data before `cutoff` and predict every click except the first in sessions that start later."""
    steps = checkpoint_eagerly(journey_steps(clicks))
    model = NextPageModel.learn(steps.where(F.col(EVENT_TIME) < day_start(cutoff)))
    holdout = steps.where(
        (F.col("started") >= day_start(cutoff)) & (F.col("position") > 1)
    )
    return model.guess(holdout).select(
        "session_id", F.col("position").cast("int"), "page_url", "guesses"
    )


def _with_section(df: DataFrame) -> DataFrame:
    return df.withColumn("previous_section", page_section("previous_page"))
