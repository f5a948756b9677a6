"""The monthly run: profile, silver, gold, published monthly gold, publish, scoring.

Steps run strictly in order; a step starts only after the one before it
succeeded.  A failing step is retried (a lost executor or a transient
storage error often clears on a second attempt); if it fails again the run
stops and re-raises, leaving later steps unrun.  Every table is replaced
through a staging folder, so re-running a step is safe.  Finished steps are
marked, and a run restarted in the same folder goes on after the last of them.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import run_dir
from tripmart.operators import model as tip
from tripmart.plans import bronze, gold
from tripmart.plans import model as tip_jobs
from tripmart.plans.load import load_silver, publish_tables, read_silver
from tripmart.sources.storage import mark, path_exists, read_stored, write_overwrite

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """A step of the monthly run failed on every attempt."""


def run_step(name: str, step: Callable[[], object], attempts: int = 2) -> object:
    """Run ``step``, retrying it up to ``attempts`` times in all."""
    for attempt in range(1, attempts + 1):
        try:
            log.info("step %s, attempt %d", name, attempt)
            return step()
        except Exception as exc:
            log.warning("step %s failed on attempt %d: %s", name, attempt, exc)
            if attempt == attempts:
                raise StepFailed(f"step {name} failed after {attempts} attempts") from exc
    raise AssertionError("unreachable")


@dataclass(frozen=True)
class Step:
    """A step of the run; ``tables`` are those that it stores."""

    name: str
    run: Callable[[], object]
    tables: tuple[str, ...] = ()


def monthly_steps(spark: SparkSession, data_dir: str, root: str) -> list[Step]:
    """The steps of a monthly run below ``root``; each reads what it needs from the stored tables."""
    gold_root = os.path.join(root, "gold")
    silver = lambda: read_silver(spark, os.path.join(root, "silver"))
    hourly, location, monthly = gold.GOLD_TABLES

    def scores() -> None:
        model = tip_jobs.load_model(spark, data_dir)
        tables = gold.read_gold(spark, gold_root)
        rows = tip.enrich(tip_jobs.sample_of(silver()), tip.hourly_features(tables[hourly]), tip.location_features(tables[location]))
        write_overwrite(tip.score(rows, model), os.path.join(root, "scores"))
        write_overwrite(tip.regression_metrics(read_stored(spark, os.path.join(root, "scores"))), os.path.join(root, "metrics"))

    return [
        Step("profile", lambda: bronze.save_profile_report(spark, data_dir, os.path.join(root, "reports"))),
        Step("silver", lambda: load_silver(spark, data_dir, os.path.join(root, "silver")), ("silver",)),
        Step("gold", lambda: gold.build_gold(silver(), gold_root, min_year_table=False), (hourly, location, monthly)),
        Step("monthly_gold", lambda: gold.store_monthly(gold.published_monthly(silver()), os.path.join(gold_root, monthly)), (monthly,)),
        Step("publish", lambda: publish_tables(gold.read_gold(spark, gold_root), os.path.join(root, "warehouse")).collect()),
        Step("scoring", scores),
    ]


def run_steps(spark: SparkSession, steps: list[Step], root: str) -> set[str]:
    """Run the ``steps`` that no earlier run below ``root`` has finished; return the tables stored.

    A finished step leaves a mark, so a restart goes on where the last run
    stopped.  From the first step without a mark on, all steps run.
    """
    stored: set[str] = set()
    resumed = False
    for i, step in enumerate(steps):
        done = os.path.join(root, "finished-steps", f"{i}-{step.name}")
        if not resumed and path_exists(spark, done):
            continue
        resumed = True
        run_step(step.name, step.run)
        mark(spark, done)
        stored.update(step.tables)
    return stored


def monthly_run(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run every open step under ``root``; each stored table with its row count, and whether an earlier run stored it."""
    stored = run_steps(spark, monthly_steps(spark, data_dir, root), root)
    tables = {"silver": read_silver(spark, os.path.join(root, "silver")), **gold.read_gold(spark, os.path.join(root, "gold"))}
    return reduce(DataFrame.union, [frame.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(name not in stored).alias("reused")) for name, frame in tables.items()])


def monthly_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly run over a data folder, written to a new run folder."""
    return monthly_run(spark, data_dir, run_dir(spark, "monthly")).drop("reused")
