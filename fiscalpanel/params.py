"""Run parameters of the weekly jobs.

Jobs never read the clock: the run date and every business setting are
parameters. Each field can be set on the Spark session as
``spark.fiscalpanel.<field>`` (for example ``--conf spark.fiscalpanel.as_of=2025-01-17``);
lists are comma-separated. The defaults reproduce the weekly run of Friday
2025-01-10.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.fiscalpanel."


@dataclasses.dataclass(frozen=True)
class RunParams:
    # Friday of the weekly run; the data cutoff is the Wednesday before.
    as_of: dt.date = dt.date(2025, 1, 10)
    # Card programmes of the core panel used for denominators.
    panel_cobrands: tuple[int, ...] = (40012017, 40012033)
    # Period suppressed in the final calendar-shift reports, and the
    # companies it is always suppressed for.
    suppressed_label: str = "Prelim4Q2024"
    named_parents: tuple[str, ...] = ("marvena_stores",)
    # SQL batch: scripts left out of the weekly run, and where a resumed run starts.
    sql_exclusions: tuple[str, ...] = ("adhoc/11_scratch.sql",)
    resume_from: str = "qc/08_covered_parents.sql"
    # Load time (UTC) at which a past run read its deliveries.
    load_time: dt.datetime = dt.datetime(2025, 1, 9, 0, 0, 0, tzinfo=dt.UTC)
    # Period totals are brought up to date with deliveries loaded until the
    # second time (UTC). The first, if set, is where they start anew; without
    # it, the refresh goes on from the last one.
    refresh_from: dt.datetime | None = dt.datetime(2025, 1, 6, 0, 0, 0, tzinfo=dt.UTC)
    refresh_to: dt.datetime = dt.datetime(2025, 1, 10, 0, 0, 0, tzinfo=dt.UTC)
    # Fridays of a calendar backfill, both ends included.
    backfill_first: dt.date = dt.date(2024, 1, 5)
    backfill_last: dt.date = dt.date(2025, 1, 10)
    # Fridays whose deliveries are replayed, both ends included.
    replay_first: dt.date = dt.date(2021, 1, 8)
    replay_last: dt.date = dt.date(2025, 1, 10)
    # Where published tables and files go; unset means a folder under the
    # session's shared checkpoint folder.
    output_dir: str | None = None

    @classmethod
    def from_conf(cls, spark: SparkSession) -> RunParams:
        """Defaults, overridden by ``spark.fiscalpanel.*`` settings of the session."""
        values = {}
        for f in dataclasses.fields(cls):
            raw = spark.conf.get(CONF_PREFIX + f.name, None)
            if raw is None:
                continue
            values[f.name] = _parse(f.name, raw, getattr(cls(), f.name))
        return cls(**values)


def _parse(name: str, raw: str, default: object) -> object:
    if isinstance(default, dt.datetime):
        if name == "refresh_from" and not raw.strip():
            return None
        v = dt.datetime.fromisoformat(raw)
        return v if v.tzinfo else v.replace(tzinfo=dt.UTC)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(raw)
    if isinstance(default, tuple):
        items = [s.strip() for s in raw.split(",") if s.strip()]
        if default and isinstance(default[0], int):
            return tuple(int(s) for s in items)
        return tuple(items)
    return raw


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set on the session")
    return path.rstrip("/")


def output_root(spark: SparkSession, params: RunParams) -> str:
    return (params.output_dir or f"{shared_dir(spark)}/fiscalpanel").rstrip("/")
