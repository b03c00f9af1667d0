"""Run a streaming job from the command line.

    python -m tickwise.streaming final-bars --landing L --sink S --checkpoint C
    python -m tickwise.streaming sector-volume --landing L --listings T --bars B --sink S \
        --checkpoint C
    python -m tickwise.streaming distinct-updates --landing L --sink S --checkpoint C \
        [--late-sink S2]
    python -m tickwise.streaming update-activity --landing L --sink S --checkpoint C \
        [--lateness "2 days"]
    python -m tickwise.streaming merge-feed --landing L --history H --checkpoint C [--seed P]
    python -m tickwise.streaming new-highs --landing L --history P --sink S --checkpoint C
    python -m tickwise.streaming ingest-lines --landing L --sink S --quarantine Q --checkpoint C

By default a job processes what has landed and stops; ``--every "30 seconds"`` keeps
it running with that trigger interval.  Restarting with the same checkpoint
continues where the previous run stopped.
"""

from __future__ import annotations

import argparse

from tickwise.session import build_session
from tickwise.streaming import feed, highs, lines


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="tickwise.streaming")
    ap.add_argument("job")
    ap.add_argument("--landing", required=True)
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--sink")
    ap.add_argument("--bars")
    ap.add_argument("--listings")
    ap.add_argument("--late-sink")
    ap.add_argument("--lateness")
    ap.add_argument("--history")
    ap.add_argument("--seed", help="stored prices to seed an empty history with")
    ap.add_argument("--granularity", default="day", choices=["day", "month"])
    ap.add_argument("--quarantine")
    ap.add_argument("--every", help="trigger interval for a continuous run, e.g. '30 seconds'")
    ap.add_argument("--max-files-per-trigger", type=int)
    ap.add_argument("--master")
    a = ap.parse_args(argv)
    spark = build_session(a.master)
    trigger = {"processing_time": a.every} if a.every else {"available_now": True}
    trigger["max_files_per_trigger"] = a.max_files_per_trigger
    if a.job == "final-bars":
        q = feed.start_final_bars(spark, a.landing, a.sink, a.checkpoint, **trigger)
    elif a.job == "sector-volume":
        q = feed.start_final_bars(spark, a.landing, a.bars, a.checkpoint,
                                  listings=spark.read.parquet(a.listings), sector_sink=a.sink,
                                  **trigger)
    elif a.job == "distinct-updates":
        q = feed.start_distinct_updates(spark, a.landing, a.sink, a.checkpoint,
                                        late_sink=a.late_sink, **trigger)
    elif a.job == "update-activity":
        q = feed.start_update_activity(spark, a.landing, a.sink, a.checkpoint,
                                       lateness=a.lateness, **trigger)
    elif a.job == "merge-feed":
        if a.seed:
            feed.init_history(spark.read.parquet(a.seed), a.history, a.granularity)
        q = feed.start_merge_feed_into_history(spark, a.landing, a.history, a.checkpoint,
                                               granularity=a.granularity, **trigger)
    elif a.job == "new-highs":
        q = highs.start_new_highs(spark, a.landing, spark.read.parquet(a.history), a.sink, a.checkpoint, **trigger)
    elif a.job == "ingest-lines":
        q = lines.start_price_line_ingest(
            spark, a.landing, a.sink, a.quarantine, a.checkpoint, prefix=a.landing,
            available_now=not a.every, processing_time=a.every or "10 seconds",
            max_files_per_trigger=a.max_files_per_trigger)
    else:
        raise SystemExit(f"unknown job {a.job}")
    q.awaitTermination()


if __name__ == "__main__":
    main()
