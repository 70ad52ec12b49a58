"""Command line: run a batch job over a table root, keep the archive stream
running over a landing folder of message files, or keep the whole way from
landing listing files to the daily report running.

    python -m mentionflow run daily_report --root /data/mentions --out /data/reports/daily
    python -m mentionflow archive --root /data/mentions --messages /data/landing \\
        --sink /data/archive --checkpoint /data/checkpoints/archive --trigger "1 minute"
    python -m mentionflow live-report --root /data/mentions --folder /data/live --trigger "1 minute"
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from mentionflow import schemas
from mentionflow.plans import archive, attention, discovery, ingest, inputs, listings, messages, reports, spans
from mentionflow.sources.messages import stream_messages
from mentionflow.streaming import archive as archive_stream
from mentionflow.streaming import ingest as ingest_stream
from mentionflow.streaming import closing, history, live_report, post_totals, totals
from mentionflow.streaming.runtime import landing_stream

_MODULES = [
    listings, messages, reports, attention, discovery, spans, ingest, archive, archive_stream, totals, post_totals, closing, history,
    live_report, ingest_stream,
]


def jobs() -> dict:
    """Every public ``(spark, root)`` job of the package, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    """Parse the command line and run the chosen job or stream."""
    parser = argparse.ArgumentParser(prog="mentionflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a batch job and show or write its result")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("--root", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", help="write the result as Parquet here (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    arc = sub.add_parser("archive", help="keep the archive stream running over landing message files")
    arc.add_argument("--root", required=True, help="folder holding communities, lexicon and modifiers")
    arc.add_argument("--messages", required=True, help="landing folder of message Parquet files")
    arc.add_argument("--sink", required=True)
    arc.add_argument("--checkpoint", required=True)
    arc.add_argument("--trigger", default="1 minute")
    arc.add_argument("--files-per-trigger", type=int, default=None)
    live = sub.add_parser("live-report", help="keep publishing, archiving and reporting the posts that land under the root")
    live.add_argument("--root", required=True, help="folder holding posts.parquet/ and the other tables")
    live.add_argument("--folder", required=True, help="folder of the job's messages, archive, counts and checkpoints")
    live.add_argument("--trigger", default="1 minute")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"mentionflow-{args.command}").getOrCreate()
    if args.command == "run":
        result = jobs()[args.job](spark, args.root)
        if args.out:
            result.write.mode("errorifexists").option("compression", schemas.PARQUET_CODEC).parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return
    if args.command == "live-report":
        live_report.start_live_report(
            spark,
            landing_stream(spark, args.root, "posts"),
            inputs.table(spark, args.root, "communities"),
            inputs.candidates(spark, args.root),
            inputs.lexicon(spark, args.root),
            args.folder,
            every=args.trigger,
        )
        spark.streams.awaitAnyTermination()
        return
    query = archive_stream.start_archive(
        spark,
        stream_messages(spark, args.messages, args.files_per_trigger),
        inputs.table(spark, args.root, "communities"),
        inputs.lexicon(spark, args.root),
        args.sink,
        args.checkpoint,
        available_now=False,
        trigger_interval=args.trigger,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
