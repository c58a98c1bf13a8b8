"""Command-line interface with one subcommand per job. Job summaries are printed as JSON."""

from __future__ import annotations

import argparse
import inspect
import json
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from wafsift.inputs import InputError, Inputs
from wafsift.jobs import (
    JobResult,
    autoencoder_training,
    backfill,
    detection,
    forest_training,
)
from wafsift.jobs.alerts import (
    deliver_pending_alerts,
    queue_alerts,
    send_traversal_alerts,
)
from wafsift.jobs.forest_backtest import backtest_daily_training
from wafsift.jobs.ingest import compact_table, ingest_files, ingest_to_findings
from wafsift.jobs.investigation import investigate
from wafsift.jobs.series import score_series, train_series_model
from wafsift.models.versions import ModelError
from wafsift.plans.catalog import QUERIES
from wafsift.session import build_session
from wafsift.sources.csv import write_csv
from wafsift.sources.schemas import SCHEMAS
from wafsift.sources.webhook import Webhook
from wafsift.streaming import detection as live_detection
from wafsift.streaming import ingest, refresh, series, windows

WEBHOOK_SECRET_VARIABLE = "WAFSIFT_WEBHOOK_SECRET"

JOBS: dict[str, Callable[..., JobResult]] = {
    "ingest": ingest_files,
    "ingest-and-detect": ingest_to_findings,
    "compact": compact_table,
    "detect": detection.run_detectors,
    "investigate": investigate,
    "detect-traversal": detection.run_traversal_detection,
    "detect-recon": detection.run_recon_detection,
    "detect-vps": detection.run_vps_detection,
    "backfill-recon": backfill.backfill_recon,
    "backfill-vps": backfill.backfill_vps,
    "alert": send_traversal_alerts,
    "queue-alerts": queue_alerts,
    "deliver": deliver_pending_alerts,
    "export-labels": forest_training.export_labelled_logs,
    "train-traversal": forest_training.train_traversal_classifier,
    "train-forest": forest_training.train_forest,
    "backtest-forest": backtest_daily_training,
    "train-recon": autoencoder_training.train_recon_detector,
    "train-autoencoder": autoencoder_training.train_autoencoder,
    "tune-autoencoder": autoencoder_training.search_autoencoder_parameters,
    "train-baseline": autoencoder_training.train_normal_baseline,
    "warm-start": autoencoder_training.warm_start_autoencoder,
    "train-series": train_series_model,
    "score-series": score_series,
}

STREAMS = {
    "ingest": ingest.start_log_ingest,
    "traversal": live_detection.start_traversal_detection,
    "vps": live_detection.start_vps_detection,
    "enrich": live_detection.start_enrichment,
    "alerts": live_detection.start_alerts,
    "live-windows": windows.start_live_windows,
    "closed-windows": windows.start_closed_windows,
    "recon": windows.start_anomaly_scoring,
    "refreshing": refresh.start_refreshing_detection,
    "series": series.start_series_detection,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_table_location(text: str) -> tuple[str, str]:
    name, path = _parse_key_value(text)
    if name not in SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of the tables {', '.join(SCHEMAS)}"
        )
    return name, path


def _build_webhook(url: str) -> Webhook:
    secret = os.environ.get(WEBHOOK_SECRET_VARIABLE)
    return Webhook(url, secret.encode() if secret else None)


# Each job's subcommand exposes the options that match its function's parameter names.
_JOB_OPTIONS = {
    "source": {"help": "folder of deliveries as JSON lines"},
    "output": {"help": "folder for everything that the job writes"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "time to run for, in UTC (default: now)",
    },
    "start": {"type": datetime.fromisoformat, "help": "first time, in UTC"},
    "end": {"type": datetime.fromisoformat, "help": "last time, in UTC"},
    "cuts": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "times at which batches end",
    },
    "root": {"help": "folder of a stored table"},
    "model": {"help": "folder that train-series wrote"},
    "forest_threshold": {
        "type": float,
        "help": "probability above which a log is an attack",
    },
    "percentile": {
        "type": float,
        "help": "flag scores above this percentile (default: 99)",
    },
    "threshold": {"type": float, "help": "flag anomaly scores above this value"},
    "bins": {"type": int, "help": "bins per feature of a forest, up to 256"},
    "shard_rows": {"type": int, "help": "rows that one training task takes"},
    "connections": {"type": int, "help": "number of tasks that post at once"},
    "days": {
        "nargs": "+",
        "metavar": "YYYY-MM-DD",
        "help": "days to process (default: all)",
    },
    "detectors": {
        "nargs": "+",
        "choices": list(detection.DETECTORS),
        "help": "default: all",
    },
    "trials": {"type": int, "help": "number of parameter sets to try"},
    "epochs": {"type": int, "help": "number of passes over the rows"},
    "webhook": {
        "type": _build_webhook,
        "metavar": "URL",
        "help": f"where to post; payloads are signed with ${WEBHOOK_SECRET_VARIABLE}",
    },
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("`", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wafsift", description="Security analytics over firewall logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, reads_tables: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
        subparser.add_argument(
            "--conf", type=_parse_key_value, help="a Spark setting", **repeatable
        )
        if reads_tables:
            subparser.add_argument(
                "--data", required=True, help="folder of <table>.parquet inputs"
            )
            subparser.add_argument(
                "--table",
                type=_parse_table_location,
                help="a table's path",
                **repeatable,
            )
        return subparser

    for name, job in JOBS.items():
        parameters = inspect.signature(job).parameters
        job_parser = add_command(name, _get_doc_summary(job), "inputs" in parameters)
        for parameter in filter(_JOB_OPTIONS.__contains__, parameters):
            is_required = parameters[parameter].default is inspect.Parameter.empty
            job_parser.add_argument(
                f"--{parameter.replace('_', '-')}",
                required=is_required and parameter != "as_of",
                **_JOB_OPTIONS[parameter],
            )

    stream_parser = add_command("stream", "Follow the input as a stream.")
    stream_parser.add_argument("name", choices=list(STREAMS))
    stream_parser.add_argument("--output", required=True, **_JOB_OPTIONS["output"])
    stream_parser.add_argument("--model", **_JOB_OPTIONS["model"])
    stream_parser.add_argument("--threshold", **_JOB_OPTIONS["threshold"])
    stream_parser.add_argument(
        "--interval", help='such as "1 minute" (default: stop once caught up)'
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="input to take into one batch at most"
    )

    query_parser = add_command(
        "query", "Show or write the result of a ready-made query."
    )
    query_parser.add_argument("name", choices=list(QUERIES), metavar="NAME")
    query_parser.add_argument(
        "--output", help="new folder for the rows (default: show the first ones)"
    )
    query_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="time to run a job's query for"
    )
    query_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _inputs(options: argparse.Namespace, **stream_options: str) -> Inputs:
    return Inputs(
        build_session(dict(options.conf)),
        options.data,
        dict(options.table),
        stream_options,
    )


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.command]
    parameters = inspect.signature(job).parameters
    kwargs = {name: value for name, value in vars(options).items() if value is not None}
    kwargs.setdefault("as_of", datetime.now(timezone.utc))
    kwargs["spark"] = build_session(dict(options.conf))
    if "inputs" in parameters:
        kwargs["inputs"] = _inputs(options)
    result = job(**{name: kwargs[name] for name in parameters if name in kwargs})
    print(json.dumps(result.summary, indent=2, default=str))


def _get_function_kwargs(
    function: Callable, options: argparse.Namespace, *names: str
) -> dict:
    """Return the named options that were set, as keyword arguments for `function`.

    Raises `InputError` if `function` does not accept a supplied option or requires a missing one.
    """
    parameters = inspect.signature(function).parameters
    kwargs = {
        name: value for name in names if (value := getattr(options, name)) is not None
    }
    for name in names:
        flag = f"--{name.replace('_', '-')}"
        if name not in parameters:
            if name in kwargs:
                raise InputError(f"{options.name} takes no {flag}")
        elif name not in kwargs and parameters[name].default is inspect.Parameter.empty:
            raise InputError(f"{options.name} needs {flag}")
    return kwargs


def _run_stream(options: argparse.Namespace) -> None:
    stream_options = (
        {"maxBytesPerTrigger": str(options.batch_bytes)} if options.batch_bytes else {}
    )
    start_stream = STREAMS[options.name]
    kwargs = _get_function_kwargs(start_stream, options, "model", "threshold")
    start_stream(
        _inputs(options, **stream_options), options.output, options.interval, **kwargs
    ).wait()


def _run_query(options: argparse.Namespace) -> None:
    inputs = _inputs(options)
    query = QUERIES[options.name]
    result_df = query(
        inputs.spark, inputs, **_get_function_kwargs(query, options, "as_of")
    )
    if options.output is None:
        result_df.show(truncate=60)
    elif options.format == "csv":
        write_csv(result_df, options.output)
    else:
        result_df.write.parquet(options.output)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:32}{_get_doc_summary(query)}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On an input or model error, print a one-line message and return 1."""
    options = _build_parser().parse_args(argv)
    handlers = {"stream": _run_stream, "query": _run_query, "queries": _list_queries}
    try:
        handlers.get(options.command, _run_job)(options)
    except (InputError, ModelError) as error:
        print(f"wafsift: {error}", file=sys.stderr)
        return 1
    return 0
