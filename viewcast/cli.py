"""Command-line interface with subcommands for production jobs, streams and queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame

from viewcast.columns import ENTITIES
from viewcast.jobs.feature_store import read_stores, refresh_features
from viewcast.jobs.gate import train_with_validation_gate
from viewcast.jobs.landing import LandingZone
from viewcast.jobs.prediction import UNKNOWN_NAME_POLICIES, predict_requests
from viewcast.jobs.training import best_known_params, train_and_promote
from viewcast.jobs.training_set import build_training_set, read_sets
from viewcast.jobs.weekly import run_week, run_week_from_files
from viewcast.models.registry import ModelRegistry, ModelVersion, load_production
from viewcast.operators.cleaning import join_category_titles
from viewcast.operators.serving import FeatureStores
from viewcast.operators.statistics import profile_datasets
from viewcast.plans.catalog import named_queries
from viewcast.plans.inputs import load_production_model, load_feature_stores
from viewcast.session import build_session
from viewcast.settings import DEFAULT_FEATURES, DEFAULT_TRAINING
from viewcast.small_tables import create_small_dataframe
from viewcast.sources.files import (
    read_categories,
    read_deliveries,
    read_facts,
    read_requests,
)
from viewcast.sources.tables import SCHEMAS, schema_to_ddl, read_table
from viewcast.sources.workspace import Workspace
from viewcast.streaming.features import (
    CategoryFeaturesStream,
    ChannelSnapshotStream,
    ChannelStoreStream,
    StoreRefreshStream,
)
from viewcast.streaming.forecasts import OutcomeStream, PredictionStream
from viewcast.streaming.ingestion import CleanFactsStream, LandingStream
from viewcast.streaming.runtime import AVAILABLE_NOW_TRIGGER, read_parquet_stream

Settings = TypeVar("Settings")

# Maps each stream name to its job class and the inputs to its ``start`` method.
STREAMS = {
    "landing": (LandingStream, ["raw_deliveries"]),
    "clean-facts": (CleanFactsStream, ["facts"]),
    "category-features": (CategoryFeaturesStream, ["facts"]),
    "channel-snapshot": (ChannelSnapshotStream, ["facts"]),
    "channel-store": (ChannelStoreStream, ["channel_updates", "channel_store"]),
    "store-refresh": (StoreRefreshStream, ["facts", "channel_store"]),
    "predict": (PredictionStream, ["request_bodies", "stores", "model"]),
    "outcomes": (OutcomeStream, ["prediction_requests", "facts"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in named_queries().items():
            print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("viewcast").setLevel(logging.INFO)
    workspace = Workspace.at(build_session(args.master), args.workspace)
    args.command(args, workspace).show(args.show, truncate=60)


def _land(args: Namespace, workspace: Workspace) -> DataFrame:
    """Validate new deliveries and ingest them into the landing zone."""
    zone = LandingZone(workspace)
    zone.land(read_deliveries(workspace.spark, args.deliveries))
    return zone.verdicts().groupBy("status").count()


def _training_set(args: Namespace, workspace: Workspace) -> DataFrame:
    """Write the train and validation sets, and fit the scaler and vocabulary."""
    build_training_set(
        _load_facts(args, workspace),
        workspace,
        _settings_from_args(args, DEFAULT_FEATURES),
    )
    return profile_datasets(read_sets(workspace))


def _refresh(args: Namespace, workspace: Workspace) -> DataFrame:
    """Recompute and publish the features of every channel and category."""
    settings = _settings_from_args(args, DEFAULT_FEATURES)
    initial_stores = _load_deployed_stores(args, workspace)
    stores = refresh_features(
        _load_facts(args, workspace), workspace, initial_stores, settings
    )
    category_counts, channel_counts = (
        stores.of(entity)
        .groupBy("change_kind")
        .count()
        .toDF("change_kind", f"{entity}_records")
        for entity in ENTITIES
    )
    return channel_counts.join(category_counts, "change_kind", "full").fillna(0)


def _train(args: Namespace, workspace: Workspace) -> DataFrame:
    """Run the baselines and hyperparameter search, then fit and promote the final model."""
    _import_deployed_models(args, workspace)
    return train_and_promote(
        workspace, _settings_from_args(args, DEFAULT_TRAINING), args.run_id
    )


def _gate(args: Namespace, workspace: Workspace) -> DataFrame:
    """Train a candidate, and promote it only if it is no worse than the serving model."""
    _import_deployed_models(args, workspace)
    return train_with_validation_gate(
        workspace, best_known_params(workspace), args.rounds, args.run_id
    )


def _promote(args: Namespace, workspace: Workspace) -> DataFrame:
    """Promote a registered model version to be the only production version."""
    _import_deployed_models(args, workspace)
    registry = ModelRegistry(workspace)
    registry.promote(args.version)
    return registry.versions().select("version_id", "created_at", "stage")


def _predict(args: Namespace, workspace: Workspace) -> DataFrame:
    """Predict view counts for requests using the production model."""
    if args.requests:
        requests = read_requests(workspace.spark, args.requests, args.as_of)
    else:
        request_rows = [
            (request_id, *names, args.as_of)
            for request_id, names in enumerate(args.ask)
        ]
        requests = create_small_dataframe(
            workspace.spark, request_rows, schema_to_ddl(SCHEMAS["prediction_requests"])
        )
    return predict_requests(
        requests,
        _load_serving_stores(args, workspace),
        _load_serving_model(args, workspace),
        workspace,
        on_unknown=args.on_unknown,
        require_features=not args.allow_absent_features,
        exact_inverse=args.exact_inverse,
    )


def _weekly(args: Namespace, workspace: Workspace) -> DataFrame:
    """Run land, training-set, refresh and train in turn, resuming a run that was stopped."""
    files = [args.sightings, args.categories]
    if files.count(None) != (2 if args.deliveries else 0):
        raise SystemExit("give either --deliveries, or --sightings and --categories")
    features = _settings_from_args(args, DEFAULT_FEATURES)
    training = _settings_from_args(args, DEFAULT_TRAINING)
    _import_deployed_models(args, workspace)
    options = (_load_deployed_stores(args, workspace), features, training, args.run_id)
    if args.deliveries:
        return run_week(
            read_deliveries(workspace.spark, args.deliveries), workspace, *options
        )
    return run_week_from_files(*files, workspace, *options)


def _stream(args: Namespace, workspace: Workspace) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in <inbox>/<table>."""
    spark = workspace.spark

    def read_stream(table: str) -> DataFrame:
        return read_parquet_stream(
            spark,
            f"{args.inbox}/{table}",
            schema_to_ddl(SCHEMAS[table]),
            args.files_per_batch,
        )

    def read_facts_stream() -> DataFrame:
        if args.categories is None:
            raise SystemExit(f"the {args.job} stream needs --categories")
        return join_category_titles(
            read_stream("trending_videos"), read_categories(spark, args.categories)
        )

    loaders = {
        "facts": read_facts_stream,
        "stores": lambda: _load_serving_stores(args, workspace),
        "channel_store": lambda: _load_serving_stores(args, workspace).channel.drop(
            "change_kind"
        ),
        "model": lambda: _load_serving_model(args, workspace),
    }
    job_class, input_names = STREAMS[args.job]
    inputs = [
        loaders[name]() if name in loaders else read_stream(name)
        for name in input_names
    ]
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    job = job_class(workspace)
    job.start(*inputs, trigger=trigger).awaitTermination()
    return job.read()


def _query(args: Namespace, workspace: Workspace) -> DataFrame:
    """Run a named query on a directory of tables, and write its result to results/<name>."""
    query = named_queries()[args.name]
    parameters = inspect.signature(query).parameters
    options = {
        name: _settings_from_args(args, parameters[name].default)
        for name in ("settings", "training")
        if name in parameters
    }
    if "output" in parameters:
        options["output"] = workspace.root
    if "horizons" in parameters and args.horizons:
        options["horizons"] = args.horizons
    return workspace.write(
        f"results/{args.name}", query(workspace.spark, args.data, **options)
    )


def _load_facts(args: Namespace, workspace: Workspace) -> DataFrame:
    if args.sightings is None and args.categories is None:
        return LandingZone(workspace).facts()
    if args.sightings is None or args.categories is None:
        raise SystemExit("--sightings and --categories go together")
    return read_facts(workspace.spark, args.sightings, args.categories)


def _load_deployed_stores(
    args: Namespace, workspace: Workspace
) -> FeatureStores | None:
    return (
        load_feature_stores(workspace.spark, args.deployed) if args.deployed else None
    )


def _load_serving_stores(args: Namespace, workspace: Workspace) -> FeatureStores:
    return _load_deployed_stores(args, workspace) or read_stores(workspace)


def _load_serving_model(args: Namespace, workspace: Workspace) -> ModelVersion:
    if args.deployed:
        return load_production_model(workspace.spark, args.deployed)
    return load_production(ModelRegistry(workspace).versions())


def _import_deployed_models(args: Namespace, workspace: Workspace) -> None:
    if args.deployed:
        ModelRegistry(workspace).adopt(
            read_table(workspace.spark, args.deployed, "model_versions")
        )


def _settings_from_args(args: Namespace, defaults: Settings) -> Settings:
    """Return a copy of ``defaults`` with fields overridden by CLI options of the same name."""
    overrides = {}
    for field in fields(defaults):
        value = getattr(args, field.name, None)
        if value is not None:
            overrides[field.name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **overrides)


def _build_settings_parser(title: str, defaults: object) -> argparse.ArgumentParser:
    """Build a parent parser with one option per field of a settings dataclass."""
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group(title)
    for field in fields(defaults):
        default = getattr(defaults, field.name)
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            kwargs = {"nargs": "*", "type": type(default[0])}
        else:
            kwargs = {"type": type(default)}
        group.add_argument(
            "--" + field.name.replace("_", "-"), help=f"default: {default}", **kwargs
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    features = _build_settings_parser("feature settings", DEFAULT_FEATURES)
    training = _build_settings_parser("training settings", DEFAULT_TRAINING)
    facts, deployed, run = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    facts.add_argument(
        "--sightings", help="CSV or Parquet; default: the landed deliveries"
    )
    facts.add_argument("--categories", help="JSON document or Parquet")
    deployed.add_argument(
        "--deployed", help="folder with existing stores and model versions"
    )
    run.add_argument(
        "--run-id", help="name of the run; give it again to resume the run"
    )

    parser = argparse.ArgumentParser("viewcast", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Callable[..., DataFrame], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = command.__doc__
        subparser = commands.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--workspace", required=True, help="folder for all outputs"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        return subparser

    deliveries_help = "Parquet table or folder of files"
    add_command("land", _land).add_argument(
        "--deliveries", required=True, help=deliveries_help
    )
    add_command("training-set", _training_set, facts, features)
    add_command("refresh", _refresh, facts, deployed, features)
    add_command("train", _train, deployed, run, training)
    gate = add_command("gate", _gate, deployed, run)
    gate.add_argument("--rounds", type=int, default=DEFAULT_TRAINING.final_rounds)
    add_command("promote", _promote, deployed).add_argument("version", type=int)
    weekly = add_command("weekly", _weekly, facts, deployed, run, features, training)
    weekly.add_argument("--deliveries", help=deliveries_help)

    predict = add_command("predict", _predict, deployed)
    request_group = predict.add_mutually_exclusive_group(required=True)
    request_group.add_argument("--requests", help="Parquet table of requests")
    request_group.add_argument(
        "--ask", nargs=2, action="append", metavar=("CHANNEL", "CATEGORY")
    )
    predict.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day of requests that come without one; default: today",
    )
    predict.add_argument(
        "--on-unknown", choices=UNKNOWN_NAME_POLICIES, default="refuse"
    )
    predict.add_argument(
        "--allow-absent-features", action="store_true", help="treat them as null"
    )
    predict.add_argument(
        "--exact-inverse", action="store_true", help="use exp(x) - 1, not exp(x)"
    )

    stream = add_command("stream", _stream, deployed)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder with one subfolder per input table"
    )
    stream.add_argument("--categories", help="JSON document or Parquet")
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every", help="as in '5 minutes'; default: stop once caught up"
    )

    query = add_command("query", _query, features, training)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    return parser
