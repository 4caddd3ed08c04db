"""The command line: run a query, or run a job or a stream against a persistent storage directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from foliotrace.jobs import (
    backfill,
    evaluation,
    inferred_tables,
    portfolio_store,
    review,
    tracking,
)
from foliotrace.jobs.agent import Agent
from foliotrace.jobs.index_answers import index_search_tool
from foliotrace.jobs.report_index import ReportIndex
from foliotrace.models.hosted import HostedModel, calls_per_task
from foliotrace.operators import judges, runs, tools, verdicts
from foliotrace.operators.embedding import DEFAULT_EMBEDDER, Embedder, model_embedder
from foliotrace.session import build_session
from foliotrace.sources.cases import read_json_cases
from foliotrace.sources.tables import read_table, read_tables, table_path
from foliotrace.streaming.feedback import LabelIntake, ThumbsMatcher
from foliotrace.streaming.feeds import StreamingJob, read_feed
from foliotrace.streaming.gate import DeploymentGate
from foliotrace.streaming.index import IndexSync
from foliotrace.streaming.messages import MessageChunks
from foliotrace.streaming.spans import HourlyFigures, SpanIngest, TraceSummaries

QUERY_MODULES = "ingestion portfolio retrieval conversations tracing evaluation review learning streams".split()
# Each streaming job and its source tables.
STREAMS = {
    "spans": (SpanIngest, ["trace_spans"]),
    "hourly": (HourlyFigures, ["trace_spans"]),
    "traces": (TraceSummaries, ["trace_spans"]),
    "messages": (MessageChunks, ["agent_steps"]),
    "index": (IndexSync, ["report_changes"]),
    "gate": (DeploymentGate, ["eval_cases"]),
    "labels": (LabelIntake, ["assessments"]),
    "thumbs": (ThumbsMatcher, ["agent_traces", "assessments"]),
}
OPTIONS = {
    "data": "folder with one <table>.parquet for each input table",
    "store": "folder in which the job keeps its tables",
    "landing": "folder with <dataset>.csv files or dataset=<dataset> sub-folders",
    "schema": "schema in the session's catalog",
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``foliotrace.plans``, keyed by name."""
    modules = [import_module(f"foliotrace.plans.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_embedder(spark: SparkSession) -> Embedder:
    hosted_model = HostedModel.from_settings(spark, "embedding")
    return (
        model_embedder(hosted_model.name, lambda: hosted_model.encode)
        if hosted_model
        else DEFAULT_EMBEDDER
    )


def _build_agent(spark: SparkSession, options: argparse.Namespace) -> Agent:
    chat_model = HostedModel.required(spark, "chat").chat
    *lookup_tools, search_tool = tools.standard_tools(
        *read_tables(spark, options.data, *portfolio_store.DATASETS)
    )
    if options.index:
        index = ReportIndex(spark, options.index, _get_embedder(spark))
        if not index.exists():
            raise SystemExit(f"There is no report index at {options.index}.")
        search_tool = index_search_tool(index)
    return Agent(
        chat_model, [*lookup_tools, search_tool], threads=calls_per_task(spark)
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """run one of the listed queries"""
    return available_queries()[options.name](spark, options.data)


def _setup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """load CSV files from the landing directory, index the reports and register the SQL functions"""
    embedder = _get_embedder(spark)
    return portfolio_store.setup_store(
        spark, options.landing, options.schema, options.location, embedder=embedder
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """load each CSV file in a directory into its own table, inferring the schema"""
    return inferred_tables.load_folder(
        spark, options.folder, options.schema, options.location
    )


def _scenarios(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """run the agent on each scenario's question and record the run, trace and spans"""
    scenarios = runs.with_param_map(read_table(spark, options.data, "agent_runs"))
    return tracking.run_scenarios(
        scenarios, _build_agent(spark, options), options.store
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """evaluate the recorded responses, or new answers to a file of questions, and show the pass rates"""
    hosted_model = HostedModel.from_settings(spark, "judge")
    scorers, model = (
        (judges.GUIDELINES, hosted_model.judge)
        if hosted_model
        else (judges.standard_rules(), None)
    )
    market = read_table(spark, options.data, "market_data")
    if options.questions:
        cases = read_json_cases(spark, options.questions, options.run_id)
        agent = _build_agent(spark, options)
        evaluation.answer_and_evaluate(
            cases, agent, scorers, options.store, options.experiment, market, model
        )
    else:
        cases = read_table(spark, options.data, "eval_cases")
        evaluation.evaluate(
            cases, scorers, options.store, market, model, calls_per_task(spark)
        )
    return evaluation.EvaluationStore(spark, options.store).pass_rates()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """backfill rule-based verdicts for logged traces whose model verdicts are missing or errored"""
    *logs, market = read_tables(
        spark, options.data, "agent_traces", "trace_spans", "assessments", "market_data"
    )
    return backfill.backfill_verdicts(
        *logs, judges.standard_rules(), options.store, market
    )


def _gate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """exit with an error unless an evaluated run met every hard requirement"""
    assessments = evaluation.EvaluationStore(spark, options.store).as_assessments()
    run_assessments = assessments.filter(assessments.run_id == options.run_id)
    gate_df = verdicts.deployment_gate(
        run_assessments, sources=(verdicts.BY_MODEL, verdicts.BY_RULE)
    )
    outcome = gate_df.first()
    if outcome is None or not outcome.deployable:
        raise SystemExit(
            f"Run {options.run_id} must not be deployed: {outcome or 'it has not been evaluated'}"
        )
    return gate_df


def _review(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """open a review session for each experiment and queue its latest traces"""
    traces, label_schemas = read_tables(
        spark, options.data, "agent_traces", "label_schemas"
    )
    return review.open_sessions(
        traces,
        label_schemas,
        options.store,
        options.name,
        assigned_users=options.assign,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """stream from source tables, which must be directories of files, and keep a job's tables up to date"""
    job_class, tables = STREAMS[options.name]
    job_args = (
        [read_table(spark, options.data, "label_schemas")]
        if job_class is LabelIntake
        else []
    )
    job_args += [_get_embedder(spark)] if job_class is IndexSync else []
    job: StreamingJob = job_class(spark, options.store, *job_args)
    if isinstance(job, IndexSync) and not job.index.exists():
        job.index.build(read_table(spark, options.data, "earnings_reports"))
    feeds = [
        read_feed(
            spark, table_path(options.data, table), table, options.files_per_batch
        )
        for table in tables
    ]
    job.start(*feeds, interval=options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foliotrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        command.set_defaults(run=handler)
        for name in required_options:
            command.add_argument(f"--{name}", required=True, help=OPTIONS[name])
        if handler is not _stream:
            command.add_argument(
                "--output",
                help="new folder for the result as Parquet; otherwise some rows are shown",
            )
        return command

    add_command(_query, "data").add_argument(
        "name", choices=available_queries(), metavar="name"
    )
    setup_parser = add_command(_setup, "landing", "schema")
    load_parser = add_command(_load, "schema")
    load_parser.add_argument("folder", help="folder of headed CSV files")
    for ingest_parser in (setup_parser, load_parser):
        ingest_parser.add_argument(
            "--location", help="where a new schema keeps its files"
        )
    scenarios_parser = add_command(_scenarios, "data", "store")
    eval_parser = add_command(_evaluate, "data", "store")
    for agent_parser in (scenarios_parser, eval_parser):
        agent_parser.add_argument(
            "--index", help="stored report index to search instead of the reports table"
        )
    eval_parser.add_argument(
        "--questions",
        help='JSON lines like {"inputs": {"query": "..."}} to answer first',
    )
    eval_parser.add_argument(
        "--run-id", default="questions", help="the run under which those are stored"
    )
    eval_parser.add_argument(
        "--experiment", default="evaluation", help="the experiment of their traces"
    )
    add_command(_backfill, "data", "store")
    add_command(_gate, "store").add_argument("run_id")
    review_parser = add_command(_review, "data", "store")
    review_parser.add_argument(
        "--name", default="Expert review", help="a new name opens new sessions"
    )
    review_parser.add_argument(
        "--assign", nargs="*", default=[], help="the experts who are to answer"
    )
    stream_parser = add_command(_stream, "data", "store")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="keep polling at this interval, such as '1 minute', instead of stopping",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in available_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("foliotrace").setLevel(logging.INFO)
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(40, truncate=60)
