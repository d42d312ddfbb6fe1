"""Run a job by name.

Input names are relative to the root unless they are full paths or URIs.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanflow import schemas
from loanflow.models.boosting import BoostingSettings
from loanflow.models.stopping import PATIENCE
from loanflow.models.tuning import Search, SearchSpace
from loanflow.models.validation import OBJECTIVES
from loanflow.operators.labels import HORIZON
from loanflow.operators.metrics import ranking_metrics
from loanflow.operators.splits import DatasetSplit, split_sizes
from loanflow.plans import (
    convert,
    corrections,
    labels,
    lookup,
    losses,
    profile,
    retrain,
    score,
    train,
)
from loanflow.plans.prepare import PreparationJob
from loanflow.session import build_session
from loanflow.sources.buckets import open_bucketed
from loanflow.sources.loan_files import LoanFiles, read_reports
from loanflow.sources.storage import DataRoot
from loanflow.streaming.convert import start_conversion
from loanflow.streaming.corrections import start_correction_upserts
from loanflow.streaming.labels import start_labelling
from loanflow.streaming.profile import start_profiling
from loanflow.streaming.runner import (
    read_text_stream,
    read_parquet_stream,
    await_streams,
)
from loanflow.streaming.scoring import start_scoring

JobResult = DataFrame | list[StreamingQuery] | None

_OPTIONS = {
    "origination": {"default": "origination", "help": "loans at origination"},
    "performance": {"default": "performance", "help": "monthly reports"},
    "origination-file": {
        "required": True,
        "help": "raw origination file, folder or glob",
    },
    "performance-file": {
        "required": True,
        "help": "raw performance file, folder or glob",
    },
    "updates": {"required": True, "help": "Parquet table of corrections"},
    "input": {"default": "input", "help": "file or folder to read"},
    "text": {"action": "store_true", "help": "the inputs are raw files, not Parquet"},
    "sets": {
        "nargs": "+",
        "default": [labels.LabelSet("performance")],
        "type": lambda names: labels.LabelSet(*names.split(",")),
        "metavar": "INPUT,LABELS,PROGRESS",
        "help": "each set of reports with the names of its two label tables",
    },
    "horizon": {"type": int, "default": HORIZON, "help": "reports observed per loan"},
    "test-size": {
        "type": int,
        "default": DatasetSplit.test_size,
        "help": "latest loans held out",
    },
    "train-share": {"type": float, "default": DatasetSplit.train_share},
    "resume": {"action": "store_true", "help": "reuse the finished stages and trials"},
    "baseline": {
        "action": "store_true",
        "help": "use the credit score as the only feature",
    },
    "synthesize": {
        "action": "store_true",
        "help": "add features derived by column type",
    },
    "random-trials": {"type": int, "default": Search.n_random},
    "guided-trials": {"type": int, "default": Search.n_guided},
    "concurrent-trials": {"type": int, "default": Search.concurrent_trials},
    "max-rounds": {
        "type": int,
        "default": SearchSpace.n_rounds[1],
        "help": "most trees per model",
    },
    "max-depth": {"type": int, "default": SearchSpace.max_depth[1]},
    "stop-after": {
        "type": int,
        "required": True,
        "help": "the last trial to run for now",
    },
    "rounds": {
        "type": int,
        "default": BoostingSettings.n_rounds,
        "help": "trees to fit",
    },
    "depth": {"type": int, "default": BoostingSettings.max_depth},
    "patience": {
        "type": int,
        "default": PATIENCE,
        "help": "rounds without gain that end a fit",
    },
    "loans": {"nargs": "+", "required": True, "help": "loan numbers"},
    "halving": {
        "type": int,
        "help": "race the random trials, keeping one in so many each leg",
    },
    "first-rounds": {
        "type": int,
        "default": Search.first_rounds,
        "help": "a race's first leg",
    },
    "objective": {"choices": list(OBJECTIVES), "default": Search.objective},
    "approximate": {
        "action": "store_true",
        "help": "score trials without sorting the loans",
    },
    "seed": {"type": int, "default": Search.seed},
    "how": {
        "choices": ["all", "any"],
        "default": "all",
        "help": "how many values must be null",
    },
    "interval": {"help": "keep running and check this often, e.g. '5 minutes'"},
    "max-files": {"type": int, "help": "most files per batch"},
}

_RAW_FILE_OPTIONS = ("origination-file", "performance-file")
_TABLE_OPTIONS = ("origination", "performance", "test-size", "train-share")
_DATASET_OPTIONS = (*_TABLE_OPTIONS, "text", "resume")
_TRIAL_OPTIONS = (
    "random-trials",
    "guided-trials",
    "concurrent-trials",
    "halving",
    "first-rounds",
)
_SEARCH_OPTIONS = (
    *_TRIAL_OPTIONS,
    "max-rounds",
    "max-depth",
    "patience",
    "objective",
    "approximate",
    "seed",
)
_STREAM_OPTIONS = ("input", "interval", "max-files")

_JOBS: dict[str, tuple[Callable[[DataRoot, Namespace], JobResult], Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in the arguments and print its report, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loanflow").setLevel(logging.INFO)
    handler, _ = _JOBS[args.job]
    result = handler(
        DataRoot.at(spark or build_session(f"loanflow {args.job}"), args.root), args
    )
    if isinstance(result, DataFrame):
        result.show(50, truncate=60)
    elif result is not None:
        await_streams(result)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loanflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (handler, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.add_argument(
            "--root", required=True, help="folder of the inputs and outputs"
        )
        for option in options:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _register_job(name: str, *options: str):
    def register(handler):
        _JOBS[name] = (handler, options)
        return handler

    return register


def _resolve_loan_files(
    root: DataRoot, origination: str, performance: str, text: bool
) -> LoanFiles:
    return LoanFiles(root.input_path(origination), root.input_path(performance), text)


def _build_split(args: Namespace) -> DatasetSplit:
    return DatasetSplit(test_size=args.test_size, train_share=args.train_share)


def _build_preparation(root: DataRoot, args: Namespace) -> PreparationJob:
    inputs = _resolve_loan_files(root, args.origination, args.performance, args.text)
    return PreparationJob(root, inputs, _build_split(args), args.resume)


def _build_search(args: Namespace) -> Search:
    space = SearchSpace(
        max_depth=(SearchSpace.max_depth[0], args.max_depth),
        n_rounds=(SearchSpace.n_rounds[0], args.max_rounds),
    )
    return Search(
        n_random=args.random_trials,
        n_guided=args.guided_trials,
        space=space,
        objective=args.objective,
        seed=args.seed,
        concurrent_trials=args.concurrent_trials,
        approximate=args.approximate,
        patience=args.patience,
        halving=args.halving,
        first_rounds=args.first_rounds,
    )


def _read_input_stream(
    root: DataRoot, args: Namespace, schema: StructType
) -> DataFrame:
    return read_parquet_stream(
        root.spark, root.input_path(args.input), schema, args.max_files
    )


@_register_job("check", *_RAW_FILE_OPTIONS)
def _check(root: DataRoot, args: Namespace) -> JobResult:
    """Validate raw files and write the rejected lines."""
    rejected = convert.check_delivery(
        root, args.origination_file, args.performance_file
    )
    return rejected.groupBy("source_name", "reason", "column_name").count()


@_register_job("convert", *_RAW_FILE_OPTIONS)
def _convert(root: DataRoot, args: Namespace) -> JobResult:
    """Convert raw files to typed, bucketed Parquet tables."""
    return convert.convert_to_parquet(
        root, args.origination_file, args.performance_file
    )


@_register_job("labels", "sets", "text", "horizon")
def _labels(root: DataRoot, args: Namespace) -> JobResult:
    """Write default and progress labels for each set of monthly reports."""
    labels.build_labels(root, args.sets, args.text, args.horizon)


@_register_job("labels-per-file", "performance-file", "horizon")
def _labels_per_file(root: DataRoot, args: Namespace) -> JobResult:
    """Build labels for each raw file independently, in a single pass."""
    labels.build_labels_per_file(root, args.performance_file, args.horizon)


@_register_job("dataset", *_DATASET_OPTIONS)
def _dataset(root: DataRoot, args: Namespace) -> JobResult:
    """Write the labelled loans with a time-based split."""
    return split_sizes(root.write("dataset", _build_preparation(root, args).dataset()))


@_register_job("prepare", *_DATASET_OPTIONS)
def _prepare(root: DataRoot, args: Namespace) -> JobResult:
    """Write model-ready features and their fitted state."""
    preparation = _build_preparation(root, args)
    preparation.run()
    return preparation.stage_report()


@_register_job("train", *_DATASET_OPTIONS, "baseline", "synthesize", *_SEARCH_OPTIONS)
def _train(root: DataRoot, args: Namespace) -> JobResult:
    """Prepare features, then tune, fit and evaluate the loan default model."""
    inputs = _resolve_loan_files(root, args.origination, args.performance, args.text)
    variant = train.FeatureVariant(args.baseline, args.synthesize)
    return train.train_and_evaluate(
        root, inputs, variant, _build_search(args), _build_split(args), args.resume
    )


@_register_job(
    "search",
    *_DATASET_OPTIONS,
    "baseline",
    "synthesize",
    *_SEARCH_OPTIONS,
    "stop-after",
)
def _start_search(root: DataRoot, args: Namespace) -> JobResult:
    """Run a hyperparameter search up to a given trial. Use train --resume to finish it."""
    prepared = _build_preparation(root, args).run()
    variant = train.FeatureVariant(args.baseline, args.synthesize)
    return train.start_search(
        root, prepared, args.stop_after, variant, _build_search(args), args.resume
    )


@_register_job("fit", *_DATASET_OPTIONS, "rounds", "depth")
def _fit(root: DataRoot, args: Namespace) -> JobResult:
    """Fit the loan default model without tuning and promote it to the current version."""
    settings = BoostingSettings(max_depth=args.depth, n_rounds=args.rounds)
    scores = retrain.fit_version(
        root, _build_preparation(root, args).dataset(), settings
    )
    return ranking_metrics(scores, [schemas.SPLIT_FLAG])


@_register_job("continue", *_DATASET_OPTIONS, "max-rounds", "patience")
def _continue(root: DataRoot, args: Namespace) -> JobResult:
    """Add boosting rounds to the current model while its validation AUC improves."""
    dataset = _build_preparation(root, args).dataset()
    return retrain.continue_training(root, dataset, args.max_rounds, args.patience)


@_register_job("retrain", *_RAW_FILE_OPTIONS, *_TABLE_OPTIONS)
def _retrain(root: DataRoot, args: Namespace) -> JobResult:
    """Retrain with newer raw files added, and promote the new model if it ranks better."""
    existing_files = _resolve_loan_files(
        root, args.origination, args.performance, text=False
    )
    new_files = _resolve_loan_files(
        root, args.origination_file, args.performance_file, text=True
    )
    comparison = retrain.retrain_and_promote(
        root, existing_files, new_files, _build_split(args)
    )
    return comparison.groupBy(schemas.SPLIT_FLAG, "promoted").count()


@_register_job("rollback", "input")
def _rollback(root: DataRoot, args: Namespace) -> JobResult:
    """Roll back to the previous model version and write the score changes for new loans."""
    return retrain.roll_back(root, args.input).describe("score_change")


@_register_job("explain", *_DATASET_OPTIONS)
def _explain(root: DataRoot, args: Namespace) -> JobResult:
    """Write the current model's feature contributions for each labelled loan."""
    contributions = score.explain_scores(root, _build_preparation(root, args).dataset())
    return contributions.filter("reason_rank = 1").groupBy("feature_name").count()


@_register_job("expected-loss", *_DATASET_OPTIONS)
def _expected_loss(root: DataRoot, args: Namespace) -> JobResult:
    """Estimate loss given default and write each labelled loan's expected loss."""
    preparation = _build_preparation(root, args)
    reports = preparation.inputs.reports(root.spark)
    loss_estimates = losses.expected_losses(root, preparation.dataset(), reports)
    return loss_estimates.groupBy(schemas.SPLIT_FLAG).sum("amount", "expected_loss")


@_register_job("compare", *_RAW_FILE_OPTIONS, *_TABLE_OPTIONS, *_SEARCH_OPTIONS)
def _compare(root: DataRoot, args: Namespace) -> JobResult:
    """Train the four model variants and compare them on the test split."""
    raw_files = _resolve_loan_files(
        root, args.origination_file, args.performance_file, text=True
    )
    tables = _resolve_loan_files(root, args.origination, args.performance, text=False)
    return train.compare_models(
        root, raw_files, tables, _build_search(args), _build_split(args)
    )


@_register_job("score", "input")
def _score(root: DataRoot, args: Namespace) -> JobResult:
    """Score new loans with the model saved under the root."""
    score.score_new_loans(root, args.input)


@_register_job("backtest", *_RAW_FILE_OPTIONS)
def _backtest(root: DataRoot, args: Namespace) -> JobResult:
    """Backtest the model saved under the root on the raw files of later loans."""
    score.backtest(
        root,
        _resolve_loan_files(
            root, args.origination_file, args.performance_file, text=True
        ),
    )
    return root.child(score.BACKTEST).read(train.METRICS)


@_register_job("cutoffs", "input")
def _cutoffs(root: DataRoot, args: Namespace) -> JobResult:
    """Tune each model's threshold on a table of scored loans and write the decisions."""
    return score.tune_thresholds(root, args.input)


@_register_job("histories", "performance", "loans")
def _histories(root: DataRoot, args: Namespace) -> JobResult:
    """Write all monthly reports for the given loans without a full table scan."""
    root.protect([args.performance], [lookup.HISTORIES_TABLE])
    return root.write(
        lookup.HISTORIES_TABLE,
        lookup.loan_histories(root, args.loans, args.performance),
    )


@_register_job("upsert", "performance", "updates")
def _upsert(root: DataRoot, args: Namespace) -> JobResult:
    """Upsert a batch of corrections into the monthly reports and write the result."""
    corrections.upsert_reports(root, args.performance, args.updates)


@_register_job("refresh-labels", "performance", "updates", "horizon")
def _refresh_labels(root: DataRoot, args: Namespace) -> JobResult:
    """Relabel the loans affected by a batch of corrections."""
    reports = open_bucketed(root, args.performance)
    updates = root.read(args.updates)
    changes = corrections.refresh_labels(
        labels.LabelTables(root), reports, updates, args.horizon
    )
    return changes.groupBy("label_change").count()


@_register_job("summary", "input")
def _summary(root: DataRoot, args: Namespace) -> JobResult:
    """Summarize the numeric columns of CSV files."""
    return profile.summarize_csv(root, args.input)


@_register_job("profile-origination", "origination", "text")
def _profile_origination(root: DataRoot, args: Namespace) -> JobResult:
    """Profile the loans at origination."""
    return profile.profile_origination(root, args.origination, args.text)


@_register_job("profile-performance", "performance", "text", "seed")
def _profile_performance(root: DataRoot, args: Namespace) -> JobResult:
    """Profile the monthly reports."""
    return profile.profile_performance(
        root, args.performance, args.text, seed=args.seed
    )


@_register_job("prune", "performance", "how")
def _prune(root: DataRoot, args: Namespace) -> JobResult:
    """Write reports for active and terminated loans separately, dropping their null columns."""
    return profile.prune_reports(root, args.performance, args.how).filter(
        f"{args.how}_null"
    )


@_register_job("stream-convert", *_STREAM_OPTIONS)
def _stream_convert(root: DataRoot, args: Namespace) -> JobResult:
    """Convert raw performance files as they arrive."""
    lines = read_text_stream(root.spark, root.input_path(args.input), args.max_files)
    return [start_conversion(lines, root, interval=args.interval)]


@_register_job("stream-labels", *_STREAM_OPTIONS, "horizon")
def _stream_labels(root: DataRoot, args: Namespace) -> JobResult:
    """Update labels as monthly reports arrive."""
    reports = _read_input_stream(root, args, schemas.PERFORMANCE_SCHEMA)
    return [start_labelling(reports, root, args.horizon, args.interval)]


@_register_job("stream-profile", *_STREAM_OPTIONS)
def _stream_profile(root: DataRoot, args: Namespace) -> JobResult:
    """Update yearly statistics as monthly reports arrive."""
    return [
        start_profiling(
            _read_input_stream(root, args, schemas.PERFORMANCE_SCHEMA),
            root,
            args.interval,
        )
    ]


@_register_job("stream-corrections", *_STREAM_OPTIONS, "performance")
def _stream_corrections(root: DataRoot, args: Namespace) -> JobResult:
    """Apply corrections to a copy of the monthly reports as they arrive."""
    initial_reports = read_reports(root.spark, root.input_path(args.performance))
    updates = _read_input_stream(root, args, schemas.PERFORMANCE_UPDATES_SCHEMA)
    return [start_correction_upserts(updates, root, initial_reports, args.interval)]


@_register_job("stream-score", *_STREAM_OPTIONS)
def _stream_score(root: DataRoot, args: Namespace) -> JobResult:
    """Score new loans as they arrive."""
    return [
        start_scoring(
            _read_input_stream(root, args, schemas.MODEL_INPUT_SCHEMA),
            root,
            args.interval,
        )
    ]
