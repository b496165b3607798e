"""Command-line interface: `python -m wardlake <command> --store <folder> ...`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from wardlake import commands
from wardlake.clock import Clock, parse_instant
from wardlake.governance.audit import SERVICE_USER
from wardlake.governance.export import PAGE_SIZE
from wardlake.governance.grants import LAYERS, GuardedStore
from wardlake.model.boosting import Settings
from wardlake.model.forest import MAX_TREES
from wardlake.model.training import TUNED_DEPTHS, TUNED_ROUNDS
from wardlake.reports import REPORTS
from wardlake.session import build_session
from wardlake.sources.schemas import CLINICAL_ENTITIES, ENTITIES, GROUP_MEMBERS
from wardlake.sources.store import Store

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 40

_SILVER_TABLES = (*ENTITIES, "other_records")
_SOURCE_ARG = {"--source": {"required": True, "help": "the landing folder"}}
_NEW_ONLY_ARG = {
    "--new-only": {"action": "store_true", "help": "skip files loaded by such runs"}
}
_SALT_ARG = {
    "--salt-file": {
        "dest": "salt",
        "metavar": "FILE",
        "type": lambda path: path and Path(path).read_text().strip(),
        "default": "",
        "help": "file with a secret that goes into the hashes of the masked tables",
    }
}
_USER_ARG = {"--user": {"default": SERVICE_USER, "help": "whom the audit log names"}}
_MAX_TREES_ARG = {
    "--max-trees": {
        "type": int,
        "default": MAX_TREES,
        "help": "largest model to accept",
    }
}
_FIT_LIMIT_ARGS = _MAX_TREES_ARG | {
    "--max-partitions": {
        "type": int,
        "default": Settings.max_partitions,
        "help": "most tasks that a fit runs at once",
    }
}
_MODEL_ARGS = _FIT_LIMIT_ARGS | {
    "--rounds": {"type": int, "default": Settings.rounds, "help": "number of trees"},
    "--max-depth": {
        "type": int,
        "default": Settings.max_depth,
        "help": "depth of each tree",
    },
}

# Command-specific arguments, mapping each flag to its `add_argument` kwargs.
_COMMAND_ARGS: dict[Callable, dict[str, dict]] = {
    commands.refresh: _SOURCE_ARG | _NEW_ONLY_ARG | _SALT_ARG,
    commands.refresh_model: _MODEL_ARGS,
    commands.ingest: _SOURCE_ARG | _NEW_ONLY_ARG,
    commands.census: _SOURCE_ARG,
    commands.quarantine: _SOURCE_ARG,
    commands.reconcile: _SOURCE_ARG,
    commands.silver: {
        "--tables": {
            "nargs": "+",
            "choices": _SILVER_TABLES,
            "default": _SILVER_TABLES,
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on a Patient row without an id",
        },
    },
    commands.history: {},
    commands.merge: {
        "--since-batch": {"default": "", "help": "first batch id to merge"}
    },
    commands.dedup: {"table": {"choices": CLINICAL_ENTITIES}},
    commands.gold: {
        "--incremental": {
            "action": "store_true",
            "help": "only update the patient summary",
        }
    },
    commands.check: {"layers": {"nargs": "+", "choices": LAYERS}},
    commands.mask: _SALT_ARG,
    commands.register: {
        "--prefix": {"default": "", "help": "put before each schema's name"}
    },
    commands.read: {"table": {"help": "<layer>.<table>"}},
    commands.export: {
        "--target": {"required": True, "help": "new folder for the bundles"},
        "--page-size": {
            "type": int,
            "default": PAGE_SIZE,
            "help": "most resources per bundle",
        },
        **_USER_ARG,
    },
    commands.audit: {
        "--source": {"required": True, "help": "Parquet table of access events"}
    },
    commands.purge: {
        "--cut-off": {"required": True, "type": parse_instant, "help": "ISO 8601 time"},
        **_USER_ARG,
    },
    commands.train: _MODEL_ARGS,
    commands.cross_validate: _MODEL_ARGS,
    commands.tune: {
        "--depths": {"type": int, "nargs": "+", "default": TUNED_DEPTHS},
        "--rounds": {"type": int, "nargs": "+", "default": TUNED_ROUNDS},
        **_FIT_LIMIT_ARGS,
    },
    commands.baseline: {},
    commands.import_model: {
        "--source": {"required": True, "help": "Parquet table of trees"},
        **_MAX_TREES_ARG,
    },
    commands.score: {},
    commands.evaluate: {},
    commands.explain: {},
    commands.report: {
        "name": {"choices": REPORTS, "metavar": "name", "help": "one of %(choices)s"},
        "--other": {"help": "Parquet table of group members, or of baseline features"},
    },
    commands.stream: {
        "name": {"choices": commands.STREAMS},
        "--source": {"required": True, "help": "the folder in which the files land"},
        "--interval": {
            "help": 'such as "1 minute"; without it, stop once the input is used up'
        },
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardlake", description="Run jobs on a clinical data store."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMAND_ARGS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--store", required=True, help="root folder of the store"
        )
        for flag, kwargs in arguments.items():
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--run-time", type=Clock.at, help="ISO 8601 time to run as; default: now"
        )
        subparser.add_argument(
            "--output", help="new folder in which to save a resulting table whole"
        )
        subparser.add_argument(
            "--as-user",
            nargs=2,
            metavar=("USER", "MEMBERS"),
            required=command is commands.read,
            help="apply this user's grants; MEMBERS is a Parquet table of group members",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)

    command = options.pop("command")
    output_path = options.pop("output")
    store = Store(build_session(), options.pop("store"))
    clock = options.pop("run_time") or Clock.current()
    log.info("running %s with run time %s", command.__name__, clock.ingestion_timestamp)
    try:
        if as_user := options.pop("as_user"):
            user, members_path = as_user
            members_df = store.spark.read.schema(GROUP_MEMBERS).parquet(members_path)
            restricted_store = GuardedStore(store, members_df, user)
            store = (
                restricted_store
                if command is commands.read
                else restricted_store.unguarded()
            )
        result = command(store, clock, **options)
    except (commands.ChecksFailed, PermissionError) as error:
        log.error("%s", error)
        return 1

    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2))
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
