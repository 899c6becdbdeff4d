"""Shared CLI option definitions. Each option has the same meaning in every command that accepts it."""

from routecast.functions.splits import SPLIT_SEED
from routecast.models.fitting import FitSettings
from routecast.plans.catalog import get_named_queries
from routecast.schema import DATABASE_TABLE, EXPORT_FILE_NAME
from routecast.sources.flight_tables import DATABASE_CONNECTIONS

_TOPIC_HELP = "a folder or kafka://host:port/topic"

OPTIONS = {
    "--folder": {"required": True, "help": "download folder, searched at any depth"},
    "--file-name": {
        "default": EXPORT_FILE_NAME,
        "help": "exact name of the CSV files (default: %(default)s)",
    },
    "--skipped": {"required": True, "help": "folder for the skipped CSV lines"},
    "--table": {"required": True, "help": "flight table: a folder or a jdbc: address"},
    "--table-name": {
        "default": DATABASE_TABLE,
        "help": "its name in a database (default: %(default)s)",
    },
    "--connections": {
        "type": int,
        "default": DATABASE_CONNECTIONS,
        "help": "to a database (default: %(default)s)",
    },
    "--into": {"required": True, "help": "folder of the table that this job keeps"},
    "--target": {
        "required": True,
        "help": "new flight table: a folder or a jdbc: address",
    },
    "--target-name": {
        "default": DATABASE_TABLE,
        "help": "its name in a database (default: %(default)s)",
    },
    "--set-aside": {"required": True, "help": "folder for the rows that are not kept"},
    "--models": {"required": True, "help": "folder of the saved models"},
    "--mllib-model": {
        "required": True,
        "help": "folder of a LogisticRegressionModel saved by MLlib",
    },
    "--max-iter": {
        "type": int,
        "default": FitSettings.max_iter,
        "help": "of the fit (default: %(default)s)",
    },
    "--reg-param": {
        "type": float,
        "default": FitSettings.reg_param,
        "help": "penalty (default: %(default)s)",
    },
    "--elastic-net": {
        "type": float,
        "default": FitSettings.elastic_net,
        "help": "its L1 share (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": SPLIT_SEED,
        "help": "of the 80/20 split (default: %(default)s)",
    },
    "--late-is-positive": {
        "action": "store_true",
        "help": "count positive delays as late",
    },
    "--flights": {"required": True, "help": f"flight topic: {_TOPIC_HELP}"},
    "--valid": {
        "required": True,
        "help": f"topic for the valid flights: {_TOPIC_HELP}",
    },
    "--predictions": {"required": True, "help": f"prediction topic: {_TOPIC_HELP}"},
    "--counts": {"required": True, "help": f"count topic: {_TOPIC_HELP}"},
    "--topics": {
        "required": True,
        "help": "home of the three topics: a folder or kafka://host:port",
    },
    "--state": {
        "required": True,
        "help": "folder for the job's progress and for what it rejects or keeps",
    },
    "--every": {
        "help": "keep running, looking for input this often (e.g. '10 seconds'); default: end with the input"
    },
    "--follow-models": {
        "action": "store_true",
        "help": "score by the model in force at each message's time",
    },
    "--mode": {
        "choices": ("update", "complete"),
        "default": "update",
        "help": "changed routes, or all",
    },
    "--keep-nulls": {
        "action": "store_true",
        "help": "write a missing origin or dest as null; default: leave it out",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to print (default: %(default)s)",
    },
    "name": {
        "choices": get_named_queries(),
        "metavar": "NAME",
        "help": "one of those that list-queries prints",
    },
    "--data": {"required": True, "help": "dataset folder"},
    "--output": {
        "help": "new folder for the whole result as Parquet; default: print the first rows"
    },
}

CSV_SOURCE_OPTIONS = ("--folder", "--file-name")
TABLE_OPTIONS = ("--table", "--table-name", "--connections")
FIT_OPTIONS = ("--max-iter", "--reg-param", "--elastic-net")
STREAM_OPTIONS = ("--state", "--every")
OUTPUT_OPTIONS = ("--output", "--rows")
