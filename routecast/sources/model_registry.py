"""Versioned model storage.

Each model is one Parquet row with its weights, code lists and labelling rule. The highest version is current.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    desc,
    first,
    lit,
    nvl,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from routecast.models.codes import (
    FEATURE_COLUMNS,
    MAX_LISTED_CODES,
    CodeLists,
    Codes,
    CodeTable,
)
from routecast.models.linear import LinearClassifier, SavedModel, StatusModel
from routecast.operators.frames import create_small_dataframe, union_all
from routecast.schema import DOUBLE, SAVED_MODEL_SCHEMA
from routecast.sources import files

MODEL_BATCH_SIZE = 8

_LABEL_COLUMNS = {
    "uniquecarrier": "carrier_labels",
    "origin": "origin_labels",
    "dest": "dest_labels",
}

# The leading underscore makes Spark skip the report when scanning the model Parquet files.
_REPORT_FILE = "_report.json"


class NoModelError(LookupError):
    """Raised when a model is requested from an empty registry."""


@dataclass(frozen=True)
class ModelRegistry:
    """A file-based model registry. Saving supersedes the current model but retains earlier versions.

    A model with more than ``max_listed`` codes is saved in the same format, but its code lists stay on the executors
    when it is loaded instead of being collected to the driver.
    """

    spark: SparkSession
    path: str
    max_listed: int = MAX_LISTED_CODES

    def current(self) -> SavedModel:
        """Return the model with the highest version."""
        latest_models = self._load(self._rows().orderBy(desc("model_version")).limit(1))
        if not latest_models:
            raise NoModelError(f"no model has been saved in {self.path}")
        return latest_models[0]

    def history(self) -> Iterator[SavedModel]:
        """Yield all models in version order, paginating because the registry grows without bound."""
        models_df = remaining_df = self._rows()
        while page := self._load(
            remaining_df.orderBy("model_version").limit(MODEL_BATCH_SIZE)
        ):
            yield from page
            if len(page) < MODEL_BATCH_SIZE:
                return
            remaining_df = models_df.filter(col("model_version") > page[-1].version)

    def in_force(self, start_micros: int, end_micros: int) -> list[SavedModel]:
        """Return the models saved within an inclusive time range, plus the one active at its start."""
        models_df = self._rows()
        saved_at = unix_micros("saved_at")
        active_since = (
            models_df.filter(saved_at <= start_micros).agg(F.max(saved_at)).scalar()
        )
        return self._load(
            models_df.filter(
                saved_at.between(nvl(active_since, lit(start_micros)), end_micros)
            )
        )

    def late_is_positive_versions(self) -> list[int]:
        """Return the model versions that label positive delays as late."""
        return [
            row.model_version
            for row in self._rows()
            .filter("late_is_positive")
            .select("model_version")
            .collect()
        ]

    def next_version(self) -> int:
        """Return the version number for the next saved model."""
        return (self._rows().agg(F.max("model_version")).first()[0] or 0) + 1

    def save(
        self,
        model: StatusModel,
        version: int | None = None,
        saved_at_micros: int | None = None,
        report: str = "",
    ) -> int:
        """Save a model and its training ``report`` atomically, and return the version.

        Defaults to the next version and the current timestamp. The version must not already exist.
        """
        version = self.next_version() if version is None else version
        has_local_codes = isinstance(model.codes, CodeLists)
        labels = [
            model.codes.labels[name] if has_local_codes else None
            for name in _LABEL_COLUMNS
        ]
        coefficients = [
            weight for weights in model.classifier.coefficients for weight in weights
        ]
        row = (
            version,
            None,
            *labels,
            model.classifier.intercepts,
            coefficients,
            model.late_is_positive,
        )
        saved_at = (
            current_timestamp()
            if saved_at_micros is None
            else timestamp_micros(lit(saved_at_micros))
        )
        model_df = create_small_dataframe(
            self.spark, [row], SAVED_MODEL_SCHEMA
        ).withColumn("saved_at", saved_at)
        if not has_local_codes:
            model_df = _with_code_lists(model.codes, model_df)
        with files.atomic_folder(self.spark, self._folder_of(version)) as staging_path:
            model_df.write.parquet(staging_path)
            if report:
                files.write_text(self.spark, f"{staging_path}/{_REPORT_FILE}", report)
        return version

    def report(self, version: int) -> str:
        """Return the training report for ``version``, or an empty string if there is none."""
        path = f"{self._folder_of(version)}/{_REPORT_FILE}"
        return (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )

    def _folder_of(self, version: int) -> str:
        return f"{self.path}/version-{version}"

    def _rows(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], SAVED_MODEL_SCHEMA)
        return self.spark.read.schema(SAVED_MODEL_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def _load(self, models_df: DataFrame) -> list[SavedModel]:
        fits_on_driver = sum(map(size, _LABEL_COLUMNS.values())) <= self.max_listed
        label_exprs = {
            column: when(fits_on_driver, col(column))
            for column in _LABEL_COLUMNS.values()
        }
        rows = models_df.withColumns(
            {"saved_at": unix_micros("saved_at"), **label_exprs}
        ).collect()
        return [
            SavedModel(row.model_version, row.saved_at, self._model_of(row))
            for row in sorted(rows, key=lambda row: row.model_version)
        ]

    def _model_of(self, row: Row) -> StatusModel:
        return StatusModel(
            self._codes_of(row), _classifier_from_row(row), bool(row.late_is_positive)
        )

    def _codes_of(self, row: Row) -> Codes:
        if row.carrier_labels is not None:
            return CodeLists(
                {name: tuple(row[column]) for name, column in _LABEL_COLUMNS.items()}
            )
        df = self._rows().filter(col("model_version") == row.model_version)
        codes_df = (
            df.select(*_LABEL_COLUMNS.values())
            .toDF(*_LABEL_COLUMNS)
            .unpivot([], None, "column_name", "codes")
        )
        index_df = codes_df.select(
            "column_name", posexplode("codes").alias("code_index", "code")
        )
        return CodeTable(
            index_df.withColumn("code_index", col("code_index").cast(DOUBLE))
        )


def _with_code_lists(codes: CodeTable, model_df: DataFrame) -> DataFrame:
    """Populate the model row's code lists without collecting them to the driver."""

    def collect_sorted_codes(name: str) -> Column:
        entry = when(col("column_name") == name, struct("code_index", "code"))
        return sort_array(collect_list(entry))["code"]

    agg_exprs = {column: first(column, ignorenulls=True) for column in model_df.columns}
    agg_exprs |= {
        column: collect_sorted_codes(name) for name, column in _LABEL_COLUMNS.items()
    }
    return union_all([model_df, codes.index]).agg(
        *(expr.alias(column) for column, expr in agg_exprs.items())
    )


def _classifier_from_row(row: Row) -> LinearClassifier:
    num_features = len(FEATURE_COLUMNS)
    coefficients = (
        row.coefficients[i : i + num_features]
        for i in range(0, len(row.coefficients), num_features)
    )
    return LinearClassifier(tuple(row.intercepts), tuple(map(tuple, coefficients)))
