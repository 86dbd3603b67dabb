"""Save and load risk models as plain tables, without pickling.

A folder can hold models in two formats:

* pretrained forests, stored in the ``model_inputs`` and ``model_nodes`` tables;
* models saved by this module, each in a subfolder named after the model: tree nodes as Parquet with
  the ``model_nodes`` schema, and ``_model.json`` with categories, medians, coefficients,
  calibration maps and the feature definition. Pretrained forests use the default features.
"""

import json
from dataclasses import asdict

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.errors import MissingInputError
from cohortlens.execution import collect_bounded, run_concurrently
from cohortlens.models.base import LinearModel, RiskModel
from cohortlens.models.calibrated import CalibratedModel, IsotonicMap, SigmoidMap
from cohortlens.models.encoding import MAX_ENCODED_INPUTS, EncodedInput, Encoding
from cohortlens.models.trees import (
    TreeModel,
    collect_nodes,
    nodes_from_trees,
    trees_from_nodes,
)
from cohortlens.sources import schemas, storage
from cohortlens.sources.tables import read_table, table_path
from cohortlens.spec import FeatureDefinition

DEPLOYED = "deployed"

_METADATA_FILE = "_model.json"
_NODE_SCHEMA = schemas.INPUT_TABLES["model_nodes"]
_CALIBRATION_MAP_TYPES = {
    map_type.__name__: map_type for map_type in (IsotonicMap, SigmoidMap)
}


def read_forests(
    spark: SparkSession, folder: str, name: str | None = None
) -> dict[str, TreeModel]:
    """Read a folder's pretrained forests, keyed by name and optionally filtered to ``name``."""

    def read_encoding() -> Encoding:
        df = read_table(spark, folder, "model_inputs")
        rows = collect_bounded(df, MAX_ENCODED_INPUTS, "model inputs")
        return Encoding(sorted(EncodedInput(*row) for row in rows))

    def read_nodes() -> pd.DataFrame:
        df = read_table(spark, folder, "model_nodes")
        return collect_nodes(
            df if name is None else df.where(col("model_name") == name)
        )

    encoding, nodes = run_concurrently(spark, [read_encoding, read_nodes])
    return {
        model_name: TreeModel(encoding, trees_from_nodes(model_nodes, encoding))
        for model_name, model_nodes in nodes.groupby("model_name")
    }


def _serialize_model(
    model: RiskModel, name: str, ensembles: dict[str, TreeModel]
) -> dict:
    """Return the model's metadata, registering its trees separately in ``ensembles`` by name."""
    if isinstance(model, CalibratedModel):
        members = [
            {
                "model": _serialize_model(member, f"{name}/{fold}", ensembles),
                "map_kind": type(calibration).__name__,
                "map": asdict(calibration),
            }
            for fold, (member, calibration) in enumerate(model.members)
        ]
        return {"kind": "calibrated", "members": members}
    if isinstance(model, TreeModel):
        ensembles[name] = model
        metadata = {"kind": "trees", "model_name": name, "boosted": model.boosted}
    elif isinstance(model, LinearModel):
        metadata = {
            "kind": "linear",
            "weights": model.coefficients,
            "intercept": model.intercept,
        }
    else:
        raise TypeError(f"cannot save a {type(model).__name__}")
    return {**metadata, "inputs": [item._asdict() for item in model.encoding.inputs]}


def _deserialize_model(metadata: dict, nodes_df: DataFrame) -> RiskModel:
    if metadata["kind"] == "calibrated":
        return CalibratedModel(
            [
                (
                    _deserialize_model(member["model"], nodes_df),
                    _CALIBRATION_MAP_TYPES[member["map_kind"]](**member["map"]),
                )
                for member in metadata["members"]
            ]
        )
    encoding = Encoding([EncodedInput(**item) for item in metadata["inputs"]])
    if metadata["kind"] == "linear":
        return LinearModel(encoding, metadata["weights"], metadata["intercept"])
    model_nodes = collect_nodes(
        nodes_df.where(col("model_name") == metadata["model_name"])
    )
    return TreeModel(
        encoding, trees_from_nodes(model_nodes, encoding), metadata["boosted"]
    )


def _model_path(folder: str, name: str) -> str:
    if not name or name.startswith(".") or "/" in name:
        raise ValueError(f"{name!r} is not a valid model name")
    return storage.join(folder, name)


def _build_node_table(
    spark: SparkSession, ensembles: dict[str, TreeModel]
) -> DataFrame:
    node_tables: list[pa.Table] = []
    for name, model in ensembles.items():
        nodes = nodes_from_trees(model, name, first_id=sum(map(len, node_tables)))
        node_tables.append(pa.Table.from_pandas(nodes))
    if not node_tables:
        return schemas.empty_table(spark, _NODE_SCHEMA)
    return spark.createDataFrame(
        pa.concat_tables(node_tables), schemas.ddl(_NODE_SCHEMA)
    )


def save_model(spark: SparkSession, model: RiskModel, folder: str, name: str) -> None:
    """Save a model, overwriting any existing model with the same name.

    The metadata file is written last, so an interrupted save never leaves a loadable partial model.
    """
    path, ensembles = _model_path(folder, name), {}
    metadata = _serialize_model(model, name, ensembles) | {
        "trained_on": model.trained_on._asdict()
    }
    storage.write_parquet(_build_node_table(spark, ensembles), path)
    storage.write_text(spark, storage.join(path, _METADATA_FILE), json.dumps(metadata))


def is_saved(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``save_model`` has completed for ``name``."""
    return storage.exists(
        spark, storage.join(_model_path(folder, name), _METADATA_FILE)
    )


def _description(spark: SparkSession, folder: str, name: str) -> dict:
    path = storage.join(_model_path(folder, name), _METADATA_FILE)
    return (
        json.loads(storage.read_text(spark, path))
        if is_saved(spark, folder, name)
        else {}
    )


def feature_definition(
    spark: SparkSession, folder: str, name: str
) -> FeatureDefinition:
    """Read a model's feature definition without loading the model."""
    return FeatureDefinition(**_description(spark, folder, name).get("trained_on", {}))


def load_model(spark: SparkSession, folder: str, name: str = DEPLOYED) -> RiskModel:
    """Load the model saved as ``name``, falling back to the pretrained forest with that name."""
    if metadata := _description(spark, folder, name):
        nodes_df = spark.read.schema(schemas.ddl(_NODE_SCHEMA)).parquet(
            _model_path(folder, name)
        )
        model = _deserialize_model(metadata, nodes_df)
        model.trained_on = feature_definition(spark, folder, name)
        return model
    if storage.exists(spark, table_path(folder, "model_nodes")):
        forests = read_forests(spark, folder, name)
        if name in forests:
            return forests[name]
    raise MissingInputError(
        f"model {name!r} is missing from {folder}: train or deliver it first"
    )
