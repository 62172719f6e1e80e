"""Assemble and unpack Spark ML feature vectors, whose metadata records each slot's name and type."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickvol.operators.slicing import array_literal
from tickvol.sources.schemas import SchemaError, check_columns


class FeatureSlot(NamedTuple):
    """One feature in a vector: a numeric value (null if missing) or a category label."""

    value: Column
    is_categorical: bool


def assemble_features(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble numeric or boolean columns into a vector column. Nulls become NaN so no rows are dropped.

    ``StringIndexer`` outputs keep their category metadata, and trees treat them as categorical.
    """
    check_columns(df.columns, list(features), "the table of features")
    return VectorAssembler(
        inputCols=list(features), outputCol=output_col, handleInvalid="keep"
    ).transform(df)


def feature_slots(df: DataFrame, vector_col: str) -> dict[str, FeatureSlot]:
    """Return a vector column's slots in order, keyed by name. Unnamed slots default to ``<vector_col>_<index>``."""
    check_columns(df.columns, [vector_col], "the table of features")
    metadata = df.schema[vector_col].metadata.get("ml_attr", {})
    if "num_attrs" not in metadata:
        raise SchemaError(
            f"{vector_col} does not tell its slots; make it with a FeatureAssembler or a VectorAssembler"
        )
    attrs = {
        slot["idx"]: (attr_type, slot)
        for attr_type, slots in metadata.get("attrs", {}).items()
        for slot in slots
    }

    slots = {}
    values = vector_to_array(df[vector_col])
    for i in range(metadata["num_attrs"]):
        attr_type, slot = attrs.get(i, ("numeric", {}))
        value = F.nanvl(values[i], F.lit(None))
        if attr_type == "nominal":
            index = value.cast("int")
            value = F.coalesce(
                F.get(array_literal(slot.get("vals", []), StringType()), index),
                index.cast("string"),
            )
        slots[re.sub(r"\W", "_", slot.get("name", f"{vector_col}_{i}"))] = FeatureSlot(
            value, attr_type == "nominal"
        )
    if len(slots) < metadata["num_attrs"]:
        raise SchemaError(f"some slots of {vector_col} have the same name")
    return slots
