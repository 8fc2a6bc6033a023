"""Synthetic text generators and brute-force reference implementations shared across tests."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.llm import steps
from tests.support import get_physical_plan

TEXT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "node",
    "size",
    "lines",
    "tokens",
    "start",
    "seed",
    "repeats",
    "score",
    "value",
    "kept",
)


def table(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_clashes(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *[f"'own {name}' AS {name}" for name in CONFLICTING_COLUMNS]
    )


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    edited = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        edited[position] = words(rng, 1)[0]
    return edited


def connected_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def similar_pairs(sets: Mapping[Hashable, set], threshold_pct: int) -> list[tuple]:
    def meets_jaccard_threshold(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return intersection_size > 0 and 100 * intersection_size >= threshold_pct * (
            len(left) + len(right) - intersection_size
        )

    return [
        (left, right)
        for left, right in combinations(sets, 2)
        if meets_jaccard_threshold(sets[left], sets[right])
    ]


class PlanRecorder:
    """Record the physical plan of every step that a job materializes."""

    def __init__(self, monkeypatch) -> None:
        self.plans, original_write = [], steps._write

        def record_and_write(df: DataFrame, path: str) -> DataFrame:
            self.plans.append(get_physical_plan(df))
            return original_write(df, path)

        monkeypatch.setattr(steps, "_write", record_and_write)

    def assert_built_in_only(self, result: DataFrame) -> None:
        for plan in [*self.plans, get_physical_plan(result)]:
            assert not re.search(
                r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
            ), plan
