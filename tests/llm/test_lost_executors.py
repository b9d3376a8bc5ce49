"""Results must not change when tasks fail midway and are retried with reordered input rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from flowsieve.llm.language_model import NgramModel, score_documents
from flowsieve.llm.minhash import near_duplicates
from flowsieve.llm.mixing import MixConfig, plan_mix
from flowsieve.llm.repeated_spans import remove_repeated_spans
from flowsieve.llm.sharding import assign_shards
from tests.helpers import rows
from tests.llm.corpus import make_documents, random_text

OPERATORS = {
    "scores": lambda docs: score_documents(
        docs, lit(True), NgramModel(block_bytes=9_000)
    ),
    "duplicates": near_duplicates,
    "repeats": remove_repeated_spans,
    "mix": lambda docs: plan_mix(docs, MixConfig({"a": 1, "b": 3})),
    "shards": lambda docs: assign_shards(docs, 3),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_deterministic_under_task_retries(spark, operator):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch.slice(0, len(batch) // 2)

    table = [(i, f"{random_text(i % 40, 70)} end{i}", "ab"[i % 2]) for i in range(100)]
    docs = make_documents(spark, table).coalesce(2)
    assert rows(operator(docs.mapInArrow(fail_first_attempt, docs.schema))) == rows(
        operator(docs)
    )
