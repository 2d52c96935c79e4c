"""Run language model inference on each row of a DataFrame."""

import logging
import random
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.backends.endpoints import Endpoint, TransientError, RejectedPrompt
from foliomill.operators.joins import lookup_join, checkpoint_and_measure
from foliomill.session import task_count
from foliomill.steps import materialize_step

_RESPONSE_TYPE = pa.struct({"status": pa.string(), "reply": pa.string()})
_PROMPTS_PER_TASK = 20_000
_log = logging.getLogger(__name__)


def with_replies(df: DataFrame, prompt: Column, endpoint: Endpoint) -> DataFrame:
    """Add ``status`` and ``reply`` columns to a batch or streaming DataFrame.

    The status is ``ok``, ``skipped`` for a null prompt, the endpoint's status for a rejected prompt, or ``failed``
    if the endpoint skips failed calls. Only prompts are serialized to Python. Materialize the result before
    reusing it: every evaluation calls the model again.
    """

    @F.arrow_udf("status string, reply string")
    def query_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        call_endpoint = partial(_call_with_retries, endpoint)
        with ThreadPoolExecutor(endpoint.calls_per_task) as pool:
            for batch in batches:
                prompts = batch.dictionary_encode()
                replies = chain.from_iterable(
                    pool.map(
                        call_endpoint,
                        _batch_prompts(prompts.dictionary.to_pylist(), endpoint),
                    )
                )
                responses = pa.array(
                    [*map(_answer, replies), ("skipped", None)], _RESPONSE_TYPE
                )
                yield responses.take(prompts.indices.fill_null(len(responses) - 1))

    if endpoint.max_tasks:
        df = df.repartition(endpoint.max_tasks)
    # Mark the UDF nondeterministic, or Spark may duplicate it into a filter and pay for every reply twice.
    response = query_model.asNondeterministic()(prompt)
    return df.withColumn("_answer", response).select(*df.columns, "_answer.*")


def with_deduplicated_replies(
    df: DataFrame, prompt: Column, endpoint: Endpoint
) -> DataFrame:
    """Like ``with_replies``, but deduplicate prompts across the whole DataFrame and send each once, eagerly.

    Identical prompts therefore get identical replies, even from a nondeterministic model.
    """
    keyed_df = df.withColumn("_digest", F.coalesce(F.sha2(prompt, 256), F.lit("")))
    distinct_prompts = materialize_step(
        keyed_df.select("_digest", prompt.alias("_prompt")).dropDuplicates(["_digest"])
    )
    repartitioned_df = repartition_for_inference(
        distinct_prompts.rows, distinct_prompts.count, endpoint
    )
    replies = checkpoint_and_measure(
        with_replies(repartitioned_df, F.col("_prompt"), endpoint).drop("_prompt")
    )
    distinct_prompts.discard()
    return lookup_join(keyed_df, replies, ["_digest"]).drop("_digest")


def repartition_for_inference(
    stored_df: DataFrame, row_count: int, endpoint: Endpoint
) -> DataFrame:
    """Repartition stored rows, unless there are already enough partitions to use all cores and limit prompts per task."""
    num_partitions = task_count(stored_df.sparkSession, row_count, _PROMPTS_PER_TASK)
    if (
        endpoint.max_tasks
        or min(len(stored_df.inputFiles()), stored_df.rdd.getNumPartitions())
        >= num_partitions
    ):
        return stored_df
    return stored_df.repartition(num_partitions)


def was_refused(status: Column) -> Column:
    return ~status.isin("ok", "skipped", "failed")


def _answer(reply: str | RejectedPrompt) -> tuple[str, str | None]:
    return (reply.status, None) if isinstance(reply, RejectedPrompt) else ("ok", reply)


def _batch_prompts(prompts: list[str], endpoint: Endpoint) -> Iterator[list[str]]:
    batch, char_count = [], 0
    for prompt in prompts:
        if batch and (
            len(batch) == endpoint.prompts_per_call
            or char_count + len(prompt) > endpoint.chars_per_call
        ):
            yield batch
            batch, char_count = [], 0
        batch.append(prompt)
        char_count += len(prompt)
    if batch:
        yield batch


def _call_with_retries(
    endpoint: Endpoint, prompts: list[str]
) -> Sequence[str | RejectedPrompt]:
    for attempt in range(endpoint.attempts):
        if attempt:
            time.sleep(
                endpoint.backoff_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
            )
        try:
            replies = endpoint.call(prompts)
        except TransientError as error:
            _log.warning(
                "Attempt %d at %s failed: %s", attempt + 1, endpoint.name, error
            )
            continue
        if len(replies) != len(prompts):
            raise ValueError(
                f"{endpoint.name} gave {len(replies)} replies to {len(prompts)} prompts."
            )
        return replies
    if not endpoint.skip_failed_calls:
        raise ConnectionError(
            f"{endpoint.name} is out of service: a call has failed {endpoint.attempts} times."
        )
    return [RejectedPrompt("failed")] * len(prompts)
