"""Batch LLM inference with a completion cache, to avoid paying for the same prompt twice."""

import hashlib
import inspect
import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, sha2, when, xxhash64

from macroframe.functions.text import has_text
from macroframe.operators.reshape import union_all
from macroframe.parallelism import spread_by
from macroframe.sources.scratch import materialize
from macroframe.sources.versioned import VersionedTable

# A model takes a prompt and a temperature and returns a completion. It is pickled and sent to the executors.
Model = Callable[[str, float], str]

COMPLETION_SCHEMA = "prompt_key string, completion string, error string"

# Number of prompts a task holds in memory as Python strings, per concurrent call.
PROMPT_BATCH_SIZE = 64


@dataclass(frozen=True)
class CallPolicy:
    """Settings for model calls. Increase ``concurrency`` and ``attempts`` for a slow or flaky service.

    An interrupted run loses at most the calls since the last commit, roughly ``prompts_per_commit``.
    """

    concurrency: int = 1
    attempts: int = 1
    backoff_seconds: float = 1.0
    prompts_per_commit: int = 1_000_000


@dataclass(frozen=True)
class NamedModel:
    """A model with an explicit id for the completion cache key. Change the id when the model changes."""

    model_id: str
    model: Model

    def __call__(self, prompt: str, temperature: float) -> str:
        return self.model(prompt, temperature)


def model_id(model: Model) -> str:
    """Return the model's ``model_id``, falling back to its import path and then to a hash of the pickled model."""
    if hasattr(model, "model_id"):
        return model.model_id
    if (
        inspect.isfunction(model)
        and model.__module__ != "__main__"
        and model.__qualname__.isidentifier()
    ):
        return f"{model.__module__}.{model.__qualname__}"
    return hashlib.sha256(cloudpickle.dumps(model)).hexdigest()


class Completer:
    """Calls a model and caches its completions in a table under ``location``.

    Prompts are deduplicated, and those completed by an earlier run are served from the cache. Failed calls
    are recorded without failing the job and are retried on the next run. Cached completions are
    reused only for the same ``model_id`` and temperature.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        model: Model,
        temperature: float = 0.0,
        policy: CallPolicy = CallPolicy(),
    ):
        self._table = VersionedTable(
            spark, f"{location}/completions", COMPLETION_SCHEMA
        )
        self._settings = f"{model_id(model)} at {float(temperature)}\n"
        self._policy = policy
        self._call = partial(_call, model, temperature, policy)

    def complete(self, df: DataFrame) -> DataFrame:
        """Replace ``prompt`` with ``completion`` and ``error``. Both are null if the prompt has no text."""
        prompt = col("prompt")
        cache_key = when(
            has_text(prompt), sha2(concat(lit(self._settings), prompt), 256)
        )
        keyed = materialize(df.withColumn("prompt_key", cache_key), long_rows=True)

        cached = self._table.read().filter(col("error").isNull())
        pending = (
            keyed.select("prompt_key", "prompt")
            .dropna()
            .join(cached, "prompt_key", "left_anti")
        )
        complete_partition = partial(_send, self._call, self._policy.concurrency)
        new_completions = [
            self._table.append(
                spread_by(chunk, "prompt_key").mapInArrow(
                    complete_partition, COMPLETION_SCHEMA
                )
            )
            for chunk in _split_prompts(
                pending.distinct(),
                math.ceil(keyed.count() / self._policy.prompts_per_commit),
            )
        ]
        completed = keyed.drop("prompt").join(
            union_all([cached, *new_completions]), "prompt_key", "left"
        )
        return completed.drop("prompt_key")


def _split_prompts(prompts: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split prompts into chunks by hash, materialized in chunk order so reading one can skip the others."""
    if num_chunks <= 1:
        return [prompts]
    with_chunk_id = prompts.withColumn(
        "share", pmod(xxhash64("prompt_key"), num_chunks)
    )
    materialized = materialize(
        with_chunk_id.orderBy("share", "prompt_key"), long_rows=True
    )
    return [
        materialized.filter(col("share") == chunk_id) for chunk_id in range(num_chunks)
    ]


def _call(
    model: Model, temperature: float, policy: CallPolicy, prompt: str
) -> tuple[str | None, str | None]:
    last_error = "the call policy allows no attempt"
    for attempt in range(policy.attempts):
        if attempt:
            time.sleep(policy.backoff_seconds * 2 ** (attempt - 1))
        try:
            completion = model(prompt, temperature)
            if not isinstance(completion, str):
                raise TypeError(
                    f"the model returned {type(completion).__name__} instead of text"
                )
            return completion, None
        except Exception as error:
            last_error = f"{type(error).__name__}: {error}"
    return None, last_error


def _send(
    call: Callable, concurrency: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Call the model on each Arrow batch in small chunks, since prompts and completions can be large."""
    chunk_size = PROMPT_BATCH_SIZE * concurrency
    with ThreadPoolExecutor(concurrency) as pool:
        map_fn = pool.map if concurrency > 1 else map
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                keys, prompts = (
                    batch[name].slice(start, chunk_size).to_pylist()
                    for name in ("prompt_key", "prompt")
                )
                columns = [
                    pa.array(texts, batch["prompt"].type)
                    for texts in (keys, *zip(*map_fn(call, prompts)))
                ]
                yield pa.record_batch(columns, ["prompt_key", "completion", "error"])
