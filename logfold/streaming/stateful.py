"""Caller-defined running state per key, kept by Structured Streaming.

``fold_state`` runs a caller-supplied update ``(previous, values) -> state``
for every key seen in a batch and emits only those keys, with their new
state.  The values of a key arrive as a sequence of Arrow batches, so a key
that carries a large share of a batch is folded chunk by chunk rather than
held in memory at once.  For plain sums prefer a built-in aggregation
(``running_counts``), which runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logfold.session import scratch_path
from logfold.sources.streams import table_stream
from logfold.streaming import runner
from logfold.streaming.word_streams import line_tokens, topic_lines


def fold_state(stream: DataFrame, keys: list[str], value: str,
               update: Callable[[Any, pd.Series], Any], state_type: str = "bigint",
               initial: Any = 0, name: str = "state") -> DataFrame:
    """Keep ``update``-folded state per key; emit ``keys + [name]`` for keys seen."""
    key_types = {f.name: f.dataType.simpleString() for f in stream.schema.fields}
    output_schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + [f"{name} {state_type}"])
    state_schema = f"value {state_type}"

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current = state.get[0] if state.exists else initial
        for chunk in chunks:
            current = update(current, chunk[value])
        state.update((current,))
        yield pd.DataFrame([list(key) + [current]], columns=keys + [name])

    return stream.groupBy(*keys).applyInPandasWithState(
        step, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


def add_count(previous: int, values: pd.Series) -> int:
    """The word-count update: previous total plus the new occurrences."""
    return int(previous) + int(len(values))


def add_counts(previous: int, counts: pd.Series) -> int:
    """The update for words that were counted in part: previous total plus the new counts."""
    return int(previous) + int(counts.sum())


def partial_counts(words: DataFrame) -> DataFrame:
    """``word, n`` per chunk of a task, so a frequent word reaches its group as a few rows."""
    def count(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            yield chunk.groupby("word", as_index=False).size().rename(columns={"size": "n"})

    return words.select("word").mapInPandas(count, "word string, n bigint")


def running_word_count_updates(spark: SparkSession, tables_dir: str,
                               update: Callable[[Any, pd.Series], Any] = add_counts) -> DataFrame:
    """Running word totals kept by ``update``; each batch emits the words it saw.

    ``update`` gets the previous total and the new counts of a word.  Returns
    every emitted row with its ``batch_id``.
    """
    words = line_tokens(topic_lines(table_stream(spark, tables_dir, "messages")), keep=())
    folded = fold_state(partial_counts(words), ["word"], "n", update, name="count")
    out = scratch_path(spark, "state-words-out")
    query = runner.start(folded, scratch_path(spark, "state-words-ckpt"), "update",
                         process=runner.batch_writer(out))
    runner.run_until_done(query)
    return runner.all_batches(spark, out, "word string, count bigint")
