"""Drafting report sections with a pluggable text generator.

The generator is any callable from the two chat messages of a section (system
and user) to text. It is built on the executors by a caller-supplied factory,
once per partition, so a client with connections or a loaded model is created
a bounded number of times; the number of partitions bounds how many calls run
at once. Calls are made at temperature 0, one per section, without retry: a
failed call yields the placeholder text and its message in ``error``, and the
other sections are unaffected. Raw case rows never reach the generator; only
the prompts built from the facts do.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from casereports.schema import GENERATION_ERROR_FORMAT

Messages = list[dict[str, str]]
Generator = Callable[[Messages], str]
GeneratorFactory = Callable[[float], Generator]

NARRATIVE_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("report_id", T.StringType()),
        T.StructField("section_id", T.StringType()),
        T.StructField("generated_text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

_PAYLOAD_MARK = "Evidence payload:\n"


def _format_value(value: Any) -> str:
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return f"{value:,}"
    return str(value)


def _sentences(name: str, value: Any) -> Iterator[str]:
    if isinstance(value, dict):
        if not value:
            yield f"No {name.replace('_', ' ')} figures were reported."
            return
        flat = [(k, v) for k, v in value.items() if not isinstance(v, (dict, list))]
        nested = [(k, v) for k, v in value.items() if isinstance(v, (dict, list))]
        if flat:
            parts = ", ".join(f"{k} {_format_value(v)}" for k, v in flat)
            yield f"{name.replace('_', ' ').capitalize()}: {parts}."
        for k, v in nested:
            yield from _sentences(k, v)
    elif isinstance(value, list):
        for item in value:
            yield from _sentences(name, item)
    elif isinstance(value, str):
        if not value.startswith("Warning:"):
            yield f"{name.replace('_', ' ').capitalize()}: {value}."
    else:
        yield f"{name.replace('_', ' ').capitalize()}: {_format_value(value)}."


class TemplateGenerator:
    """Offline generator that restates the evidence payload as plain sentences.

    It copies every figure from the packet, integers with thousands commas,
    so its text is grounded by construction. Useful as a default and as a
    baseline for a hosted model.
    """

    def __call__(self, messages: Messages) -> str:
        user = next((m["content"] for m in messages if m.get("role") == "user"), "")
        payload = user.split(_PAYLOAD_MARK, 1)[1] if _PAYLOAD_MARK in user else "{}"
        packet = json.loads(payload)
        if not packet:
            return "No evidence was supplied for this section."
        return " ".join(s for k, v in packet.items() for s in _sentences(k, v))


def template_factory(temperature: float = 0.0) -> Generator:
    """Factory of :class:`TemplateGenerator`; the template is deterministic at any temperature."""
    return TemplateGenerator()


def error_placeholder(message: str) -> str:
    return GENERATION_ERROR_FORMAT % message


def _strip(text: Any) -> str | None:
    return None if text is None else re.sub(r"^\s+|\s+$", "", str(text))


def generate_sections(
    prompts: DataFrame,
    factory: GeneratorFactory = template_factory,
    partitions: int | None = None,
    temperature: float = 0.0,
) -> DataFrame:
    """Draft every section of ``prompts`` (dataset_id, report_id, section_id, messages).

    Returns dataset_id, report_id, section_id, generated_text (the reply with
    outer white space removed, or the error placeholder) and error. Sections are
    dealt to ``partitions`` tasks, by default as many as the session has cores.
    """
    requests = prompts.select("dataset_id", "report_id", "section_id", "messages")
    # Prompts are small, so adaptive execution would put them all into one task.
    requests = requests.repartition(partitions or prompts.sparkSession.sparkContext.defaultParallelism)

    def draft(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory(temperature)
        for batch in batches:
            texts, errors = [], []
            for messages in batch["messages"]:
                msgs = [{"role": m["role"], "content": m["content"]} for m in messages]
                try:
                    texts.append(_strip(model(msgs)))
                    errors.append(None)
                except Exception as exc:  # any failure of the external call
                    message = str(exc)
                    texts.append(error_placeholder(message))
                    errors.append(message)
            yield pd.DataFrame(
                {
                    "dataset_id": batch["dataset_id"],
                    "report_id": batch["report_id"],
                    "section_id": batch["section_id"],
                    "generated_text": texts,
                    "error": errors,
                }
            )

    return requests.mapInPandas(draft, NARRATIVE_SCHEMA)
