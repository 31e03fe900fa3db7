"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds anchors: at signs, URL schemes, digits and keywords such as
"account". The parsers in :mod:`tillbook.llm.pii_parsers` only inspect the text around them.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.documents import select_texts
from tillbook.llm.pii_parsers import DETECTORS
from tillbook.llm.tasks import Columns, map_batches

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    """A PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` found by :func:`detect_spans`.

    Each row is scanned in full and independently, even if its id is null or duplicated. Null and
    empty texts have no spans. Empty input gives empty output.
    """
    return map_batches(
        select_texts(docs), _detect_batch, f"doc_id long, {_SPANS_SCHEMA}"
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Like :func:`find_personal_data`, but add ``text`` with each span replaced by ``<KIND>``.

    Overlapping spans are merged and labelled with the first span's kind. Null texts stay null.
    """
    return map_batches(
        select_texts(docs), _redact_batch, f"doc_id long, text string, {_SPANS_SCHEMA}"
    )


def detect_spans(text: str) -> list[Span]:
    """Return the valid PII spans, sorted by start offset and then by ``DETECTORS`` order.

    Matches of each kind are leftmost and non-overlapping. If a candidate fails validation, its
    substrings are not retried.
    """
    min_starts, matches = [0] * len(DETECTORS), []
    for last_index, (length, detector_ids) in _build_automaton().iter(text):
        start = last_index + 1 - length
        for detector_id in detector_ids:
            min_start = min_starts[detector_id]
            if start >= min_start and (
                result := DETECTORS[detector_id].parse(
                    text, start, last_index + 1, min_start
                )
            ):
                min_starts[detector_id] = result.end
                if result.valid:
                    matches.append((result.start, detector_id, result.end))
    return [
        Span(DETECTORS[detector_id].kind, start, end)
        for start, detector_id, end in sorted(matches)
    ]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for detector_id, detector in enumerate(DETECTORS):
        for anchor in detector.anchors:
            _, existing_ids = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*existing_ids, detector_id)))
    automaton.make_automaton()
    return automaton


def _detect_batch(batch: pa.RecordBatch) -> Columns:
    spans = [detect_spans(text or "") for text in batch["text"].to_pylist()]
    return {"doc_id": batch["doc_id"], "spans": spans}


def _redact_batch(batch: pa.RecordBatch) -> Columns:
    detected = _detect_batch(batch)
    return {
        **detected,
        "text": list(map(_redact_text, batch["text"].to_pylist(), detected["spans"])),
    }


def _redact_text(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return text and "".join([*parts, text[cursor:]])
