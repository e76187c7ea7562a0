"""Helpers for half-open ``[start, stop)`` text spans."""

from collections.abc import Iterable, Mapping

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def merged(spans: Iterable[Mapping[str, int]]) -> list[dict[str, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged_spans: list[dict[str, int]] = []
    for span in spans:
        if merged_spans and span["start"] <= merged_spans[-1]["stop"]:
            merged_spans[-1]["stop"] = max(merged_spans[-1]["stop"], span["stop"])
        else:
            merged_spans.append(dict(span))
    return merged_spans


def outside(text: bytes, spans: list[Mapping[str, int]]) -> list[bytes]:
    """Return the text segments before, between and after the spans, which must be sorted and non-overlapping."""
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(text)]
    return [text[start:stop] for start, stop in zip(starts, stops)]
