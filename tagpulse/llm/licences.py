"""Licence notices in documents, found with a generalised suffix automaton.

The automaton holds every word sequence of all licence templates. A document is streamed
through it once, which gives at each word the longest sequence ending there that some
template contains. Long matches are chained into spans that follow one template in order,
and the covered share of the template decides whether the notice is present. Licences borrow
each other's wording, so of spans over the same words only the one that covers most counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

def _passages() -> dict[str, str]:
    lines = resources.files("tagpulse.llm").joinpath("licence_texts.tsv").read_text("utf-8").splitlines()
    return {text: label for label, text in (line.split("\t") for line in lines)}


#: Notices and paragraphs of common licences. Wording that several licences share word for word
#: has all their labels, as in ``gpl/agpl``, the likeliest first.
NOTICES = _passages()

#: Bytes that are no part of a word become spaces; A-Z become a-z. Non-ASCII bytes are kept.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(128)).lower() + bytes(range(128, 256))


def licence_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, ASCII digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Automaton:
    """Suffix automaton of several word sequences; state 0 is the empty sequence."""

    following: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    longest: list[int] = field(default_factory=lambda: [0])
    shorter: list[int] = field(default_factory=lambda: [-1])
    ends: list[set[tuple[int, int]]] = field(default_factory=lambda: [set()])

    def _state(self, longest: int, following: dict[bytes, int], shorter: int) -> int:
        self.longest.append(longest)
        self.following.append(following)
        self.shorter.append(shorter)
        self.ends.append(set())
        return len(self.longest) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached from ``state`` by ``word``, made to hold no longer sequences."""
        target, longest = self.following[state][word], self.longest[state] + 1
        if self.longest[target] == longest:
            return target
        part = self._state(longest, dict(self.following[target]), self.shorter[target])
        self.shorter[target] = part
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = part
            state = self.shorter[state]
        return part

    def add(self, template: int, words: list[bytes]) -> None:
        last = 0
        for at, word in enumerate(words):
            if word in self.following[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.longest[last] + 1, {}, 0), last
                while state >= 0 and word not in self.following[state]:
                    self.following[state][word] = new
                    state = self.shorter[state]
                if state >= 0:
                    self.shorter[new] = self._split(state, word)
                last = new
            self.ends[last].add((template, at + 1))

    def finish(self) -> None:
        """Give every state the template positions at which its sequences end."""
        for state in sorted(range(1, len(self.longest)), key=lambda s: -self.longest[s]):
            self.ends[self.shorter[state]] |= self.ends[state]


class Scanner:
    """Streams documents through the automaton of ``phrases`` and ``notices``."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], min_match: int, max_gap: int):
        self.labels = [*phrases.values(), *notices.values()]
        self.sizes = [len(licence_words(t)) for t in (*phrases, *notices)]
        self.phrases, self.min_match, self.max_gap = len(phrases), min_match, max_gap
        self.automaton = Automaton()
        for i, text in enumerate((*phrases, *notices)):
            self.automaton.add(i, licence_words(text))
        self.automaton.finish()
        # Phrases that end with a state's sequences: its own and those of shorter sequences.
        self.complete: dict[int, list[int]] = {}
        longest = self.automaton.longest
        for state in sorted(range(1, len(longest)), key=longest.__getitem__):
            own = {t for t, end in self.automaton.ends[state] if t < self.phrases and end == self.sizes[t] <= longest[state]}
            own |= set(self.complete.get(self.automaton.shorter[state], ()))
            if own:
                self.complete[state] = sorted(own)

    def scan(self, words: list[bytes]):
        """``(phrase places, spans)``: ``(start, phrase)`` and ``(start, end, template, covered share)``."""
        following, shorter, longest = self.automaton.following, self.automaton.shorter, self.automaton.longest
        places, matches, state, length = [], [], 0, 0
        for at, word in enumerate(words):
            to = following[state].get(word)
            if to is None:
                if not state:
                    continue
                if length >= self.min_match:
                    matches.append((at - length, length, state))
                while state and to is None:
                    state = shorter[state]
                    to = following[state].get(word)
                length = longest[state]
                if to is None:
                    length = 0
                    continue
            state, length = to, length + 1
            if state in self.complete:
                places += [(at + 1 - self.sizes[t], t) for t in self.complete[state] if self.sizes[t] <= length]
        if length >= self.min_match:
            matches.append((len(words) - length, length, state))
        return places, self._chains(matches)

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Join matches that follow a template in order, at most ``max_gap`` words apart."""
        open_chains: dict[int, list[int]] = {}
        spans = []

        def close(template: int, chain: list[int]) -> None:
            spans.append((chain[0], chain[1], template, chain[3] / self.sizes[template]))

        for start, length, state in matches:
            ends = defaultdict(list)
            for template, end in self.automaton.ends[state]:
                if template >= self.phrases:
                    ends[template].append(end)
            for template, options in ends.items():
                chain = open_chains.get(template)
                if chain and start - chain[1] <= self.max_gap:
                    # Matches may overlap by a few words; only what goes on counts again.
                    later = [e for e in options if e > chain[2]]
                    if later:
                        end = min(later)
                        chain[3] += min(length, end - chain[2], start + length - chain[1])
                        chain[1], chain[2] = start + length, end
                        continue
                if chain:
                    close(template, chain)
                open_chains[template] = [start, start + length, min(options), length]
        for template, chain in open_chains.items():
            close(template, chain)
        return spans


def notice_labels(spans: list[tuple[int, int, str, int, float]], n_words: int, named: set[str]) -> set[str]:
    """Labels of ``spans(start, end, label, covered words, share)`` without those that a better span explains.

    A span counts unless more than half of its words lie in spans that cover more words
    of their template, or as many of a shorter one. Of the labels of shared wording those count that are in ``named`` or that
    another span gives, or else the first.
    """
    taken, found = bytearray(n_words), set()
    for start, end, label, *_ in sorted(spans, key=lambda s: (-s[3], -s[4], s)):
        if 2 * taken.count(1, start, end) <= end - start:
            taken[start:end] = b"\1" * (end - start)
            found.add(label)
    sure = {label for label in found if "/" not in label}
    for options in (label.split("/") for label in sorted(found - sure)):
        if not (sure | named) & set(options):
            sure.add(options[0])
    return sure


def scan_licences(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_match: int = 4,
    max_gap: int = 8,
    min_share: float = 0.6,
) -> DataFrame:
    """One row per row of ``docs``: ``(doc_id, n_words, places, spans, base_labels, labels, score)``.

    ``places`` lists every place of a phrase as ``(start, label)``, words counted from 0.
    ``spans`` lists the parts that follow a notice: ``(start, end, label, share)``, where
    ``share`` is the covered part of the notice. ``base_labels`` come from phrases, ``labels``
    also from notices covered to at least ``min_share`` (see :func:`notice_labels`); both are
    sorted and comma-joined.
    ``score`` is 1 when a phrase occurs, else the largest share. Null and empty texts have
    no words, no labels and score 0.
    """
    place, span = "struct<start:long,label:string>", "struct<start:long,end:long,label:string,share:double>"
    schema = f"doc_id long, n_words long, places array<{place}>, spans array<{span}>, base_labels string, labels string, score double"
    arrow = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices, min_match, max_gap)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = licence_words(text.as_py())
                places, spans = scanner.scan(words)
                base = {scanner.labels[t] for _, t in places}
                whole = [(a, b, scanner.labels[t], round(x * scanner.sizes[t]), x) for a, b, t, x in spans if x >= min_share]
                more = notice_labels(whole, len(words), base)
                rows.append({
                    "doc_id": doc_id, "n_words": len(words),
                    "places": [{"start": s, "label": scanner.labels[t]} for s, t in places],
                    "spans": [{"start": a, "end": b, "label": scanner.labels[t], "share": x} for a, b, t, x in spans],
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | more)),
                    "score": 1.0 if base else max([0.0, *(x for *_, x in spans)]),
                })
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
