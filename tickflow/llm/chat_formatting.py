"""Chat turns from plain transcripts, by a hidden Markov model over lines.

Transcripts mark speakers in many ways, leave marks out, or use names that say
nothing about the role. Each line gives a few features: the kind of speaker mark
it starts with, its length, and whether it ends in a question mark. The hidden
state is the speaker's role and whether the line opens a turn. The model's
chances are counted on transcripts with known roles; Viterbi's algorithm finds the
likeliest roles of a new transcript, which are then written in one uniform form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")

#: Common names of each role before a colon.
MARKS = {
    "system": 0, "instructions": 0, "context": 0,
    "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1, "me": 1,
    "assistant": 2, "ai": 2, "bot": 2, "agent": 2, "answer": 2, "a": 2, "model": 2,
}
MARK = re.compile(r"[\W_]*(\w[\w .-]{0,30}?)[\W_]*?:[\W_]*?(?:\s|$)")

#: States: role, and role + 3 for a turn's further lines.
STATES = 2 * len(ROLES)
LENGTHS = 12
FEATURES = (5, LENGTHS, 2)


def line_features(line: str) -> tuple[int, int, int]:
    """Kind of speaker mark (0-2: a role's name, 3: another name, 4: none), length class, question."""
    mark = MARK.match(line)
    kind = 4 if mark is None else MARKS.get(mark[1].strip().lower(), 3)
    return kind, min(LENGTHS - 1, len(line).bit_length()), int(line.rstrip().endswith("?"))


def learn(transcripts: DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Log chances of first states, of next states and of features, from all ``transcripts``.

    ``text`` is a transcript, ``states`` the true state of each of its lines. Rows in
    which either is null or their lengths differ are left out. All counts start at
    one half, so without any row all chances are equal.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int, int], int] = {}
        for batch in batches:
            for row in batch.to_pylist():
                lines, states = (row["text"] or "").split("\n"), row["states"]
                if row["text"] is None or states is None or len(lines) != len(states):
                    continue
                seen = [(0, 0, states[0]), *((1, a, b) for a, b in zip(states, states[1:], strict=False))]
                seen += [(2 + k, s, f) for s, line in zip(states, lines, strict=True) for k, f in enumerate(line_features(line))]
                for key in seen:
                    sums[key] = sums.get(key, 0) + 1
        keys = list(zip(*sums, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*keys, sums.values())], ["kind", "a", "b", "n"])

    tables = [np.full((1, STATES), 0.5), np.full((STATES, STATES), 0.5), *(np.full((STATES, n), 0.5) for n in FEATURES)]
    for r in (transcripts.select("text", "states").mapInArrow(count, "kind long, a long, b long, n long")
              .groupBy("kind", "a", "b").agg(F.sum("n").alias("n")).collect()):
        tables[r["kind"]][r["a"], r["b"]] += r["n"]
    first, then, *features = [np.log(t / t.sum(axis=1, keepdims=True)) for t in tables]
    return first[0], then, features


def likeliest_states(lines: list[str], model: tuple[np.ndarray, np.ndarray, list[np.ndarray]]) -> list[int]:
    """Viterbi's path through the states of a transcript's lines."""
    first, then, features = model
    seen = np.array([line_features(line) for line in lines])
    fit = sum(table[:, seen[:, k]] for k, table in enumerate(features)).T
    score, back = first + fit[0], []
    for chance in fit[1:]:
        paths = score[:, None] + then
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + chance
    path = [int(score.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def mark_name(line: str) -> str | None:
    """What stands before a line's first colon, as a speaker's name would."""
    mark = MARK.match(line)
    return mark[1].strip().lower() if mark else None


def speakers(lines: list[str], states: list[int]) -> set[str]:
    """Names that mark speakers in one transcript.

    Any sentence can hold a colon, so besides the common names these are only such that
    open turns of a single role, and do so several times, or stand as single
    words before every turn of the transcript.
    """
    roles: dict[str, set[int]] = {}
    for line, state in zip(lines, states, strict=True):
        roles.setdefault(mark_name(line) or "", set()).add(state)
    steady = {name for name, seen in roles.items() if name and len(seen) == 1 and min(seen) < len(ROLES)}
    opening = [mark_name(line) or "" for line, state in zip(lines, states, strict=True) if state < len(ROLES)]
    everywhere = len(opening) > 1 and all(name in steady and " " not in name for name in opening)
    return set(MARKS) | {name for name in steady if everywhere or opening.count(name) > 1}


def turns(text: str | None, model: tuple[np.ndarray, np.ndarray, list[np.ndarray]]) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn, without the speaker mark that opened it (see ``speakers``)."""
    out: list[tuple[str, list[str]]] = []
    if not (text or "").strip():
        return []
    lines = text.split("\n")
    states = likeliest_states(lines, model)
    known = speakers(lines, states)
    for line, state in zip(lines, states, strict=True):
        role = ROLES[state % len(ROLES)]
        if state < len(ROLES) or not out or out[-1][0] != role:
            out.append((role, [line[MARK.match(line).end():] if mark_name(line) in known else line]))
        else:
            out[-1][1].append(line)
    return [(role, "\n".join(part).strip()) for role, part in out]


def format_transcripts(transcripts: DataFrame, model: tuple[np.ndarray, np.ndarray, list[np.ndarray]],
                       id_col: str = "conv_id") -> DataFrame:
    """``id_col``, ``roles``, ``texts`` and ``chat`` of each row of ``transcripts`` (``id_col``, ``text``).

    ``chat`` holds each turn as ``<|role|>``, a line break, its text and ``<|end|>``;
    such marks within a text lose their bars, so a turn can't open another. A null or
    blank transcript has no turns. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [turns(text.as_py(), model) for text in batch.column(1)]
            chats = ["".join(f"<|{role}|>\n{re.sub(r'<\|(\w*)\|>', r'<\1>', text)}\n<|end|>\n" for role, text in x)
                     for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[r for r, _ in x] for x in found], pa.list_(pa.string())),
                 pa.array([[t for _, t in x] for x in found], pa.list_(pa.string())), pa.array(chats, pa.string())],
                [id_col, "roles", "texts", "chat"])

    kind = transcripts.schema[id_col].dataType.simpleString()
    return transcripts.select(id_col, "text").mapInArrow(
        run, f"`{id_col}` {kind}, roles array<string>, texts array<string>, chat string")
