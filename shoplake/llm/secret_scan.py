"""Secrets in texts: known shapes, and random strings exposed by how badly they tokenize.

A byte-pair vocabulary packs words into few tokens, but a random string falls
apart into many. Unbroken strings of 16 or more characters with few characters
per token are reported as ``random``, unless they are digests (hexadecimal, of a
usual length), UUIDs or plain numbers. Where names or paths around a random
string make the whole readable, its parts between ``=``, ``/``, ``_`` and ``-``
are judged one by one, and neighbouring random parts are reported together.

Known shapes, each matched from left to right without overlaps:
``assign`` (a name such as password or api_key, then a value of six or more
characters), ``access`` (AKIA and capitals or digits, 20 or more) and ``hex``
(24 or more lower-case hexadecimal digits).

Defined results: a null or empty text has no spans; texts are scanned whole.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from shoplake.llm.spans import Span, span_digests

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "random"]
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: In shorter strings, words and random letters differ too little.
MIN_RANDOM = 16
UNBROKEN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
#: UUIDs, and parts long enough to tell whether they are random.
PART = re.compile(rf"(?<![A-Za-z0-9+])(?:{UUID}(?![A-Za-z0-9+])|[A-Za-z0-9+]{{4,}})")
#: Digests of 16 to 64 bytes, UUIDs and numbers.
KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
                   rf"|[0-9a-fA-F]{{96}}|[0-9a-fA-F]{{128}}|{UUID}|[0-9+/_=-]+)")
#: Prose and identifiers have 2.2 characters per token or more, random strings mostly under 1.9.
MAX_CHARS_PER_TOKEN = 1.9
#: The split pattern that belongs to the rank file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A tiktoken encoding from a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def random_parts(string: str, vocabulary: tiktoken.Encoding,
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int]]:
    """Where an unbroken string is random: all of it, or stretches of its parts."""
    def is_random(part: str) -> bool:
        if KNOWN.fullmatch(part):
            return False
        # Separate pieces keep the encoder linear on very long strings.
        tokens = sum(len(vocabulary.encode_ordinary(part[i:i + 1000])) for i in range(0, len(part), 1000))
        return len(part) < max_chars_per_token * tokens

    if KNOWN.fullmatch(string):
        return []
    if is_random(string):
        return [(0, len(string))]
    found, joins = [], False
    for m in PART.finditer(string):
        if not is_random(m[0]):
            joins = False
        elif joins:
            found[-1] = found[-1][0], m.end()
        else:
            found.append(m.span())
            joins = True
    return [(start, end) for start, end in found if end - start >= MIN_RANDOM]


def find_secrets(text: str, vocabulary: tiktoken.Encoding,
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[Span]:
    """All spans by start, then kind."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text)
             if m.end(1) - m.start(1) >= 6]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)
              if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    for m in UNBROKEN.finditer(text):
        spans += [("random", m.start() + start, m.start() + end)
                  for start, end in random_parts(m[0], vocabulary, max_chars_per_token)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@lru_cache(maxsize=2)
def _vocabulary(file_name: str) -> tiktoken.Encoding:
    return load_vocabulary(SparkFiles.get(file_name))


def scan_secrets(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Counts and positions of secrets per document.

    ``ranks_path`` is a local tiktoken rank file on the machine that starts the job.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    file_name = ranks_path.rsplit("/", 1)[-1]

    def scanner():
        vocabulary = _vocabulary(file_name)
        return lambda text: find_secrets(text, vocabulary)

    return span_digests(docs, scanner, BASE_KINDS)
