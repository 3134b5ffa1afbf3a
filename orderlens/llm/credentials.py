"""Secret scan with corpus-wide ownership frequency.

Every text is searched for credentials by their form.  A value of secret-like
form alone proves little: documentation examples are copied everywhere, while a
live key belongs to one owner.  So the hashes of all found values are counted
over distinct owners and repositories in the whole corpus.  Values that stay with few
owners and in few repositories look live; these also include strings without a
telling name next to them, which are reported only then.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.work import WorkTables

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A token that stands alone and could be a key; only ownership tells.
UNNAMED = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
KINDS = ("assign", "access", "hex", "unnamed")
#: Bits per character that random keys exceed and words do not.
MIN_ENTROPY = 3.5
#: A value held by more owners than this is a copied example.
MAX_OWNERS = 2
#: So is one in more repositories than this, even of one owner: a template that is pasted everywhere.
MAX_REPOS = 10

FOUND = "id {id}, owner string, repo string, hits array<struct<start:int,kind:int,end:int,value:long>>"


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def find_candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, value hash) of everything in a text that has the form of a credential, in order."""
    found = []
    low = text.lower()
    if any(h in low for h in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((a, b) for a, _, b, _ in found)
    begins, reached = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for m in UNNAMED.finditer(text):
        value = m[0]
        if not any(map(str.isdigit, value)) or not any(map(str.isalpha, value)) or _entropy(value) < MIN_ENTROPY:
            continue
        before = bisect_left(begins, m.end())  # spans that begin before this one ends
        if not before or reached[before - 1] <= m.start():
            found.append((m.start(), 3, m.end(), value))
    return [(a, k, b, int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little", signed=True)) for a, k, b, v in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hit = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])
    for batch in batches:
        hits = [[dict(zip(("start", "kind", "end", "value"), x)) for x in find_candidates(t.as_py() or "")] for t in batch.column(3)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hits, pa.list_(hit))], ["id", "owner", "repo", "hits"])


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repo_col: str = "doc_id",
    max_owners: int = MAX_OWNERS,
    max_repos: int = MAX_REPOS,
) -> DataFrame:
    """One row per document with the credentials in it.

    Returns the id, ``n_assign, n_access, n_hex`` and ``base_sha256`` of the named
    forms, ``spans`` (``kind:start:end`` of these and of unnamed keys that look
    live), ``n_live`` and ``n_copied``: how many of all spans hold a value that looks
    live, or that more than ``max_owners`` owners or ``max_repos`` repositories hold, and
    ``most_repos``.  Null texts are empty; a null owner is one owner.
    """
    work = WorkTables(docs.sparkSession, "secrets")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"), F.col(repo_col).cast("string").alias("repo"), F.col(text_col).alias("text"))
    found = work.save(rows.mapInArrow(_scan, FOUND.format(id=kind)).withColumn("row", F.monotonically_increasing_id()), "found")
    hits = found.select("row", "owner", "repo", F.explode("hits").alias("hit"))
    held = hits.select(F.col("hit.value").alias("value"), F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repo", F.lit("")).alias("repo"))
    owners = held.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("n_owners"))
    repos = held.distinct().groupBy("value").agg(F.count("*").alias("n_repos"))
    frequency = work.save(owners.join(repos, "value"), "frequency")
    live = (F.col("n_owners") <= max_owners) & (F.col("n_repos") <= max_repos)
    named = F.array(*map(F.lit, KINDS))
    span = lambda h: F.concat_ws(":", F.element_at(named, h["kind"] + 1), h["start"].cast("string"), h["end"].cast("string"))
    judged = (
        hits.withColumn("value", F.col("hit.value"))
        .join(frequency, "value")
        .where((F.col("hit.kind") < 3) | live)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list("hit")).alias("spans"),
            F.sum(live.cast("long")).alias("n_live"),
            F.sum((~live).cast("long")).alias("n_copied"),
            F.max("n_repos").alias("most_repos"),
        )
    )
    count = lambda k: F.size(F.filter("hits", lambda h: h["kind"] == k)).cast("long")
    text = lambda hits: F.array_join(F.transform(hits, span), ",")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return found.join(judged, "row", "left").select(
        F.col("id").alias(id_col),
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(text(F.filter("hits", lambda h: h["kind"] < 3)), 256).alias("base_sha256"),
        F.coalesce(text(F.col("spans")), F.lit("")).alias("spans"),
        zero("n_live"),
        zero("n_copied"),
        zero("most_repos"),
    )
