"""Find personal data by patterns of characters and, beyond them, by bootstrapped contexts.

Seed entities are e-mail addresses, IP addresses, payment cards and phone numbers that match their
form.  Other long numbers may be such data too, written in a way that the forms miss.  The words
around the seeds induce lexical patterns; patterns whose instances are mostly known entities are
trusted, numbers in trusted patterns become known, and these support further patterns, round by round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkrank.llm.tables import hinted, join_documents, keyed_rows, read_table, text_hash, unused_name
from linkrank.session import materialize

KINDS = ["email", "ip", "card", "phone"]

# How many digits a number of each kind can have; phone numbers may lack the country code.
_LENGTHS = {"ip": range(4, 13), "card": range(12, 20), "phone": range(7, 16)}

ROUNDS = 3
# A number is accepted when its patterns give it at least this confidence.
CONFIDENCE = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each form begins at the first digit of a run, so a run is never tried twice.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z])\+?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
_ANY = re.compile(r"[0-9@]")
_DIGIT, _NOT_DIGIT = re.compile(r"[0-9]"), re.compile(r"[^0-9]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield begin, done
        at = text.find("@", done)


def seed_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of personal data by form, in order of start and kind.

    Offsets are code points and the end is exclusive.  Spans of one kind don't overlap.
    """
    if not _ANY.search(text):
        return []
    found = [(b, e, 0) for b, e in _emails(text)]
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return [(b, e, KINDS[k]) for b, e, k in sorted(found, key=lambda x: (x[0], x[2]))]


def _context(text: str, begin: int, end: int, digits: int) -> list[str]:
    """The lexical patterns around a number: the word before it and the word after it.

    There is one of each for every kind that a number of this length can be, and digits in the words don't
    matter.
    """
    before, after = text[max(0, begin - 40) : begin].split()[-1:], text[end : end + 40].split()[:1]
    sides = [f"{side} {_DIGIT.sub('9', word.lower())}" for side, words in (("after", before), ("before", after)) for word in words]
    return [f"{side} {kind}" for side in sides for kind, lengths in _LENGTHS.items() if digits in lengths]


def mentions(text: str) -> list[tuple[int, int, str, str | None, list[str]]]:
    """Seeds and other long numbers: (start, end, digits, kind or None, patterns)."""
    seeds = seed_spans(text)
    found, seed = [], 0
    for m in _NUMBER.finditer(text) if _ANY.search(text) else ():
        while seed < len(seeds) and seeds[seed][1] <= m.start():
            seed += 1
        if seed == len(seeds) or seeds[seed][0] >= m.end():
            digits = _NOT_DIGIT.sub("", m[0])
            found.append((*m.span(), digits, None, _context(text, *m.span(), len(digits))))
    for begin, end, kind in seeds:
        digits = _NOT_DIGIT.sub("", text[begin:end])
        found.append((begin, end, digits, kind, [] if kind == "email" else _context(text, begin, end, len(digits))))
    return found


_MENTION = "start long, end long, value string, kind string, patterns array<string>"


def scan(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, mentions) for every document, as a kept table."""
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("kind", pa.string()), ("patterns", pa.list_(pa.string()))])
    names = [f.name for f in kind]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, m)) for m in mentions(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found, pa.list_(kind))], ["doc_id", "text_hash", "mentions"]
            )

    return materialize(
        documents.select("doc_id", text_hash().alias("text_hash"), "text").mapInArrow(
            compute, f"doc_id long, text_hash long, mentions array<struct<{_MENTION.replace(' ', ':').replace(',:', ',')}>>"
        )
    )


def trusted_numbers(scanned: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE) -> DataFrame:
    """Rows (value, kind) of numbers that no form matches but whose contexts give them away.

    Patterns and the numbers they meet form a graph.  A pattern's confidence in a kind is the share
    of known numbers of that kind among its distinct instances, with one more counted against it; a
    number's confidence is that at least one of its patterns is right.  A pattern only speaks for the kind that
    it ends with.
    """
    edges = materialize(
        scanned.select(F.explode("mentions").alias("m"))
        .select("m.value", "m.kind", F.explode("m.patterns").alias("pattern"))
        .groupBy("value", "pattern")
        .agg(F.max("kind").alias("kind"))
    )
    unknown = edges.groupBy("value").agg(F.max("kind").alias("kind")).filter("kind is null").select("value")
    open_edges = materialize(edges.join(unknown, "value", "left_semi").select("value", "pattern"))
    instances = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    known = edges.filter("kind is not null").select("value", "pattern", "kind")
    accepted = None
    for _ in range(rounds):
        support = known.filter(F.endswith("pattern", F.concat(F.lit(" "), "kind"))).groupBy("pattern", "kind").agg(F.count("*").alias("known"))
        trust = support.join(instances, "pattern").select("pattern", "kind", (F.col("known") / (F.col("instances") + 1)).alias("trust"))
        best = (
            open_edges.join(trust, "pattern")
            .groupBy("value", "kind")
            .agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("sure"))
            .filter(F.col("sure") >= confidence)
            .groupBy("value")
            .agg(F.max(F.struct("sure", "kind")).alias("best"))
        )
        accepted = materialize(best.select("value", F.col("best.kind").alias("kind")))
        known = edges.filter("kind is not null").select("value", "pattern", "kind").unionByName(
            open_edges.join(accepted, "value").select("value", "pattern", "kind")
        )
    return accepted


def personal_data(documents: DataFrame) -> DataFrame:
    """One row for each document with the personal data in it.

    Columns: doc_id, text_hash, seeds and spans, both arrays of (start, rank, end) in that order, in
    which ``rank`` is the kind's place in KINDS.  ``seeds`` match a form; ``spans`` also holds what the
    contexts gave.  A null or empty text has none.  Repeated rows each keep their row.  Other columns
    are ignored.
    """
    scanned = scan(documents)
    trusted = trusted_numbers(scanned)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    entry = F.struct("start", rank.alias("rank"), "end")
    open_mentions = scanned.select("doc_id", "text_hash", F.explode("mentions").alias("m")).filter("m.kind is null")
    added = (
        open_mentions.select("doc_id", "text_hash", "m.start", "m.end", "m.value")
        .join(trusted, "value")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(entry).alias("added"))
    )
    seeds = F.transform(
        F.filter("mentions", lambda m: m.kind.isNotNull()),
        lambda m: F.struct(
            m.start.alias("start"), (F.array_position(F.array(*map(F.lit, KINDS)), m.kind).cast("int") - 1).alias("rank"), m.end.alias("end")
        ),
    )
    return (
        join_documents(scanned, added, "left")
        .select("doc_id", "text_hash", F.array_sort(seeds).alias("seeds"), "added")
        .withColumn("spans", F.when(F.col("added").isNull(), F.col("seeds")).otherwise(F.array_sort(F.concat("seeds", "added"))))
        .drop("added")
    )


def redact(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` with every span of ``found`` replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the first one's kind.  Columns stay as they are,
    but n_chars, if there is one, is counted again for the texts that change.
    """
    spans = found.filter(F.size("spans") > 0).select("doc_id", "text_hash", "spans").dropDuplicates(["doc_id", "text_hash"])
    names, marked = documents.columns, unused_name(documents, "spans")
    joined = join_documents(keyed_rows(documents), hinted(materialize(spans)), "left").select("row.*", F.col("spans").alias(marked))
    fields = [f if f.name != "text" else StructField("text", StringType()) for f in documents.schema.fields]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch.column(n) for n in names}
            texts, lengths = columns["text"].to_pylist(), None
            if "n_chars" in columns:
                lengths = columns["n_chars"].to_pylist()
            for i, found_here in enumerate(batch.column(marked)):
                if not found_here.is_valid:
                    continue
                text, parts, done = texts[i], [], 0
                for span in found_here.as_py():
                    if span["start"] >= done:
                        parts += [text[done : span["start"]], f"<{KINDS[span['rank']]}>"]
                    done = max(done, span["end"])
                texts[i] = "".join(parts) + text[done:]
                if lengths is not None:
                    lengths[i] = len(texts[i])
            columns["text"] = pa.array(texts, pa.string())
            if lengths is not None:
                columns["n_chars"] = pa.array(lengths, columns["n_chars"].type)
            yield pa.RecordBatch.from_pydict(columns)

    return joined.mapInArrow(compute, StructType(fields))


def _listed(spans: str):
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s.rank + 1), s.start, s.end)), ","
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal_data(read_table(spark, tables, "documents"))
    ranks = F.transform("seeds", lambda s: s.rank)
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("seeds"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
